"""WARC archives of web pages: writing with revisit records, and a sequential reader.

Each record is a gzip member of its own. Pages with equal payloads are stored once: the page
with the smallest id is a ``response`` record, the others are ``revisit`` records that name
it and carry the digest and the length of the payload, not the payload.

The reader takes members one after another, decompresses them piece by piece, frames the
block by its Content-Length, and compares every digest; a mismatch or a cut archive is an error.

Tasks write archives to the shared folder under new names, and only archives of successful
tasks are listed, so a lost executor leaves nothing that is read later.

Defined results: a null payload is an empty one; pages without an id rank after all others,
and where no page of a group has one, each is a response; rows that repeat the smallest id and
its payload are all responses; a null address is left out.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.text import spread
from natalis.session import new_table_path

CHUNK = 1 << 18
ARCHIVE_BYTES = 1 << 30
END = b"\r\n\r\n"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit of page ``refers_to``."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END)
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + digest(payload))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", _record_id(refers_to)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Block-Digest", "sha1:" + digest(block)), ("Content-Type", "application/http;msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + END + block + END) + packer.flush()


class _Member:
    """Reads one gzip member; what follows it in the archive stays in ``rest``."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.rest, self.ready, self.unzip = stream, rest, bytearray(), zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.unzip.eof:
            return False
        packed = self.unzip.unconsumed_tail or self.rest or self.stream.read(CHUNK)
        self.rest = b""
        if not packed:
            raise EOFError("the archive ends inside a record")
        self.ready += self.unzip.decompress(packed, CHUNK)
        if self.unzip.eof:
            self.rest = self.unzip.unused_data
        return True

    def head(self) -> dict[str, str]:
        """The header block: its first line under the empty name, names in lower case."""
        while (end := self.ready.find(END)) < 0:
            if not self._more():
                raise ValueError("a record has no complete header")
        first, *lines = bytes(self.ready[:end]).decode().split("\r\n")
        del self.ready[:end + len(END)]
        return {"": first} | {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def parts(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, piece by piece."""
        while size:
            if not self.ready and not self._more():
                raise EOFError("a record is shorter than its Content-Length")
            part = bytes(self.ready[:size])
            del self.ready[:size]
            size -= len(part)
            yield part

    def finish(self) -> bytes:
        while self._more():
            pass
        if self.ready != END:
            raise ValueError("a record doesn't end where its Content-Length says")
        return self.rest


def read_records(stream, keep_payload: bool = True) -> Iterator[dict]:
    """The records of one archive in order, with verified digests."""
    rest = b""
    while rest := rest or stream.read(CHUNK):
        member = _Member(stream, rest)
        head = member.head()
        if not head[""].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {head['']!r}")
        block, payload, http, size, kept = hashlib.sha1(), hashlib.sha1(), b"", 0, []
        in_payload = False
        for part in member.parts(int(head["content-length"])):
            block.update(part)
            if not in_payload:
                http += part
                http, found, part = http.partition(END)
                in_payload = bool(found)
                if not in_payload:
                    continue
            payload.update(part)
            size += len(part)
            if keep_payload:
                kept.append(part)
        rest = member.finish()
        told = head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-block-digest"] != "sha1:" + base64.b32encode(block.digest()).decode():
            raise ValueError(f"block digest of {head['warc-record-id']} differs")
        revisit = head["warc-type"] == "revisit"
        if not revisit and told != base64.b32encode(payload.digest()).decode():
            raise ValueError(f"payload digest of {head['warc-record-id']} differs")
        if revisit:
            size = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        yield {"page_id": _page_id(head["warc-record-id"]), "url": head.get("warc-target-uri"), "payload_bytes": size,
               "payload_digest": told, "record_type": head["warc-type"], "refers_to": _page_id(head.get("warc-refers-to")),
               "payload": b"".join(kept) if keep_payload and not revisit else None}


def write_archives(pages: DataFrame, folder: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per page under ``folder``; returns the stored list of archives.

    Payloads below ``min_revisit_bytes`` are always stored. The first page of each payload is
    found by a pre-aggregated minimum, so a payload shared by a third of all pages is no
    more work than others, and the join back is one that adaptive execution can split.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    narrow = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                          F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("sha1", F.unhex(F.sha1("html")))
    firsts = narrow.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisit = (F.octet_length("html") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = (narrow.join(firsts.select("sha1", "first_id"), "sha1", "left")
               .select("page_id", "url", "html", F.when(revisit, F.col("first_id")).alias("refers_to")))
    schema = pa.schema([("path", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, made = None, []
        for batch in batches:
            columns = [batch.column(i) for i in range(4)]
            for i in range(batch.num_rows):
                if out is None or made[-1]["n_bytes"] >= archive_bytes:
                    if out is not None:
                        out.close()
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    files, name = fs.FileSystem.from_uri(path)
                    files.create_dir(os.path.dirname(name))
                    out = files.open_output_stream(name, compression=None)
                    made.append({"path": path, "n_records": 0, "n_bytes": 0})
                page, address, text, first = (c[i].as_py() for c in columns)
                record = make_record(page, address, text.encode(), first, date)
                out.write(record)
                made[-1]["n_records"] += 1
                made[-1]["n_bytes"] += len(record)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(made, schema)

    listed = f"{folder}/archives"
    records.mapInArrow(store, "path string, n_records long, n_bytes long").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """One row per record of the listed archives; revisits have no payload of their own."""
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, name = fs.FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_records(stream, keep_payload):
                        rows.append(record)
                        size += 200 + len(record["payload"] or b"")
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return spread(archives.select("path")).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")


def archive_pages(spark, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and read every record back."""
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_table_path(spark, "warc"))
    return read_archives(archives, keep_payload=False).drop("payload", "url")
