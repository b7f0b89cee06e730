"""Removal of every byte inside a string of ``length`` bytes that already occurred earlier.

Texts are compared as UTF-8 bytes, at every position and over the whole corpus:

1. Documents are stored in blocks of some megabytes that later steps open directly, so texts
   are never shuffled.
2. In each string of ``length`` bytes the smallest hash of its ``GRAM``-byte parts is its key. Equal
   strings have equal keys, and neighbours mostly share one, so texts fall into short segments.
3. Segments meet by key. Of equal segments all but the first are repeats as a whole. In each
   block only the first of equal segments takes part, so a passage in very many documents
   sends one segment for each block.
4. Where different segments share a key, their bytes go into a run-compressed index that finds
   equal strings among them (``run_index``); all but the earliest are repeats.
5. A key with more than ``CROWD`` different segments, as where a common passage is followed by
   different text, would outgrow one index. Its strings meet one by one instead, by a 128-bit hash
   of their bytes, and each block sends only the first of equal strings.
6. The repeats of each block are united and cut out of its texts.

Earlier means a smaller document id, or the same id and an earlier start; what is removed
doesn't change what counts as a repeat.

Defined results: a null text is empty; documents without an id come last; rows that share an
id are one document in this order, so equal rows get equal results; an empty table gives an
empty result.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.run_index import RunIndex
from natalis.llm.text import slices, spread, utf8_bytes
from natalis.session import new_table_path

LENGTH = 100
GRAM = 24
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
CROWD = 64
STRINGS_AT_ONCE = 1 << 20
MAX_RUN = 255
NO_ID = np.iinfo(np.int64).max

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_ODD), -1, 1 << 64))
_ODD_2 = np.uint64(0xD1342543DE82EF95)
_BYTE_HASH = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def _pack(**columns: np.ndarray) -> bytes:
    """Arrays of one length as compressed bytes, column by column."""
    data = b"".join(np.ascontiguousarray(c).tobytes() for c in columns.values())
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(packed: bytes, **kinds: str) -> dict[str, np.ndarray]:
    size = int.from_bytes(packed[:8], "little")
    data = pa.decompress(packed[8:], size, "zstd", asbytes=True) if size else b""
    n, at, out = size // sum(np.dtype(k).itemsize for k in kinds.values()), 0, {}
    for name, kind in kinds.items():
        out[name] = np.frombuffer(data, kind, n, at)
        at += n * np.dtype(kind).itemsize
    return out


def _join_columns(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


class _Block:
    """One stored block: the ids of its documents, whether they have one, and their bytes."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        with files.open_input_stream(name, compression="zstd") as f:
            n = int.from_bytes(f.read(8), "little")
            self.doc_ids, self.known, self.ends = (np.frombuffer(f.read(8 * n), np.int64) for _ in range(3))
            self.data = np.frombuffer(f.read(int(self.ends[-1]) if n else 0), np.uint8)
        self.starts = np.r_[0, self.ends[:-1]]

    @staticmethod
    def write(path: str, doc_ids: pa.Array, column: pa.Array) -> None:
        data, bounds = utf8_bytes(column)
        files, name = fs.FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(name))
        with files.open_output_stream(name, compression="zstd") as f:
            f.write(len(column).to_bytes(8, "little"))
            f.write(doc_ids.fill_null(int(NO_ID)).to_numpy(zero_copy_only=False).astype(np.int64).tobytes())
            f.write(doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64).tobytes())
            f.write(bounds[1:].astype(np.int64).tobytes())
            f.write(data.tobytes())


def store_blocks(documents: DataFrame, folder: str, *, doc_id: str, text: str, block_bytes: int) -> DataFrame:
    """Write documents as block files; returns the stored list ``block, path, n_bytes``. Files of
    attempts that failed aren't in the list."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), []
        for batch in batches:
            done = 0
            for own in slices(batch.column("text"), block_bytes):
                path = f"{folder}/{uuid.uuid4().hex}.block"
                _Block.write(path, batch.column("doc_id").slice(done, len(own)), own)
                made.append({"block": part << 32 | len(made), "path": path, "n_bytes": int(utf8_bytes(own)[1][-1])})
                done += len(own)
        yield pa.RecordBatch.from_pylist(made, pa.schema([("block", pa.int64()), ("path", pa.string()), ("n_bytes", pa.int64())]))

    listed = f"{folder}/blocks"
    (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .mapInArrow(store, "block long, path string, n_bytes long").write.parquet(listed))
    return documents.sparkSession.read.parquet(listed)


def segments(data: np.ndarray, ends: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Cut the strings of ``length`` bytes of each text into runs with one key: ``key``, ``content``
    (hash of all bytes of the run's strings), ``doc``, ``start`` in the text, and ``run`` (strings)."""
    n, window = len(data), length - gram + 1
    kinds = {"key": np.uint64, "content": np.uint64, "doc": np.uint32, "start": np.uint32, "run": np.uint8}
    if n < length:
        return {k: np.zeros(0, v) for k, v in kinds.items()}
    power, back = np.full(n + 1, _ODD), np.full(n + 1, _BACK)
    power[0] = back[0] = 1
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(back, out=back)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_HASH[data] * power[:n], out=total[1:])
    hashed = (total[gram:] - total[:-gram]) * back[:n - gram + 1]
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    # Smallest hash, and the leftmost of equal ones: its place is in the lower half.
    low = (hashed >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashed), dtype=np.uint64)
    span = 1
    while span * 2 <= window:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < window:
        low = np.minimum(low[:len(low) - (window - span)], low[window - span:])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)

    first = np.r_[0, ends[:-1]]
    cut = np.r_[True, at[1:] != at[:-1]]
    for edge in (first, ends - length + 1):
        cut[edge[(edge >= 0) & (edge < len(cut))]] = True
    if window > MAX_RUN:
        # The number of strings is stored in one byte.
        place = np.arange(len(cut))
        cut |= (place - np.maximum.accumulate(np.where(cut, place, 0))) % MAX_RUN == 0
    start = np.flatnonzero(cut)
    stop = np.r_[start[1:], len(cut)]
    doc = np.searchsorted(ends, start, "right")
    inside = start + length <= ends[doc]
    start, stop, doc = start[inside], stop[inside], doc[inside]
    content = (total[stop + length - 1] - total[start]) * back[start]
    content ^= content >> np.uint64(29)
    return {"key": hashed[at[start]], "content": content, "doc": doc.astype(np.uint32),
            "start": (start - first[doc]).astype(np.uint32), "run": (stop - start).astype(np.uint8)}


def string_hashes(data: np.ndarray, length: int, odd: np.uint64) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    n = len(data)
    power, back = np.full(n + 1, odd), np.full(n + 1, np.uint64(pow(int(odd), -1, 1 << 64)))
    power[0] = back[0] = 1
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(back, out=back)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_HASH[data] * power[:n], out=total[1:])
    hashed = (total[length:] - total[:-length]) * back[:n - length + 1]
    return hashed ^ hashed >> np.uint64(29)


_SEGMENT = {"key": "u8", "content": "u8", "doc_id": "i8", "block": "i8", "doc": "u4", "start": "u4", "run": "u1"}
_STRING = {"hash": "u8", "hash_2": "u8", "doc_id": "i8", "doc": "u4", "start": "u4"}
_REPEAT = {"doc": "u4", "start": "u4", "end": "u4"}


def _is_first(groups: list[np.ndarray], doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether no member of the same group comes earlier; members at one place are equals."""
    order = np.lexsort((start, doc_id, *groups[::-1]))
    fresh = np.r_[True, np.logical_or.reduce([g[order][1:] != g[order][:-1] for g in groups])] if len(order) else np.zeros(0, bool)
    lead = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    first = np.empty(len(order), bool)
    first[order] = (doc_id[order] == doc_id[lead]) & (start[order] == start[lead])
    return first


def _repeats_by_block(block: np.ndarray, **spans: np.ndarray) -> list[dict]:
    order = np.argsort(block, kind="stable")
    blocks, at = np.unique(block[order], return_index=True)
    return [{"block": int(b), "repeats": _pack(**{k: v[order[i:j]].astype(_REPEAT[k]) for k, v in spans.items()})}
            for b, i, j in zip(blocks, at, np.r_[at[1:], len(order)])]


_WANTED = {"key": "u8", "doc": "u4", "start": "u4", "run": "u1"}
_CUT = pa.schema([("bucket", pa.int64()), ("segments", pa.binary()), ("block", pa.int64()), ("repeats", pa.binary()),
                  ("wanted", pa.binary()), ("crowded", pa.int64())])


def _bucket_of_block(block: int, n_buckets: int) -> int:
    """Block numbers are a part's number times 2 ** 33 plus a small count: mix them before taking the rest."""
    return (block * 0x9E3779B97F4A7C15 % 2 ** 64 >> 32) % n_buckets


def _cut_block(n_buckets: int, length: int, crowd: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stored = _Block(row["path"])
                s = segments(stored.data, stored.ends, length)
                ids = stored.doc_ids[s["doc"]]
                first = _is_first([s["key"], s["content"]], ids, s["start"])
                rows = []
                # Repeats within the block are known already; they travel in any bucket.
                again = {k: v[~first] for k, v in s.items()}
                if len(again["key"]):
                    found = _repeats_by_block(np.full(len(again["key"]), row["block"]), doc=again["doc"], start=again["start"],
                                              end=again["start"] + again["run"].astype(np.int64) + length - 1)
                    rows.append({"bucket": _bucket_of_block(row["block"], n_buckets), **found[0]})
                s = {k: v[first] for k, v in s.items()} | {"doc_id": ids[first]}
                # Segments of a crowded key stay here; where other blocks' segments meet, only the key is told.
                keys, which, size = np.unique(s["key"], return_inverse=True, return_counts=True)
                many = size > crowd
                if many.any():
                    own = many[which]
                    rows.append({"bucket": _bucket_of_block(row["block"], n_buckets), "block": row["block"],
                                 "wanted": _pack(**{k: s[k][own].astype(t) for k, t in _WANTED.items()})})
                    rows += [{"bucket": int(k) % n_buckets, "crowded": int(k.view(np.int64))} for k in keys[many]]
                    s = {k: v[~own] for k, v in s.items()}
                s["block"] = np.full(len(s["key"]), row["block"])
                bucket = (s["key"] % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                buckets, at = np.unique(bucket[order], return_index=True)
                rows += [{"bucket": int(b), "segments": _pack(**{k: s[k][order[i:j]].astype(t) for k, t in _SEGMENT.items()})} for b, i, j in zip(buckets, at, np.r_[at[1:], len(order)])]
                yield pa.RecordBatch.from_pylist(rows, _CUT)

    return cut


_MET = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("repeats", pa.binary()), ("wanted", pa.binary()), ("singly", pa.bool_())])


def _meet(length: int, crowd: int):
    def meet(table: pa.Table) -> pa.Table:
        """Compare the segments of one bucket: repeats as a whole, and those whose bytes are wanted,
        for an index or, with crowded keys, string by string (``singly``)."""
        known = table.select(["block", "repeats", "wanted"]).filter(table.column("block").is_valid())
        out = [r | {"singly": r["wanted"] is not None} for r in known.to_pylist()]
        crowded = table.column("crowded").drop_null().to_numpy().view(np.uint64)
        parts = [_unpack(p, **_SEGMENT) for p in table.column("segments").to_pylist() if p]
        if parts:
            s = _join_columns(parts)
            first = _is_first([s["key"], s["content"]], s["doc_id"], s["start"])
            again = ~first
            out += _repeats_by_block(s["block"][again], doc=s["doc"][again], start=s["start"][again],
                                     end=s["start"][again].astype(np.int64) + s["run"][again] + length - 1)
            s = {k: v[first] for k, v in s.items()}
            order = np.lexsort((s["content"], s["key"]))
            key, content = s["key"][order], s["content"][order]
            new_key = np.r_[True, key[1:] != key[:-1]]
            differs = np.r_[False, (content[1:] != content[:-1]) & ~new_key[1:]]
            group = np.cumsum(new_key) - 1
            differ = np.bincount(group[differs], minlength=group[-1] + 1) > 0
            elsewhere = np.isin(key[new_key], crowded)
            singly = elsewhere | differ & (np.bincount(group) > crowd)
            for alone, chosen in ((True, singly), (False, differ & ~singly)):
                open_ = order[chosen[group]]
                open_ = open_[np.argsort(s["block"][open_], kind="stable")]
                blocks, at = np.unique(s["block"][open_], return_index=True)
                out += [{"block": int(b), "wanted": _pack(**{k: s[k][open_[i:j]].astype(t) for k, t in _WANTED.items()}), "singly": alone}
                        for b, i, j in zip(blocks, at, np.r_[at[1:], len(open_)])]
        bucket = table.column("bucket")[0].as_py()
        return pa.Table.from_pylist([{"bucket": bucket} | r for r in out], _MET)

    return meet


_FETCHED = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("places", pa.binary()), ("data", pa.binary()),
                      ("repeats", pa.binary())])


def _bytes_of(stored: _Block, w: dict[str, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some segments one after another, and the size of each."""
    size = w["run"].astype(np.int64) + length - 1
    begin = stored.starts[w["doc"]] + w["start"]
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return stored.data[np.repeat(begin, size) + within], size


def _single_strings(stored: _Block, block: int, w: dict[str, np.ndarray], n_buckets: int, length: int) -> Iterator[dict]:
    """The strings of some segments by their hash, the first of equal ones only; the others are repeats."""
    data, size = _bytes_of(stored, w, length)
    run = w["run"].astype(np.int64)
    step = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
    at = np.repeat(np.cumsum(size) - size, run) + step
    doc = np.repeat(w["doc"], run)
    s = {"hash": string_hashes(data, length, _ODD)[at], "hash_2": string_hashes(data, length, _ODD_2)[at],
         "doc_id": stored.doc_ids[doc], "doc": doc, "start": np.repeat(w["start"], run) + step}
    first = _is_first([s["hash"], s["hash_2"]], s["doc_id"], s["start"])
    again = _joined(np.full(len(doc), block), doc, s["start"], ~first, length)
    # Buckets below 0 hold single strings.
    bucket = -1 - (s["hash"] % np.uint64(n_buckets)).astype(np.int64)
    yield from ({"bucket": int(bucket[0]), **r} for r in again)
    order = np.flatnonzero(first)
    order = order[np.argsort(bucket[order], kind="stable")]
    buckets, at = np.unique(bucket[order], return_index=True)
    for b, i, j in zip(buckets, at, np.r_[at[1:], len(order)]):
        yield {"bucket": int(b), "block": block, "places": _pack(**{k: s[k][order[i:j]].astype(t) for k, t in _STRING.items()})}


def _fetch(n_buckets: int, length: int):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of wanted segments, by block and bucket, or the hashes of their strings."""
        for batch in batches:
            for row in batch.to_pylist():
                stored, rows = _Block(row["path"]), []
                for own in row["wanted"]:
                    if not own["singly"]:
                        w = _unpack(own["wanted"], **_WANTED)
                        rows.append({"bucket": own["bucket"], "block": row["block"], "places": _pack(
                            doc_id=stored.doc_ids[w["doc"]], doc=w["doc"], start=w["start"], run=w["run"]),
                            "data": _bytes_of(stored, w, length)[0].tobytes()})
                alone = [_unpack(own["wanted"], **_WANTED) for own in row["wanted"] if own["singly"]]
                if alone:
                    w = _join_columns(alone)
                    # Equal strings have equal keys, so keys can be taken in turns.
                    turns = int(w["run"].sum(dtype=np.int64)) // STRINGS_AT_ONCE + 1
                    turn = w["key"] // np.uint64(n_buckets) % np.uint64(turns)
                    for i in np.unique(turn):
                        rows += _single_strings(stored, row["block"], {k: v[turn == i] for k, v in w.items()}, n_buckets, length)
                yield pa.RecordBatch.from_pylist(rows, _FETCHED)

    return fetch


def _joined(block: np.ndarray, doc: np.ndarray, start: np.ndarray, again: np.ndarray, length: int) -> list[dict]:
    """Repeated strings by block; those that follow on each other are one repeat."""
    block, doc, start = block[again], doc[again], start[again].astype(np.int64)
    order = np.lexsort((start, doc, block))
    block, doc, start = block[order], doc[order], start[order]
    head = np.r_[True, (block[1:] != block[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)][:len(start)]
    tail = np.r_[head[1:], True][:len(start)]
    return _repeats_by_block(block[head], doc=doc[head], start=start[head], end=start[tail] + length)


def _search(length: int):
    def search(table: pa.Table) -> pa.Table:
        """Repeats among the differing segments of one bucket, through a run-compressed index, or
        among single strings by their hashes."""
        out = table.select(["block", "repeats"]).filter(table.column("repeats").is_valid()).to_pylist()
        table = table.filter(table.column("places").is_valid())
        if len(table):
            singly = table.column("bucket")[0].as_py() < 0
            kinds = _STRING if singly else {"doc_id": "i8", "doc": "u4", "start": "u4", "run": "u1"}
            parts = [_unpack(p, **kinds) for p in table.column("places").to_pylist()]
            block = np.repeat(table.column("block").to_numpy(), [len(p["doc"]) for p in parts])
            s = _join_columns(parts)
            if singly:
                string, start, groups = np.arange(len(block)), s["start"], [s["hash"], s["hash_2"]]
            else:
                data = np.frombuffer(b"".join(table.column("data").to_pylist()), np.uint8)
                bounds = np.r_[0, np.cumsum(s["run"].astype(np.int64) + length - 1)]
                string, at, group = RunIndex(data, bounds, length).long_matches(length)
                start, groups = s["start"][string].astype(np.int64) + at, [group]
            again = ~_is_first(groups, s["doc_id"][string], start)
            out += _joined(block[string], s["doc"][string], start, again, length)
        return pa.Table.from_pylist(out, pa.schema([("block", pa.int64()), ("repeats", pa.binary())]))

    return search


def _result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the repeats of each document and cut them out."""
    for batch in batches:
        for row in batch.to_pylist():
            stored = _Block(row["path"])
            cover = np.zeros(len(stored.data) + 1, np.int32)
            for packed in row["repeats"] or []:
                r = _unpack(packed, **_REPEAT)
                np.add.at(cover, stored.starts[r["doc"]] + r["start"], 1)
                np.add.at(cover, stored.starts[r["doc"]] + r["end"], -1)
            gone = np.cumsum(cover[:-1]) > 0
            rows = []
            for i, (a, b) in enumerate(zip(stored.starts, stored.ends)):
                own = gone[a:b]
                edge = np.flatnonzero(np.diff(np.r_[False, own, False]))
                rows.append({"doc_id": int(stored.doc_ids[i]) if stored.known[i] else None, "n_bytes": int(b - a),
                             "spans": [{"start": int(x), "end": int(y)} for x, y in zip(edge[::2], edge[1::2])],
                             "kept": stored.data[a:b][~own].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))


def remove_repeats(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES,
                   crowd: int = CROWD) -> DataFrame:
    """One row per document: its id, ``n_bytes``, the removed ``spans`` (byte offsets, end exclusive)
    and the ``kept`` bytes."""
    spark = documents.sparkSession
    folder = new_table_path(spark, "repeats")
    blocks = store_blocks(documents, folder, doc_id=doc_id, text=text, block_bytes=block_bytes)
    n_buckets = int(blocks.agg(F.sum("n_bytes")).first()[0] or 0) // bucket_bytes + 1
    cut = spread(blocks).mapInArrow(
        _cut_block(n_buckets, length, crowd),
        "bucket long, segments binary, block long, repeats binary, wanted binary, crowded long")
    met = f"{folder}/met"
    (cut.groupBy("bucket").applyInArrow(_meet(length, crowd), "bucket long, block long, repeats binary, wanted binary, singly boolean")
     .write.parquet(met))
    met = spark.read.parquet(met)

    wanted = (met.filter("wanted IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("bucket", "wanted", "singly")).alias("wanted"))
              .join(blocks, "block").select("block", "path", "wanted"))
    strings = wanted.mapInArrow(_fetch(n_buckets, length), "bucket long, block long, places binary, data binary, repeats binary")
    found = strings.groupBy("bucket").applyInArrow(_search(length), "block long, repeats binary")
    repeats = (met.filter("repeats IS NOT NULL").select("block", "repeats").unionByName(found)
               .groupBy("block").agg(F.collect_list("repeats").alias("repeats")))
    return (blocks.join(repeats, "block", "left").select("path", "repeats")
            .mapInArrow(_result, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"))


def repeated_bytes(spark, data_dir: str) -> DataFrame:
    """What is repeated in the ``documents`` table, and a digest of what is left of each text."""
    done = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
