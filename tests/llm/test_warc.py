import base64
import hashlib
import io

import pytest

from natalis.llm.warc import make_record, read_archives, read_records, write_archives
from natalis.session import new_table_path

PAGES = [(5, "http://a.example/x y\r\nX-Made-Up: 1", "<p>é</p>"), (2, "u2", "<p>é</p>"), (9, None, "<p>é</p>"), (3, "u3", None), (4, "u4", ""),
         (7, "u7", "alone\r\n\r\nwith blank lines\r\n\r\n"), (8, "u8", "x" * 3_000_000), (None, "u", "<p>é</p>"),
         (None, "u", "no id"), (6, "u6", "twice"), (6, "u6", "twice")]


@pytest.mark.parametrize("least", [0, 7])
def test_round_trip(spark, least):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, sha1 string")
    archives = write_archives(pages, new_table_path(spark, "warc"), min_revisit_bytes=least, archive_bytes=2000)
    rows = read_archives(archives).collect()
    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "") == (html or "") and p is not None]
        first = min(same, default=page) if len(data) >= least else page
        expected.append((str(page), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if first == page else "revisit", None if first == page else first,
                         data if first == page else None))
    found = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
              None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, new_table_path(spark, "warc"))).count() == 0


def test_damage_is_noticed():
    good = make_record(1, "u", b"payload " * 9, None, "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in read_records(io.BytesIO(good + good))] == [b"payload " * 9] * 2
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(good + good[:-20])))
    import gzip
    with pytest.raises(ValueError, match="differs"):
        # Deliberately corrupted for this test.
        list(read_records(io.BytesIO(gzip.compress(gzip.decompress(good).replace(b"payload p", b"payloaX p", 1)))))
