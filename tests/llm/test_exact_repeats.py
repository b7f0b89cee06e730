import random

import numpy as np
import pytest

from natalis.llm import exact_repeats
from natalis.llm.exact_repeats import _bucket_of_block, remove_repeats
from natalis.llm.run_index import RunIndex


def make_documents():
    pick = random.Random(8)

    def words(n):
        return " ".join("".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(n))

    shared = [words(40) for _ in range(5)]
    docs = []
    for i in range(60):
        text = words(pick.randint(0, 60))
        for _ in range(pick.randint(0, 3)):
            part = pick.choice(shared)
            a = pick.randint(0, 60)
            text += part[a:a + pick.randint(90, 180)] + words(pick.randint(0, 20))
        docs.append((i * 7 % 61, text))
    return docs + [(70, docs[3][1]), (70, docs[3][1]), (71, None), (72, ""), (73, "The " * 400), (74, "ab" * 3000), (None, docs[9][1]),
                   (75, shared[0][:99]), (76, shared[0][:100]), (77, "The " * 100)]


def expected(docs, length=100):
    first, order = {}, lambda i: (i is None, i or 0)
    for i, t in docs:
        b = (t or "").encode()
        for a in range(len(b) - length + 1):
            place = (order(i), a)
            if first.get(b[a:a + length], place) >= place:
                first[b[a:a + length]] = place
    out = []
    for i, t in docs:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for a in range(len(b) - length + 1):
            if first[b[a:a + length]] < (order(i), a):
                gone[a:a + length] = b"\1" * length
        out.append((str(i), len(b), sum(gone), bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("block, crowd", [(1 << 20, 64), (3000, 64), (1 << 20, 2), (3000, 2), (3000, 0)])
def test_equals_a_search_of_every_string(spark, block, crowd):
    docs = make_documents()
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, spans string").repartition(3)
    rows = remove_repeats(table, block_bytes=block, bucket_bytes=20_000, crowd=crowd).collect()
    found = sorted((str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in rows)
    assert found == expected(docs)
    assert remove_repeats(table.limit(0)).count() == 0


def test_long_strings_are_covered_whole():
    data = np.frombuffer(bytes(random.Random(2).choices(range(97, 123), k=20_000)), np.uint8)
    runs = exact_repeats.segments(data, np.array([len(data)]), length=900)["run"]
    assert runs.sum(dtype=np.int64) == len(data) - 900 + 1


def test_passage_followed_by_different_texts_is_spread(spark, monkeypatch):
    pick = random.Random(4)
    passage, other = ("".join(pick.choices("abcdefgh ", k=n)) for n in (400, 200_000))
    docs = [(i, other[i * 90:i * 90 + 90] + passage + other[-i * 90 - 90:][:90]) for i in range(1000)]

    def bounded(build):
        def built(*settings):
            work = build(*settings)

            def checked(table):
                assert table.nbytes < 60_000, "one group holds a large part of the texts"
                return work(table)
            return checked
        return built

    for step in ("_meet", "_search"):
        monkeypatch.setattr(exact_repeats, step, bounded(getattr(exact_repeats, step)))
    rows = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), block_bytes=100_000, bucket_bytes=10_000).collect()
    found = sorted((str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in rows)
    assert found == expected(docs)


@pytest.mark.parametrize("length", [5, 8, 100])
def test_index_groups_equal_substrings(length):
    pick = random.Random(length)
    base = "".join(pick.choices("abc", k=300))
    strings = []
    for _ in range(25):
        a = pick.randint(0, 200)
        strings.append((base[a:a + pick.randint(length, length + 70)] + "".join(pick.choices("abc", k=4))).encode())
    data, bounds = np.frombuffer(b"".join(strings), np.uint8), np.r_[0, np.cumsum([len(s) for s in strings])]
    index = RunIndex(data, bounds, length)
    groups = {}
    rows = list(zip(*index.long_matches(length)))
    assert len(rows) == sum(max(0, len(s) - length + 1) for s in strings)
    for string, start, group in rows:
        assert groups.setdefault(strings[string][start:start + length], group) == group
    assert len(set(groups.values())) == len(groups)
    assert (index.locate(index.end_rows) == index.ends).all()


def test_blocks_spread_over_many_buckets():
    buckets = {_bucket_of_block((part << 33) + i, 4096) for part in range(500) for i in range(8)}
    assert len(buckets) > 2000
