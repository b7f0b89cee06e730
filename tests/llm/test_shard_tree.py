import zlib
from collections import Counter

from pyspark.sql import functions as F

from natalis.llm.shard_tree import assign, even_tree, place


def test_sizes_slots_and_growth(spark):
    texts = [None, "", "é", "same", "same", "x" * 200_000]
    rows = [(i, texts[i % len(texts)], "x") for i in range(4000)] + [(None, "a", "x"), (None, "b", "x"), (7, "repeated", "x")]
    found = assign(spark.createDataFrame(rows, "doc_id long, text string, shard string"), even_tree(40), even_tree(41)).collect()
    assert (sorted((str(r.doc_id), r.size, r.text_crc32) for r in found)
            == sorted((str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows))
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append((r.slot, r.doc_id is not None, r.doc_id or 0))
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) == set(range(40))
    for held in slots.values():
        held.sort()
        assert [s for s, *_ in held] == list(range(len(held)))
        assert [k for _, *k in held] == sorted(k for _, *k in held)
    assert 50 < sum(r.grown_shard == 40 for r in found) < 150  # 4000 / 41 expected


def test_shares_follow_weights_and_moves_stay_in_changed_subtrees(spark):
    before = [(0, 0, 0, 1.0), (0, 0, 1, 3.0), (0, 1, 2, 4.0), (1, 0, 3, 8.0)]
    after = [(0, 0, 0, 1.0), (0, 0, 1, 9.0), (0, 1, 2, 4.0), (1, 0, 3, 8.0)]
    keys = spark.range(20_000).select(place(F.col("id"), before).alias("a"), place(F.col("id"), after).alias("b")).collect()
    shares = Counter(r.a for r in keys)
    for shard, weight in ((0, 1), (1, 3), (2, 4), (3, 8)):
        assert abs(shares[shard] / 20_000 - weight / 16) < 0.02
    moved = {(r.a, r.b) for r in keys if r.a != r.b}
    assert not {(0, 3), (1, 3), (2, 3), (1, 0), (1, 2), (0, 2)} & moved  # rows only enter what grew


def test_empty_table(spark):
    assert assign(spark.createDataFrame([], "doc_id long, text string"), even_tree(4)).count() == 0
