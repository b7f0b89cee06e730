from natalis.operators.relational import join_small
from tests.oracle import same_rows


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_join_small_broadcasts_only_within_the_bound(spark):
    left = spark.createDataFrame([(i % 4, i) for i in range(20)], "k int, v int")
    right = spark.createDataFrame([(0, "a"), (1, "b"), (2, None)], "k int, name string")
    plain = left.join(right, "k", "left")
    small = join_small(left, right, "k", "left", max_rows=3)
    big = join_small(left, right, "k", "left", max_rows=2)
    assert _hinted(small) and not _hinted(big)
    assert same_rows(small, plain) and same_rows(big, plain)


def test_join_small_trusts_a_known_row_count(spark):
    left = spark.createDataFrame([(1, 1), (2, 2)], "k int, v int")
    right = spark.createDataFrame([(1, "x")], "k int, name string")
    assert not _hinted(join_small(left, right, "k", rows=10, max_rows=5))
    assert same_rows(join_small(left, right, "k", rows=1), left.join(right, "k"))
