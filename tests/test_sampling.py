import pytest
from pyspark.sql import functions as F

from natalis.operators import sampling as smp
from natalis.operators.ranking import global_rank, rank_by_hash, seeded_hash


def _strata(spark, sizes):
    rows = [(s, i) for s, n in enumerate(sizes) for i in range(n)]
    return spark.createDataFrame(rows, "s int, k int")


def test_quotas_golden(spark):
    df = _strata(spark, [60, 30, 10])
    out = smp.stratified_split(df, ["s"], ["s", "k"], 0.3, 42)
    counts = {r["s"]: r["count"] for r in out.filter("split = 'test'").groupBy("s").count().collect()}
    assert counts == {0: 18, 1: 9, 2: 3}


def test_split_disjoint_complete_and_stable(spark):
    df = _strata(spark, [37, 23, 11])
    a = smp.stratified_split(df, ["s"], ["s", "k"], 0.3, 42)
    b = smp.stratified_split(df.repartition(7).orderBy(F.rand(3)), ["s"], ["s", "k"], 0.3, 42)
    assert a.count() == 71 and a.select("s", "k").distinct().count() == 71
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.filter("split = 'test'").count() == 22  # ceil(0.3 * 71)


def test_one_row_stratum_fails(spark):
    with pytest.raises(smp.SplitError):
        smp.stratified_split(_strata(spark, [5, 1]), ["s"], ["s", "k"])


def test_folds_balanced(spark):
    df = spark.createDataFrame([(i % 2, i) for i in range(103)], "y int, k int")
    f = smp.stratified_folds(df, "y", ["k"], 5, 42)
    counts = f.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        c = [r["count"] for r in counts if r["y"] == y]
        assert max(c) - min(c) <= 1 and len(c) == 5
    assert f.count() == 103


def test_balanced_sample(spark):
    df = spark.createDataFrame([(1 if i < 9 else 0, i) for i in range(50)], "y int, k int")
    s = smp.balanced_sample(df, "y", ["k"], 1)
    assert s.filter("y = 1").count() == 9 and s.filter("y = 0").count() == 9
    assert s.select("k").distinct().count() == 18
    assert sorted(s.collect()) == sorted(smp.balanced_sample(df.repartition(5), "y", ["k"], 1).collect())


def test_rank_by_hash_is_a_permutation(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(500)], "g int, k int")
    r = rank_by_hash(df.withColumn("h", seeded_hash(9, "k")), ["g"], "h", ["k"])
    for row in r.groupBy("g").agg(F.min("rank"), F.max("rank"), F.count("*"), F.countDistinct("rank")).collect():
        assert row[1] == 1 and row[2] == row[3] == row[4]


def test_global_rank(spark):
    df = spark.createDataFrame([(i % 10, i) for i in range(300)], "s int, k int")
    r = global_rank(df, ["s", "k"]).orderBy("rank").collect()
    assert [x["rank"] for x in r] == list(range(1, 301))
    assert [(x["s"], x["k"]) for x in r] == sorted((x["s"], x["k"]) for x in r)


def test_class_weights(spark):
    df = spark.createDataFrame([(1,)] * 4 + [(0,)] * 16, "y int")
    w = {r["y"]: r for r in smp.class_weights(df).collect()}
    assert w[1]["weight_ratio"] == 4.0 and w[1]["weight_sqrt"] == 2.0
    assert w[1]["weight_balanced"] == 2.5 and w[0]["weight_balanced"] == 20 / 32


def test_scale_constant_column_unchanged(spark):
    df = spark.createDataFrame([(3.0, 1.0), (3.0, -1.0), (3.0, None)], "a double, b double")
    out = smp.scale_by_pop_sd(df, ["a", "b"]).collect()
    assert [r["a_scaled"] for r in out] == [3.0, 3.0, 3.0]
    assert [r["b_scaled"] for r in out] == [1.0, -1.0, None]


def test_split_job_shares(spark, sf_mid):
    from natalis.plans.resampling import stratified_split
    s = stratified_split(spark, sf_mid)
    n = s.count()
    assert s.filter("split = 'test'").count() == -(-3 * n // 10)
