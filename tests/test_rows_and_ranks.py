from pyspark.sql import functions as F

from natalis.operators.profile import column_profile
from natalis.operators.ranking import global_rank
from natalis.plans.survey import birth_table, latest_household_version


def test_each_birth_has_one_row_at_its_latest_household(spark, sf_mid):
    births = birth_table(spark, sf_mid).select(
        "id_hogar", "id_cuestionario_mujer", "id_nacimiento", "anio", "latitud", "edad_padre").cache()
    key = ["id_cuestionario_mujer", "id_nacimiento", "anio"]
    assert births.count() == births.select(*key).distinct().count() > 0
    latest = latest_household_version(spark, sf_mid).select(F.col("hhid").alias("id_hogar"), "anio", "latitudy")
    placed = births.filter("edad_padre IS NOT NULL").join(latest, ["id_hogar", "anio"])
    assert placed.count() > 0
    assert placed.filter(~F.col("latitud").eqNullSafe(F.col("latitudy"))).count() == 0


def test_ranks_have_no_gaps_over_many_rows(spark):
    n = 400_000
    rows = spark.range(n, numPartitions=7).select("id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("score"))
    ranked = global_rank(rows, ["score", "id"], partitions=13)
    found = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(found) == (1, n, n)


def test_profile_counts_words(spark):
    df = spark.createDataFrame([("yes", 1.0), ("no", 2.0), (None, 2.0), ("yes", None)], "answer string, size double")
    rows = {r.column_name: (r.distinct_values, r.null_count, r.categorical) for r in column_profile(df).collect()}
    assert rows == {"answer": (2, 1, True), "size": (2, 1, True)}
