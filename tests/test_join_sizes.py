"""Joins of compressed survey tables, on answers made up here."""

from pyspark.sql import functions as F

from natalis.plans.indicators import program_coverage_by_quintile
from natalis.plans.modules import SOCIAL_PROGRAMS


def test_a_side_is_not_broadcast_for_its_small_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    households = session.range(100_000).select(F.format_string("%9d", "id").alias("hhid"), F.lit(2024).alias("anio"))
    households.select("*", *[F.lit("1").alias(c) for c in SOCIAL_PROGRAMS]).write.parquet(f"{tmp_path}/social_programs.parquet")
    households.select("*", F.lit(1).alias("hv270")).write.parquet(f"{tmp_path}/dwellings.parquet")
    coverage = program_coverage_by_quintile(session, str(tmp_path))
    assert coverage.agg(F.min("households"), F.max("share")).first() == (100_000, 1.0)
    assert "Broadcast" not in coverage._jdf.queryExecution().executedPlan().toString()
