"""Streaming jobs reach the same result as the batch definitions, and reruns change nothing."""

from pyspark.sql import functions as F

from natalis.plans.survey import latest_household_version
from natalis.streaming import jobs
from tests.oracle import same_rows


def test_fieldwork_counts_equal_batch(spark, sf_mid):
    from natalis.sources.tables import read_table
    h = read_table(spark, sf_mid, "households")
    hh = F.regexp_replace("hhid", r"^\s+|\s+$", "")
    want = h.groupBy("anio", "hv024").agg(
        F.countDistinct(hh).alias("households"),
        F.countDistinct(hh, "hv007", "hv006", "hv016").alias("interviews"),
        F.countDistinct(F.when(F.col("hv007") > F.col("anio"), hh)).alias("late"))
    got = jobs.stream_fieldwork_counts(spark, sf_mid)
    assert same_rows(got, want.select(got.columns))
    assert same_rows(jobs.stream_fieldwork_counts(spark, sf_mid), got)


def test_household_upsert_equals_latest_version(spark, sf_mid):
    got = jobs.stream_household_upsert(spark, sf_mid)
    want = latest_household_version(spark, sf_mid)
    assert same_rows(got, want.select(got.columns))


def test_low_weight_rates_equal_batch(spark, sf_mid):
    from natalis.plans.frames import births_with_sex
    b = births_with_sex(spark, sf_mid)
    want = b.groupBy("anio").agg(F.count("*").alias("births"), F.sum("low").cast("long").alias("low_weight"))
    got = jobs.stream_low_weight_rates(spark, sf_mid)
    assert same_rows(got.select("anio", "births", "low_weight"), want)


def test_birth_scoring_scores_every_recent_birth(spark, sf_mid):
    from natalis.plans.frames import recent_births
    got = jobs.stream_birth_scoring(spark, sf_mid)
    assert got.count() == recent_births(spark, sf_mid).count()
    assert got.filter(F.col("probability").isNull() | (F.col("probability") < 0)
                      | (F.col("probability") > 1)).count() == 0
