"""Which survey answers changed from one wave to the next: new codes, more gaps, shifted distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from natalis.operators.ranking import running_totals
from natalis.session import ensure_checkpoint_dir
from natalis.sources.tables import read_table

TABLES = ("hh_members", "households", "dwellings", "women", "births", "pregnancies", "child_health", "domestic_violence",
          "social_programs", "birth_calendar", "member_health")
IDENTIFIERS = ("anio", "hv007", "hhid", "caseid", "hv001", "hv002", "hvidx")
COLUMN = ["table_name", "column_name"]


def answer_counts(table: DataFrame, name: str) -> DataFrame:
    """How often each answer occurs per column and wave; exact repeats of a row count once.

    Answers are in ``number`` or ``text`` by the column's type; both are null for missing ones."""
    def answer(column: str) -> F.Column:
        numeric = isinstance(table.schema[column].dataType, NumericType)
        number = F.col(column).cast("double") if numeric else F.lit(None).cast("double")
        return F.struct(F.lit(column).alias("column_name"), F.when(~F.isnan(number), number).alias("number"),
                        (F.lit(None) if numeric else F.col(column)).cast("string").alias("text"))

    answers = F.explode(F.array(*[answer(c) for c in table.columns if c not in IDENTIFIERS]))
    return (table.distinct().select(F.lit(name).alias("table_name"), "anio", answers.alias("a")).select("table_name", "anio", "a.*")
            .groupBy(*COLUMN, "anio", "number", "text").agg(F.count(F.lit(1)).alias("n")))


def wave_drift(counts: DataFrame) -> DataFrame:
    """Each wave but the first against all its earlier waves together, by column.

    ``shift`` is the largest gap between the two cumulative distributions of numbers, and half the sum of
    all differences in share for text; it is null where a side has no answer."""
    by = [*COLUMN, "anio"]
    waves = counts.groupBy(*COLUMN).agg(F.array_sort(F.collect_set("anio")).alias("waves"))
    values = counts.groupBy(*COLUMN, "number", "text").agg(F.collect_list(F.struct("anio", "n")).alias("seen")).join(waves, COLUMN)

    def seen(when) -> F.Column:
        return F.aggregate(F.filter("seen", when), F.lit(0).cast("long"), lambda total, s: total + s["n"])

    later = F.filter("waves", lambda w: (w > F.col("waves")[0]) & (w >= F.array_min("seen")["anio"]))
    compared = (values.select("*", F.explode(later).alias("anio"))
                .select(*by, "number", "text", seen(lambda s: s["anio"] == F.col("anio")).alias("now"),
                        seen(lambda s: s["anio"] < F.col("anio")).alias("before")).checkpoint())
    answered = F.coalesce(F.col("number").cast("string"), F.col("text")).isNotNull()
    sums = compared.groupBy(*by).agg(
        F.sum("now").alias("rows"), F.sum("before").alias("earlier_rows"),
        F.sum(F.when(answered, F.col("now")).otherwise(0)).alias("answers"),
        F.sum(F.when(answered, F.col("before")).otherwise(0)).alias("earlier_answers"),
        F.sum(F.when(answered & (F.col("before") == 0), F.col("now")).otherwise(0)).alias("new_value_rows"))

    def gap(now: str, before: str) -> F.Column:
        """A difference of shares, times both numbers of answers: whole numbers, so equal shares give 0."""
        return F.abs(F.col(now).cast("double") * F.col("earlier_answers") - F.col(before).cast("double") * F.col("answers"))

    numbers = running_totals(compared.filter("number IS NOT NULL"), by, "number", ["now", "before"], descending=False)
    by_number = numbers.join(sums, by).groupBy(*by).agg(F.max(gap("cum_now", "cum_before")).alias("gap"))
    by_text = compared.filter("text IS NOT NULL").join(sums, by).groupBy(*by).agg((F.sum(gap("now", "before")) / 2).alias("gap"))
    both = F.col("answers").cast("double") * F.col("earlier_answers")
    return (sums.join(by_number.unionByName(by_text), by, "left")
            .select(*by, "rows", ((F.col("rows") - F.col("answers")) / F.col("rows")).alias("null_share"),
                    ((F.col("earlier_rows") - F.col("earlier_answers")) / F.col("earlier_rows")).alias("earlier_null_share"),
                    "new_value_rows", F.when(both > 0, F.col("gap") / F.nullif(both, F.lit(0.0))).alias("shift")))


def wave_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the answers of each wave, to be read before it is scored or added to training."""
    ensure_checkpoint_dir(spark)
    counts = reduce(DataFrame.unionByName, [answer_counts(read_table(spark, data_dir, t), t) for t in TABLES])
    return wave_drift(counts.checkpoint())
