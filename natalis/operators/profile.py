"""Column profiles and the adaptive fill rule, for many columns in a few jobs.

Columns are unpivoted to (column_name, value) and counted once; the partial
aggregation happens map-side, so the shuffle carries only distinct values per
column. Distinct counts, null counts, modes and exact medians all come from
that one count table, instead of one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from natalis.operators.ranking import running_totals

MAX_CATEGORY_LEVELS = 9


def value_counts(df: DataFrame, columns: Sequence[str] | None = None, kind: str = "double") -> DataFrame:
    """(column_name, value, n) with ``value`` as ``kind``; nulls counted under a null value."""
    columns = list(columns or df.columns)
    wide = df.select(*[F.col(c).cast(kind).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None,
                   max_levels: int = MAX_CATEGORY_LEVELS) -> DataFrame:
    """distinct_values, null_count and categorical (text, or at most ``max_levels`` values)."""
    columns = list(columns or df.columns)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    counts = value_counts(df, columns, "string" if text else "double")
    prof = counts.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"))
    is_text = F.col("column_name").isin(*text) if text else F.lit(False)
    return prof.withColumn("categorical", is_text | (F.col("distinct_values") <= max_levels))


def weighted_median(counts: DataFrame, group: str = "column_name", value: str = "value",
                    weight: str = "n") -> DataFrame:
    """Exact median (mean of the two middle values for an even count) from value counts."""
    c = counts.filter(F.col(value).isNotNull())
    totals = c.groupBy(group).agg(F.sum(weight).alias("_total"))
    cum = running_totals(c, [group], value, [weight], descending=False)
    cum = cum.join(totals, group)
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1

    def covers(k):
        return (F.col(f"cum_{weight}") >= k) & (F.col(f"prev_{weight}") < k)

    return cum.groupBy(group).agg(
        ((F.max(F.when(covers(lo), F.col(value))) + F.max(F.when(covers(hi), F.col(value)))) / 2.0)
        .alias("median"))


def adaptive_fills(df: DataFrame, columns: Sequence[str] | None = None,
                   max_levels: int = MAX_CATEGORY_LEVELS) -> DataFrame:
    """Fill value per column: the mode (ties to the smallest) for categorical
    columns, the exact median otherwise, 0 for a column with no value.

    Columns: column_name, categorical, fill_value, imputed_cells.
    """
    columns = list(columns or df.columns)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    counts = value_counts(df, columns)
    nonnull = counts.filter(F.col("value").isNotNull())
    stats = counts.groupBy("column_name").agg(
        F.count("value").alias("k"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("imputed_cells"),
        # Rows with a null ordering are skipped by max_by, so nulls never become the mode.
        F.max_by("value", F.when(F.col("value").isNotNull(),
                                 F.struct(F.col("n"), -F.col("value")))).alias("mode"))
    med = weighted_median(nonnull)
    is_text = F.col("column_name").isin(*text) if text else F.lit(False)
    out = stats.join(med, "column_name", "left")
    categorical = is_text | (F.col("k") <= max_levels)
    fill = F.coalesce(F.when(categorical, F.col("mode")).otherwise(F.col("median")), F.lit(0.0))
    return out.select("column_name", categorical.alias("categorical"),
                      fill.cast("double").alias("fill_value"),
                      F.col("imputed_cells").cast("long"))


def apply_fills(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace nulls with the fitted fill values in one projection."""
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c)
                       if c in fills else F.col(c) for c in df.columns])
