"""Exact ranks and running sums without funnelling a group into one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of
a group to one task; with a handful of groups (waves, classes) that is a handful
of tasks holding the whole table. Instead, rows are cut into order-preserving
buckets, the small per-bucket totals give each bucket its offset, and the window
runs within (group, bucket) only. The offset tables have at most
``groups x buckets`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.session import ensure_checkpoint_dir

ALL = "_all_rows"


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit pseudo-random order fixed by the seed and the row's key values."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(ALL, F.lit(0)), [ALL]


def rank_by_hash(df: DataFrame, group_cols: Sequence[str], hash_col: str,
                 tie_cols: Sequence[str], out: str = "rank", bits: int = 8) -> DataFrame:
    """1-based rank within each group by ``(hash_col, *tie_cols)``.

    The hash is uniform, so its top ``bits`` bits cut every group into equal
    buckets whatever the group sizes.
    """
    df, groups = _groups(df, group_cols)
    x = df.withColumn("_bucket", F.shiftright(F.col(hash_col), 64 - bits))
    sizes = x.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_bucket",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(
        Window.partitionBy(*groups, "_bucket").orderBy(hash_col, *tie_cols))
    out_df = (x.join(offsets, [*groups, "_bucket"])
              .withColumn(out, (F.col("_offset") + local).cast("long"))
              .drop("_bucket", "_offset"))
    return out_df.drop(ALL) if not group_cols else out_df


def running_totals(counts: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_cols: Sequence[str], descending: bool = True,
                   buckets: int = 64, prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``value_cols`` along ``order_col`` within groups.

    ``counts`` must hold one row per (group, order value) -- for example the
    per-score label counts of a scored table, which Spark pre-aggregates map-side.
    Buckets come from approximate quantiles of the order values, so each bucket
    holds about the same number of distinct values. Also adds ``prev_<c>``, the
    sum over values strictly before the row.
    """
    counts, groups = _groups(counts, group_cols)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*groups).agg(
        F.percentile_approx(order_col, probs, 10_000).alias("_bounds"))
    cmp = (lambda b: b < F.col(order_col))
    x = (counts.join(bounds, groups)
         .withColumn("_bucket", F.size(F.filter("_bounds", cmp)))
         .drop("_bounds"))
    if descending:
        x = x.withColumn("_bucket", -F.col("_bucket"))
    totals = x.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    upto = Window.partitionBy(*groups, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    y = x.join(offsets, [*groups, "_bucket"])
    for c in value_cols:
        y = y.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.sum(c).over(upto))
        y = y.withColumn(f"prev_{c}", F.col(f"{prefix}{c}") - F.col(c))
    y = y.drop("_bucket", *[f"_o_{c}" for c in value_cols])
    return y.drop(ALL) if not group_cols else y


def global_rank(df: DataFrame, order_cols: Sequence[str], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position of each row in one total order over the whole table.

    Range partitioning sorts the table across tasks; each task numbers its rows,
    and the per-partition counts (one row per partition) give the offsets.
    ``order_cols`` must identify rows for the rank to be deterministic.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, and a second run could draw others: the partition numbers
    # are stored before both the counts and the ranks use them.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
              .checkpoint())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    # The offsets table has one row per partition, a proven bound, so it is broadcast.
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + local).cast("long"))
            .drop("_part", "_offset"))
