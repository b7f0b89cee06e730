"""Gapless numbers within groups, without sending a group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalis.session import new_table_path


def number_within(rows: DataFrame, group: str, order: Sequence[str], out: str) -> DataFrame:
    """Adds ``out``: 0, 1, ... within each ``group`` by ``order``; nulls are a group and come first.

    The table is sorted over all tasks and stored with each row's place in its part. Every part
    then shifts the rows of a group by what earlier parts hold of it.
    """
    spark, keys = rows.sparkSession, [group, *order]
    path = new_table_path(spark, "numbered")
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (stored.groupBy("_part", group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
            .select(F.col("_part").alias("_run"), F.col(group).alias("_group"),
                    (F.col("_first") - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_shift")))
    placed = stored.join(runs, (F.col("_part") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
    return placed.select(*rows.columns, (F.col("_at") - F.col("_shift")).alias(out))
