"""Survey tables stored as Parquet, one folder per scale, one table per name.

Every reader projects the columns it needs right at the scan, so Parquet column
pruning and predicate pushdown apply, and fails early when a required column is
missing instead of producing a half-empty module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from natalis.session import broadcast_by_measured_size


class MissingColumnsError(ValueError):
    """A required input column is absent from a table."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table, keeping only ``columns`` (all when ``None``).

    Raises :class:`MissingColumnsError` naming every absent column. Joins of the session broadcast
    by measured size from then on.
    """
    broadcast_by_measured_size(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is None:
        return df
    require_columns(df, columns, name)
    return df.select(*columns)


def require_columns(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what}: missing required column(s) {missing}")
