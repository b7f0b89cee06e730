"""Deduplication: exact repeats, content duplicates and latest versions.

All of them are aggregations, not windows: ``groupBy`` with ``min_by`` /
``max_by`` aggregates partially on the map side, so a group holding a large
share of the rows (many identical records) is folded inside each task before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order_by: Sequence[Column | str]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def keep_first(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str],
               last: bool = False) -> DataFrame:
    """One row per group: the smallest (or with ``last`` the largest) by ``order_by``.

    Null group values are equal to each other. Output keeps ``df``'s column order.
    """
    group_cols = list(group_cols)
    others = [c for c in df.columns if c not in group_cols]
    pick = F.max_by if last else F.min_by
    if others:
        agg = df.groupBy(*group_cols).agg(
            pick(F.struct(*others), _order_struct(order_by)).alias("_row"))
        out = agg.select(*group_cols, *[F.col("_row")[c].alias(c) for c in others])
    else:
        out = df.select(*group_cols).distinct()
    return out.select(*df.columns)


def content_dedupe(df: DataFrame, ignore: Sequence[str],
                   order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Keep one row of each group of rows equal outside ``ignore``; null equals null.

    The kept row is the first by ``order_by`` (default: the ignored columns).
    """
    ignore = [c for c in ignore if c in df.columns]
    content = [c for c in df.columns if c not in ignore]
    return keep_first(df, content, list(order_by) if order_by else ignore)


def latest_version(df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the largest by ``order_by`` (nulls lowest), other columns
    breaking remaining ties so the result does not depend on row order."""
    rest = [c for c in df.columns if c not in key]
    return keep_first(df, key, [*order_by, *rest], last=True)
