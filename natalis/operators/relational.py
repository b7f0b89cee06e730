"""Joins and set operations used to assemble survey tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                how: str = "left", null_safe: bool = False) -> DataFrame:
    """Equi-join on ``keys``; with ``null_safe`` missing keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    for k in keys:
        if how in ("right", "full", "outer", "full_outer"):
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
        out = out.drop(f"_r_{k}")
    return out


BROADCAST_ROW_LIMIT = 200_000


def join_small(left: DataFrame, right: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Join with ``right`` broadcast only when it is proven to hold at most ``max_rows`` rows.

    ``rows`` is the known row count; without it the side is counted, reading no more
    than ``max_rows + 1`` of its rows. Past the bound the join is a shuffle join, which
    adaptive execution may still turn into a broadcast when the measured size allows.
    """
    if rows is None:
        rows = right.limit(max_rows + 1).count()
    side = F.broadcast(right) if rows <= max_rows else right
    return left.join(side, on, how)


def outer_merge_all(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer joins over all frames: rows of equal keys become one row, others keep theirs."""
    return reduce(lambda a, b: a.join(b, list(keys), "full"), frames)


def presence_flag(left: DataFrame, sibling: DataFrame | None, keys: Sequence[str],
                  name: str) -> DataFrame:
    """1 if the left row's key has any row in ``sibling``, else 0; all 0 when it is absent.

    The sibling is reduced to distinct keys first (partial aggregation map-side),
    so a key with many sibling rows never multiplies the left rows.
    """
    if sibling is None:
        return left.withColumn(name, F.lit(0))
    present = sibling.select(*keys).distinct().withColumn(name, F.lit(1))
    return (left.join(present, list(keys), "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int")))


def stack_waves(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
