"""Splits, folds, class balance and resampling by seeded hash ranks.

Row choices depend only on a seed and the row's key (a 64-bit hash), never on
partitioning or row order, so reruns and executor losses give the same rows.
Ranks come from :func:`natalis.operators.ranking.rank_by_hash`, which keeps a
whole class or stratum out of any single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalis.operators.ranking import rank_by_hash, seeded_hash
from natalis.operators.relational import join_small


class SplitError(ValueError):
    """A stratum is too small to split."""


def stratum_quotas(sizes: DataFrame, strata: Sequence[str], test_size: float) -> DataFrame:
    """Test rows per stratum: t = ceil(test_size * n) shared by largest remainder.

    ``sizes`` has one row per stratum with its row count ``n_i`` (a small table).
    Remainder ties go to the smaller stratum key.
    """
    strata = list(strata)
    every = Window.partitionBy()
    frac = F.lit(str(test_size)).cast("decimal(20,10)")
    n = F.sum("n_i").over(every)
    t = F.ceil(frac * n).cast("long")
    s = sizes.withColumn("_n", n).withColumn("_t", t)
    s = (s.withColumn("_base", F.floor(F.col("_t") * F.col("n_i") / F.col("_n")).cast("long"))
         .withColumn("_rem", (F.col("_t") * F.col("n_i")) % F.col("_n")))
    s = s.withColumn("_extra", F.col("_t") - F.sum("_base").over(every))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), *strata)
    s = s.withColumn("_pos", F.row_number().over(order))
    quota = F.col("_base") + (F.col("_pos") <= F.col("_extra")).cast("long")
    return s.select(*strata, "n_i", quota.alias("quota"))


def stratified_split(df: DataFrame, strata: Sequence[str], key: Sequence[str],
                     test_size: float = 0.3, seed: int = 42, out: str = "split") -> DataFrame:
    """Mark rows 'train' or 'test', proportional within strata, exact quotas.

    Raises :class:`SplitError` when a stratum has a single row.
    """
    from natalis.session import ensure_checkpoint_dir
    strata = list(strata)
    ensure_checkpoint_dir(df.sparkSession)
    # One row per stratum, stored once: the checks, quotas and join all reuse it.
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("n_i")).checkpoint()
    if sizes.filter(F.col("n_i") == 1).limit(1).count() > 0:
        raise SplitError("a stratum has a single row; it cannot be split")
    quotas = stratum_quotas(sizes, strata, test_size)
    ranked = rank_by_hash(df.withColumn("_h", seeded_hash(seed, *key)), strata, "_h", key, out="_r")
    # One row per stratum: broadcast when the stratum count is within the bound.
    j = join_small(ranked, quotas.select(*strata, "quota"), strata)
    return (j.withColumn(out, F.when(F.col("_r") <= F.col("quota"), "test").otherwise("train"))
            .drop("_h", "_r", "quota"))


def stratified_folds(df: DataFrame, label: str, key: Sequence[str], k: int = 5,
                     seed: int = 42, out: str = "fold") -> DataFrame:
    """Fold 0..k-1; within each class fold sizes differ by at most one."""
    ranked = rank_by_hash(df.withColumn("_h", seeded_hash(seed, *key)), [label], "_h", key, out="_r")
    return ranked.withColumn(out, ((F.col("_r") - 1) % k).cast("int")).drop("_h", "_r")


def class_balance(df: DataFrame, label: str = "y") -> DataFrame:
    """pos, neg, ratio = neg / max(pos, 1) and its square root, in one row."""
    y = F.col(label)
    agg = df.agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    ratio = F.col("neg") / F.greatest(F.col("pos"), F.lit(1))
    return agg.select("pos", "neg", ratio.cast("double").alias("ratio"),
                      F.sqrt(ratio).alias("sqrt_ratio"))


def class_weights(df: DataFrame, label: str = "y") -> DataFrame:
    """Per class: rows and the square-root-ratio, ratio and balanced weights."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    n = F.sum("rows").over(every)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(every)
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(every)
    ratio = F.coalesce(neg, F.lit(0)).cast("double") / pos
    is_pos = F.col(label) == 1
    return counts.select(
        F.col(label).cast("int").alias(label), "rows",
        F.when(is_pos, F.sqrt(ratio)).otherwise(1.0).alias("weight_sqrt"),
        F.when(is_pos, ratio).otherwise(1.0).alias("weight_ratio"),
        (n.cast("double") / (2.0 * F.col("rows"))).alias("weight_balanced"))


def balanced_sample(df: DataFrame, label: str, key: Sequence[str], seed: int = 42,
                    minority: int = 1) -> DataFrame:
    """All minority rows plus as many majority rows drawn without replacement."""
    y = F.col(label)
    counts = df.agg(F.count_if(y == minority).alias("_pos"), F.count_if(y != minority).alias("_neg"))
    take = F.least(F.col("_pos"), F.col("_neg"))
    majority = df.filter(y != minority)
    ranked = rank_by_hash(majority.withColumn("_h", seeded_hash(seed, *key)), [], "_h", key, out="_r")
    # One-row count table joined on a constant key.
    kept = (ranked.withColumn("_k", F.lit(0))
            .join(F.broadcast(counts.withColumn("_k", F.lit(0))), "_k")
            .filter(F.col("_r") <= take).select(*df.columns))
    return df.filter(y == minority).unionByName(kept)


def scale_by_pop_sd(df: DataFrame, columns: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """value / population sd of the column (no centring); unchanged when sd is 0 or undefined."""
    stats = df.agg(*[F.stddev_pop(c).alias(f"_sd_{c}") for c in columns]).withColumn("_k", F.lit(0))
    j = df.withColumn("_k", F.lit(0)).join(F.broadcast(stats), "_k")
    for c in columns:
        sd = F.col(f"_sd_{c}")
        v = F.col(c).cast("double")
        j = j.withColumn(f"{c}{suffix}", F.when(sd.isNull() | (sd == 0), v).otherwise(v / sd))
    return j.drop("_k", *[f"_sd_{c}" for c in columns])
