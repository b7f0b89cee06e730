"""Splits, folds, class weights and resampling jobs on recent births and measured women."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.text import strip_text
from natalis.operators import neighbors
from natalis.operators import sampling as smp
from natalis.plans.frames import BIRTH_KEY, WOMAN_KEY, measured_women, recent_births
from natalis.sources.tables import read_table

FEATURES = ["x1", "x2", "x3"]

CLASS_BALANCE_SQL = r"""
WITH g AS (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid, midx, anio, m19
           FROM pregnancies WHERE m19 IS NOT NULL AND m19 < 9000)
SELECT count(*) FILTER (WHERE m19 < 2500) AS pos, count(*) FILTER (WHERE m19 >= 2500) AS neg,
       (count(*) FILTER (WHERE m19 >= 2500))::DOUBLE / greatest(count(*) FILTER (WHERE m19 < 2500), 1) AS ratio,
       sqrt((count(*) FILTER (WHERE m19 >= 2500))::DOUBLE / greatest(count(*) FILTER (WHERE m19 < 2500), 1)) AS sqrt_ratio
FROM g"""

CLASS_WEIGHTS_SQL = r"""
WITH g AS (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid, midx, anio,
                  CASE WHEN m19 < 2500 THEN 1 ELSE 0 END AS y
           FROM pregnancies WHERE m19 IS NOT NULL AND m19 < 9000),
c AS (SELECT y, count(*) AS rows FROM g GROUP BY y),
t AS (SELECT sum(rows) AS n, sum(rows) FILTER (WHERE y = 1) AS pos, sum(rows) FILTER (WHERE y = 0) AS neg FROM c)
SELECT y, rows,
       CASE WHEN y = 1 THEN sqrt(coalesce(neg, 0)::DOUBLE / pos) ELSE 1.0 END AS weight_sqrt,
       CASE WHEN y = 1 THEN coalesce(neg, 0)::DOUBLE / pos ELSE 1.0 END AS weight_ratio,
       n::DOUBLE / (2.0 * rows) AS weight_balanced
FROM c, t"""

SPLIT_SHARES_SQL = r"""
WITH g AS (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid, midx, anio,
                  CASE WHEN m19 < 2500 THEN 1 ELSE 0 END AS y
           FROM pregnancies WHERE m19 IS NOT NULL AND m19 < 9000),
s AS (SELECT anio, y, count(*) AS n_i FROM g GROUP BY 1, 2),
t AS (SELECT *, sum(n_i) OVER () AS n, ceil(0.3 * sum(n_i) OVER ())::BIGINT AS tt FROM s),
b AS (SELECT *, floor(tt * n_i / n)::BIGINT AS base, (tt * n_i) % n AS rem FROM t),
q AS (SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, anio, y)
                                 <= tt - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM b),
r AS (SELECT 'test' AS split, anio, y, quota AS rows FROM q
      UNION ALL SELECT 'train', anio, y, n_i - quota FROM q),
d AS (SELECT split, 'anio' AS dimension, CAST(anio AS VARCHAR) AS value, sum(rows) AS rows FROM r GROUP BY 1, 2, 3
      UNION ALL SELECT split, 'y', CAST(y AS VARCHAR), sum(rows) FROM r GROUP BY 1, 2, 3)
SELECT split, dimension, value, rows::BIGINT AS rows,
       rows / sum(rows) OVER (PARTITION BY split, dimension) AS share
FROM d"""

SCALE_FEATURES_SQL = r"""
WITH s AS (SELECT stddev_pop(v012) AS a, stddev_pop(v201) AS b, stddev_pop(v437) AS c FROM women)
SELECT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid, anio,
       CASE WHEN a IS NULL OR a = 0 THEN v012 ELSE v012 / a END AS v012_scaled,
       CASE WHEN b IS NULL OR b = 0 THEN v201 ELSE v201 / b END AS v201_scaled,
       CASE WHEN c IS NULL OR c = 0 THEN v437 ELSE v437 / c END AS v437_scaled
FROM women, s"""


def labelled_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_births(spark, data_dir).select(*BIRTH_KEY, "y")


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.3,
                     seed: int = 42) -> DataFrame:
    """70/30 train/test split, proportional within wave x label strata."""
    g = labelled_births(spark, data_dir)
    return smp.stratified_split(g, ["anio", "y"], BIRTH_KEY, test_size, seed) \
        .select(*BIRTH_KEY, "y", "split")


def split_shares(spark: SparkSession, data_dir: str, test_size: float = 0.3,
                 seed: int = 42) -> DataFrame:
    """Share of each wave and label within the train and test sets."""
    s = stratified_split(spark, data_dir, test_size, seed)
    long = s.select("split", F.struct(F.lit("anio").alias("d"), F.col("anio").cast("string").alias("v"))
                    .alias("a"), F.struct(F.lit("y").alias("d"), F.col("y").cast("string").alias("v"))
                    .alias("b"))
    long = long.select("split", F.explode(F.array("a", "b")).alias("x"))
    counts = long.groupBy("split", F.col("x.d").alias("dimension"), F.col("x.v").alias("value")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("split", "dimension").agg(F.sum("rows").alias("_t"))
    return (counts.join(totals, ["split", "dimension"])
            .withColumn("share", F.col("rows") / F.col("_t")).drop("_t"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five shuffled folds with class counts balanced across folds."""
    return smp.stratified_folds(labelled_births(spark, data_dir), "y", BIRTH_KEY, k, seed) \
        .select(*BIRTH_KEY, "y", "fold")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-weight and normal-weight counts and the imbalance ratio."""
    return smp.class_balance(labelled_births(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three class-weight schemes the classifiers use."""
    return smp.class_weights(labelled_births(spark, data_dir))


def balanced_undersample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All low-weight births plus an equal number of normal-weight ones."""
    return smp.balanced_sample(labelled_births(spark, data_dir), "y", BIRTH_KEY, seed)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women's age, parity and weight divided by their population standard deviation."""
    w = read_table(spark, data_dir, "women", ["caseid", "anio", "v012", "v201", "v437"])
    w = w.withColumn("caseid", strip_text("caseid"))
    s = smp.scale_by_pop_sd(w, ["v012", "v201", "v437"])
    return s.select("caseid", "anio", "v012_scaled", "v201_scaled", "v437_scaled")


def tomek_link_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured women outside every opposite-class mutual-nearest pair."""
    w = measured_women(spark, data_dir)
    # The measures have one decimal; in whole tenths, equal distances are exactly equal.
    tenths = w.withColumns({f: F.round(F.col(f) * 10) for f in FEATURES})
    linked = neighbors.tomek_links(tenths, WOMAN_KEY, FEATURES, "y")
    return w.join(linked, WOMAN_KEY, "left_anti").select("caseid", "anio", "y")


def smote_oversample(spark: SparkSession, data_dir: str, ratio: float = 0.2, k: int = 5,
                     seed: int = 42) -> DataFrame:
    """Anaemic women oversampled by interpolation until they reach ``ratio`` of the rest."""
    w = measured_women(spark, data_dir)
    return neighbors.smote(w, WOMAN_KEY, FEATURES, "y", ratio, k, seed) \
        .select("caseid", "anio", *FEATURES, "y", "synthetic")


def approx_neighbors_smote(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each anaemic woman's five nearest anaemic neighbours, found approximately."""
    w = measured_women(spark, data_dir).filter(F.col("y") == 1)
    nn = neighbors.nearest_neighbors(w, WOMAN_KEY, FEATURES, k, exact=False)
    return nn.select("caseid", "anio", "nb_caseid", "nb_anio", "distance")
