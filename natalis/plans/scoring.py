"""Evaluation jobs over recent births scored by the prenatal-visit formula.

The formula score needs no fitted model, so these jobs check the evaluation
operators against exact SQL, per wave. Each ``*_SQL`` constant states the same
result for DuckDB over the raw tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.text import parent_key
from natalis.operators import evaluation as ev
from natalis.operators.ranking import global_rank
from natalis.plans.frames import recent_births
from natalis.sources.tables import read_table

DEFAULT_THRESHOLD = 0.5

# Recent births: distinct rows with a recorded weight, label y and formula score s.
RECENT_BIRTHS_SQL = r"""
g AS (
  SELECT caseid, midx, anio, m14, m19,
         CASE WHEN m19 < 2500 THEN 1 ELSE 0 END AS y,
         (20 - CASE WHEN m14 IS NULL OR m14 = 98 THEN 0 ELSE least(m14, 20) END) / 20.0 AS s
  FROM (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid,
               midx, anio, m14, m19
        FROM pregnancies WHERE m19 IS NOT NULL AND m19 < 9000) d
)"""

CONFUSION_COUNTS_SQL = "WITH" + RECENT_BIRTHS_SQL + """
SELECT anio,
       count(*) FILTER (WHERE y = 0 AND s < 0.5) AS tn,
       count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
       count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn,
       count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp
FROM g GROUP BY anio"""

CLASSIFICATION_RATES_SQL = "WITH" + RECENT_BIRTHS_SQL + """,
c AS (SELECT anio,
       count(*) FILTER (WHERE y = 0 AND s < 0.5) AS tn,
       count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
       count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn,
       count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp
      FROM g GROUP BY anio)
SELECT anio,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

MATTHEWS_CORRELATION_SQL = "WITH" + RECENT_BIRTHS_SQL + """,
c AS (SELECT anio,
       count(*) FILTER (WHERE y = 0 AND s < 0.5)::DOUBLE AS tn,
       count(*) FILTER (WHERE y = 0 AND s >= 0.5)::DOUBLE AS fp,
       count(*) FILTER (WHERE y = 1 AND s < 0.5)::DOUBLE AS fn,
       count(*) FILTER (WHERE y = 1 AND s >= 0.5)::DOUBLE AS tp
      FROM g GROUP BY anio)
SELECT anio,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
            ELSE (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM c"""

_CURVE_SQL = RECENT_BIRTHS_SQL + """,
c AS (SELECT anio, s, sum(y) AS pos, count(*) - sum(y) AS neg FROM g GROUP BY anio, s),
k AS (SELECT anio, s, pos, neg,
             sum(pos) OVER (PARTITION BY anio ORDER BY s DESC) AS tp,
             sum(neg) OVER (PARTITION BY anio ORDER BY s DESC) AS fp,
             sum(pos) OVER (PARTITION BY anio) AS n_pos,
             sum(neg) OVER (PARTITION BY anio) AS n_neg
      FROM c)"""

PR_CURVE_SQL = "WITH" + _CURVE_SQL + """
SELECT anio, s AS threshold, tp, fp,
       tp / (tp + fp) AS precision,
       CASE WHEN n_pos = 0 THEN 0.0 ELSE tp / n_pos END AS recall,
       CASE WHEN n_pos = 0 OR tp = 0 THEN 0.0
            ELSE 2 * (tp / (tp + fp)) * (tp / n_pos) / ((tp / (tp + fp)) + (tp / n_pos)) END AS f1
FROM k"""

ROC_AUC_SQL = "WITH" + _CURVE_SQL + """
SELECT anio,
       CASE WHEN max(n_pos) = 0 OR max(n_neg) = 0 THEN NULL
            ELSE sum(neg * ((tp - pos) + 0.5 * pos)) / (max(n_pos) * max(n_neg)) END AS auc_roc
FROM k GROUP BY anio"""

AVERAGE_PRECISION_SQL = "WITH" + _CURVE_SQL + """
SELECT anio,
       CASE WHEN max(n_pos) = 0 OR max(n_neg) = 0 THEN NULL
            ELSE sum(pos * (tp / (tp + fp))) / max(n_pos) END AS auc_pr
FROM k GROUP BY anio"""

SELECT_THRESHOLD_SQL = "WITH" + _CURVE_SQL + """,
m AS (SELECT anio, s,
             CASE WHEN n_pos = 0 OR tp = 0 THEN 0.0
                  ELSE 2 * (tp / (tp + fp)) * (tp / n_pos) / ((tp / (tp + fp)) + (tp / n_pos)) END AS f1
      FROM k)
SELECT anio, 'f1' AS metric, arg_max(s, (f1, -s)) AS threshold FROM m GROUP BY anio"""

RISK_TIERS_SQL = "WITH" + RECENT_BIRTHS_SQL + """
SELECT caseid, midx, anio, s AS score,
       CASE WHEN s < 0.5 THEN 'low' WHEN s > 0.75 THEN 'high' ELSE 'medium' END AS tier,
       CASE WHEN s >= 0.5 THEN 1 ELSE 0 END AS predicted
FROM g"""

CALIBRATION_BY_DECILE_SQL = "WITH" + RECENT_BIRTHS_SQL + """,
r AS (SELECT s, y, row_number() OVER (ORDER BY s, caseid, midx, anio) AS r,
             count(*) OVER () AS n FROM g)
SELECT (floor(10 * (r - 1) / n) + 1)::INTEGER AS decile, count(*) AS rows,
       avg(s) AS mean_score, avg(y) AS observed_rate, min(s) AS min_score, max(s) AS max_score
FROM r GROUP BY 1"""

RISK_TIER_COUNTS_BY_REGION_SQL = "WITH" + RECENT_BIRTHS_SQL + """,
h AS (SELECT DISTINCT regexp_replace(hhid, '^\\s+|\\s+$', '', 'g') AS hhid, anio, hv024
      FROM households)
SELECT g.anio, h.hv024 AS region,
       CASE WHEN s < 0.5 THEN 'low' WHEN s > 0.75 THEN 'high' ELSE 'medium' END AS tier,
       count(*) AS births, sum(y) AS low_weight
FROM g LEFT JOIN h ON h.hhid = substr(g.caseid, 1, 9) AND h.anio = g.anio
GROUP BY 1, 2, 3"""


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_births(spark, data_dir).withColumnRenamed("s", "score")


def confusion_counts(spark: SparkSession, data_dir: str,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """tn, fp, fn, tp of ``score >= threshold`` per wave."""
    g = ev.apply_threshold(_scored(spark, data_dir), threshold)
    return ev.confusion_counts(g, ["anio"])


def classification_rates(spark: SparkSession, data_dir: str,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Precision, recall, specificity and F1 per wave, 0 when undefined."""
    counts = confusion_counts(spark, data_dir, threshold)
    return ev.rates_from_counts(counts).select("anio", "precision", "recall", "specificity", "f1")


def matthews_correlation(spark: SparkSession, data_dir: str,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Matthews correlation per wave, 0 when undefined."""
    return ev.mcc_from_counts(confusion_counts(spark, data_dir, threshold)).select("anio", "mcc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score, per wave."""
    curve = ev.pr_curve(_scored(spark, data_dir), ["anio"])
    return curve.select("anio", "threshold", "tp", "fp", "precision", "recall", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per wave, tied scores counted half."""
    curve = ev.pr_curve(_scored(spark, data_dir), ["anio"])
    return ev.areas(curve, ["anio"]).select("anio", "auc_roc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-sum PR area (average precision) per wave."""
    curve = ev.pr_curve(_scored(spark, data_dir), ["anio"])
    return ev.areas(curve, ["anio"]).select("anio", "auc_pr")


def select_threshold(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    """Per wave, the threshold maximising ``metric`` (f1, recall or precision)."""
    ev.check_metric(metric)
    curve = ev.pr_curve(_scored(spark, data_dir), ["anio"])
    return ev.select_threshold(curve, metric, ["anio"])


def risk_tiers(spark: SparkSession, data_dir: str, low: float = 0.5, high: float = 0.75,
               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each scored birth with its risk tier and thresholded prediction."""
    g = _scored(spark, data_dir)
    return (ev.apply_threshold(g, threshold)
            .select("caseid", "midx", "anio", "score",
                    ev.risk_tier("score", low, high).alias("tier"), "predicted"))


def calibration_by_decile(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Mean score against observed low-weight rate in equal-count score deciles."""
    g = _scored(spark, data_dir).select("caseid", "midx", "anio", "score", "y")
    ranked = global_rank(g, ["score", "caseid", "midx", "anio"])
    n = g.agg(F.count(F.lit(1)).alias("_total"))
    # One-row total: joined on a constant key rather than a cartesian product.
    ranked = ranked.withColumn("_k", F.lit(0)).join(n.withColumn("_k", F.lit(0)), "_k")
    decile = (F.floor(F.lit(groups) * (F.col("rank") - 1) / F.col("_total")) + 1).cast("int")
    return (ranked.withColumn("decile", decile).groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
        F.avg("y").cast("double").alias("observed_rate"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score")))


def household_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stripped hhid, anio) -> hv024, one row per household and wave."""
    from natalis.functions.text import strip_text
    h = read_table(spark, data_dir, "households", ["hhid", "anio", "hv024"])
    return (h.withColumn("hhid", strip_text("hhid"))
            .groupBy("hhid", "anio").agg(F.max("hv024").alias("region")))


def risk_tier_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored and low-weight births by wave, department and risk tier."""
    g = (_scored(spark, data_dir).withColumn("tier", ev.risk_tier("score"))
         .withColumn("hhid", parent_key("caseid")))
    regions = household_regions(spark, data_dir)
    return (g.join(regions, ["hhid", "anio"], "left")
            .groupBy("anio", "region", "tier")
            .agg(F.count(F.lit(1)).alias("births"), F.sum("y").cast("long").alias("low_weight")))
