"""Classifier evaluation over scored tables, grouped by any columns.

Every operator takes a table with a 0/1 label column and a score (or prediction)
column, and optional group columns ``by`` (wave, model, fold, ...). Curves are
built from per-score label counts, which Spark aggregates map-side, so the work
after the first shuffle is proportional to the number of distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.operators.ranking import running_totals

METRICS = ("f1", "recall", "precision")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def apply_threshold(df: DataFrame, t: float | Column, score: str = "score",
                    out: str = "predicted") -> DataFrame:
    tcol = t if isinstance(t, Column) else F.lit(float(t))
    return df.withColumn(out, (F.col(score) >= tcol).cast("int"))


def confusion_counts(df: DataFrame, by: Sequence[str] = (), label: str = "y",
                     predicted: str = "predicted") -> DataFrame:
    """tn, fp, fn, tp per group; all four always present, never null."""
    y, p = F.col(label), F.col(predicted)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def rates_from_counts(counts: DataFrame) -> DataFrame:
    """Precision, recall, specificity and F1, each 0 when undefined."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return (counts
            .withColumn("precision", _ratio(tp, tp + fp))
            .withColumn("recall", _ratio(tp, tp + fn))
            .withColumn("specificity", _ratio(tn, tn + fp))
            .withColumn("f1", _ratio(2 * tp, 2 * tp + fp + fn)))


def mcc_from_counts(counts: DataFrame) -> DataFrame:
    """Matthews correlation in doubles (no integer overflow); 0 when undefined."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return counts.withColumn("mcc", F.when(den > 0, (tp * tn - fp * fn) / den).otherwise(0.0))


def score_counts(df: DataFrame, by: Sequence[str] = (), label: str = "y",
                 score: str = "score") -> DataFrame:
    """One row per (group, distinct score): positives and negatives at that score."""
    y = F.col(label).cast("long")
    return df.groupBy(*by, score).agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg"))


def pr_curve(df: DataFrame, by: Sequence[str] = (), label: str = "y",
             score: str = "score") -> DataFrame:
    """Precision, recall and F1 when predicting ``score >= threshold``, per distinct score.

    Columns: by..., threshold, pos, neg, tp, fp, prev_tp, n_pos, n_neg, precision,
    recall, f1.
    """
    single = not by
    if single:
        df, by = df.withColumn("_one_group", F.lit(0)), ["_one_group"]
    counts = score_counts(df, by, label, score)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    cum = running_totals(counts, by, score, ["pos", "neg"], descending=True)
    cum = (cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
           .withColumnRenamed("prev_pos", "prev_tp").drop("prev_neg"))
    # Totals hold one row per group, so this join is small on one side.
    joined = cum.join(totals, list(by))
    if single:
        joined = joined.drop("_one_group")
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("n_pos"))
    return (joined.withColumnRenamed(score, "threshold")
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall"))))


def areas(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC area (ties count half) and average precision from a PR curve.

    Both are null for a group that lacks either class.
    """
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    roc_part = neg * (F.col("prev_tp").cast("double") + 0.5 * pos)
    ap_part = pos * F.col("precision")
    agg = curve.groupBy(*by).agg(
        F.sum(roc_part).alias("_roc"), F.sum(ap_part).alias("_ap"),
        F.first("n_pos").alias("_p"), F.first("n_neg").alias("_n"))
    both = (F.col("_p") > 0) & (F.col("_n") > 0)
    return agg.select(
        *by,
        F.when(both, F.col("_roc") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc_roc"),
        F.when(both, F.col("_ap") / F.col("_p").cast("double")).alias("auc_pr"))


def check_metric(metric: str) -> str:
    m = metric.lower()
    if m not in METRICS:
        raise ValueError(f"metric must be one of {list(METRICS)}, got {metric!r}")
    return m


def select_threshold(curve: DataFrame, metric: str = "f1", by: Sequence[str] = (),
                     fallback: float = 0.5) -> DataFrame:
    """The threshold that maximises ``metric``; ties go to the lowest score.

    For precision, the curve's end point (precision 1, no threshold) also
    competes and loses ties to real scores; when it wins the threshold is
    ``fallback``.
    """
    m = check_metric(metric)
    best = curve.groupBy(*by).agg(
        F.max_by("threshold", F.struct(F.col(m), -F.col("threshold"))).alias("_best"),
        F.max(m).alias("_top"))
    thr = F.col("_best")
    if m == "precision":
        thr = F.when(F.col("_top") >= 1.0, F.col("_best")).otherwise(F.lit(fallback))
    return best.select(*by, F.lit(m).alias("metric"), thr.cast("double").alias("threshold"))


def risk_tier(score: Column | str, low: float = 0.5, high: float = 0.75) -> Column:
    """'low' below ``low``, 'high' above ``high``, 'medium' in between (inclusive)."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s < low, "low").when(s > high, "high")
            .when(s.isNotNull(), "medium"))
