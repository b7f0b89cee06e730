"""What the birth-risk model is worth, and what its scores mean.

All jobs use the shallow boosted model on births of earlier waves: how it does on every wave in
turn and in groups of mothers, which classifier is really better, what chance a score stands for,
and which answers made it.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.text import strip_text
from natalis.operators import evaluation as ev
from natalis.operators import models as mdl
from natalis.operators.ranking import running_totals
from natalis.operators.trees import Trees, matrix
from natalis.plans.frames import BIRTH_KEY, WOMAN_KEY
from natalis.plans.modeling import (MODEL_FEATURES, SCORE_WAVE, _train_test, before_and_in, birth_features, fit_boosted_shallow,
                                    prepared_folds, scored_births, stored_birth_features)
from natalis.sources.tables import read_table


# ---------------------------------------------------------------- quality over time and by group

def backtest_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every wave but the first: the model of all earlier waves, judged on its births."""
    settings = mdl.ModelSettings()
    frame = stored_birth_features(spark, data_dir)
    sizes = frame.groupBy("anio").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("low")).orderBy("anio").collect()
    schema = "anio int, train_rows long, scored_rows long, low_weight long"
    counts, before = [], [0, 0]
    for r in sizes:
        if before[0]:
            counts.append((r["anio"], before[0], r["n"], r["low"], 0 < before[1] < before[0]))
        before = [before[0] + r["n"], before[1] + r["low"]]

    def scored(wave: int) -> DataFrame:
        train, test = before_and_in(frame, wave)
        return scored_births(mdl.fit(mdl.SHALLOW, train, settings, BIRTH_KEY), test)

    with ThreadPoolExecutor(settings.parallelism) as pool:
        parts = list(pool.map(scored, [c[0] for c in counts if c[4]]))
    report = spark.createDataFrame([c[:4] for c in counts], schema)
    if not parts:
        return report.select("*", *[F.lit(None).cast("double").alias(c) for c in ("mean_probability", "auc_roc", "auc_pr")])
    births = reduce(DataFrame.unionByName, parts).checkpoint()
    means = births.groupBy("anio").agg(F.avg("probability").alias("mean_probability"))
    areas = ev.areas(ev.pr_curve(births, ["anio"], "y", "probability"), ["anio"])
    return report.join(means, "anio", "left").join(areas, "anio", "left")


def performance_by_group(births: DataFrame, women: DataFrame) -> DataFrame:
    """Scored births (``y``, ``probability``) judged as a whole and by the mother's area, wealth
    quintile and ethnicity."""
    def code(column: str) -> F.Column:
        return F.coalesce(F.col(column).cast("long").cast("string"), F.lit("unknown"))

    dimensions = {"all": F.lit("all"), "area": code("v102"), "quintile": code("v190"), "ethnicity": code("s119d")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in dimensions.items()]))
    by = ["dimension", "value"]
    long = births.join(women, WOMAN_KEY, "left").select("y", "probability", each.alias("group")).select("y", "probability", "group.*")
    means = long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("births"), F.sum("y").cast("long").alias("low_weight"), F.avg("probability").alias("mean_probability"),
        F.avg("y").alias("observed_rate"))
    return means.join(ev.areas(ev.pr_curve(long, by, "y", "probability"), by), by)


def holdout_performance_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the model ranks births equally well in town and country, for poor and rich, and for each ethnic group."""
    women = (read_table(spark, data_dir, "women", ["caseid", "anio", "v102", "v190", "s119d"])
             .withColumn("caseid", strip_text("caseid")).dropDuplicates(WOMAN_KEY))
    return performance_by_group(fit_boosted_shallow(spark, data_dir).checkpoint(), women)


# ---------------------------------------------------------------- comparison of classifiers

def compare_scores(births: DataFrame) -> DataFrame:
    """Every two models by their ROC areas on the same births, with the standard error of the
    difference from each birth's placement among those of the other label.

    ``births`` has the birth key, ``y``, ``modelo`` and ``probability``. The work is a running count
    over distinct scores; no births are paired.
    """
    by = ["modelo"]
    counts = ev.score_counts(births, by, "y", "probability")
    totals = counts.groupBy("modelo").agg(F.sum("pos").alias("n1"), F.sum("neg").alias("n0"))
    below = running_totals(counts, by, "probability", ["pos", "neg"], descending=False).join(totals, "modelo")
    places = below.select("modelo", "probability", ((F.col("prev_neg") + F.col("neg") / 2) / F.col("n0")).alias("of_low"),
                          ((F.col("n1") - F.col("cum_pos") + F.col("pos") / 2) / F.col("n1")).alias("of_normal"))
    place = F.when(F.col("y") == 1, F.col("of_low")).otherwise(F.col("of_normal"))
    names = sorted(r["modelo"] for r in totals.select("modelo").collect())
    wide = (births.join(places, ["modelo", "probability"]).groupBy(*BIRTH_KEY, "y")
            .pivot("modelo", names).agg(F.first(place)))
    pairs = list(combinations(names, 2))
    by_label = wide.groupBy("y").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(f"`{m}`")).alias(f"mean_{i}") for i, m in enumerate(names)],
        *[F.var_samp(F.col(f"`{a}`") - F.col(f"`{b}`")).alias(f"var_{i}") for i, (a, b) in enumerate(pairs)]).collect()
    found = {r["y"]: r for r in by_label}
    rows = []
    for i, (a, b) in enumerate(pairs):
        low, normal = found.get(1), found.get(0)
        area = [low[f"mean_{names.index(m)}"] if low and normal else None for m in (a, b)]
        difference = area[0] - area[1] if low and normal else None
        error = None
        if low and normal and min(low["n"], normal["n"]) > 1:
            error = math.sqrt(low[f"var_{i}"] / low["n"] + normal[f"var_{i}"] / normal["n"])
        better = None
        if error is not None and abs(difference) > 1.96 * error:
            better = a if difference > 0 else b
        rows.append((a, b, *area, difference, error, better))
    return births.sparkSession.createDataFrame(
        rows, "model_a string, model_b string, auc_a double, auc_b double, difference double, standard_error double, better string")


def compare_models_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one of the four classifiers is really better on births that none has seen."""
    settings = mdl.ModelSettings()
    train, test = _train_test(spark, data_dir)

    def scored(name: str) -> DataFrame:
        return scored_births(mdl.fit(name, train, settings, BIRTH_KEY), test).withColumn("modelo", F.lit(name))

    with ThreadPoolExecutor(settings.parallelism) as pool:
        births = reduce(DataFrame.unionByName, pool.map(scored, mdl.MODEL_NAMES))
    return compare_scores(births.checkpoint())


# ---------------------------------------------------------------- scores as chances

def calibrated(scores: DataFrame, births: DataFrame) -> DataFrame:
    """Adds ``calibrated`` to ``births``: the value at their ``probability`` of the non-decreasing curve that
    fits the labels ``y`` of ``scores`` best. Between known scores the curve runs straight."""
    # Equal scores share one point of the curve, so they are merged before the fit.
    points = scores.groupBy("probability").agg(F.avg("y").alias("y"), F.count(F.lit(1)).cast("double").alias("n"))
    curve = IsotonicRegression(featuresCol="probability", labelCol="y", weightCol="n", predictionCol="calibrated").fit(points)
    return curve.transform(births)


def calibrate_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored births with the chance of low weight that their score stands for.

    The curve is fitted to scores of births that their model hasn't seen: those of five folds."""
    settings = mdl.ModelSettings()
    train = birth_features(spark, data_dir).filter(F.col("anio") < SCORE_WAVE)
    parts = prepared_folds(train, MODEL_FEATURES, BIRTH_KEY, 5, settings)
    with ThreadPoolExecutor(settings.parallelism) as pool:
        new_births = pool.submit(fit_boosted_shallow, spark, data_dir)
        folds = list(pool.map(lambda p: scored_births(mdl.fit(mdl.SHALLOW, p[0], settings, BIRTH_KEY), p[1]), parts))
    return calibrated(reduce(DataFrame.unionByName, folds).checkpoint(), new_births.result())


# ---------------------------------------------------------------- reasons for a score

class Reasons:
    """Shapley values of boosted trees' log-odds, where a split on an unknown feature averages both
    branches by their training rows.

    A leaf adds its value times one factor for each feature on its path: 0 or 1 if the feature is known
    and the row turns off or stays, the share of rows that stay if it is unknown. So a leaf's values follow from
    its own few features, whatever the others are.
    """

    def __init__(self, trees: Trees):
        self.base, depth = trees.base, int(math.log2(trees.feature.shape[1] + 1)) - 1
        leaves = []
        for t in range(len(trees.feature)):
            open_nodes = [(0, {})]
            while open_nodes:
                node, path = open_nodes.pop()
                feature, cut = int(trees.feature[t, node]), trees.cut[t, node]
                if feature < 0:
                    leaves.append((trees.value[t, node], path))
                    continue
                for child, bounds in ((2 * node + 1, (-np.inf, cut)), (2 * node + 2, (cut, np.inf))):
                    low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
                    here = (max(low, bounds[0]), min(high, bounds[1]), share * trees.rows[t, child] / trees.rows[t, node])
                    open_nodes.append((child, {**path, feature: here}))
        self.value = np.array([v for v, _ in leaves])
        self.n = np.array([len(p) for _, p in leaves])
        self.feature = np.full((len(leaves), depth), -1)
        self.low, self.high, self.share = np.full(self.feature.shape, -np.inf), np.full(self.feature.shape, np.inf), np.ones(self.feature.shape)
        for i, (_, path) in enumerate(leaves):
            for j, (feature, (low, high, share)) in enumerate(path.items()):
                self.feature[i, j], self.low[i, j], self.high[i, j], self.share[i, j] = feature, low, high, share
        self.expected = self.base + float((self.value * self.share.prod(axis=1)).sum())

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Each feature's part in the log-odds of each row."""
        out, depth = np.zeros(x.shape), self.feature.shape[1]
        for r, row in enumerate(x):
            own = row[self.feature]
            stays = ((own > self.low) & (own <= self.high)).astype(float)
            for j in range(depth):
                others = [k for k in range(depth) if k != j]
                # by_size[s]: sum over all sets of s known other features of the product of all factors
                by_size = np.zeros((depth, len(self.value)))
                by_size[0] = 1
                for k in others:
                    used = self.feature[:, k] >= 0
                    known = np.where(used, stays[:, k], 0)
                    by_size[1:] = by_size[1:] * self.share[:, k] + by_size[:-1] * known
                    by_size[0] *= self.share[:, k]
                weight = np.array([[math.factorial(s) * math.factorial(n - s - 1) / math.factorial(n) if s < n else 0.0
                                    for n in range(depth + 1)] for s in range(depth)])[:, self.n]
                live = self.feature[:, j] >= 0
                part = self.value * (stays[:, j] - self.share[:, j]) * (weight * by_size).sum(axis=0)
                out[r] += np.bincount(self.feature[live, j], part[live], x.shape[1])
        return out


def explain_scores(model: mdl.FittedModel, births: DataFrame, names: list[str]) -> DataFrame:
    """One row per birth and feature: ``base``, ``contribution`` and ``reason_rank``.
    Births with equal features are explained once."""
    reasons = Reasons(model.trees)

    @F.arrow_udf("array<double>")
    def parts(x: pa.Array) -> pa.Array:
        values = reasons.contributions(matrix(x)) if len(x) else np.zeros((0, len(names)))
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(names), values.ravel())

    known = births.select(*BIRTH_KEY, vector_to_array("features").alias("x"))
    explained = known.select("x").distinct().withColumn("parts", parts("x"))
    each = F.arrays_zip(F.lit(names).alias("feature"), F.col("parts").alias("contribution"))
    ranked = F.array_sort(F.transform(each, lambda p: F.struct((-p["contribution"]).alias("o"), p["feature"].alias("feature"),
                                                               p["contribution"].alias("contribution"))))
    return (known.join(explained, "x").select(*BIRTH_KEY, F.posexplode(ranked).alias("at", "p"))
            .select(*BIRTH_KEY, "p.feature", F.lit(reasons.expected).alias("base"), "p.contribution",
                    (F.col("at") + 1).alias("reason_rank")))


def explain_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the mother's answers raised or lowered each birth's risk, and by how much."""
    train, test = _train_test(spark, data_dir)
    return explain_scores(mdl.fit(mdl.SHALLOW, train, mdl.ModelSettings(), BIRTH_KEY), test, MODEL_FEATURES)
