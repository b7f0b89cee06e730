"""The four imbalance-aware classifiers.

* ``Regresión Logística`` -- L1 logistic regression on features divided by their
  population standard deviation, class-balanced weights, ``regParam = 1 / (C n)``
  so the penalty matches an inverse-regularisation ``C`` on the weighted loss sum.
* ``Balanced RF`` -- 600 trees, each grown on all minority rows plus an equal-size
  majority sample of its own, drawn without replacement.
* ``XGBoost`` -- shallow boosted trees: 500 rounds, rate 0.05, depth 4, row and
  feature sampling 0.6, L2 penalty 10, positives weighted ``sqrt(neg / pos)``.
* ``LightGBM`` -- wider boosted trees: 300 rounds, rate 0.1, at most 24 leaves of at
  least 35 rows, feature fraction 0.7, penalties L1 0.5 and L2 10, positives weighted
  ``neg / pos``.

Regression is Spark ML's; the trees are those of :mod:`natalis.operators.trees`.
Fitted models expose ``transform(df)`` adding a ``probability`` double column.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.operators.evaluation import areas, pr_curve
from natalis.operators.trees import BLOCK_ROWS, Trees, TreeSettings, fit_trees, matrix, stopping_round

LOGISTIC, FOREST, SHALLOW, WIDE = "Regresión Logística", "Balanced RF", "XGBoost", "LightGBM"
MODEL_NAMES = [LOGISTIC, FOREST, SHALLOW, WIDE]


@dataclass
class ModelSettings:
    """Settings of the four classifiers (defaults follow the project's models).

    Up to ``block_rows`` training rows make one part; more are spread over as many parts as
    they need. ``parallelism`` is the number of fits that cross-validation submits at once.
    """
    block_rows: int = BLOCK_ROWS
    patience: int = 50
    parallelism: int = 8
    logistic_c: float = 0.1
    logistic_max_iter: int = 6000
    logistic_tol: float = 1e-4
    forest_trees: int = 600
    forest_depth: int = 8
    forest_min_leaf: int = 5
    shallow_rounds: int = 500
    shallow_rate: float = 0.05
    shallow_depth: int = 4
    shallow_sampling: float = 0.6
    wide_rounds: int = 300
    wide_rate: float = 0.1
    wide_depth: int = 5
    wide_leaves: int = 24
    wide_min_leaf: int = 35
    wide_feature_fraction: float = 0.7
    wide_l1: float = 0.5
    leaf_l2: float = 10.0
    weighted: bool = True
    seed: int = 42

    def trees(self, name: str, pos: int, neg: int) -> TreeSettings:
        """How the trees of one classifier grow on that many rows of each class."""
        ratio = neg / max(pos, 1) if self.weighted else 1.0
        if name == FOREST:
            return TreeSettings(self.forest_trees, self.forest_depth, self.forest_min_leaf, forest=True, seed=self.seed)
        if name == SHALLOW:
            return TreeSettings(self.shallow_rounds, self.shallow_depth, rate=self.shallow_rate, row_share=self.shallow_sampling,
                                feature_share=self.shallow_sampling, positive_weight=math.sqrt(ratio), l2=self.leaf_l2, seed=self.seed)
        return TreeSettings(self.wide_rounds, self.wide_depth, self.wide_min_leaf, rate=self.wide_rate, positive_weight=ratio,
                            feature_share=self.wide_feature_fraction, l1=self.wide_l1, l2=self.leaf_l2, max_leaves=self.wide_leaves,
                            seed=self.seed)


def class_counts(df: DataFrame, label: str = "label") -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")).first()
    return int(row["pos"]), int(row["neg"])


@dataclass
class FittedModel:
    """A regression with its feature multipliers, or trees."""
    name: str
    regression: LogisticRegressionModel | None = None
    scaling: list | None = None
    trees: Trees | None = None

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Adds ``probability``."""
        if self.trees is None:
            scaled = ElementwiseProduct(scalingVec=Vectors.dense(self.scaling), inputCol=features, outputCol="_scaled").transform(df)
            scored = self.regression.copy().setFeaturesCol("_scaled").transform(scaled)
            return (scored.withColumn("probability", vector_to_array("probability")[1])
                    .drop("_scaled", "rawPrediction", "prediction"))
        trees = self.trees

        @F.arrow_udf("double")
        def probability(x: pa.Array) -> pa.Array:
            parts = [trees.probability(matrix(x.slice(i, 2000))) for i in range(0, len(x), 2000)]
            return pa.array(np.concatenate(parts) if parts else [], pa.float64())

        return df.withColumn("probability", probability(vector_to_array(F.col(features))))

    def importances(self, n_features: int) -> list[float]:
        """Each feature's share of the trees' gain, or of the absolute coefficients."""
        if self.trees is not None:
            return self.trees.importances(n_features)
        weights = np.abs(self.regression.coefficients.toArray())
        return (weights / weights.sum() if weights.sum() else np.full(n_features, 1 / n_features)).tolist()


def _fit_logistic(train: DataFrame, pos: int, neg: int, s: ModelSettings, key: Sequence[str]) -> FittedModel:
    sds = (train.select(F.posexplode(vector_to_array("features")).alias("i", "v")).groupBy("i")
           .agg(F.stddev_pop("v").alias("sd")).orderBy("i").collect())
    scaling = [1.0 / r["sd"] if r["sd"] else 1.0 for r in sds]
    n = pos + neg
    balanced = F.when(F.col("label") == 1, n / (2.0 * max(pos, 1))).otherwise(n / (2.0 * max(neg, 1)))
    scaled = (ElementwiseProduct(scalingVec=Vectors.dense(scaling), inputCol="features", outputCol="scaled")
              .transform(train.withColumn("weight", balanced)))
    # The optimiser adds floating-point numbers: rows in a fixed place give the same sums each time.
    laid_out = scaled.repartition(max(1, -(-n // s.block_rows)), *key).sortWithinPartitions(*key)
    regression = LogisticRegression(featuresCol="scaled", elasticNetParam=1.0, regParam=1.0 / (s.logistic_c * n), standardization=False,
                                    maxIter=s.logistic_max_iter, weightCol="weight", tol=s.logistic_tol)
    return FittedModel(LOGISTIC, regression.fit(laid_out), scaling)


def fit(name: str, train: DataFrame, settings: ModelSettings, key: Sequence[str],
        begin: FittedModel | None = None, held_out: DataFrame | None = None) -> FittedModel:
    """Fit one classifier on ``train`` (columns features, label, plus ``key``).

    Boosting goes on from ``begin``, if given, fitted to the same rows, and is judged by rows ``held_out``."""
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")
    pos, neg = class_counts(train)
    if name == LOGISTIC:
        return _fit_logistic(train, pos, neg, settings, key)
    return FittedModel(name, trees=fit_trees(train, key, pos, neg, settings.trees(name, pos, neg), features=vector_to_array("features"),
                                             block_rows=settings.block_rows, begin=begin and begin.trees, held_out=held_out,
                                             patience=settings.patience))


# ---------------------------------------------------------------- early stopping

ROUND_SETTING = {SHALLOW: "shallow_rounds", WIDE: "wide_rounds"}


def staged_probabilities(model: FittedModel, df: DataFrame) -> DataFrame:
    """Adds ``staged``: the probability after each boosting round."""
    trees = model.trees

    @F.arrow_udf("array<double>")
    def staged(x: pa.Array) -> pa.Array:
        rounds = trees.staged(matrix(x)) if len(x) else np.zeros((0, 1))
        return pa.ListArray.from_arrays(np.arange(len(rounds) + 1, dtype=np.int32) * rounds.shape[1], rounds.ravel())

    return df.withColumn("staged", staged(vector_to_array("features"))).drop("features")


def fit_until_no_gain(name: str, train: DataFrame, held_out: DataFrame, settings: ModelSettings,
                      key: Sequence[str]) -> tuple[DataFrame, int]:
    """Boost until the held-out PR area has not risen for ``patience`` rounds.

    Returns the held-out rows with their ``probability`` at the best round, and that round.
    Where the trees were not judged while they grew, rounds are fitted and judged some at a time, each once.
    """
    limit = getattr(settings, ROUND_SETTING[name])
    values: list[float] = []
    model = best = None
    while best is None:
        model = fit(name, train, settings, key, model, held_out)
        if model.trees.areas is not None:
            best = stopping_round(model.trees.areas, settings.patience, len(model.trees.areas))
            return FittedModel(name, trees=model.trees.first(max(best, 1))).transform(held_out).drop("features"), best
        scored = staged_probabilities(model, held_out).checkpoint()
        step = F.slice("staged", len(values) + 1, 2 * settings.patience)
        by_round = scored.select("label", F.posexplode(step).alias("round", "score"))
        found = areas(pr_curve(by_round, ["round"], "label"), ["round"]).orderBy("round").collect()
        # Equal areas may differ in their last digits by the order of summing.
        values += [round(r["auc_pr"] or 0.0, 12) for r in found]
        best = stopping_round(values, settings.patience, limit if found else len(values))
    return scored.withColumn("probability", F.col("staged")[max(best, 1) - 1]).drop("staged"), best


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out,
                           handleInvalid="keep").transform(df)


TREE_COLUMNS = {"feature": "array<int>", "cut": "array<double>", "value": "array<double>", "gain": "array<double>", "rows": "array<long>"}


def save_fitted(model: FittedModel, path: str, extra: dict | None = None) -> None:
    """Save the model, with the metadata needed to score raw rows written last."""
    spark = SparkSession.getActiveSession()
    meta = {"name": model.name, "scaling": model.scaling, "extra": extra or {}}
    if model.trees is None:
        model.regression.write().overwrite().save(f"{path}/regression")
    else:
        t = model.trees
        meta |= {"base": t.base, "mean": t.mean}
        rows = list(zip(range(len(t.feature)), *(getattr(t, c).tolist() for c in TREE_COLUMNS)))
        schema = ", ".join(["tree int", *(f"{c} {kind}" for c, kind in TREE_COLUMNS.items())])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_fitted(path: str) -> tuple[FittedModel, dict]:
    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    if "base" not in meta:
        return FittedModel(meta["name"], LogisticRegressionModel.load(f"{path}/regression"), meta["scaling"]), meta["extra"]
    rows = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
    arrays = {c: np.array([r[c] for r in rows]) for c in TREE_COLUMNS}
    return FittedModel(meta["name"], trees=Trees(**arrays, base=meta["base"], mean=meta["mean"])), meta["extra"]
