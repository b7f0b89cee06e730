"""How much each factor alone raises the odds of low birth weight in the population."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.text import strip_text
from natalis.plans.frames import WOMAN_KEY
from natalis.plans.modeling import MODEL_FEATURES
from natalis.plans.population import weighted_births
from natalis.session import ensure_checkpoint_dir
from natalis.sources.tables import read_table

MAX_STEPS = 100
FLAT = 1e-10  # a likelihood that is no more curved than this has no single maximum


def _symmetric(row: Sequence[float], size: int) -> np.ndarray:
    """The matrix whose upper triangle is listed row by row."""
    out = np.zeros((size, size))
    out[np.triu_indices(size)] = row
    return out + np.triu(out, 1).T


def _products(x: Sequence[Column], weight: Column) -> list[Column]:
    return [F.sum(weight * a * b) for i, a in enumerate(x) for b in x[i:]]


def adjusted_odds(births: DataFrame, factors: Sequence[str], cluster: Sequence[str]) -> DataFrame:
    """A weighted logistic regression of ``low`` on ``factors`` with weights ``w``, without penalty.

    Births with a missing factor drop out. Standard errors come from the spread of whole clusters, whose births
    are alike. All but ``births`` is null where no single set of finite coefficients fits best, as for factors that
    determine each other or the outcome.
    """
    spark = births.sparkSession
    ensure_checkpoint_dir(spark)
    values = [F.col(f).cast("double") for f in factors]
    known = births.select(*cluster, "low", "w", *[F.when(~F.isnan(v), v).alias(f"x{i}") for i, v in enumerate(values)]).dropna(
        subset=[f"x{i}" for i in range(len(factors))]).checkpoint()
    sizes = known.agg(F.count(F.lit(1)), F.sum("w"), *[f(f"x{i}") for f in (F.avg, F.stddev_pop) for i in range(len(factors))]).first()
    n, total = sizes[:2]
    names, size = ["intercept", *factors], len(factors) + 1
    schema = "factor string, births long, coefficient double, odds_ratio double, standard_error double"
    unknown = spark.createDataFrame([(name, n, None, None, None) for name in names], schema)
    if not n or not all(sizes[2 + len(factors):]):
        return unknown
    mean, spread = np.array(sizes[2:]).reshape(2, -1)
    # Factors of equal spread around zero keep the sums below well-conditioned.
    x = [F.lit(1.0), *[(F.col(f"x{i}") - float(mean[i])) / float(spread[i]) for i in range(len(factors))]]
    weight = F.col("w") / float(total)

    def chance(b: np.ndarray) -> tuple[Column, Column]:
        line = sum(float(c) * v for c, v in zip(b, x))
        return line, 1 / (1 + F.exp(-line))

    grouped = known.groupBy("low", *[f"x{i}" for i in range(len(factors))]).agg(F.sum("w").alias("w")).checkpoint()

    def sums(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, its slope and its curvature."""
        line, p = chance(b)
        fit = F.sum(weight * (F.col("low") * line - F.greatest(line, F.lit(0.0)) - F.log1p(F.exp(-F.abs(line)))))
        row = grouped.agg(fit, *[F.sum(weight * (F.col("low") - p) * v) for v in x], *_products(x, weight * p * (1 - p))).first()
        return row[0], np.array(row[1:1 + size]), _symmetric(row[1 + size:], size)

    b = np.zeros(size)
    fit, slope, curve = sums(b)
    for _ in range(MAX_STEPS):
        if np.linalg.eigvalsh(curve)[0] < FLAT:
            return unknown
        step = np.linalg.solve(curve, slope)
        found = sums(b + step)
        while found[0] < fit - 1e-12:
            step /= 2
            found = sums(b + step)
        b, (fit, slope, curve) = b + step, found
        if np.abs(step).max() < 1e-9:
            break
    else:
        return unknown

    error = weight * (F.col("low") - chance(b)[1])
    clusters = known.groupBy(*cluster).agg(*[F.sum(error * v).alias(f"g{i}") for i, v in enumerate(x)])
    m, *squares = clusters.agg(F.count(F.lit(1)), *_products([F.col(f"g{i}") for i in range(size)], F.lit(1.0))).first()
    # Back to the factors' own units.
    back = np.diag(np.r_[1.0, 1 / spread])
    back[0, 1:] = -mean / spread
    inverse = np.linalg.inv(curve)
    errors = [None] * size
    if m > 1:
        spread_of_b = back @ inverse @ _symmetric(squares, size) @ inverse @ back.T * m / (m - 1)
        errors = np.sqrt(np.diag(spread_of_b)).tolist()
    rows = [(name, n, c, math.exp(c), e) for name, c, e in zip(names, (back @ b).tolist(), errors)]
    return spark.createDataFrame(rows, schema)


def adjusted_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The odds of low weight by prenatal visits, iron, insurance, anaemia test and the mother's situation, others held equal."""
    women = (read_table(spark, data_dir, "women", ["caseid", "anio", "v012", "v106", "v190", "v201"])
             .withColumn("caseid", strip_text("caseid")).dropDuplicates(WOMAN_KEY))
    births = weighted_births(spark, data_dir, ("m45", "s413", "q1422a_a", "q1422a_b")).join(women, WOMAN_KEY, "left")
    return adjusted_odds(births.withColumn("m14", F.when(F.col("m14") != 98, F.col("m14"))), MODEL_FEATURES, ["anio", "cluster"])
