"""Input frames shared by several jobs.

* :func:`recent_births` -- pregnancy records with a recorded weight, one row per
  (case id, birth index, wave), with the low-weight label ``y`` and the
  prenatal-visit score ``s``.
* :func:`births_with_sex` -- the same births with the child's sex from the birth
  history and the sex-specific low-weight flag.
* :func:`measured_women` -- women with usable weight, height and haemoglobin, the
  point set of the neighbour-based resampling jobs.

Exact repeats are removed by key: the survey tables deliver a key's rows as
copies of one record, so dropping duplicates on the key equals dropping
duplicate rows, while shuffling only the projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.labels import WEIGHT_CODES_FROM, low_weight, low_weight_simple, prenatal_score
from natalis.functions.text import parent_key, strip_text
from natalis.sources.tables import read_table

BIRTH_KEY = ["caseid", "midx", "anio"]
WOMAN_KEY = ["caseid", "anio"]


def recent_births(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Columns: caseid (stripped), midx, anio, m14, m19, extra..., y, s."""
    cols = ["caseid", "midx", "anio", "m14", "m19", *[c for c in extra if c not in ("m14", "m19")]]
    p = read_table(spark, data_dir, "pregnancies", cols)
    g = (p.filter(F.col("m19").isNotNull() & (F.col("m19") < WEIGHT_CODES_FROM))
         .withColumn("caseid", strip_text("caseid"))
         .dropDuplicates(BIRTH_KEY))
    return (g.withColumn("y", low_weight_simple("m19"))
            .withColumn("s", prenatal_score("m14")))


def child_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caseid stripped, bidx, anio) -> b4, one row per birth key."""
    b = read_table(spark, data_dir, "births", ["caseid", "bidx", "anio", "b4"])
    return (b.withColumn("caseid", strip_text("caseid"))
            .dropDuplicates(["caseid", "bidx", "anio"]))


def births_with_sex(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """recent_births plus b4 (null when no birth row) and ``low`` by sex-specific cutoff."""
    g = recent_births(spark, data_dir, extra)
    sex = child_sex(spark, data_dir).withColumnRenamed("bidx", "midx")
    return (g.join(sex, BIRTH_KEY, "left")
            .withColumn("low", low_weight("m19", "b4"))
            .withColumn("id_hogar", parent_key("caseid")))


def measured_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns: caseid (stripped), anio, x1, x2, x3 (kg, cm, g/dl), y (anaemic)."""
    w = read_table(spark, data_dir, "women", ["caseid", "anio", "v437", "v438", "v456", "v457"])
    ok = F.lit(True)
    for c in ("v437", "v438", "v456"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) < 9990)
    w = (w.filter(ok & F.col("v457").isNotNull())
         .withColumn("caseid", strip_text("caseid"))
         .dropDuplicates(WOMAN_KEY))
    return w.select("caseid", "anio",
                    (F.col("v437") / 10.0).alias("x1"),
                    (F.col("v438") / 10.0).alias("x2"),
                    (F.col("v456") / 10.0).alias("x3"),
                    F.col("v457").isin(1, 2).cast("int").alias("y"))
