"""Streaming fieldwork counts, household upserts, low-weight rates and birth scoring."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.labels import WEIGHT_CODES_FROM, low_weight
from natalis.functions.text import strip_text
from natalis.plans.frames import BIRTH_KEY
from natalis.plans.indicators import HOUSEHOLD_COLUMNS, HOUSEHOLD_VERSION_ORDER
from natalis.session import work_root
from natalis.sources.tables import read_table
from natalis.sources.versions import read_waves, replace_waves
from natalis.streaming.common import run_until_caught_up, stream_table


def stream_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Sink and checkpoint folder of one streaming job over one input (stable across restarts)."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/natalis/streams/{job}/{digest}"


def fieldwork_keys(households: DataFrame) -> DataFrame:
    """Each household record as up to three (metric, key) facts per wave and department."""
    hh = strip_text("hhid")
    interview = F.concat_ws("|", hh, F.col("hv007").cast("string"), F.col("hv006").cast("string"),
                            F.col("hv016").cast("string"))
    facts = F.array(
        F.struct(F.lit("households").alias("metric"), hh.alias("key")),
        F.struct(F.lit("interviews").alias("metric"), interview.alias("key")),
        F.when(F.col("hv007") > F.col("anio"),
               F.struct(F.lit("late").alias("metric"), hh.alias("key"))))
    return (households.select("anio", "hv024", F.explode(facts).alias("f"))
            .filter(F.col("f").isNotNull())
            .select("anio", "hv024", "f.metric", "f.key"))


def stream_fieldwork_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households, interviews and late interviews per wave and department, from a stream.

    The stream keeps each distinct fact once (exact state, no watermark, so late
    or out-of-order rows still count) and appends it to an exactly-once file sink.
    """
    root = stream_folder(spark, data_dir, "fieldwork")
    src = stream_table(spark, data_dir, "households")
    facts = fieldwork_keys(src).dropDuplicates(["anio", "hv024", "metric", "key"])
    q = (facts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/facts"))
    run_until_caught_up(q)
    stored = spark.read.parquet(f"{root}/facts")
    counts = stored.groupBy("anio", "hv024").pivot("metric", ["households", "interviews", "late"]) \
        .agg(F.count(F.lit(1)))
    return counts.select("anio", "hv024", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                            for c in ("households", "interviews", "late")])


def stream_household_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current household table kept by merging a stream of household records.

    The stream's state holds the winning version per (hhid, wave) -- latest
    interview, then larger weight and latitude -- so arrival order does not
    matter. Each micro-batch rewrites only the waves it touched and publishes them in one step,
    so a batch repeated after a stop merges into a whole table.
    """
    root = stream_folder(spark, data_dir, "household_upsert")
    target = f"{root}/target"
    cols = [c for c in HOUSEHOLD_COLUMNS if c not in ("hhid", "anio")]
    order = [*HOUSEHOLD_VERSION_ORDER, *[c for c in cols if c not in HOUSEHOLD_VERSION_ORDER]]
    src = stream_table(spark, data_dir, "households").withColumn("hhid", strip_text("hhid"))
    latest = src.groupBy("hhid", "anio").agg(
        F.max(F.struct(*[F.col(c).alias(f"_o_{c}") for c in order],
                       *[F.col(c) for c in cols])).alias("_row"))
    current = latest.select("hhid", *[F.col(f"_row.{c}").alias(c) for c in cols], "anio")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark_b = batch.sparkSession
        # Materialise the micro-batch once; it is read several times below.
        batch = batch.checkpoint()
        waves = [r["anio"] for r in batch.select("anio").distinct().collect()]
        if waves:
            old = read_waves(spark_b, target, waves)
            if old is not None:
                batch = old.join(batch.select("hhid", "anio"), ["hhid", "anio"], "left_anti").unionByName(batch)
            replace_waves(batch, target)

    from natalis.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    q = (current.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return read_waves(spark, target).select(*HOUSEHOLD_COLUMNS)


def stream_low_weight_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-weight counts per wave from a pregnancy stream joined to the static birth history."""
    root = stream_folder(spark, data_dir, "low_weight")
    src = stream_table(spark, data_dir, "pregnancies")
    births = (read_table(spark, data_dir, "births", ["caseid", "bidx", "anio", "b4"])
              .withColumn("caseid", strip_text("caseid"))
              .dropDuplicates(["caseid", "bidx", "anio"]).withColumnRenamed("bidx", "midx"))
    recent = (src.filter(F.col("m19").isNotNull() & (F.col("m19") < WEIGHT_CODES_FROM))
              .withColumn("caseid", strip_text("caseid"))
              .select(*BIRTH_KEY, "m19").dropDuplicates(BIRTH_KEY))
    labelled = recent.join(births, BIRTH_KEY, "left").select(
        *BIRTH_KEY, low_weight("m19", "b4").alias("low"))
    q = (labelled.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/births"))
    run_until_caught_up(q)
    stored = spark.read.parquet(f"{root}/births")
    return (stored.groupBy("anio").agg(F.count(F.lit(1)).alias("births"),
                                       F.sum("low").cast("long").alias("low_weight"))
            .withColumn("rate", F.col("low_weight") / F.col("births")))


def stream_birth_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving births with the saved birth-risk model; scores land in a durable table.

    The model (L1 logistic regression on the compact birth features, trained on
    waves before 2024) is trained and saved once per input, then loaded by the
    stream; the mother's features come from the static women table.
    """
    from natalis.operators import models as mdl
    from natalis.plans import modeling
    root = stream_folder(spark, data_dir, "birth_scoring")
    # The model belongs to one state of the tables: changed data are scored by a new one.
    model_path = f"{modeling.run_folder(spark, data_dir, 'birth-scoring')}/model"
    if not modeling._done(spark, f"{model_path}/meta"):
        tr, _ = modeling._train_test(spark, data_dir)
        f = modeling.birth_features(spark, data_dir).filter(F.col("anio") < modeling.SCORE_WAVE)
        fills = modeling.fitted_fills(f, modeling.MODEL_FEATURES)
        model = mdl.fit(mdl.LOGISTIC, tr, mdl.ModelSettings(), BIRTH_KEY)
        mdl.save_fitted(model, model_path, {"fills": fills, "features": modeling.MODEL_FEATURES})
    model, extra = mdl.load_fitted(model_path)
    fills, feats = extra["fills"], extra["features"]
    women = (read_table(spark, data_dir, "women", ["caseid", "anio", "v012", "v106", "v190", "v201"])
             .withColumn("caseid", strip_text("caseid")).dropDuplicates(["caseid", "anio"]))
    src = stream_table(spark, data_dir, "pregnancies")
    recent = (src.filter(F.col("m19").isNotNull() & (F.col("m19") < WEIGHT_CODES_FROM))
              .withColumn("caseid", strip_text("caseid"))
              .withColumn("m14", F.when(F.col("m14") != 98, F.col("m14")))
              .select(*BIRTH_KEY, "m14", "m45", "s413", "q1422a_a", "q1422a_b")
              .dropDuplicates(BIRTH_KEY)
              .join(women, ["caseid", "anio"], "left"))
    filled = recent.select(*BIRTH_KEY, *[F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c)
                                         for c in feats])
    scored = model.transform(mdl.assemble(filled, feats)).select(*BIRTH_KEY, "probability")
    q = (scored.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/scores"))
    run_until_caught_up(q)
    return spark.read.parquet(f"{root}/scores")
