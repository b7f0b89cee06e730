"""Whom to visit first: women who are pregnant now, by their risk of a low-weight birth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.functions.text import parent_key, strip_text
from natalis.operators import models as mdl
from natalis.operators.ranking import running_totals
from natalis.plans.frames import BIRTH_KEY, WOMAN_KEY, recent_births
from natalis.plans.modeling import assembled, fitted_fills
from natalis.plans.survey import latest_household_version
from natalis.session import ensure_checkpoint_dir
from natalis.sources.tables import read_table

BEFORE_BIRTH = ["earlier_births", "lowest_earlier_weight", "v102", "v106", "v190", "hv040"]


def earlier_births(births: DataFrame, weights: DataFrame) -> DataFrame:
    """Each weighed birth with the number and lowest weight of the mother's earlier ones, and one row per mother
    with ``midx`` 0 for all her births.

    ``births`` count back from the latest (``bidx`` 1); an interval ``b11`` of 0 marks a twin of the next.
    Twins are one delivery, so neither comes before the other."""
    known = births.select("caseid", "anio", F.col("bidx").alias("midx"), "b11", F.lit(1).alias("born"))
    rows = known.join(weights.select(*BIRTH_KEY, "m19", "y"), BIRTH_KEY, "full")
    mothers = known.select(*WOMAN_KEY).distinct().withColumn("midx", F.lit(0))
    rows = rows.unionByName(mothers, allowMissingColumns=True)
    mother = Window.partitionBy(*WOMAN_KEY)
    order = mother.orderBy("midx")
    twin = (F.lag("b11").over(order) == 0) & (F.lag("midx").over(order) == F.col("midx") - 1)
    rows = rows.withColumn("twin", F.coalesce(twin, F.lit(False)).cast("int"))
    rows = rows.withColumn("delivery", F.sum(1 - F.col("twin")).over(order))
    before = mother.orderBy("delivery").rangeBetween(1, Window.unboundedFollowing)
    return rows.select(*BIRTH_KEY, "y", F.coalesce(F.sum("born").over(before), F.lit(0)).alias("earlier_births"),
                       F.min(F.when(F.col("born") == 1, F.col("m19"))).over(before).cast("double").alias("lowest_earlier_weight"))


def ranked_visits(women: DataFrame) -> DataFrame:
    """Adds ``visit_rank`` by falling ``probability`` within wave and region, ties by ``caseid``. Ranks are running
    counts over distinct scores, so no region has to fit in one task."""
    by = ["anio", "_region"]
    own = women.withColumn("_region", F.coalesce(F.col("region").cast("string"), F.lit("none")))
    counts = own.groupBy(*by, "probability").agg(F.count(F.lit(1)).alias("n"))
    before = running_totals(counts, by, "probability", ["n"]).select(*by, "probability", "prev_n")
    tied = F.row_number().over(Window.partitionBy(*by, "probability").orderBy("caseid"))
    return own.join(before, [*by, "probability"]).withColumn("visit_rank", F.col("prev_n") + tied).drop("_region", "prev_n")


def rank_current_pregnancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pregnant women by their risk, from what is known before a birth."""
    ensure_checkpoint_dir(spark)
    women = (read_table(spark, data_dir, "women", ["caseid", "anio", "v102", "v106", "v190", "v213"])
             .withColumn("caseid", strip_text("caseid")).dropDuplicates(WOMAN_KEY).withColumn("hhid", parent_key("caseid")))
    homes = latest_household_version(spark, data_dir).select("hhid", "anio", "hv040", F.col("hv024").alias("region"))
    mothers = women.join(homes, ["hhid", "anio"], "left").drop("hhid")
    births = (read_table(spark, data_dir, "births", ["caseid", "bidx", "anio", "b11"])
              .withColumn("caseid", strip_text("caseid")).dropDuplicates(["caseid", "bidx", "anio"]))
    history = earlier_births(births, recent_births(spark, data_dir)).checkpoint()

    train = history.filter("y IS NOT NULL").join(mothers, WOMAN_KEY, "left").checkpoint()
    fills = fitted_fills(train, BEFORE_BIRTH)
    settings = mdl.ModelSettings(weighted=False)  # scores are to be true chances
    model = mdl.fit(mdl.SHALLOW, assembled(train, BEFORE_BIRTH, fills).checkpoint(), settings, BIRTH_KEY)

    pregnant = (mothers.filter("v213 = 1").join(history.filter("midx = 0").drop("midx", "y"), WOMAN_KEY, "left")
                .withColumns({"earlier_births": F.coalesce("earlier_births", F.lit(0)), "y": F.lit(0)}))
    shown = ["region", "earlier_births", "lowest_earlier_weight"]
    features = assembled(pregnant.withColumns({f"_{c}": F.col(c) for c in shown}), BEFORE_BIRTH, fills, key=[*WOMAN_KEY, *[f"_{c}" for c in shown]])
    scored = model.transform(features).select(*WOMAN_KEY, *[F.col(f"_{c}").alias(c) for c in shown], "probability")
    return ranked_visits(scored.checkpoint()).select(*WOMAN_KEY, *shown, "probability", "visit_rank")
