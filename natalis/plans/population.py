"""Estimates for the population, women's histories by month, and repaired household locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.geo import great_circle_km
from natalis.functions.text import strip_text
from natalis.plans.frames import births_with_sex
from natalis.plans.survey import latest_household_version, load_provinces
from natalis.sources.tables import read_table

CLUSTER = ["anio", "region", "cluster"]


def weighted_births(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Recent births with ``low``, and weight ``w``, ``cluster`` and ``region`` of their household;
    births without a household or a positive weight are left out."""
    homes = latest_household_version(spark, data_dir).select(
        F.col("hhid").alias("id_hogar"), "anio", (F.col("hv005") / 1_000_000).alias("w"), strip_text("hv001").alias("cluster"),
        F.col("hv024").alias("region"))
    return births_with_sex(spark, data_dir, extra).join(homes.filter("w > 0"), ["id_hogar", "anio"])


def clustered_prevalence(births: DataFrame) -> DataFrame:
    """Weighted share of ``low`` by ``anio`` and ``region``, with a standard error from the spread between
    clusters: births of one cluster are alike, so they don't count as independent."""
    by = ["anio", "region"]
    clusters = births.groupBy(*CLUSTER).agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("low")).alias("low"))
    totals = clusters.groupBy(*by).agg(F.sum("n").alias("births"), F.count(F.lit(1)).alias("clusters"),
                                       F.sum("w").alias("weighted_births"), (F.sum("low") / F.sum("w")).alias("prevalence"))
    apart = (F.col("low") - F.col("prevalence") * F.col("w")) / F.col("weighted_births")
    m = F.col("clusters")
    spread = clusters.join(totals, by).groupBy(*by).agg(F.sum(apart * apart).alias("squares"))
    error = F.when(m > 1, F.sqrt(m / F.greatest(m - 1, F.lit(1)) * F.col("squares")))
    return totals.join(spread, by).select(*by, "births", "clusters", "weighted_births", "prevalence", error.alias("standard_error"))


def weighted_low_weight_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-weight prevalence of the population by wave and department."""
    return clustered_prevalence(weighted_births(spark, data_dir))


def episodes(calendars: DataFrame) -> DataFrame:
    """Runs of equal months in the ``vcal`` strings: a row per run with its ``episode`` number, ``code``, first and
    last month, length and the code of the next run. Blank months belong to no run."""
    def add(done: F.Column, run: F.Column) -> F.Column:
        last = done["last"] + F.length(run)
        found = F.struct(F.left(run, F.lit(1)).alias("code"), (done["last"] + 1).alias("first_month"), last.alias("last_month"))
        return F.struct(last.alias("last"), F.concat(done["runs"], F.array(found)).alias("runs"))

    none = F.array().cast("array<struct<code: string, first_month: int, last_month: int>>")
    every = F.aggregate(F.regexp_extract_all("vcal", F.lit(r"(?s)((.)\2*)"), F.lit(1)), F.struct(F.lit(0).alias("last"), none.alias("runs")), add)
    kept = calendars.withColumn("runs", F.filter(every["runs"], lambda r: ~r["code"].rlike(r"^\s$")))
    return kept.select("caseid", "anio", "vcol", "runs", F.posexplode("runs").alias("at", "run")).select(
        "caseid", "anio", "vcol", (F.col("at") + 1).alias("episode"), "run.*",
        (F.col("run.last_month") - F.col("run.first_month") + 1).alias("months"), F.get("runs", F.col("at") + 1)["code"].alias("following_code"))


def reproductive_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pregnancies, births and contraceptive use of each woman as episodes of her monthly calendar."""
    calendar = read_table(spark, data_dir, "birth_calendar", ["caseid", "anio", "vcol", "vcal"])
    return episodes(calendar.withColumn("caseid", strip_text("caseid")).distinct())


def repaired_locations(homes: DataFrame, provinces: DataFrame) -> DataFrame:
    """Households with valid district codes and coordinates, taken from neighbours where their own are broken.

    Households of one survey cluster (``hv001``) are neighbours: their most frequent district and median
    coordinates stand in. Valid values never change, and ``..._source`` says where each comes from."""
    capitals = provinces.select("ubigeo_prov", "latitude", "longitude")
    raw = strip_text("ubigeo")
    code = F.when(F.length(raw) == 5, F.concat(F.lit("0"), raw)).otherwise(raw)
    in_place = (F.abs("latitudy") <= 90) & (F.abs("longitudx") <= 180) & ~((F.col("latitudy") == 0) & (F.col("longitudx") == 0))
    known = capitals.select(F.col("ubigeo_prov").alias("_known"))
    province = F.when(F.length("code") == 6, F.concat(F.left("code", F.lit(4)), F.lit("00")))
    own = (homes.select("hhid", "anio", strip_text("hv001").alias("cluster"), code.alias("code"), (F.length(raw) == 5).alias("padded"),
                        F.when(in_place, F.col("latitudy")).alias("lat"), F.when(in_place, F.col("longitudx")).alias("lon"))
           .join(known, province == F.col("_known"), "left")
           .withColumn("code", F.when(F.col("_known").isNotNull(), F.col("code"))).drop("_known"))
    by = ["anio", "cluster"]
    common = (own.filter("code IS NOT NULL").groupBy(*by, "code").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*by).agg(F.min_by("code", F.struct(-F.col("n"), "code")).alias("common")))
    middle = own.groupBy(*by).agg(F.median("lat").alias("mid_lat"), F.median("lon").alias("mid_lon"))
    found = own.join(common, by, "left").join(middle, by, "left").select(
        "hhid", "anio", F.coalesce("code", "common").alias("ubigeo"),
        F.when(F.col("code").isNotNull(), F.when(F.col("padded"), "padded").otherwise("own"))
        .when(F.col("common").isNotNull(), "neighbours").otherwise("none").alias("ubigeo_source"),
        F.coalesce("lat", "mid_lat").alias("latitud"), F.coalesce("lon", "mid_lon").alias("longitud"),
        F.when(F.col("lat").isNotNull(), "own").when(F.col("mid_lat").isNotNull(), "neighbours").otherwise("none").alias("location_source"))
    distance = great_circle_km("latitud", "longitud", "latitude", "longitude").alias("distance_km_capital_province")
    return (found.withColumn("ubigeo_prov", F.concat(F.left("ubigeo", F.lit(4)), F.lit("00"))).join(capitals, "ubigeo_prov", "left")
            .select(*found.columns, distance))


def repair_household_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of each household with its location repaired, so that no birth gets lost or a wrong distance."""
    return repaired_locations(latest_household_version(spark, data_dir), load_provinces(spark, data_dir))
