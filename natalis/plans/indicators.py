"""Indicator, profiling and data-quality jobs over the survey tables.

Rates are computed with grouped aggregations (partial aggregation map-side),
province attributes come from the province dimension, broadcast once its row
count is checked, and household attributes come from one resolved row per household
and wave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.functions.geo import great_circle_km
from natalis.functions.text import province_code, strip_text
from natalis.operators.dedupe import content_dedupe, latest_version
from natalis.operators.profile import column_profile as profile_columns
from natalis.operators.profile import adaptive_fills
from natalis.operators.encode import text_encodings
from natalis.operators.relational import join_small
from natalis.plans.frames import births_with_sex
from natalis.plans.modules import SOCIAL_PROGRAMS, build_social_programs
from natalis.sources.tables import read_table

HOUSEHOLD_COLUMNS = ["hhid", "hv001", "hv002", "hv005", "hv006", "hv007", "hv016", "hv024",
                     "hv025", "hv040", "ubigeo", "latitudy", "longitudx", "anio"]
# Latest interview first, then the larger weight, then the larger latitude.
HOUSEHOLD_VERSION_ORDER = ["hv007", "hv006", "hv016", "hv005", "latitudy"]
PROVINCE_COLUMNS = ["inei", "departamento", "macroregion_inei", "pob_densidad_2020", "latitude",
                    "longitude", "indice_densidad_estado", "indice_vulnerabilidad_alimentaria",
                    "idh_2019", "pct_pobreza_total", "pct_pobreza_extrema"]
DWELLING_PROFILE_COLUMNS = ["hv201", "hv205", "hv206", "hv208", "hv209", "hv213", "hv214", "hv215",
                            "hv216", "hv220", "hv226", "hv244", "hv246", "hv270", "hv271"]

# Sex-specific low-weight flag over distinct recent births joined to the birth history.
_BIRTHS_SQL = r"""
g AS (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid, midx, anio, m14, m19
      FROM pregnancies WHERE m19 IS NOT NULL AND m19 < 9000),
b AS (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid, bidx, anio, b4
      FROM births),
bb AS (SELECT g.*, b.b4,
              CASE WHEN g.m19 < CASE WHEN b.b4 = 1 THEN 2500 ELSE 2400 END THEN 1 ELSE 0 END AS low
       FROM g LEFT JOIN b ON b.caseid = g.caseid AND b.bidx = g.midx AND b.anio = g.anio)"""

_DISTANCE_SQL = """CASE WHEN {a} IS NULL OR {b} IS NULL OR {lo1} IS NULL OR {lo2} IS NULL
  OR NOT isfinite({a}) OR NOT isfinite({b}) OR NOT isfinite({lo1}) OR NOT isfinite({lo2})
  OR abs({a}) > 90 OR abs({b}) > 90 THEN NULL
  ELSE 6371.009 * atan2(sqrt(pow(cos(radians({b})) * sin(radians({lo2} - {lo1})), 2)
     + pow(cos(radians({a})) * sin(radians({b})) - sin(radians({a})) * cos(radians({b}))
           * cos(radians({lo2} - {lo1})), 2)),
     sin(radians({a})) * sin(radians({b}))
     + cos(radians({a})) * cos(radians({b})) * cos(radians({lo2} - {lo1}))) END"""

LOW_WEIGHT_BY_PROVINCE_YEAR_SQL = "WITH" + _BIRTHS_SQL + r""",
h AS (SELECT * FROM (
        SELECT regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS hhid, anio,
               regexp_replace(ubigeo, '^\s+|\s+$', '', 'g') AS ubigeo, latitudy, longitudx,
               row_number() OVER (PARTITION BY regexp_replace(hhid, '^\s+|\s+$', '', 'g'), anio
                                  ORDER BY hv007 DESC, hv006 DESC, hv016 DESC, hv005 DESC,
                                           latitudy DESC NULLS LAST, longitudx DESC NULLS LAST) AS rn
        FROM households) WHERE rn = 1),
j AS (SELECT p.inei AS ubigeo_prov, bb.anio, bb.low,
             """ + _DISTANCE_SQL.format(a="h.latitudy", b="p.latitude", lo1="h.longitudx",
                                        lo2="p.longitude") + r""" AS d
      FROM bb JOIN h ON h.hhid = substr(bb.caseid, 1, 9) AND h.anio = bb.anio
      JOIN provinces p ON length(h.ubigeo) >= 2
                      AND p.inei = substr(h.ubigeo, 1, length(h.ubigeo) - 2) || '00')
SELECT ubigeo_prov, anio, count(*) AS births, avg(low) AS low_weight_rate, avg(d) AS mean_distance_km
FROM j GROUP BY 1, 2"""

LOW_WEIGHT_BY_WEALTH_QUINTILE_SQL = "WITH" + _BIRTHS_SQL + r""",
w AS (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid, anio, v190 FROM women)
SELECT bb.anio, w.v190 AS quintile, count(*) AS births, sum(low) AS low_weight,
       sum(low) / count(*) AS rate
FROM bb LEFT JOIN w ON w.caseid = bb.caseid AND w.anio = bb.anio GROUP BY 1, 2"""

PRENATAL_VISITS_VS_LOW_WEIGHT_SQL = "WITH" + _BIRTHS_SQL + """
SELECT CASE WHEN m14 IS NULL OR m14 = 98 THEN 'unknown' WHEN m14 = 0 THEN '0'
            WHEN m14 <= 3 THEN '1-3' WHEN m14 <= 7 THEN '4-7' ELSE '8+' END AS band,
       count(*) AS births, sum(low) AS low_weight, sum(low) / count(*) AS rate
FROM bb GROUP BY 1"""

ANAEMIA_BY_REGION_SQL = r"""
WITH m AS (SELECT DISTINCT regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS hhid, hvidx, anio, hc57
           FROM member_health WHERE hc57 IS NOT NULL),
h AS (SELECT regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS hhid, anio, max(hv024) AS region
      FROM households GROUP BY 1, 2)
SELECT m.anio, h.region, count(*) AS children,
       sum(CASE WHEN hc57 IN (1, 2, 3) THEN 1 ELSE 0 END) AS anaemic,
       sum(CASE WHEN hc57 IN (1, 2, 3) THEN 1 ELSE 0 END) / count(*) AS prevalence
FROM m LEFT JOIN h ON h.hhid = m.hhid AND h.anio = m.anio GROUP BY 1, 2"""

PROGRAM_COVERAGE_BY_QUINTILE_SQL = r"""
WITH s AS (SELECT DISTINCT * REPLACE (regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS hhid)
           FROM social_programs),
d AS (SELECT DISTINCT regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS hhid, anio, hv270 FROM dwellings),
j AS (SELECT s.*, d.hv270 FROM s JOIN d ON d.hhid = s.hhid AND d.anio = s.anio),
u AS (UNPIVOT j ON qh91, qh93, qh95, qh99, qh101, qh103, qh106 INTO NAME code VALUE answer),
v AS (SELECT j.anio, j.hv270, c.code, c.programme,
             CASE WHEN regexp_replace(
               CASE c.code WHEN 'qh91' THEN qh91 WHEN 'qh93' THEN qh93 WHEN 'qh95' THEN qh95
                 WHEN 'qh99' THEN qh99 WHEN 'qh101' THEN qh101 WHEN 'qh103' THEN qh103
                 ELSE qh106 END, '^\s+|\s+$', '', 'g') = '1' THEN 1 ELSE 0 END AS flag
      FROM j, (VALUES ('qh91', 'hogar_beneficiario_beca18'),
                      ('qh93', 'hogar_beneficiario_trabaja_peru'),
                      ('qh95', 'hogar_beneficiario_juntos'),
                      ('qh99', 'hogar_beneficiario_pension65'),
                      ('qh101', 'hogar_recibe_vaso_de_leche'),
                      ('qh103', 'hogar_recibe_comedor_popular'),
                      ('qh106', 'hogar_recibe_cuna_mas')) c(code, programme))
SELECT anio, hv270 AS quintile, programme, count(*) AS households, sum(flag) AS beneficiaries,
       sum(flag) / count(*) AS share
FROM v GROUP BY 1, 2, 3"""

HOUSEHOLD_COMPOSITION_SQL = r"""
WITH m AS (SELECT DISTINCT * FROM hh_members)
SELECT regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS hhid, anio, count(*) AS members,
       count(*) FILTER (WHERE hv101 = 1) AS heads, count(*) FILTER (WHERE hv101 = 2) AS spouses,
       count(*) FILTER (WHERE hv104 = 2 AND hv105 BETWEEN 15 AND 49) AS eligible_women,
       CASE WHEN count(*) FILTER (WHERE hv101 = 1) = 0 THEN 'no_head'
            WHEN count(*) FILTER (WHERE hv101 = 1) > 1 THEN 'multiple_heads'
            WHEN count(*) FILTER (WHERE hv101 = 2) > 1 THEN 'multiple_spouses' ELSE 'ok' END AS issue
FROM m GROUP BY 1, 2"""

DEDUPE_STAGE_COUNTS_SQL = r"""
WITH p AS (SELECT * REPLACE (regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid) FROM pregnancies)
SELECT 1 AS stage, 'raw' AS name, (SELECT count(*) FROM pregnancies) AS rows, 16 AS columns, 0 AS removed
UNION ALL
SELECT 2, 'exact_repeats_removed', (SELECT count(*) FROM (SELECT DISTINCT * FROM pregnancies)), 16,
       (SELECT count(*) FROM pregnancies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pregnancies))
UNION ALL
SELECT 3, 'content_deduped',
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (caseid, midx) FROM p)), 16,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pregnancies))
         - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (caseid, midx) FROM p))"""

COLUMN_PROFILE_SQL = """
SELECT column_name, count(DISTINCT v) AS distinct_values, count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(DISTINCT v) <= 9 AS categorical
FROM (SELECT """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in DWELLING_PROFILE_COLUMNS) + """
      FROM dwellings) UNPIVOT INCLUDE NULLS (v FOR column_name IN (""" + ", ".join(
    DWELLING_PROFILE_COLUMNS) + """)) u
GROUP BY 1"""

IMPUTE_ADAPTIVE_SQL = """
WITH u AS (SELECT column_name, v FROM (UNPIVOT (SELECT """ + ", ".join(
    f"{c}::DOUBLE AS {c}" for c in DWELLING_PROFILE_COLUMNS) + """ FROM dwellings)
      ON COLUMNS(*) INTO NAME column_name VALUE v)),
s AS (SELECT column_name, count(DISTINCT v) AS k, median(v) AS med,
             arg_max(v, (cnt, -v)) AS mode
      FROM (SELECT column_name, v, count(*) OVER (PARTITION BY column_name, v) AS cnt FROM u) GROUP BY 1),
z AS (SELECT """ + " UNION ALL SELECT ".join(
    f"'{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS imputed_cells FROM dwellings"
    for c in DWELLING_PROFILE_COLUMNS) + """)
SELECT z.column_name, coalesce(s.k, 0) <= 9 AS categorical,
       coalesce(CASE WHEN coalesce(s.k, 0) <= 9 THEN s.mode ELSE s.med END, 0.0) AS fill_value,
       z.imputed_cells
FROM z LEFT JOIN s ON s.column_name = z.column_name"""


def resolved_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (stripped hhid, anio): the latest interview wins."""
    h = read_table(spark, data_dir, "households", HOUSEHOLD_COLUMNS)
    h = h.withColumn("hhid", strip_text("hhid"))
    return latest_version(h, ["hhid", "anio"],
                          [F.col(c) for c in HOUSEHOLD_VERSION_ORDER])


def provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dimension: a fixed list (about 200 rows) that does not grow with the survey."""
    return read_table(spark, data_dir, "provinces", PROVINCE_COLUMNS)


def low_weight_by_province_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of low-weight births and mean household-to-capital distance, by province and wave."""
    b = births_with_sex(spark, data_dir).select("id_hogar", "anio", "low")
    h = (resolved_households(spark, data_dir)
         .select(F.col("hhid").alias("id_hogar"), "anio",
                 province_code("ubigeo").alias("ubigeo_prov"), "latitudy", "longitudx"))
    p = provinces(spark, data_dir).select(F.col("inei").alias("ubigeo_prov"), "latitude", "longitude")
    # One row per province: broadcast once its row count is checked.
    j = join_small(b.join(h, ["id_hogar", "anio"]), p, "ubigeo_prov")
    dist = great_circle_km("latitudy", "longitudx", "latitude", "longitude")
    return j.groupBy("ubigeo_prov", "anio").agg(
        F.count(F.lit(1)).alias("births"), F.avg("low").alias("low_weight_rate"),
        F.avg(dist).alias("mean_distance_km"))


def low_weight_by_wealth_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-weight rate by the mother's wealth quintile and wave (null quintile kept)."""
    b = births_with_sex(spark, data_dir).select("caseid", "anio", "low")
    w = (read_table(spark, data_dir, "women", ["caseid", "anio", "v190"])
         .withColumn("caseid", strip_text("caseid")).dropDuplicates(["caseid", "anio"])
         .withColumnRenamed("v190", "quintile"))
    return (b.join(w, ["caseid", "anio"], "left").groupBy("anio", "quintile").agg(
        F.count(F.lit(1)).alias("births"), F.sum("low").cast("long").alias("low_weight"))
        .withColumn("rate", F.col("low_weight") / F.col("births")))


def prenatal_band(c: str = "m14"):
    v = F.col(c)
    return (F.when(v.isNull() | (v == 98), "unknown").when(v == 0, "0")
            .when(v <= 3, "1-3").when(v <= 7, "4-7").otherwise("8+"))


def prenatal_visits_vs_low_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-weight rate by band of prenatal visits, all waves together."""
    b = births_with_sex(spark, data_dir)
    return (b.groupBy(prenatal_band().alias("band")).agg(
        F.count(F.lit(1)).alias("births"), F.sum("low").cast("long").alias("low_weight"))
        .withColumn("rate", F.col("low_weight") / F.col("births")))


def household_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_table(spark, data_dir, "households", ["hhid", "anio", "hv024"])
    return (h.withColumn("hhid", strip_text("hhid"))
            .groupBy("hhid", "anio").agg(F.max("hv024").alias("region")))


def anaemia_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anaemia prevalence among measured children under five, by department and wave."""
    m = (read_table(spark, data_dir, "member_health", ["hhid", "hvidx", "anio", "hc57"])
         .filter(F.col("hc57").isNotNull())
         .dropDuplicates(["hhid", "hvidx", "anio"])
         .withColumn("hhid", strip_text("hhid")))
    j = m.join(household_regions(spark, data_dir), ["hhid", "anio"], "left")
    return (j.groupBy("anio", "region").agg(
        F.count(F.lit(1)).alias("children"),
        F.sum(F.col("hc57").isin(1, 2, 3).cast("long")).alias("anaemic"))
        .withColumn("prevalence", F.col("anaemic") / F.col("children")))


def program_coverage_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of households receiving each social programme, by wealth quintile and wave."""
    s = (read_table(spark, data_dir, "social_programs", ["hhid", *SOCIAL_PROGRAMS, "anio"])
         .dropDuplicates(["hhid", "anio"]))
    flags = build_social_programs(s)
    d = (read_table(spark, data_dir, "dwellings", ["hhid", "anio", "hv270"])
         .dropDuplicates(["hhid", "anio"])
         .select(strip_text("hhid").alias("id_hogar"), "anio", F.col("hv270").alias("quintile")))
    j = flags.join(d, ["id_hogar", "anio"])
    long = j.unpivot(["id_hogar", "anio", "quintile"], list(SOCIAL_PROGRAMS.values()),
                     "programme", "flag")
    return (long.groupBy("anio", "quintile", "programme").agg(
        F.count(F.lit(1)).alias("households"), F.sum("flag").cast("long").alias("beneficiaries"))
        .withColumn("share", F.col("beneficiaries") / F.col("households")))


def household_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, heads, spouses and eligible women per household, flagging roster issues."""
    m = (read_table(spark, data_dir, "hh_members", ["hhid", "hvidx", "anio", "hv101", "hv104", "hv105"])
         .dropDuplicates(["hhid", "hvidx", "anio"]))
    agg = m.groupBy(strip_text("hhid").alias("hhid"), "anio").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("hv101") == 1).alias("heads"),
        F.count_if(F.col("hv101") == 2).alias("spouses"),
        F.count_if((F.col("hv104") == 2) & F.col("hv105").between(15, 49)).alias("eligible_women"))
    issue = (F.when(F.col("heads") == 0, "no_head").when(F.col("heads") > 1, "multiple_heads")
             .when(F.col("spouses") > 1, "multiple_spouses").otherwise("ok"))
    return agg.withColumn("issue", issue)


def dedupe_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pregnancy record counts before and after each cleaning stage."""
    raw = read_table(spark, data_dir, "pregnancies")
    ncols = len(raw.columns)
    distinct = raw.distinct()
    stripped = raw.withColumn("caseid", strip_text("caseid"))
    content = content_dedupe(stripped, ["caseid", "midx"])
    counts = (raw.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(1))
              .unionByName(distinct.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(2)))
              .unionByName(content.agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(3))))
    names = F.when(F.col("stage") == 1, "raw").when(F.col("stage") == 2, "exact_repeats_removed") \
        .otherwise("content_deduped")
    prev = F.lag("n").over(Window.orderBy("stage"))
    return counts.select(F.col("stage").cast("int"), names.alias("name"), F.col("n").alias("rows"),
                         F.lit(ncols).alias("columns"),
                         F.coalesce(prev - F.col("n"), F.lit(0)).cast("long").alias("removed"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values, null count and categorical flag for each dwelling column."""
    d = read_table(spark, data_dir, "dwellings", DWELLING_PROFILE_COLUMNS)
    return profile_columns(d).select("column_name", "distinct_values", "null_count", "categorical")


def impute_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value of each dwelling column: mode if categorical, else median, 0 if empty."""
    d = read_table(spark, data_dir, "dwellings", DWELLING_PROFILE_COLUMNS)
    return adaptive_fills(d).select("column_name", "categorical", "fill_value", "imputed_cells")


def encode_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for the social-programme text answers, with the encoding kind."""
    s = spark.read.parquet(f"{data_dir.rstrip('/')}/social_programs.parquet")
    cols = list(SOCIAL_PROGRAMS)
    s = s.select(*cols, F.col("_metadata.file_path").alias("_file"),
                 F.col("_metadata.row_index").alias("_row"))
    return text_encodings(s, cols, ["_file", "_row"])


def households_by_district_approx(spark: SparkSession, data_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Approximate distinct households per district and wave (HyperLogLog++)."""
    h = read_table(spark, data_dir, "households", ["hhid", "ubigeo", "anio"])
    h = h.select("anio", strip_text("ubigeo").alias("ubigeo"), strip_text("hhid").alias("hhid"))
    return (h.filter(F.col("ubigeo").isNotNull() & (F.col("ubigeo") != ""))
            .groupBy("anio", "ubigeo")
            .agg(F.approx_count_distinct("hhid", rsd).cast("long").alias("households_approx")))


def birth_weight_quantiles_approx(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th birth-weight percentiles per wave (rank error 1/accuracy)."""
    p = (read_table(spark, data_dir, "pregnancies", ["caseid", "midx", "anio", "m19"])
         .filter(F.col("m19").isNotNull() & (F.col("m19") < 9000))
         .dropDuplicates(["caseid", "midx", "anio"]))
    q = F.percentile_approx("m19", [0.1, 0.5, 0.9], accuracy)
    return (p.groupBy("anio").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("anio", "n", F.col("_q")[0].cast("double").alias("p10"),
                    F.col("_q")[1].cast("double").alias("p50"),
                    F.col("_q")[2].cast("double").alias("p90")))

