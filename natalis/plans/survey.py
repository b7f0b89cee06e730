"""Assembling survey tables: keys, roles, decoding, deduplication and geography.

:func:`birth_table` joins nine modules into one decoded row per birth, per wave;
:func:`master_table` stacks the waves, removes cross-wave duplicates, attaches
province indicators and adds the household-to-capital distance. The smaller
jobs expose each step on its own.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.codes import (BIRTH_TABLE_DECODES, COOKING_FUEL_LABELS,
                                     DELIVERY_PLACE_LABELS, EDUCATION_LABELS, ETHNICITY_LABELS,
                                     FLOOR_LABELS, LANGUAGE_LABELS, ROOF_LABELS, TOILET_LABELS,
                                     WALL_LABELS, WATER_SOURCE_LABELS, decode)
from natalis.functions.geo import great_circle_km
from natalis.functions.labels import low_weight
from natalis.functions.text import parent_key, province_code, strip_text
from natalis.operators.dedupe import content_dedupe, keep_first, latest_version
from natalis.operators.relational import join_small, presence_flag
from natalis.plans.indicators import (HOUSEHOLD_COLUMNS, HOUSEHOLD_VERSION_ORDER,
                                      PROVINCE_COLUMNS, provinces)
from natalis.plans.modules import ROSTER_MEMBER, build_household_roster, build_module
from natalis.sources.tables import read_table

ID_COLUMNS = ["id_hogar", "id_miembro_hogar", "id_cuestionario_mujer", "id_nacimiento"]
# Compared-out columns of the three dedupe passes.
WAVE_DEDUPE_IGNORE = [*ID_COLUMNS, "ubigeo"]
STACK_DEDUPE_IGNORE = [*ID_COLUMNS, "ubigeo", "anio", "latitud", "longitud"]

# Column-name patterns of post-birth information that would leak the outcome.
LEAK_PATTERNS = [
    r"^bebe_",
    r"^edad_nino",
    r"^educacion_nino",
    r"^vacuna_",
    r"_bebe$",
    r"^dieta_nino",
    r"^dx_anemia_bebe",
    r"_cred$",
    r"_jarabe_",
    r"complicacion_",
    "lugar_parto",
    "parto_fue_cesarea",
    "consumio_micronutrientes_ult_7_dias",
    "tuvo_diarrea_ult_2_semanas",
    "tuvo_fiebre_ult_2_semanas",
    "tuvo_tos_ult_2_semanas",
    "tomo_suplemento_hierro",
    "hogar_beneficiario_beca18",
    "mujer_actualmente_embarazada",
]

LOAD_PROVINCES_SQL = """
SELECT inei AS ubigeo_prov, departamento, macroregion_inei, pob_densidad_2020, latitude, longitude,
       indice_densidad_estado, indice_vulnerabilidad_alimentaria, idh_2019, pct_pobreza_total,
       pct_pobreza_extrema
FROM provinces"""

HOUSEHOLD_PROVINCE_CONTEXT_SQL = r"""
WITH h AS (SELECT regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS id_hogar, anio,
                  regexp_replace(ubigeo, '^\s+|\s+$', '', 'g') AS u, latitudy, longitudx
           FROM households)
SELECT h.id_hogar, h.anio, p.inei AS ubigeo_prov, p.departamento, p.macroregion_inei,
       CASE WHEN h.latitudy IS NULL OR h.longitudx IS NULL OR p.latitude IS NULL OR p.longitude IS NULL
              OR NOT isfinite(h.latitudy) OR NOT isfinite(h.longitudx)
              OR abs(h.latitudy) > 90 OR abs(p.latitude) > 90 THEN NULL
            ELSE 6371.009 * atan2(
              sqrt(pow(cos(radians(p.latitude)) * sin(radians(p.longitude - h.longitudx)), 2)
                   + pow(cos(radians(h.latitudy)) * sin(radians(p.latitude))
                         - sin(radians(h.latitudy)) * cos(radians(p.latitude))
                           * cos(radians(p.longitude - h.longitudx)), 2)),
              sin(radians(h.latitudy)) * sin(radians(p.latitude))
              + cos(radians(h.latitudy)) * cos(radians(p.latitude))
                * cos(radians(p.longitude - h.longitudx))) END AS distance_km_capital_province
FROM h JOIN provinces p ON length(h.u) >= 2 AND p.inei = substr(h.u, 1, length(h.u) - 2) || '00'"""

LOW_WEIGHT_LABEL_SQL = r"""
WITH b AS (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid, bidx, anio, b4
           FROM births)
SELECT regexp_replace(p.caseid, '^\s+|\s+$', '', 'g') AS id_cuestionario_mujer,
       p.midx AS id_nacimiento, p.anio, b.b4 AS sexo_bebe, p.m19 AS peso_bebe_nacimiento_gr,
       CASE WHEN p.m19 IS NULL THEN NULL
            WHEN p.m19 < CASE WHEN b.b4 = 1 THEN 2500 ELSE 2400 END THEN 1 ELSE 0 END AS bajo_peso
FROM pregnancies p LEFT JOIN b ON b.caseid = regexp_replace(p.caseid, '^\s+|\s+$', '', 'g')
  AND b.bidx = p.midx AND b.anio = p.anio"""

HEAD_SPOUSE_ROLES_SQL = r"""
WITH m AS (SELECT regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS hhid, anio, hv101, hv105, hv109
           FROM hh_members),
b AS (SELECT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS c, bidx, anio FROM births)
SELECT b.c AS id_cuestionario_mujer, b.bidx AS id_nacimiento, b.anio, substr(b.c, 1, 9) AS id_hogar,
       h.hv105 AS edad_padre, h.hv109 AS educacion_padre, s.hv105 AS edad_madre,
       s.hv109 AS educacion_madre
FROM b LEFT JOIN (SELECT * FROM m WHERE hv101 = 1) h ON h.hhid = substr(b.c, 1, 9) AND h.anio = b.anio
LEFT JOIN (SELECT * FROM m WHERE hv101 = 2) s ON s.hhid = substr(b.c, 1, 9) AND s.anio = b.anio"""

CALENDAR_PRESENCE_FLAG_SQL = r"""
WITH k AS (SELECT DISTINCT regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS c, anio FROM birth_calendar)
SELECT regexp_replace(w.caseid, '^\s+|\s+$', '', 'g') AS id_cuestionario_mujer, w.anio,
       CASE WHEN k.c IS NULL THEN 0 ELSE 1 END AS tiene_calendario
FROM women w LEFT JOIN k ON k.c = regexp_replace(w.caseid, '^\s+|\s+$', '', 'g') AND k.anio = w.anio"""

CONTENT_DEDUPE_SQL = r"""
WITH p AS (SELECT * REPLACE (regexp_replace(caseid, '^\s+|\s+$', '', 'g') AS caseid) FROM pregnancies)
SELECT arg_min(caseid, (caseid, midx)) AS caseid, arg_min(midx, (caseid, midx)) AS midx,
       m14, m15, m17, m19, m45, m70, s413, s426gb, s427da, q1422a_a, q1422a_b, q1422a_c, q1422a_d, anio
FROM p GROUP BY ALL"""

LATEST_HOUSEHOLD_VERSION_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT * REPLACE (regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS hhid),
         row_number() OVER (PARTITION BY regexp_replace(hhid, '^\s+|\s+$', '', 'g'), anio
                            ORDER BY hv007 DESC, hv006 DESC, hv016 DESC, hv005 DESC,
                                     latitudy DESC NULLS LAST, hv001 DESC, hv002 DESC,
                                     hv024 DESC, hv025 DESC, hv040 DESC, ubigeo DESC,
                                     longitudx DESC NULLS LAST) AS rn
  FROM households) WHERE rn = 1"""

DECODE_EDUCATION_LEVELS_SQL = r"""
SELECT regexp_replace(hhid, '^\s+|\s+$', '', 'g') AS id_hogar,
       regexp_replace(hvidx, '^\s+|\s+$', '', 'g') AS id_miembro_hogar, anio,
       CASE hv109 WHEN 0 THEN 'Sin educación' WHEN 1 THEN 'Primaria' WHEN 2 THEN 'Secundaria'
                  WHEN 3 THEN 'Superior' WHEN 4 THEN 'Superior' WHEN 5 THEN 'Superior'
                  ELSE CAST(hv109 AS VARCHAR) END AS nivel_educativo
FROM hh_members"""


def load_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dimension keyed by ``ubigeo_prov`` (inei, leading zeros kept)."""
    p = provinces(spark, data_dir)
    return p.select(F.col("inei").alias("ubigeo_prov"), *PROVINCE_COLUMNS[1:])


def household_province_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household row with its province's names and the distance to the capital."""
    h = read_table(spark, data_dir, "households", ["hhid", "anio", "ubigeo", "latitudy", "longitudx"])
    h = h.select(strip_text("hhid").alias("id_hogar"), "anio",
                 province_code("ubigeo").alias("ubigeo_prov"), "latitudy", "longitudx")
    p = load_provinces(spark, data_dir).select("ubigeo_prov", "departamento", "macroregion_inei",
                                                "latitude", "longitude")
    # One row per province: broadcast once its row count is checked.
    j = join_small(h, p, "ubigeo_prov")
    return j.select("id_hogar", "anio", "ubigeo_prov", "departamento", "macroregion_inei",
                    great_circle_km("latitudy", "longitudx", "latitude", "longitude")
                    .alias("distance_km_capital_province"))


def low_weight_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pregnancy row with the child's sex and the sex-specific low-weight label."""
    p = read_table(spark, data_dir, "pregnancies", ["caseid", "midx", "anio", "m19"])
    b = (read_table(spark, data_dir, "births", ["caseid", "bidx", "anio", "b4"])
         .withColumn("caseid", strip_text("caseid")).dropDuplicates(["caseid", "bidx", "anio"])
         .withColumnRenamed("bidx", "midx"))
    j = p.withColumn("caseid", strip_text("caseid")).join(b, ["caseid", "midx", "anio"], "left")
    return j.select(F.col("caseid").alias("id_cuestionario_mujer"),
                    F.col("midx").alias("id_nacimiento"), "anio", F.col("b4").alias("sexo_bebe"),
                    F.col("m19").alias("peso_bebe_nacimiento_gr"),
                    low_weight("m19", "b4").alias("bajo_peso"))


def head_spouse_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each birth with the head (as father) and the head's spouse (as mother)."""
    m = read_table(spark, data_dir, "hh_members", ["hhid", "anio", "hv101", "hv105", "hv109"])
    m = m.withColumn("id_hogar", strip_text("hhid"))
    head = m.filter(F.col("hv101") == 1).select(
        "id_hogar", "anio", F.col("hv105").alias("edad_padre"), F.col("hv109").alias("educacion_padre"))
    spouse = m.filter(F.col("hv101") == 2).select(
        "id_hogar", "anio", F.col("hv105").alias("edad_madre"), F.col("hv109").alias("educacion_madre"))
    b = read_table(spark, data_dir, "births", ["caseid", "bidx", "anio"])
    b = b.select(strip_text("caseid").alias("id_cuestionario_mujer"),
                 F.col("bidx").alias("id_nacimiento"), "anio",
                 parent_key("caseid").alias("id_hogar"))
    j = b.join(head, ["id_hogar", "anio"], "left").join(spouse, ["id_hogar", "anio"], "left")
    return j.select("id_cuestionario_mujer", "id_nacimiento", "anio", "id_hogar", "edad_padre",
                    "educacion_padre", "edad_madre", "educacion_madre")


def calendar_presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interviewed woman with 1 if she has any reproductive-calendar row, else 0."""
    w = read_table(spark, data_dir, "women", ["caseid", "anio"])
    w = w.select(strip_text("caseid").alias("id_cuestionario_mujer"), "anio")
    k = read_table(spark, data_dir, "birth_calendar", ["caseid", "anio"])
    k = k.select(strip_text("caseid").alias("id_cuestionario_mujer"), "anio")
    return presence_flag(w, k, ["id_cuestionario_mujer", "anio"], "tiene_calendario")


def content_dedupe_pregnancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pregnancy records equal apart from their ids merged; the smallest ids kept."""
    p = read_table(spark, data_dir, "pregnancies")
    p = p.withColumn("caseid", strip_text("caseid"))
    return content_dedupe(p, ["caseid", "midx"], ["caseid", "midx"])


def latest_household_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per household and wave: latest interview, then larger weight and latitude."""
    h = read_table(spark, data_dir, "households", HOUSEHOLD_COLUMNS)
    h = h.withColumn("hhid", strip_text("hhid"))
    return latest_version(h, ["hhid", "anio"], HOUSEHOLD_VERSION_ORDER)


def decode_education_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster education codes as readable labels; unmapped codes kept as text."""
    m = read_table(spark, data_dir, "hh_members", ["hhid", "hvidx", "anio", "hv109"])
    return m.select(strip_text("hhid").alias("id_hogar"),
                    strip_text("hvidx").alias("id_miembro_hogar"), "anio",
                    decode("hv109", EDUCATION_LABELS).alias("nivel_educativo"))


# Raw coded columns and their labels, per source table.
SURVEY_CODE_COLUMNS = {
    "hh_members": {"hv109": EDUCATION_LABELS},
    "dwellings": {"hv201": WATER_SOURCE_LABELS, "hv205": TOILET_LABELS, "hv213": FLOOR_LABELS,
                  "hv226": COOKING_FUEL_LABELS, "hv214": WALL_LABELS, "hv215": ROOF_LABELS},
    "women": {"s119d": ETHNICITY_LABELS, "s119": LANGUAGE_LABELS},
    "pregnancies": {"m15": DELIVERY_PLACE_LABELS},
}
_RECORD_ID = {"hh_members": ["hhid", "hvidx"], "dwellings": ["hhid"], "women": ["caseid"],
              "pregnancies": ["caseid", "midx"]}


def decode_survey_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coded cell of the decoded columns, in long form.

    Columns: table_name, record_id (stripped ids joined by '|'), anio, column_name,
    code, label. Unmapped codes pass as text; missing codes keep a null label.
    """
    parts = []
    for table, cols in SURVEY_CODE_COLUMNS.items():
        ids = _RECORD_ID[table]
        t = read_table(spark, data_dir, table, [*ids, "anio", *cols])
        rid = F.concat_ws("|", *[strip_text(F.col(c).cast("string")) for c in ids])
        wide = t.select(rid.alias("record_id"), "anio",
                        *[F.struct(F.col(c).cast("int").alias("code"),
                                   decode(c, labels).alias("label")).alias(c)
                          for c, labels in cols.items()])
        long = wide.unpivot(["record_id", "anio"], list(cols), "column_name", "cell")
        parts.append(long.select(F.lit(table).alias("table_name"), "record_id", "anio",
                                 "column_name", F.col("cell.code").alias("code"),
                                 F.col("cell.label").alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Table -> (id columns compared after stripping, key columns, parent table).
KEYED_TABLES = {
    "households": (["hhid"], ["hhid", "anio"], None),
    "dwellings": (["hhid"], ["hhid", "anio"], "households"),
    "hh_members": (["hhid", "hvidx"], ["hhid", "hvidx", "anio"], "households"),
    "women": (["caseid", "hhid"], ["caseid", "anio"], "households"),
    "births": (["caseid"], ["caseid", "bidx", "anio"], "women"),
    "pregnancies": (["caseid"], ["caseid", "midx", "anio"], "women"),
    "child_health": (["caseid"], ["caseid", "hidx", "anio"], "women"),
    "domestic_violence": (["caseid"], ["caseid", "anio"], "women"),
    "social_programs": (["hhid"], ["hhid", "anio"], "households"),
    "birth_calendar": (["caseid"], ["caseid", "vcol", "anio"], "women"),
    "member_health": (["hhid", "hvidx"], ["hhid", "hvidx", "anio"], "households"),
}


def row_fingerprint(columns: list[str]) -> list:
    """Two hashes of a whole row by different algorithms (96 bits together).

    Each column is hashed with its null flag, so a null moving between columns
    changes the hash; identical rows always share the fingerprint.
    """
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*parts).alias("_fp64"), F.hash(*parts).alias("_fp32")]


def _key_report(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    ids, key, parent = KEYED_TABLES[table]
    t = read_table(spark, data_dir, table)
    for c in ids:
        t = t.withColumn(c, strip_text(c))
    pkey = None if parent is None else (["hhid", "anio"] if parent == "households"
                                        else ["caseid", "anio"])
    kept = list(dict.fromkeys([*key, *(pkey or [])]))
    # Exact repeats are rows equal in every column: group by the key columns and a
    # fingerprint of the whole row instead of shuffling every column.
    contents = (t.select(*kept, *row_fingerprint(t.columns))
                .groupBy(*kept, "_fp64", "_fp32").agg(F.count(F.lit(1)).alias("_n")))
    per_key = contents.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"),
                                          F.sum("_n").alias("_rows"))
    base = per_key.groupBy("anio").agg(
        F.sum("_rows").alias("rows"), F.sum("_versions").alias("_distinct"),
        F.count_if(F.col("_versions") >= 2).alias("key_conflicts"))
    if parent is None:
        orphans = base.select("anio", F.lit(0).cast("long").alias("orphans"))
    else:
        pt = read_table(spark, data_dir, parent, pkey)
        pt = pt.withColumn(pkey[0], strip_text(pkey[0])).distinct()
        orphan_rows = contents.withColumnRenamed("_n", "_rows").join(pt, pkey, "left_anti")
        orphans = orphan_rows.groupBy("anio").agg(F.sum("_rows").alias("orphans"))
    out = base.join(orphans, "anio", "left")
    return out.select(F.lit(table).alias("table_name"), "anio", F.col("rows").cast("long"),
                      (F.col("rows") - F.col("_distinct")).cast("long").alias("exact_repeats"),
                      F.col("key_conflicts").cast("long"),
                      F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans"))


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats, conflicting key repeats and orphans per table and wave."""
    parts = [_key_report(spark, data_dir, t) for t in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def leaking_columns(names: list[str]) -> list[str]:
    return [n for n in names if any(re.search(p, n) for p in LEAK_PATTERNS)]


def drop_leaking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column of the birth, pregnancy, child-health and programme modules,
    whether the leak patterns drop it before modelling."""
    names: list[str] = []
    for m in ("module_birth_history", "module_pregnancy_delivery", "module_child_health",
              "module_social_programs"):
        for c in build_module(spark, data_dir, m).columns:
            if c not in names:
                names.append(c)
    df = spark.createDataFrame([(n,) for n in names], "column_name string")
    pattern = "|".join(f"(?:{p})" for p in LEAK_PATTERNS)
    return df.select("column_name", F.col("column_name").rlike(pattern).alias("dropped"))


# ---------------------------------------------------------------- birth and master tables

PREGNANCY_IN_BIRTH_TABLE = ["controles_prenatales_num", "lugar_parto", "parto_fue_cesarea",
                            "consumio_suplemento_hierro_embarazo",
                            "bebe_tuvo_control_medico_1er_mes", "peso_bebe_nacimiento_gr",
                            "madre_afiliada_sis_embarazo", "complicacion_parto_sangrado_excesivo",
                            "complicacion_postparto_sangrado_intenso"]
MOTHER_DROPPED = ["edad_mujer", "area_residencia_mujer", "nivel_educativo_mujer", "religion_mujer"]


def birth_table_from_modules(mods: dict[str, DataFrame], weight_scale: float = 1000.0) -> DataFrame:
    """Nine modules -> one decoded row per birth (all waves at once, ``anio`` in every key).

    The selective inner joins (pregnancy, child health, woman, union, violence,
    programmes) run before the lookups (child, head, spouse, dwelling); since
    every inner-join key comes from the birth side, the order does not change the
    result, only how much data the later joins move.
    """
    woman, birth = ["id_cuestionario_mujer", "id_hogar", "anio"], \
        ["id_cuestionario_mujer", "id_hogar", "id_nacimiento", "anio"]
    roster = mods["module_household_roster"]
    births = mods["module_birth_history"]
    preg = mods["module_pregnancy_delivery"].select(*birth, *PREGNANCY_IN_BIRTH_TABLE)
    child = mods["module_child_health"]
    mother = (mods["module_woman_background"].drop(*MOTHER_DROPPED)
              .withColumnRenamed("etnicidad_mujer", "etnicidad_madre")
              .withColumnRenamed("idioma_materno", "idioma_madre")
              .dropDuplicates(["id_cuestionario_mujer", "anio"]))
    union = mods["module_union_autonomy"].dropDuplicates(["id_cuestionario_mujer", "anio"])
    violence = mods["module_domestic_violence"].dropDuplicates(["id_cuestionario_mujer", "anio"])
    programs = mods["module_social_programs"].dropDuplicates(["id_hogar", "anio"])
    dwelling = mods["module_dwelling"].drop("edad_jefe_hogar").dropDuplicates(["id_hogar", "anio"])

    # One row per member, one head and one spouse (the first listed) per household.
    roster = keep_first(roster, ["id_hogar", "id_miembro_hogar", "anio"],
                        [c for c in roster.columns if c not in ("id_hogar", "id_miembro_hogar", "anio")])
    listed = [F.length("id_miembro_hogar"), F.col("id_miembro_hogar")]
    kid = roster.select("id_hogar", "id_miembro_hogar", "anio",
                        F.col("edad_anios").alias("edad_nino"),
                        F.col("nivel_educativo").alias("educacion_nino"))
    father = keep_first(roster.filter(F.col("parentesco_jefe_hogar") == 1), ["id_hogar", "anio"], listed).select(
        "id_hogar", "anio", F.col("edad_anios").alias("edad_padre"),
        F.col("nivel_educativo").alias("educacion_padre"), "ubigeo", "latitud", "longitud",
        "altitud_metros")
    spouse = keep_first(roster.filter(F.col("parentesco_jefe_hogar") == 2), ["id_hogar", "anio"], listed).select(
        "id_hogar", "anio", F.col("edad_anios").alias("edad_madre"),
        F.col("nivel_educativo").alias("educacion_madre"))

    j = (births.join(preg, birth).join(child, birth).join(mother, woman).join(union, woman)
         .join(violence, woman).join(programs, ["id_hogar", "anio"])
         .join(kid, ["id_hogar", "id_miembro_hogar", "anio"], "left")
         .join(father, ["id_hogar", "anio"], "left")
         .join(spouse, ["id_hogar", "anio"], "left")
         .join(dwelling, ["id_hogar", "anio"], "left"))
    j = j.withColumn("peso_bebe_nacimiento_gr", F.col("peso_bebe_nacimiento_gr") / weight_scale)
    for c, labels in BIRTH_TABLE_DECODES.items():
        j = j.withColumn(c, decode(c, labels))
    order = [F.col(c) for c in WAVE_DEDUPE_IGNORE]
    return content_dedupe(j, WAVE_DEDUPE_IGNORE, order)


def load_modules(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    names = ["module_household_roster", "module_dwelling", "module_woman_background",
             "module_birth_history", "module_pregnancy_delivery", "module_child_health",
             "module_union_autonomy", "module_domestic_violence", "module_social_programs"]
    mods = {n: build_module(spark, data_dir, n) for n in names}
    # A revisited household counts as it was at its latest interview.
    members = read_table(spark, data_dir, "hh_members", ["hhid", "hvidx", *ROSTER_MEMBER, "anio"])
    mods["module_household_roster"] = build_household_roster(members, latest_household_version(spark, data_dir))
    return mods


def birth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded row per birth and wave (96 columns), content-deduped within each wave."""
    return birth_table_from_modules(load_modules(spark, data_dir))


def master_from_births(births: DataFrame, prov: DataFrame) -> DataFrame:
    """Stacked births, deduped across waves (newest wave wins), with province data and distance."""
    content = [c for c in births.columns if c not in STACK_DEDUPE_IGNORE]
    # keep_first takes the smallest order struct; negate the wave so the newest sorts first.
    order = [-F.col("anio"), *[F.col(c) for c in ID_COLUMNS], F.col("ubigeo"),
             F.col("latitud"), F.col("longitud")]
    deduped = keep_first(births, content, order)
    p = prov.select(F.col("inei").alias("_prov"), *[c for c in PROVINCE_COLUMNS[1:]])
    # One row per province: broadcast once its row count is checked.
    j = join_small(deduped.withColumn("_prov", province_code("ubigeo")), p, "_prov").drop("_prov")
    return j.withColumn("distance_km_capital_province",
                        great_circle_km("latitud", "longitud", "latitude", "longitude"))


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All waves' births (107 columns): deduped across waves, with province indicators."""
    return master_from_births(birth_table(spark, data_dir), provinces(spark, data_dir))


def _key_report_sql(table: str) -> str:
    ids, key, parent = KEYED_TABLES[table]
    strip = ", ".join(f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS {c}" for c in ids)
    keys = ", ".join(key)
    if parent is None:
        orphans = "SELECT anio, 0 AS orphans FROM c GROUP BY anio"
    else:
        pk = "hhid" if parent == "households" else "caseid"
        orphans = (f"SELECT anio, sum(_n) AS orphans FROM c WHERE NOT EXISTS (SELECT 1 FROM {parent} p "
                   f"WHERE regexp_replace(p.{pk}, '^\\s+|\\s+$', '', 'g') = c.{pk} AND p.anio = c.anio) "
                   f"GROUP BY anio")
    return f"""SELECT * FROM (
  WITH s AS (SELECT * REPLACE ({strip}) FROM {table}),
  c AS (SELECT *, count(*) AS _n FROM s GROUP BY ALL),
  k AS (SELECT {keys}, count(*) AS v, sum(_n) AS r FROM c GROUP BY {keys}),
  o AS ({orphans})
  SELECT '{table}' AS table_name, k.anio, sum(r)::BIGINT AS rows, (sum(r) - sum(v))::BIGINT AS exact_repeats,
         count(*) FILTER (WHERE v >= 2) AS key_conflicts, coalesce(max(o.orphans), 0)::BIGINT AS orphans
  FROM k LEFT JOIN o ON o.anio = k.anio GROUP BY k.anio)"""


KEY_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_key_report_sql(t) for t in KEYED_TABLES)
