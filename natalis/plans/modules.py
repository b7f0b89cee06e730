"""The thirteen survey module tables, rebuilt from the raw recode tables.

Each module renames coded variables to readable names, strips the padded ids
and derives the household id where the source only has the woman's case id.
A builder takes DataFrames and returns the module; the job of the same name
reads the tables (failing on a missing required column), builds the module,
writes it partitioned by wave to the shared work folder and returns it.

Grain and keys: household modules are keyed by (id_hogar, anio), member modules
by (id_hogar, id_miembro_hogar, anio), woman modules by
(id_cuestionario_mujer, anio) and birth modules by
(id_cuestionario_mujer, id_nacimiento, anio). Every join includes ``anio``
because ids are reused across waves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.flags import option_flag, yes_flag
from natalis.functions.text import blank_to_null, parent_key, strip_text
from natalis.operators.relational import presence_flag
from natalis.sources.sinks import materialize
from natalis.sources.tables import read_table

# Raw code -> readable column, per module, in output order.
ROSTER_MEMBER = {"hv101": "parentesco_jefe_hogar", "hv104": "sexo", "hv105": "edad_anios",
                 "hv109": "nivel_educativo", "sh11a": "seguro_essalud", "sh11c": "seguro_sis"}
ROSTER_HOUSEHOLD = {"hv005": "factor_ponderacion_hogar", "hv024": "region",
                    "hv025": "area_residencia", "hv040": "altitud_metros"}
DWELLING = {"hv201": "fuente_agua_beber", "hv205": "tipo_servicio_higienico",
            "hv206": "tiene_electricidad", "hv208": "tiene_tv", "hv209": "tiene_refrigeradora",
            "hv213": "material_piso", "hv214": "material_paredes", "hv215": "material_techo",
            "hv216": "num_habitaciones_dormir", "hv220": "edad_jefe_hogar",
            "hv226": "combustible_cocina", "hv244": "tiene_terreno_agricola",
            "hv246": "tiene_ganado", "hv270": "quintil_riqueza", "hv271": "puntaje_riqueza"}
WOMAN_BACKGROUND = {"v012": "edad_mujer", "v102": "area_residencia_mujer",
                    "v106": "nivel_educativo_mujer", "v130": "religion_mujer",
                    "v157": "frecuencia_lee_periodico", "v158": "frecuencia_escucha_radio",
                    "v159": "frecuencia_ve_tv", "v190": "quintil_riqueza_mujer",
                    "s119": "idioma_materno", "s119d": "etnicidad_mujer", "s239c": "tiene_dni",
                    "q1479e_a": "conoce_sintoma_anemia_cansancio",
                    "q1479f_a": "conoce_alimento_anemia_carnes_rojas"}
BIRTH_HISTORY = {"b4": "sexo_bebe", "b5": "bebe_esta_vivo",
                 "b11": "intervalo_nacimiento_anterior_meses"}
FERTILITY = {"v201": "total_hijos_nacidos", "v212": "edad_mujer_primer_parto",
             "v213": "mujer_actualmente_embarazada", "v302": "mujer_uso_anticonceptivo_alguna_vez"}
PREGNANCY = {"m14": "controles_prenatales_num", "m15": "lugar_parto", "m17": "parto_fue_cesarea",
             "m19": "peso_bebe_nacimiento_gr", "m45": "consumio_suplemento_hierro_embarazo",
             "m70": "bebe_tuvo_control_medico_1er_mes", "s413": "madre_afiliada_sis_embarazo",
             "s426gb": "complicacion_parto_sangrado_excesivo",
             "s427da": "complicacion_postparto_sangrado_intenso",
             "q1422a_a": "se_hizo_prueba_anemia_embarazo", "q1422a_b": "dx_anemia_embarazo",
             "q1422a_c": "recibio_tratamiento_hierro_embarazo",
             "q1422a_d": "cumplio_tratamiento_hierro_embarazo"}
CHILD_HEALTH = {"h1": "tiene_carnet_salud", "h9": "vacuna_sarampion",
                "h11": "tuvo_diarrea_ult_2_semanas", "h22": "tuvo_fiebre_ult_2_semanas",
                "h31": "tuvo_tos_ult_2_semanas", "h42": "tomo_suplemento_hierro",
                "s466": "tuvo_control_cred", "s465ea": "consumio_hierro_jarabe_ult_7_dias",
                "s465eb": "consumio_micronutrientes_ult_7_dias", "q1465ed_cc_b": "dx_anemia_bebe",
                "q1478": "edad_meses_eval_desarrollo"}
MOTHER_MEASURES = {"v437": "madre_peso_kg", "v438": "madre_talla_cm", "v445": "madre_imc",
                   "v456": "madre_hemoglobina_ajustada", "v457": "madre_nivel_anemia",
                   "v414h": "dieta_nino_carnes_ayer", "v414g": "dieta_nino_huevos_ayer"}
UNION_AUTONOMY = {"v501": "estado_civil", "v511": "edad_primera_union", "v602": "deseo_mas_hijos",
                  "v701": "educacion_pareja", "v714": "mujer_trabaja_actualmente",
                  "v739": "quien_decide_gastos_mujer", "v743a": "decision_sobre_su_salud",
                  "v743b": "decision_sobre_compras_grandes",
                  "v744a": "justifica_golpear_si_sale_sin_avisar"}
HIV_KNOWLEDGE = {"v751": "ha_oido_hablar_sida", "v754bp": "conoce_riesgo_relaciones_sexuales",
                 "v754cp": "conoce_uso_condon_previene_sida", "v781": "se_hizo_prueba_vih",
                 "v825": "compraria_alimentos_vendedor_con_vih"}
DOMESTIC_VIOLENCE = {"d101a": "pareja_celoso_si_habla_con_otro_hombre",
                     "d101e": "pareja_insiste_en_saber_donde_va", "d103a": "pareja_la_humilla",
                     "d104": "sufrio_violencia_emocional", "d105a": "sufrio_violencia_fisica_empujon",
                     "d105h": "sufrio_violencia_sexual_forzada", "d121": "padre_golpeo_a_madre"}
WOMEN_MEASURES = {"ha1": "edad_mujer_medicion", "ha2": "peso_kg_mujer", "ha3": "talla_cm_mujer",
                  "ha40": "imc_mujer", "ha53": "hemoglobina_mujer", "ha57": "anemia_nivel_mujer"}
CHILD_MEASURES = {"hc1": "edad_meses_nino", "hc2": "peso_kg_nino", "hc3": "talla_cm_nino",
                  "hc53": "hemoglobina_nino", "hc57": "anemia_nivel_nino"}
DISCIPLINE_WITNESS = {"q1040a": "nino_presente_violencia_empujon",
                      "q1040c": "nino_presente_violencia_golpe_puno"}
ADULT_HEALTH = {"qs102": "dx_hipertension", "qs109": "dx_diabetes", "qs201": "fumo_ultimos_30_dias",
                "qs210": "consumio_alcohol_ultimos_30_dias", "qs700a": "salud_mental_poco_interes",
                "qs700b": "salud_mental_deprimido"}
CHILD_HEALTH_ITEMS = {"qs803": "nino_atendido_por_odontologo",
                      "qs811": "nino_cepilla_dientes_veces_dia", "qs817": "nino_evaluado_de_la_vista",
                      "qs820": "nino_dx_problema_vision", "qs835": "nino_golpeado_por_estudiante"}
SOCIAL_PROGRAMS = {"qh91": "hogar_beneficiario_beca18", "qh93": "hogar_beneficiario_trabaja_peru",
                   "qh95": "hogar_beneficiario_juntos", "qh99": "hogar_beneficiario_pension65",
                   "qh101": "hogar_recibe_vaso_de_leche", "qh103": "hogar_recibe_comedor_popular",
                   "qh106": "hogar_recibe_cuna_mas"}


def renamed(mapping: dict[str, str]) -> list[Column]:
    return [F.col(raw).alias(name) for raw, name in mapping.items()]


def any_present(cols: Sequence[str]) -> Column:
    """True when at least one column is not null (the row came from that file)."""
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNotNull()
    return cond


def _woman_ids() -> list[Column]:
    return [strip_text("caseid").alias("id_cuestionario_mujer")]


# ---------------------------------------------------------------- builders

def build_household_roster(members: DataFrame, households: DataFrame) -> DataFrame:
    m = members.select(strip_text("hhid").alias("id_hogar"),
                       strip_text("hvidx").alias("id_miembro_hogar"),
                       *renamed(ROSTER_MEMBER), "anio")
    h = households.select(strip_text("hhid").alias("id_hogar"),
                          strip_text("hv001").alias("id_conglomerado"),
                          strip_text("hv002").alias("id_vivienda"),
                          *renamed(ROSTER_HOUSEHOLD), strip_text("ubigeo").alias("ubigeo"),
                          F.col("latitudy").alias("latitud"), F.col("longitudx").alias("longitud"),
                          "anio")
    out = m.join(h, ["id_hogar", "anio"], "left")
    return out.select("id_hogar", "id_miembro_hogar", *ROSTER_MEMBER.values(), "id_conglomerado",
                      "id_vivienda", *ROSTER_HOUSEHOLD.values(), "ubigeo", "latitud", "longitud",
                      "anio")


def build_dwelling(dwellings: DataFrame) -> DataFrame:
    return dwellings.select(strip_text("hhid").alias("id_hogar"), *renamed(DWELLING), "anio")


def build_woman_background(women: DataFrame) -> DataFrame:
    return women.select(*_woman_ids(), strip_text("hhid").alias("id_hogar"),
                        *renamed(WOMAN_BACKGROUND), "anio")


def build_birth_history(births: DataFrame, women: DataFrame) -> DataFrame:
    b = births.select(*_woman_ids(), F.col("bidx").alias("id_nacimiento"),
                      *renamed(BIRTH_HISTORY), strip_text("b16").alias("id_miembro_hogar"), "anio")
    w = women.select(*_woman_ids(), *renamed(FERTILITY), "anio")
    out = b.join(w, ["id_cuestionario_mujer", "anio"], "left")
    return out.select("id_cuestionario_mujer", "id_nacimiento", *BIRTH_HISTORY.values(),
                      "id_miembro_hogar", *FERTILITY.values(),
                      parent_key("id_cuestionario_mujer").alias("id_hogar"), "anio")


def build_pregnancy_delivery(pregnancies: DataFrame, weight_scale: float = 1000.0) -> DataFrame:
    """Birth weight is multiplied by ``weight_scale`` here and divided back after joining."""
    cols = [F.col(raw).alias(name) if raw != "m19" else
            (F.col("m19").cast("double") * weight_scale).alias(name)
            for raw, name in PREGNANCY.items()]
    return pregnancies.select(*_woman_ids(), F.col("midx").alias("id_nacimiento"), *cols,
                              parent_key("caseid").alias("id_hogar"), "anio")


def build_child_health(child_health: DataFrame, women: DataFrame) -> DataFrame:
    c = (child_health.filter(any_present(list(CHILD_HEALTH)))
         .select(*_woman_ids(), F.col("hidx").alias("id_nacimiento"), *renamed(CHILD_HEALTH),
                 "anio"))
    w = women.select(*_woman_ids(), *renamed(MOTHER_MEASURES), "anio")
    out = c.join(w, ["id_cuestionario_mujer", "anio"], "left")
    return out.select("id_cuestionario_mujer", "id_nacimiento", *CHILD_HEALTH.values(),
                      *MOTHER_MEASURES.values(),
                      parent_key("id_cuestionario_mujer").alias("id_hogar"), "anio")


def build_union_autonomy(women: DataFrame) -> DataFrame:
    return women.select(*_woman_ids(), *renamed(UNION_AUTONOMY),
                        parent_key("caseid").alias("id_hogar"), "anio")


def build_hiv_calendar(women: DataFrame, calendar: DataFrame | None) -> DataFrame:
    w = (women.filter(any_present(list(HIV_KNOWLEDGE)))
         .select(*_woman_ids(), *renamed(HIV_KNOWLEDGE), "anio"))
    if calendar is None:
        w = (w.withColumn("calendario_num_columna", F.lit(None).cast("int"))
             .withColumn("calendario_data_string", F.lit(None).cast("string")))
    else:
        k = calendar.select(*_woman_ids(), F.col("vcol").alias("calendario_num_columna"),
                            strip_text("vcal").alias("calendario_data_string"), "anio")
        w = w.join(k, ["id_cuestionario_mujer", "anio"], "left")
    return w.select("id_cuestionario_mujer", *HIV_KNOWLEDGE.values(), "calendario_num_columna",
                    "calendario_data_string",
                    parent_key("id_cuestionario_mujer").alias("id_hogar"), "anio")


def build_domestic_violence(violence: DataFrame, sisters: DataFrame | None = None) -> DataFrame:
    """``sisters`` is the optional sisters' mortality file; absent, its flag is 0."""
    d = violence.select(*_woman_ids(), *renamed(DOMESTIC_VIOLENCE), "anio")
    sib = None
    if sisters is not None:
        sib = sisters.select(*_woman_ids(), "anio")
    d = presence_flag(d, sib, ["id_cuestionario_mujer", "anio"], "reporto_mortalidad_hermanas")
    return d.select("id_cuestionario_mujer", *DOMESTIC_VIOLENCE.values(),
                    "reporto_mortalidad_hermanas",
                    parent_key("id_cuestionario_mujer").alias("id_hogar"), "anio")


def _member_module(member_health: DataFrame, blocks: Sequence[dict[str, str]]) -> DataFrame:
    wanted = [raw for b in blocks for raw in b]
    return (member_health.filter(any_present(wanted))
            .select(strip_text("hhid").alias("id_hogar"),
                    strip_text("hvidx").alias("id_miembro_hogar"),
                    *[F.col(raw).alias(name) for b in blocks for raw, name in b.items()], "anio"))


def build_anthropometry(member_health: DataFrame) -> DataFrame:
    return _member_module(member_health, [WOMEN_MEASURES, CHILD_MEASURES])


def build_health_questionnaire(member_health: DataFrame) -> DataFrame:
    return _member_module(member_health, [ADULT_HEALTH, CHILD_HEALTH_ITEMS])


def build_child_discipline(child_health: DataFrame) -> DataFrame:
    present = ["q1036n", "q1037m", "q1037p", "q1040a", "q1040c"]
    return (child_health.filter(any_present(present))
            .select(*_woman_ids(), F.col("hidx").alias("id_nacimiento"),
                    blank_to_null("q1036n").alias("quien_corrige_al_nino"),
                    option_flag("q1037m", "K").alias("disciplina_madre_explica_conducta"),
                    option_flag("q1037p", "E").alias("disciplina_padre_castigo_fisico"),
                    *renamed(DISCIPLINE_WITNESS), parent_key("caseid").alias("id_hogar"), "anio"))


def build_social_programs(programs: DataFrame) -> DataFrame:
    return programs.select(strip_text("hhid").alias("id_hogar"),
                           *[yes_flag(raw).alias(name) for raw, name in SOCIAL_PROGRAMS.items()],
                           "anio")


# ---------------------------------------------------------------- table reads

def _read(spark: SparkSession, d: str, name: str, cols: Sequence[str]) -> DataFrame:
    return read_table(spark, d, name, list(dict.fromkeys(cols)))


def _roster(spark: SparkSession, d: str) -> DataFrame:
    return build_household_roster(
        _read(spark, d, "hh_members", ["hhid", "hvidx", *ROSTER_MEMBER, "anio"]),
        _read(spark, d, "households", ["hhid", "hv001", "hv002", *ROSTER_HOUSEHOLD, "ubigeo",
                                       "latitudy", "longitudx", "anio"]))


def _dwelling(spark: SparkSession, d: str) -> DataFrame:
    return build_dwelling(_read(spark, d, "dwellings", ["hhid", *DWELLING, "anio"]))


def _woman_background(spark: SparkSession, d: str) -> DataFrame:
    return build_woman_background(
        _read(spark, d, "women", ["caseid", "hhid", *WOMAN_BACKGROUND, "anio"]))


def _birth_history(spark: SparkSession, d: str) -> DataFrame:
    return build_birth_history(
        _read(spark, d, "births", ["caseid", "bidx", *BIRTH_HISTORY, "b16", "anio"]),
        _read(spark, d, "women", ["caseid", *FERTILITY, "anio"]))


def _pregnancy_delivery(spark: SparkSession, d: str) -> DataFrame:
    return build_pregnancy_delivery(
        _read(spark, d, "pregnancies", ["caseid", "midx", *PREGNANCY, "anio"]))


def _child_health(spark: SparkSession, d: str) -> DataFrame:
    return build_child_health(
        _read(spark, d, "child_health", ["caseid", "hidx", *CHILD_HEALTH, "anio"]),
        _read(spark, d, "women", ["caseid", *MOTHER_MEASURES, "anio"]))


def _union_autonomy(spark: SparkSession, d: str) -> DataFrame:
    return build_union_autonomy(_read(spark, d, "women", ["caseid", *UNION_AUTONOMY, "anio"]))


def _hiv_calendar(spark: SparkSession, d: str) -> DataFrame:
    return build_hiv_calendar(
        _read(spark, d, "women", ["caseid", *HIV_KNOWLEDGE, "anio"]),
        _read(spark, d, "birth_calendar", ["caseid", "vcol", "vcal", "anio"]))


def _domestic_violence(spark: SparkSession, d: str) -> DataFrame:
    return build_domestic_violence(
        _read(spark, d, "domestic_violence", ["caseid", *DOMESTIC_VIOLENCE, "anio"]))


def _anthropometry(spark: SparkSession, d: str) -> DataFrame:
    return build_anthropometry(
        _read(spark, d, "member_health", ["hhid", "hvidx", *WOMEN_MEASURES, *CHILD_MEASURES,
                                          "anio"]))


def _child_discipline(spark: SparkSession, d: str) -> DataFrame:
    return build_child_discipline(
        _read(spark, d, "child_health", ["caseid", "hidx", "q1036n", "q1037m", "q1037p",
                                         *DISCIPLINE_WITNESS, "anio"]))


def _health_questionnaire(spark: SparkSession, d: str) -> DataFrame:
    return build_health_questionnaire(
        _read(spark, d, "member_health", ["hhid", "hvidx", *ADULT_HEALTH, *CHILD_HEALTH_ITEMS,
                                          "anio"]))


def _social_programs(spark: SparkSession, d: str) -> DataFrame:
    return build_social_programs(
        _read(spark, d, "social_programs", ["hhid", *SOCIAL_PROGRAMS, "anio"]))


MODULE_BUILDERS = {
    "module_household_roster": _roster,
    "module_dwelling": _dwelling,
    "module_woman_background": _woman_background,
    "module_birth_history": _birth_history,
    "module_pregnancy_delivery": _pregnancy_delivery,
    "module_child_health": _child_health,
    "module_union_autonomy": _union_autonomy,
    "module_hiv_calendar": _hiv_calendar,
    "module_domestic_violence": _domestic_violence,
    "module_anthropometry": _anthropometry,
    "module_child_discipline": _child_discipline,
    "module_health_questionnaire": _health_questionnaire,
    "module_social_programs": _social_programs,
}


# ---------------------------------------------------------------- jobs

def build_module(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One module as a lazy DataFrame."""
    return MODULE_BUILDERS[name](spark, data_dir)


def write_module(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build a module, write it partitioned by wave and return the written table."""
    return materialize(spark, build_module(spark, data_dir, name), name)


def module_household_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_household_roster")


def module_dwelling(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_dwelling")


def module_woman_background(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_woman_background")


def module_birth_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_birth_history")


def module_pregnancy_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_pregnancy_delivery")


def module_child_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_child_health")


def module_union_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_union_autonomy")


def module_hiv_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_hiv_calendar")


def module_domestic_violence(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_domestic_violence")


def module_anthropometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_anthropometry")


def module_child_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_child_discipline")


def module_health_questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_health_questionnaire")


def module_social_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_module(spark, data_dir, "module_social_programs")
