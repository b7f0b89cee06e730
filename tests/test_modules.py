import pytest
from pyspark.sql import functions as F

from natalis.plans import modules, survey
from natalis.sources.tables import MissingColumnsError
from tests.oracle import same_rows

EXPECTED = {
    "module_household_roster": ["id_hogar", "id_miembro_hogar", "parentesco_jefe_hogar", "sexo",
                                "edad_anios", "nivel_educativo", "seguro_essalud", "seguro_sis",
                                "id_conglomerado", "id_vivienda", "factor_ponderacion_hogar", "region",
                                "area_residencia", "altitud_metros", "ubigeo", "latitud", "longitud", "anio"],
    "module_social_programs": ["id_hogar", "hogar_beneficiario_beca18", "hogar_beneficiario_trabaja_peru",
                               "hogar_beneficiario_juntos", "hogar_beneficiario_pension65",
                               "hogar_recibe_vaso_de_leche", "hogar_recibe_comedor_popular",
                               "hogar_recibe_cuna_mas", "anio"],
    "module_domestic_violence": ["id_cuestionario_mujer", "pareja_celoso_si_habla_con_otro_hombre",
                                 "pareja_insiste_en_saber_donde_va", "pareja_la_humilla",
                                 "sufrio_violencia_emocional", "sufrio_violencia_fisica_empujon",
                                 "sufrio_violencia_sexual_forzada", "padre_golpeo_a_madre",
                                 "reporto_mortalidad_hermanas", "id_hogar", "anio"],
}


@pytest.mark.parametrize("name", sorted(modules.MODULE_BUILDERS))
def test_module_writes_partitioned_table(spark, sf_mid, name):
    df = getattr(modules, name)(spark, sf_mid)
    assert df.columns[-1] == "anio"
    plan = df.filter(F.col("anio") == 2024)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(anio" in plan
    if name in EXPECTED:
        assert df.columns == EXPECTED[name]
    assert df.count() > 0


def test_roster_row_counts(spark, sf_mid):
    from natalis.sources.tables import read_table
    m = read_table(spark, sf_mid, "hh_members")
    h = read_table(spark, sf_mid, "households")
    roster = modules.build_module(spark, sf_mid, "module_household_roster")
    key = ["hhid", "anio"]
    per = h.groupBy(F.regexp_replace("hhid", r"^\s+|\s+$", "").alias("hhid"), "anio").count()
    want = (m.withColumn("hhid", F.regexp_replace("hhid", r"^\s+|\s+$", "")).join(per, key, "left")
            .select(F.coalesce("count", F.lit(1)).alias("c")).agg(F.sum("c")).first()[0])
    assert roster.count() == want


def test_social_program_flags_only_code_one(spark, sf_mid):
    df = modules.build_module(spark, sf_mid, "module_social_programs")
    for c in df.columns[1:-1]:
        assert set(r[0] for r in df.select(c).distinct().collect()) <= {0, 1}


def test_missing_required_column_fails(spark, tmp_path, sf_small):
    src = spark.read.parquet(f"{sf_small}/dwellings.parquet").drop("hv270")
    src.write.parquet(str(tmp_path / "dwellings.parquet"))
    with pytest.raises(MissingColumnsError):
        modules.module_dwelling(spark, str(tmp_path))


def test_birth_and_master_widths(spark, sf_mid):
    b = survey.birth_table(spark, sf_mid)
    m = survey.master_table(spark, sf_mid)
    assert len(b.columns) == 96 and len(m.columns) == 107
    ignore = survey.STACK_DEDUPE_IGNORE
    content = [c for c in m.columns if c not in ignore and c not in
               ("pob_densidad_2020", "latitude", "longitude", "indice_densidad_estado",
                "indice_vulnerabilidad_alimentaria", "idh_2019", "pct_pobreza_total",
                "pct_pobreza_extrema", "departamento", "macroregion_inei",
                "distance_km_capital_province")]
    assert m.select(*content).distinct().count() == m.count()


def test_drop_leaking_columns(spark, sf_mid):
    rows = {r["column_name"]: r["dropped"] for r in survey.drop_leaking_columns(spark, sf_mid).collect()}
    assert rows["sexo_bebe"] and rows["tuvo_control_cred"] and rows["lugar_parto"]
    assert not rows["peso_bebe_nacimiento_gr"] and not rows["tiene_carnet_salud"]
    assert not rows["edad_meses_eval_desarrollo"] and rows["hogar_beneficiario_beca18"]


def test_refresh_wave_replaces_one_partition(spark, sf_mid):
    from natalis.plans.refresh import refresh_wave
    before = modules.build_module(spark, sf_mid, "module_household_roster")
    after = refresh_wave(spark, sf_mid)
    again = refresh_wave(spark, sf_mid)
    assert same_rows(after, before) and same_rows(again, before)
