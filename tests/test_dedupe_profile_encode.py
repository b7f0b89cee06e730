import pytest
from pyspark.sql import functions as F

from natalis.operators.dedupe import content_dedupe, latest_version
from natalis.operators.profile import adaptive_fills, column_profile


def test_content_dedupe_keeps_smallest_ids_and_null_equals_null(spark):
    rows = [("b", 1, 2023, None, 3.0), ("a", 2, 2023, None, 3.0), ("c", 1, 2024, None, 3.0),
            ("d", 1, 2023, 5, 3.0)]
    df = spark.createDataFrame(rows, "id string, n int, anio int, x int, w double")
    out = content_dedupe(df, ["id", "n"], ["id", "n"]).orderBy("anio", "id").collect()
    assert [(r["id"], r["anio"]) for r in out] == [("a", 2023), ("d", 2023), ("c", 2024)]


def test_content_dedupe_idempotent(spark):
    rows = [(str(i % 7), i, i % 3, None if i % 4 else 1) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, n int, a int, b int")
    once = content_dedupe(df, ["id", "n"])
    twice = content_dedupe(once, ["id", "n"])
    assert sorted(once.collect()) == sorted(twice.collect())
    content = once.select("a", "b")
    assert content.count() == content.distinct().count()


def test_latest_version_prefers_latest_and_non_null(spark):
    rows = [("h1", 2023, 2023, 5, None), ("h1", 2023, 2023, 5, -8.1), ("h1", 2023, 2022, 9, 1.0),
            ("h2", 2023, 2023, 1, 0.0)]
    df = spark.createDataFrame(rows, "hhid string, anio int, y int, m int, lat double")
    out = {r["hhid"]: r for r in latest_version(df, ["hhid", "anio"], ["y", "m", "lat"]).collect()}
    assert out["h1"]["lat"] == -8.1 and out["h2"]["lat"] == 0.0


def test_adaptive_fills_golden(spark):
    rows = [(3.0, 1.0, None), (3.0, 2.0, None), (1.0, 3.0, None), (1.0, 4.0, None), (2.0, 5.0, None),
            (9.0, 6.0, None), (None, 7.0, None), (None, 8.0, None), (None, 9.0, None),
            (None, 10.0, None), (None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    fills = {r["column_name"]: r for r in adaptive_fills(df).collect()}
    assert fills["a"]["categorical"] and fills["a"]["fill_value"] == 1.0
    assert not fills["b"]["categorical"] and fills["b"]["fill_value"] == 5.5
    assert fills["c"]["fill_value"] == 0.0 and fills["c"]["imputed_cells"] == 11


def test_column_profile_text_is_categorical(spark):
    rows = [(str(i), float(i)) for i in range(20)] + [(None, None)]
    df = spark.createDataFrame(rows, "t string, x double")
    prof = {r["column_name"]: r for r in column_profile(df).collect()}
    assert prof["t"]["categorical"] and prof["t"]["distinct_values"] == 20
    assert not prof["x"]["categorical"] and prof["x"]["null_count"] == 1


def test_encode_text_columns_job(spark, sf_mid):
    from natalis.plans.indicators import encode_text_columns
    rows = encode_text_columns(spark, sf_mid).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r["column_name"], []).append(r)
    assert set(by_col) == {"qh91", "qh93", "qh95", "qh99", "qh101", "qh103", "qh106"}
    for col, rs in by_col.items():
        assert all(r["value"] == r["value"].strip().lower() and r["value"] != "" for r in rs)
        if rs[0]["kind"] == "ordinal":
            ordered = sorted(rs, key=lambda r: r["value"])
            assert [r["code"] for r in ordered] == list(range(len(rs)))


def test_profile_has_no_python_udf(spark, sf_mid):
    from natalis.plans.indicators import impute_adaptive
    plan = impute_adaptive(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("col", ["hv201", "hv271"])
def test_impute_fills_leave_no_nulls(spark, sf_mid, col):
    from natalis.operators.profile import apply_fills
    from natalis.plans.indicators import impute_adaptive
    from natalis.sources.tables import read_table
    fills = {r["column_name"]: r["fill_value"] for r in impute_adaptive(spark, sf_mid).collect()}
    d = read_table(spark, sf_mid, "dwellings", [col])
    assert apply_fills(d, {col: fills[col]}).filter(F.col(col).isNull()).count() == 0
