import math

import pytest
from pyspark.sql import functions as F
from natalis.functions.flags import option_flag, yes_flag
from natalis.functions.labels import low_weight, prenatal_score
from natalis.functions.text import blank_to_null, parent_key, province_code, strip_text


def test_low_weight_golden(spark):
    df = spark.createDataFrame([(1, 2499.0), (1, 2500.0), (2, 2399.0), (2, 2400.0), (None, 2399.0),
                                (1, 9996.0), (1, None)], "sex int, g double")
    got = [r[0] for r in df.select(low_weight("g", "sex")).collect()]
    assert got == [1, 0, 1, 0, 1, 0, None]


def test_ids_and_province_code(spark):
    # Made-up padded ids in the survey's layout, one with a trailing tab.
    df = spark.createDataFrame([("      000100201  2", "010203"), ("   000000001  4\t", " 10203"),
                                (None, None), (" x ", "1")], "c string, u string")
    r = df.select(parent_key("c").alias("h"), province_code("u").alias("p"),
                  strip_text("c").alias("s")).collect()
    assert r[0]["h"] == "000100201" and r[0]["p"] == "010200"
    assert r[1]["s"] == "000000001  4" and r[1]["p"] == "10200"
    assert r[2]["h"] is None and r[2]["p"] is None
    assert r[3]["s"] == "x" and r[3]["p"] is None


def test_flags_golden(spark):
    df = spark.createDataFrame([("AK", "1"), ("k", "2"), (None, None), ("BKE", " 1 "), ("", "Sí")],
                               "m string, q string")
    r = df.select(option_flag("m", "K").alias("k"), yes_flag("q").alias("y")).collect()
    assert [x["k"] for x in r] == [1, 0, 0, 1, 0]
    assert [x["y"] for x in r] == [1, 0, 0, 1, 0]


def test_blank_to_null(spark):
    df = spark.createDataFrame([(" ",), ("",), (" a ",), (None,)], "s string")
    assert [r[0] for r in df.select(blank_to_null("s")).collect()] == [None, None, "a", None]


def test_prenatal_score(spark):
    df = spark.createDataFrame([(None,), (98,), (0,), (10,), (25,)], "m int")
    got = [r[0] for r in df.select(prenatal_score("m")).collect()]
    assert got == [1.0, 1.0, 1.0, 0.5, 0.0]


def test_to_number_never_raises(spark):
    from natalis.functions.text import to_number
    df = spark.createDataFrame([("11.0",), ("x",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(to_number("s")).collect()] == [11.0, None, None, None]


def test_functions_stay_in_codegen(spark):
    df = spark.range(3).select(strip_text(F.lit(" a ")).alias("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
