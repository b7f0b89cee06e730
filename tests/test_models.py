"""Model invariants on rows built here: planted signal, shuffled labels, save and load."""

import random

import pytest
from pyspark.sql import functions as F

from natalis.operators import evaluation as ev
from natalis.operators import models as mdl


def _frame(spark, n=600, signal=True, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.gauss(0, 1), rnd.gauss(0, 1)
        p = 0.8 if (signal and a > 0.8) else 0.1
        y = 1 if rnd.random() < p else 0
        if not signal:
            y = rnd.randint(0, 1)
        rows.append((f"k{i}", 2023, float(y), a, b))
    df = spark.createDataFrame(rows, "caseid string, anio int, label double, a double, b double")
    return mdl.assemble(df, ["a", "b"]).select("caseid", "anio", "label", "features")


def _auc(spark, scored):
    s = scored.select(F.col("label").cast("int").alias("y"), F.col("probability").alias("score"))
    return ev.areas(ev.pr_curve(s)).first()["auc_roc"]


FAST = mdl.ModelSettings(shallow_rounds=20, wide_rounds=20, forest_trees=20)


@pytest.mark.parametrize("name", mdl.MODEL_NAMES)
def test_planted_signal_recovered(spark, name):
    df = _frame(spark)
    model = mdl.fit(name, df, FAST, ["caseid", "anio"])
    assert _auc(spark, model.transform(df)) > 0.7


def test_shuffled_labels_near_half(spark):
    df = _frame(spark, signal=False)
    tr, te = df.filter(F.col("caseid") < "k4"), df.filter(F.col("caseid") >= "k4")
    model = mdl.fit(mdl.LOGISTIC, tr, FAST, ["caseid", "anio"])
    assert 0.35 < _auc(spark, model.transform(te)) < 0.65


@pytest.mark.parametrize("name", [mdl.LOGISTIC, mdl.FOREST, mdl.WIDE])
def test_save_and_load_keep_scores(spark, tmp_path, name):
    df = _frame(spark)
    model = mdl.fit(name, df, FAST, ["caseid", "anio"])
    path = str(tmp_path / "m")
    mdl.save_fitted(model, path, {"threshold": 0.4})
    loaded, extra = mdl.load_fitted(path)
    a = {r["caseid"]: r["probability"] for r in model.transform(df).collect()}
    b = {r["caseid"]: r["probability"] for r in loaded.transform(df).collect()}
    assert extra["threshold"] == 0.4 and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_held_out_rows_stay_spread(spark):
    from natalis.plans.modeling import prepared_folds
    rows = spark.range(40_000, numPartitions=6).selectExpr("id", "int(id % 3 = 0) y", "double(id % 11) a")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        (_, held_out), *_ = prepared_folds(rows, ["a"], ["id"], 2, FAST)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert held_out.select(F.spark_partition_id()).distinct().count() > 1


def test_last_staged_probability_is_the_models_own(spark):
    df = _frame(spark)
    model = mdl.fit(mdl.WIDE, df, FAST, ["caseid", "anio"])
    want = {r["caseid"]: r["probability"] for r in model.transform(df).collect()}
    staged = {r["caseid"]: r["staged"] for r in mdl.staged_probabilities(model, df).collect()}
    assert {len(s) for s in staged.values()} == {FAST.wide_rounds}
    assert {k: s[-1] for k, s in staged.items()} == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("values, limit, want", [
    ([1, 3, 2, 2, 2, 9], 6, 2),      # a better round after the end does not count
    ([1, 3, 2, 2, 4, 1, 1], 9, None),  # undecided: more rounds are needed
    ([1, 3, 2, 2, 4, 1, 1], 7, 5),   # the limit ends boosting
    ([2, 2, 2, 2], 9, 1),            # ties go to the first round
])
def test_boosting_stops_after_rounds_without_gain(values, limit, want):
    assert mdl.stopping_round(values, 3, limit) == want


def test_rounds_after_the_end_are_not_fitted(spark, monkeypatch):
    settings = mdl.ModelSettings(patience=2, shallow_rounds=60)
    rows, third = _frame(spark, signal=False).checkpoint(), F.crc32("caseid") % 3 == 0
    fitted, fit_trees = [], mdl.fit_trees
    monkeypatch.setattr(mdl, "fit_trees", lambda *args, **options: fitted.append(fit_trees(*args, **options)) or fitted[-1])
    _, best = mdl.fit_until_no_gain(mdl.SHALLOW, rows.filter(~third), rows.filter(third), settings, ["caseid", "anio"])
    assert best + settings.patience <= len(fitted[-1].feature) < min(60, best + 3 * settings.patience)


def test_leaderboard_format_and_best(spark):
    from natalis.plans.modeling import leaderboard
    rows = [("A", f, 0.5, 0.1, 0.2, 0.9, 0.15, 0.6, 0.12350, 0.1) for f in range(2)] + \
           [("B", f, 0.4, 0.2, 0.3, 0.8, 0.25, 0.7, 0.12352, 0.2) for f in range(2)]
    df = spark.createDataFrame(rows, "modelo string, fold int, threshold double, precision double, "
                                     "recall double, specificity double, f1 double, auc_roc double, "
                                     "auc_pr double, mcc double")
    out = {r["modelo"]: r for r in leaderboard(df).collect()}
    assert out["A"]["AUC_PR"] == "12.35%" and out["B"]["AUC_PR"] == "12.35%"
    assert out["A"]["best"] and not out["B"]["best"]
    assert out["A"]["Precision"] == "10.0%"


def test_cross_validation_same_with_concurrent_fits(spark):
    from dataclasses import replace

    from natalis.plans.modeling import cross_validate
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        a, b = rnd.gauss(0, 1), rnd.gauss(0, 1)
        rows.append((f"k{i}", 2023, 1 if rnd.random() < (0.7 if a > 0.7 else 0.1) else 0, a, b))
    df = spark.createDataFrame(rows, "caseid string, anio int, y int, a double, b double")
    names = [mdl.LOGISTIC, mdl.SHALLOW]
    runs = [cross_validate(df, ["a", "b"], ["caseid", "anio"], names=names, k=3,
                           settings=replace(FAST, parallelism=p))[0] for p in (1, 4)]
    serial, concurrent = ({(r["modelo"], r["fold"]): tuple(r)[2:] for r in m.collect()} for m in runs)
    assert serial.keys() == concurrent.keys() and len(serial) == 6
    for key, vals in serial.items():
        assert vals == pytest.approx(concurrent[key], abs=1e-9), key
