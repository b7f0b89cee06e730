import pytest

from natalis.operators import evaluation as ev

G1 = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


@pytest.fixture
def g1(spark):
    return spark.createDataFrame(G1, "y int, score double")


def test_golden_areas(g1):
    a = ev.areas(ev.pr_curve(g1)).first()
    assert a["auc_roc"] == pytest.approx(0.75)
    assert a["auc_pr"] == pytest.approx(0.833333, abs=1e-6)


@pytest.mark.parametrize("metric,want", [("f1", 0.35), ("recall", 0.1), ("precision", 0.8),
                                         ("F1", 0.35)])
def test_golden_thresholds(g1, metric, want):
    t = ev.select_threshold(ev.pr_curve(g1), metric).first()["threshold"]
    assert t == pytest.approx(want)


def test_golden_counts_at_threshold(g1):
    c = ev.confusion_counts(ev.apply_threshold(g1, 0.35)).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (2, 1, 0, 1)
    rates = ev.mcc_from_counts(ev.rates_from_counts(ev.confusion_counts(ev.apply_threshold(g1, 0.35))))
    r = rates.first()
    assert r["f1"] == pytest.approx(0.8) and r["mcc"] == pytest.approx(0.577350, abs=1e-6)


def test_precision_fallback(spark):
    df = spark.createDataFrame([(1, 0.2), (0, 0.9)], "y int, score double")
    assert ev.select_threshold(ev.pr_curve(df), "precision").first()["threshold"] == 0.5


def test_unknown_metric_rejected(g1):
    with pytest.raises(ValueError):
        ev.select_threshold(ev.pr_curve(g1), "accuracy")


def test_single_class_areas_are_null(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.3)], "y int, score double")
    a = ev.areas(ev.pr_curve(df)).first()
    assert a["auc_roc"] is None and a["auc_pr"] is None


def test_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "y int, score double")
    r = ev.mcc_from_counts(ev.rates_from_counts(ev.confusion_counts(ev.apply_threshold(df, 0.9))))
    row = r.first()
    assert row["precision"] == 0.0 and row["recall"] == 0.0 and row["mcc"] == 0.0


def test_curve_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(g, rnd.randint(0, 1), round(rnd.random(), 1)) for g in (1, 2) for _ in range(200)]
    df = spark.createDataFrame(rows, "g int, y int, score double")
    got = {(r["g"], r["threshold"]): (r["tp"], r["fp"]) for r in ev.pr_curve(df, ["g"]).collect()}
    for (g, t), (tp, fp) in got.items():
        sel = [y for gg, y, s in rows if gg == g and s >= t]
        assert tp == sum(sel) and fp == len(sel) - sum(sel)
    auc = {r["g"]: r["auc_roc"] for r in ev.areas(ev.pr_curve(df, ["g"]), ["g"]).collect()}
    for g in (1, 2):
        pos = [s for gg, y, s in rows if gg == g and y == 1]
        neg = [s for gg, y, s in rows if gg == g and y == 0]
        brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert auc[g] == pytest.approx(brute)


def test_risk_tier_bounds(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (0.75,), (0.76,)], "s double")
    assert [r[0] for r in df.select(ev.risk_tier("s")).collect()] == ["low", "medium", "medium", "high"]
