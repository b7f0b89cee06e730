"""Model reports against brute force, on scores and trees made up here."""

from itertools import combinations, permutations
from statistics import variance

import numpy as np
import pytest

from natalis.operators.trees import TreeSettings, fit_trees
from natalis.plans.risk import Reasons, calibrated, compare_scores, performance_by_group


def test_calibration_rises_and_keeps_ties_and_ends_flat(spark):
    scores = [(0.2, 0), (0.2, 1), (0.3, 0), (0.5, 0), (0.6, 1), (0.6, 1), (0.8, 1)]  # 0.2 to 0.5 are pooled to 1/4
    births = spark.createDataFrame([(p,) for p in (0.0, 0.2, 0.45, 0.55, 0.55, 0.6, 0.99)], "probability double")
    curve = [r.calibrated for r in calibrated(spark.createDataFrame(scores, "probability double, y int"), births).orderBy("probability").collect()]
    assert curve == pytest.approx([0.25, 0.25, 0.25, 0.625, 0.625, 1.0, 1.0])


def test_comparison_equals_placements_by_hand(spark):
    draw = np.random.default_rng(4)
    y = draw.integers(0, 2, 60)
    scores = {m: np.round(draw.random(60) + y * k, 1) for m, k in (("B", 0.1), ("a", 0.9), ("ñ", 0.0))}
    rows = [(f"c{i}", 1, 2024, int(y[i]), m, float(s[i])) for m, s in scores.items() for i in range(60)]
    found = compare_scores(spark.createDataFrame(rows, "caseid string, midx int, anio int, y int, modelo string, probability double")).collect()

    def place(s, i):
        others = s[y != y[i]]
        wins = (others < s[i]) if y[i] else (others > s[i])
        return wins.mean() + (others == s[i]).mean() / 2
    assert [(r.model_a, r.model_b) for r in found] == list(combinations(sorted(scores), 2))
    for r in found:
        a, b = ([place(scores[m], i) for i in range(60)] for m in (r.model_a, r.model_b))
        d = {k: [p - q for p, q, t in zip(a, b, y) if t == k] for k in (0, 1)}
        error = sum(variance(v) / len(v) for v in d.values()) ** 0.5
        assert r.difference == pytest.approx(np.mean(d[1])) == pytest.approx(np.mean(d[0]))
        assert r.standard_error == pytest.approx(error)
        assert r.better == ((r.model_a if r.difference > 0 else r.model_b) if abs(r.difference) > 1.96 * error else None)


def test_groups_sum_to_all(spark):
    women = spark.createDataFrame([("a", 2024, 1, 5, None), ("b", 2024, 2, 5, 98)], "caseid string, anio int, v102 int, v190 int, s119d int")
    rows = [("a", 1, 2024, 1, 0.9), ("a", 2, 2024, 0, 0.1), ("b", 1, 2024, 0, 0.4), ("c", 1, 2024, 1, 0.3)]
    births = spark.createDataFrame(rows, "caseid string, midx int, anio int, y int, probability double")
    found = {(r.dimension, r.value): r for r in performance_by_group(births, women).collect()}
    assert set(found) == {("all", "all"), ("area", "1"), ("area", "2"), ("area", "unknown"), ("quintile", "5"), ("quintile", "unknown"),
                          ("ethnicity", "98"), ("ethnicity", "unknown")}
    for dimension in ("area", "quintile", "ethnicity"):
        assert sum(r.births for (d, _), r in found.items() if d == dimension) == 4
        assert sum(r.low_weight for (d, _), r in found.items() if d == dimension) == 2
    assert found["area", "1"].auc_roc == 1.0 and found["area", "2"].auc_roc is None and found["all", "all"].auc_roc == 0.75


def test_reasons_average_over_all_orders(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(0, 5, (400, 4)).astype(float)
    y = (draw.random(400) < 0.1 + 0.2 * (x[:, 0] > 2) + 0.3 * (x[:, 1] > x[:, 0])).astype(int)
    df = spark.createDataFrame([(i, r.tolist(), int(t)) for i, (r, t) in enumerate(zip(x, y))], "id long, features array<double>, label int")
    trees = fit_trees(df, ["id"], int(y.sum()), int((1 - y).sum()), TreeSettings(8, 3, rate=0.3, feature_share=0.8))
    reasons = Reasons(trees)

    def expected(row, known):
        def below(t, node):
            f = trees.feature[t, node]
            if f < 0:
                return trees.value[t, node]
            left, right = 2 * node + 1, 2 * node + 2
            if f in known:
                return below(t, left if row[f] <= trees.cut[t, node] else right)
            return sum(trees.rows[t, c] * below(t, c) for c in (left, right)) / trees.rows[t, node]
        return trees.base + sum(below(t, 0) for t in range(len(trees.feature)))

    assert reasons.expected == pytest.approx(expected(x[0], ()))
    for row, found in zip(x[:5], reasons.contributions(x[:5])):
        steps = [[expected(row, o[:o.index(f) + 1]) - expected(row, o[:o.index(f)]) for f in range(4)] for o in permutations(range(4))]
        assert found == pytest.approx(np.mean(steps, axis=0))
        p = trees.probability(row[None])[0]
        assert reasons.expected + found.sum() == pytest.approx(np.log(p / (1 - p)))
