"""Trees against a plain search for splits, and the same trees for every layout of the rows."""

from dataclasses import replace

import numpy as np
import pytest

from natalis.operators import trees
from natalis.operators.trees import Trees, TreeSettings, fit_trees

SETTINGS = {
    "shallow": TreeSettings(30, 4, rate=0.1, row_share=0.6, feature_share=0.6, positive_weight=2.0, l2=10.0),
    "wide": TreeSettings(12, 5, 10, rate=0.1, l1=0.5, l2=10.0, max_leaves=7),
    "forest": TreeSettings(60, 4, 5, forest=True),
}


def _rows(n=3000):
    draw = np.random.default_rng(8)
    x = np.round(np.stack([draw.normal(size=n), draw.integers(0, 4, n), draw.normal(size=n), draw.integers(0, 2, n)], axis=1), 3)
    y = draw.random(n) < 0.08 + 0.5 * ((x[:, 0] > 0.5) & (x[:, 1] >= 2))
    return x, y.astype(int)


def _fitted(spark, x, y, settings, parts=1, **options):
    df = spark.createDataFrame([(i, r.tolist(), int(t)) for i, (r, t) in enumerate(zip(x, y))], "id long, features array<double>, label int")
    return fit_trees(df.repartition(parts), ["id"], int(y.sum()), int((1 - y).sum()), settings, **options)


@pytest.mark.parametrize("kind", SETTINGS)
def test_many_blocks_grow_the_same_trees_as_one(spark, kind):
    x, y = _rows()
    one, many = _fitted(spark, x, y, SETTINGS[kind]), _fitted(spark, x, y, SETTINGS[kind], parts=6, block_rows=100)
    assert (one.feature == many.feature).all() and (one.rows == many.rows).all()
    assert np.abs(one.probability(x) - many.probability(x)).max() < 1e-12
    assert one.probability(x)[(x[:, 0] > 0.5) & (x[:, 1] >= 2)].min() > np.median(one.probability(x))


@pytest.mark.parametrize("kind", SETTINGS)
def test_many_equal_rows_are_counted_and_grow_the_same_trees(spark, kind):
    x, y = _rows()
    x = np.round(x)  # coded answers: many rows are equal
    one = _fitted(spark, x, y, SETTINGS[kind])
    spark.sparkContext.setJobGroup(f"equal rows {kind}", "fit on many equal rows")
    many = _fitted(spark, x, y, SETTINGS[kind], parts=6, block_rows=100)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"equal rows {kind}")
    # Not a job or more for every level of every tree.
    assert 0 < len(jobs) < 40
    assert (one.feature == many.feature).all() and (one.rows == many.rows).all() and (one.value == many.value).all()
    if kind != "forest":
        start = one.first(3)
        assert (_fitted(spark, x, y, SETTINGS[kind], parts=6, block_rows=100, begin=start).value == one.value).all()


@pytest.mark.parametrize("blocks", [1, 3])
def test_boosting_goes_on_as_if_it_had_never_stopped(spark, blocks):
    x, y = _rows()
    for kind in ("shallow", "wide"):
        s, options = replace(SETTINGS[kind], trees=4), {"block_rows": -(-len(x) // blocks)}
        whole, start = _fitted(spark, x, y, s, **options), _fitted(spark, x, y, replace(s, trees=2), **options)
        both = _fitted(spark, x, y, s, begin=start, **options)
        assert (whole.feature == both.feature).all() and (whole.rows == both.rows).all() and (whole.value == both.value).all()


@pytest.mark.parametrize("kind", ["shallow", "wide"])
def test_held_out_rows_judge_trees_while_they_grow(spark, kind):
    x, y = _rows()
    x = np.round(x)
    held = spark.createDataFrame([(r.tolist(), int(t)) for r, t in zip(x[:900], y[:900])], "features array<double>, label int")
    whole = _fitted(spark, x[900:], y[900:], SETTINGS[kind])
    score = whole.staged(x[:900])
    want = []
    for s in score.T:
        cuts = np.unique(s)[::-1]
        found, rows = np.array([[y[:900][s >= c].sum(), (s >= c).sum()] for c in cuts]).T
        want.append((np.diff(found, prepend=0) * found / rows).sum() / y[:900].sum())
    end = next((i for i in range(1, len(want) + 1) if i - 1 - int(np.argmax(np.round(want[:i], 12))) >= 3), len(want))
    for options in ({}, {"parts": 6, "block_rows": 100}):
        spark.sparkContext.setJobGroup(f"judged {kind} {options}", "fit with held-out rows")
        judged = _fitted(spark, x[900:], y[900:], SETTINGS[kind], held_out=held, patience=3, **options)
        # Rounds are judged where they grow, not by jobs of their own.
        assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"judged {kind} {options}")) < 30
        assert judged.areas == pytest.approx(want[:end], abs=1e-11)
        assert (judged.value == whole.value[:end]).all()


def test_sums_of_a_forest_on_many_blocks_stay_off_the_driver(spark, monkeypatch):
    x, y = _rows()
    fetched, unpacked = [], trees._unpacked
    monkeypatch.setattr(trees, "_unpacked", lambda part: fetched.append(len(part)) or unpacked(part))
    _fitted(spark, x, y, replace(SETTINGS["forest"], trees=20, depth=6), block_rows=1000)
    # One level's sums over bins are larger than all that the driver unpacks for a tree.
    assert fetched and max(fetched) < 20_000


def test_first_split_is_the_best_of_all(spark):
    x, y = _rows(400)
    x = np.round(x, 0)  # few values: each has a bin of its own
    tree = _fitted(spark, x, y, TreeSettings(1, 1, rate=1.0, l2=1.0))
    p = y.mean()

    def score(part):
        return (part * (p - y)).sum() ** 2 / (part.sum() * p * (1 - p) + 1)
    gains = {(f, c): score(x[:, f] <= c) + score(x[:, f] > c) - score(np.ones(len(y))) for f in range(4) for c in np.unique(x[:, f])[:-1]}
    found = (int(tree.feature[0, 0]), float(tree.cut[0, 0]))
    assert gains[found] == pytest.approx(max(gains.values()))
    assert tree.gain[0, 0] == pytest.approx(gains[found], rel=1e-5)


def test_forest_samples_are_balanced_and_leave_no_row_out(spark):
    x, y = _rows()
    forest = _fitted(spark, x, y, TreeSettings(300, 1, 1, forest=True))
    assert set(forest.rows[:, 0]) == {2 * y.sum()}
    assert np.allclose(forest.value[:, 0], 0.5)


def test_a_boosted_tree_draws_its_rows_once_for_all_levels(monkeypatch):
    x, y = _rows()
    block, draws, mixed = trees.Block(x[:, [1, 3]].astype(np.uint8), y, np.arange(len(y), dtype=np.uint64)), [], trees._mixed
    monkeypatch.setattr(trees, "_mixed", lambda key, salt: draws.append(salt) or mixed(key, salt))
    grown = trees._boost(lambda sums: sums(block), block.caught_up, 2, 0.0, TreeSettings(3, 3, rate=0.1))
    assert all((tree["feature"][1:3] >= 0).any() for tree in grown) and len(draws) == 3


def test_limits_on_leaves(spark):
    x, y = _rows()
    wide = _fitted(spark, x, y, SETTINGS["wide"])
    leaves = [np.unique(wide.leaves(x)[:, t], return_counts=True) for t in range(12)]
    assert all(1 < len(ids) <= 7 and n.min() >= 10 for ids, n in leaves)


def test_constant_features_and_a_single_class(spark):
    x = np.ones((50, 2))
    for y in (np.zeros(50, int), np.ones(50, int), np.arange(50) % 2):
        for s in SETTINGS.values():
            p = _fitted(spark, x, y, s).probability(x)
            assert np.isfinite(p).all() and ((p >= 0) & (p <= 1)).all()


def test_importances_without_splits_are_equal():
    none = Trees(np.full((2, 3), -1), np.zeros((2, 3)), np.zeros((2, 3)), np.zeros((2, 3)), np.zeros((2, 3), int), 0.0, False)
    assert none.importances(4) == [0.25] * 4
