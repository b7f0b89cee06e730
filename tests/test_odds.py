import math

import pytest

from natalis.plans.odds import adjusted_odds

SCHEMA = "anio int, cluster string, low int, w double, a double, b double"


def fitted(spark, rows, factors):
    return {r.factor: r for r in adjusted_odds(spark.createDataFrame(rows, SCHEMA), factors, ["anio", "cluster"]).collect()}


def test_one_factor_gives_the_odds_of_its_table(spark):
    # Weights by (a, low): (0, 0) 6, (0, 1) 2, (1, 0) 3, (1, 1) 4; one birth lacks the factor.
    rows = [(2020, "p", 0, 6.0, 10.0, None), (2020, "q", 1, 2.0, 10.0, None), (2021, "p", 0, 3.0, 11.0, None),
            (2021, "q", 1, 4.0, 11.0, None), (2021, "q", 1, 9.0, None, None), (2021, "q", 1, 9.0, math.nan, None)]
    for scale in (1, 1000):
        found = fitted(spark, [(*r[:3], r[3] * scale, *r[4:]) for r in rows], ["a"])
        assert found["a"].births == 4
        assert found["a"].odds_ratio == pytest.approx((4 / 3) / (2 / 6))
        assert found["intercept"].coefficient == pytest.approx(math.log(2 / 6) - 10 * math.log(4))
        # Each of the four clusters holds one cell: its part of the log odds ratio is w (low - p) / (W p (1 - p)) of its group.
        parts = [6 * 0.25 / (8 * 0.25 * 0.75), 2 * 0.75 / (8 * 0.25 * 0.75), 3 * (4 / 7) / (12 / 7), 4 * (3 / 7) / (12 / 7)]
        assert found["a"].standard_error == pytest.approx(math.sqrt(4 / 3 * sum(p * p for p in parts)))


def test_slopes_vanish_at_the_fit(spark):
    rows = [(2020 + i % 3, str(i % 7), int((i * 37) % 11 < 3 + i % 2 * 2), 1.0 + i % 4, float(i % 5), float(i * i % 13)) for i in range(300)]
    found = fitted(spark, rows, ["a", "b"])
    c = [found[f].coefficient for f in ("intercept", "a", "b")]
    left = [r[3] * (r[2] - 1 / (1 + math.exp(-(c[0] + c[1] * r[4] + c[2] * r[5])))) for r in rows]
    for x in ([1] * len(rows), [r[4] for r in rows], [r[5] for r in rows]):
        assert sum(a * b for a, b in zip(left, x)) == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("low, a, b", [
    (lambda i: i % 2, lambda i: i % 3, lambda i: 2 * (i % 3) + 1),  # factors that determine each other
    (lambda i: int(i > 20), lambda i: i, lambda i: i % 3),  # a factor that determines the outcome
    (lambda i: 0, lambda i: i % 5, lambda i: i % 3),  # no low weight
    (lambda i: i % 2, lambda i: 1, lambda i: i % 3),  # a constant factor
])
def test_without_a_single_fit_only_births_are_known(spark, low, a, b):
    found = fitted(spark, [(2020, str(i % 4), low(i), 1.0, float(a(i)), float(b(i))) for i in range(40)], ["a", "b"])
    assert [tuple(found[f])[1:] for f in ("intercept", "a", "b")] == [(40, None, None, None)] * 3


def test_no_births(spark):
    assert {tuple(r)[1:] for r in fitted(spark, [], ["a"]).values()} == {(0, None, None, None)}
