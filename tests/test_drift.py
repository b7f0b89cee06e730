"""Wave comparison against a plain count over small tables made up here."""

import random

import pytest

from natalis.plans.drift import answer_counts, wave_drift


def expected(rows, column, wave, numeric):
    now = [r[column] for r in rows if r[0] == wave]
    before = [r[column] for r in rows if r[0] < wave]
    a, b = ([v for v in side if v is not None and v == v] for side in (now, before))
    shift = None
    if a and b and numeric:
        shift = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)
    elif a and b:
        shift = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
    return len(now), 1 - len(a) / len(now), 1 - len(b) / len(before), sum(v not in b for v in a), shift


def test_drift_equals_plain_counts(spark):
    pick = random.Random(5)
    rows = [(wave, f"h{wave}{i}", pick.choice([1.0, 2.0, 2.5, float("nan"), None]) if wave < 2023 else 7.0 + i % 3,
             pick.choice(["a", "A", "a ", None] if wave != 2022 else [None]), None, wave if wave > 2021 else None)
            for wave in (2019, 2021, 2022, 2023) for i in range(30)]
    table = spark.createDataFrame(rows + rows[:9], "anio int, hhid string, x double, answer string, gone string, code int")
    found = {(r.column_name, r.anio): r for r in wave_drift(answer_counts(table, "t")).collect()}
    assert set(found) == {(c, w) for c in ("x", "answer", "gone", "code") for w in (2021, 2022, 2023)}
    for (column, wave), r in found.items():
        want = expected(rows, table.columns.index(column), wave, column in ("x", "code"))
        assert (r.rows, r.new_value_rows) == (want[0], want[3])
        assert (r.null_share, r.earlier_null_share) == pytest.approx(want[1:3])
        assert r["shift"] == (want[4] if want[4] is None else pytest.approx(want[4]))


def test_equal_and_disjoint_answers(spark):
    rows = [(1, str(i), "xyz"[i % 3], "b") for i in range(9)] + [(2, str(i), "xyz"[i], "c") for i in range(3)]
    table = spark.createDataFrame(rows, "anio int, hhid string, same string, other string")
    found = {r.column_name: r["shift"] for r in wave_drift(answer_counts(table, "t")).collect()}
    assert found == {"same": 0.0, "other": 1.0}
    assert wave_drift(answer_counts(table.limit(0), "t")).count() == 0
