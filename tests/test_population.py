import math

import pytest

from natalis.plans.population import clustered_prevalence, episodes, repaired_locations


def test_episodes_of_a_calendar(spark):
    texts = {"a": " PPB B", "b": "   ", "c": "pP\tñ0000", "d": "", "e": "0" * 80}
    rows = [(k, 2024, 1, t) for k, t in texts.items()]
    found = episodes(spark.createDataFrame(rows, "caseid string, anio int, vcol int, vcal string")).collect()
    assert sorted(tuple(r)[3:] for r in found if r.caseid == "a") == [
        (1, "P", 2, 3, 2, "B"), (2, "B", 4, 4, 1, "B"), (3, "B", 6, 6, 1, None)]
    for key, text in texts.items():
        own = sorted((r for r in found if r.caseid == key), key=lambda r: r.episode)
        assert sum(r.months for r in own) == len("".join(text.split()))
        assert all(text[r.first_month - 1:r.last_month] == r.code * r.months for r in own)
        assert [r.following_code for r in own] == [r.code for r in own[1:]] + [None] * bool(own)


def test_prevalence_worked_by_hand(spark):
    # Region 1: cluster a has weights 1 and 3, the latter low; cluster b has weight 4, none low.
    rows = [(2024, 1, "a", 1.0, 0), (2024, 1, "a", 3.0, 1), (2024, 1, "b", 4.0, 0), (2024, 2, "a", 2.0, 1)]
    for scale in (1, 1000):
        births = spark.createDataFrame([(*r[:3], r[3] * scale, r[4]) for r in rows], "anio int, region int, cluster string, w double, low int")
        one, two = sorted(clustered_prevalence(births).collect(), key=lambda r: r.region)
        # p = 3/8; d_a = (3 - 3/8 * 4) / 8 = 3/16 and d_b = (0 - 3/8 * 4) / 8 = -3/16
        assert (one.births, one.clusters, one.weighted_births) == (3, 2, 8 * scale)
        assert one.prevalence == pytest.approx(3 / 8)
        assert one.standard_error == pytest.approx(math.sqrt(2 * 2 * (3 / 16) ** 2))
        assert (two.clusters, two.prevalence, two.standard_error) == (1, 1.0, None)


def test_locations_come_from_neighbours_where_broken(spark):
    provinces = spark.createDataFrame([("010100", -6.0, -77.0), ("150100", -12.0, -77.0)], "ubigeo_prov string, latitude double, longitude double")
    nan = float("nan")
    rows = [("own", " 1", "150101 ", -12.0, -77.0), ("padded", "1", "10102", -6.0, -76.0), ("unknown", "1", "999901", 0.0, 0.0),
            ("tie", "1", None, 99.99, -77.0), ("nan", "1", "150103", nan, -77.0), ("again", "1", "150103", -12.5, 180.5),
            ("alone", "2", "1501", None, -77.0)]
    homes = spark.createDataFrame([(h, 2024, *r) for h, *r in rows], "hhid string, anio int, hv001 string, ubigeo string, latitudy double, longitudx double")
    found = {r.hhid: tuple(r)[2:] for r in repaired_locations(homes, provinces).collect()}
    assert len(found) == len(rows)
    assert found["own"] == ("150101", "own", -12.0, -77.0, "own", 0.0)
    assert found["padded"][:5] == ("010102", "padded", -6.0, -76.0, "own") and 110 < found["padded"][5] < 111
    assert found["unknown"][:5] == found["tie"][:5] == ("150103", "neighbours", -9.0, -76.5, "neighbours")
    assert found["nan"][:5] == found["again"][:5] == ("150103", "own", -9.0, -76.5, "neighbours")
    assert found["alone"] == (None, "none", None, None, "none", None)
