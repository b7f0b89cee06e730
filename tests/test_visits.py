from natalis.plans.visits import earlier_births, ranked_visits


def test_twins_are_not_earlier_births(spark):
    # Mother a: single birth 1, twins 2 and 3, first birth 4; birth 5 of the weights has no row in the history.
    births = spark.createDataFrame([("a", 2024, 1, 30), ("a", 2024, 2, 0), ("a", 2024, 3, 20), ("a", 2024, 4, None), ("b", 2024, 1, None)],
                                   "caseid string, anio int, bidx int, b11 int")
    weights = spark.createDataFrame([("a", 1, 2024, 3000, 0), ("a", 2, 2024, 2100, 1), ("a", 3, 2024, 2600, 0), ("a", 5, 2024, 1000, 1),
                                     ("c", 1, 2024, 2400, 1)], "caseid string, midx int, anio int, m19 int, y int")
    found = {(r.caseid, r.midx): (r.y, r.earlier_births, r.lowest_earlier_weight) for r in earlier_births(births, weights).collect()}
    assert found == {("a", 0): (None, 4, 2100.0), ("a", 1): (0, 3, 2100.0), ("a", 2): (1, 1, None), ("a", 3): (0, 1, None),
                     ("a", 4): (None, 0, None), ("a", 5): (1, 0, None), ("b", 0): (None, 1, None), ("b", 1): (None, 0, None),
                     ("c", 1): (1, 0, None)}


def test_ranks_have_no_gaps(spark):
    rows = [(f"c{i:02d}", 2023 + i % 2, None if i % 3 == 0 else i % 3, i * 7 % 5 / 10) for i in range(60)]
    found = ranked_visits(spark.createDataFrame(rows, "caseid string, anio int, region int, probability double")).collect()
    assert len(found) == 60
    for group in {r[1:3] for r in rows}:
        own = sorted((r for r in rows if r[1:3] == group), key=lambda r: (-r[3], r[0]))
        assert [r.caseid for r in sorted((r for r in found if (r.anio, r.region) == group), key=lambda r: r.visit_rank)] == [r[0] for r in own]
        assert sorted(r.visit_rank for r in found if (r.anio, r.region) == group) == list(range(1, len(own) + 1))
