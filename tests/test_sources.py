"""CSV deliveries and tables whose waves are replaced in one step, on rows made up here."""

import pytest
from natalis.sources.versions import publish, read_waves, replace_waves, write_rows


def _rows(df):
    return sorted(tuple(r) for r in df.select("k", "anio").collect())


def test_readers_see_a_replaced_wave_only_once_published(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_waves(spark, table) is None
    replace_waves(spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "k string, anio int"), table)
    old = read_waves(spark, table)
    # A job that stops here leaves the old table.
    write = write_rows(spark.createDataFrame([("c", 2)], "k string, anio int"), table)
    assert _rows(read_waves(spark, table)) == [("a", 1), ("b", 2), ("b", 2)]
    for _ in range(2):  # publishing again changes nothing
        publish(spark, table, write)
        assert _rows(read_waves(spark, table)) == [("a", 1), ("c", 2)]
    assert _rows(old) == [("a", 1), ("b", 2), ("b", 2)]
    assert _rows(read_waves(spark, table, [2])) == [("c", 2)]


def test_a_wave_without_new_rows_becomes_empty(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, anio int")
    replace_waves(rows, table)
    replace_waves(rows.filter("false"), table, [2])
    assert _rows(read_waves(spark, table)) == [("a", 1)]
