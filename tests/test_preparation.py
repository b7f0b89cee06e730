"""Features made from a small master table, and stored stages."""

import pytest
from pyspark.sql import functions as F

from natalis.plans import modeling
from natalis.plans.modeling import LABEL, apply_preparation, feature_columns, fit_preparation, stage, training_table_from_master

COLUMNS = ("id_hogar string, id_miembro_hogar string, id_cuestionario_mujer string, id_nacimiento int, anio int, departamento string, "
           "total_hijos_nacidos int, sexo_bebe int, peso_bebe_nacimiento_gr double")


def _master(spark, n=40):
    regions = ["Lima", "Cusco ", None, "Piura", " "]
    rows = [(f"h{i}", "1", f"w{i}", 1, 2020 + i % 2, regions[i % 5], i if i % 7 else None, 1 + i % 2, 2450.0 if i % 4 < 2 else 3100.0)
            for i in range(n)]
    return spark.createDataFrame(rows, COLUMNS)


def test_text_is_coded_by_the_stored_vocabulary(spark):
    master = _master(spark)
    prep, vocabulary = fit_preparation(master)
    codes = {r.value: r.code for r in vocabulary.filter("column_name = 'departamento'").collect()}
    assert codes == {"cusco": 0, "lima": 1, "piura": 2}
    new = master.limit(1).withColumn("departamento", F.explode(F.array(*map(F.lit, ("LIMA", "Tacna", "")))))
    found = [r.departamento for r in apply_preparation(new, prep, vocabulary).collect()]
    assert sorted(found) == sorted([1, 3, codes[prep["modes"]["departamento"].lower()]])  # an unseen answer has a code of its own


def test_labels_split_and_no_leak(spark):
    master = _master(spark)
    table = training_table_from_master(master, *fit_preparation(master))
    rows = {r.id_hogar: r for r in table.collect()}
    # 2450 g is low for code 1 (below 2500) and normal otherwise (not below 2400).
    assert {k: r[LABEL] for k, r in rows.items()} == {f"h{i}": int(i % 4 == 0) for i in range(40) if f"h{i}" in rows}
    assert sum(r.split == "test" for r in rows.values()) == -(-3 * len(rows) // 10)
    assert not {"peso_bebe_nacimiento_gr", LABEL, "split", "anio", "id_hogar"} & set(feature_columns(table))
    assert all(v is not None for r in rows.values() for v in (r.departamento, r.total_hijos_nacidos))


def test_rows_are_encoded_once_for_the_split(spark, monkeypatch):
    master, encoded = _master(spark), spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        encoded.add(1)
        return value

    prepare = modeling.apply_preparation
    monkeypatch.setattr(modeling, "apply_preparation", lambda *args: prepare(*args).withColumn(
        "counted", counted.asNondeterministic()(F.col("total_hijos_nacidos").cast("double"))))
    training_table_from_master(master, *fit_preparation(master)).collect()
    assert encoded.value == 40


def test_a_stage_is_built_once_and_never_half_there(spark, tmp_path):
    path = str(tmp_path / "stage")

    def fails():
        raise RuntimeError("made up for the test")
    with pytest.raises(RuntimeError):
        stage(spark, path, fails)
    assert stage(spark, path, lambda: spark.range(3)).count() == 3
    assert stage(spark, path, fails).count() == 3


def test_of_two_runs_the_first_to_end_gives_the_stage(spark, tmp_path):
    path = str(tmp_path / "stage")

    def overtaken():
        stage(spark, path, lambda: spark.range(3))
        return spark.range(5)
    assert stage(spark, path, overtaken).count() == 3
