"""Rebuilding one wave of a written module table after a re-delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.plans.modules import build_module
from natalis.session import new_table_path
from natalis.sources.versions import read_waves, replace_waves


def refresh_module_wave(spark: SparkSession, data_dir: str, table: str, wave: int,
                        module: str = "module_household_roster") -> DataFrame:
    """Replace only ``anio = wave`` of the module table stored at ``table``.

    The new rows are built from that wave's input rows only (the wave filter reaches the
    Parquet scans) and published in one step; other waves' files are not touched.
    """
    replace_waves(build_module(spark, data_dir, module).filter(F.col("anio") == wave), table, [wave])
    return read_waves(spark, table)


def refresh_wave(spark: SparkSession, data_dir: str, wave: int | None = None) -> DataFrame:
    """Write the roster module for all waves, then rebuild one wave in place (the newest
    by default) and return the whole table."""
    module = "module_household_roster"
    table = new_table_path(spark, module)
    full = build_module(spark, data_dir, module)
    replace_waves(full, table)
    if wave is None:
        wave = read_waves(spark, table).agg(F.max("anio")).first()[0]
    return refresh_module_wave(spark, data_dir, table, wave, module).select(*full.columns)
