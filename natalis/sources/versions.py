"""Tables stored by wave whose readers see a change whole or not at all.

A table folder holds ``data/``, with one folder for each write, and ``current/``, with numbered
lists that name the write each wave is read from. A change writes its rows beside the old ones
and then renames one small list into place. A job stopped before that leaves the old table, and
of two jobs that publish at once the second fails instead of hiding the first one's rows.
Earlier writes stay on disk, so queries that began on them finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def _hadoop(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop, hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    hadoop, fs = _hadoop(spark, folder)
    path = hadoop.Path(folder)
    return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []


def _lists(spark: SparkSession, table: str) -> list[str]:
    return [n for n in _names(spark, f"{table}/current") if n.endswith(".json") and not n.startswith(".")]


def current_waves(spark: SparkSession, table: str) -> dict[str, str]:
    """The write that each wave is read from; empty when nothing is published yet."""
    lists = _lists(spark, table)
    if not lists:
        return {}
    return json.loads(spark.read.text(f"{table}/current/{lists[-1]}", wholetext=True).first()[0])


def write_rows(rows: DataFrame, table: str, by: str = "anio") -> str:
    """Store rows beside the published ones; readers don't see them before ``publish``."""
    write = uuid.uuid4().hex
    rows.write.partitionBy(by).parquet(f"{table}/data/{write}")
    return write


def publish(spark: SparkSession, table: str, write: str, waves: Sequence[int] = (), by: str = "anio") -> None:
    """Read the waves of a write from it from now on. ``waves`` are replaced even if it has no rows of them."""
    lists = _lists(spark, table)
    found = [n.partition("=")[2] for n in _names(spark, f"{table}/data/{write}") if n.startswith(f"{by}=")]
    replaced = {str(w) for w in waves}
    listed = {w: d for w, d in current_waves(spark, table).items() if w not in replaced}
    listed |= dict.fromkeys(found, write)
    number = int(lists[-1].removesuffix(".json")) + 1 if lists else 0
    hadoop, fs = _hadoop(spark, table)
    draft = hadoop.Path(f"{table}/current/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.writeBytes(json.dumps(listed))
    out.close()
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files.rename(draft, hadoop.Path(f"{table}/current/{number:08d}.json"), no_overwrite)


def replace_waves(rows: DataFrame, table: str, waves: Sequence[int] = (), by: str = "anio") -> None:
    """Replace the waves that ``rows`` hold, and those named, in one step."""
    publish(rows.sparkSession, table, write_rows(rows, table, by), waves, by)


def read_waves(spark: SparkSession, table: str, waves: Sequence[int] | None = None, by: str = "anio") -> DataFrame | None:
    """The published rows of all waves or of those named; None when there are none."""
    wanted = None if waves is None else {str(w) for w in waves}
    writes: dict[str, list[str]] = {}
    for wave, write in current_waves(spark, table).items():
        if wanted is None or wave in wanted:
            writes.setdefault(write, []).append(f"{table}/data/{write}/{by}={wave}")
    parts = [spark.read.option("basePath", f"{table}/data/{write}").parquet(*paths) for write, paths in writes.items()]
    return reduce(DataFrame.unionByName, parts) if parts else None
