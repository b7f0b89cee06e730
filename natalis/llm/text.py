"""Small helpers for text columns that reach Python tasks as Arrow batches."""

from __future__ import annotations

import contextlib
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
_CACHE: dict = {}


def limit_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in smaller batches from now on: their length varies by
    orders of magnitude, and a task holds a batch several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and the n + 1 offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string column into runs of about ``limit`` bytes, so that what a task holds
    for its words is bounded; a longer text is a run of its own."""
    if len(column) == 0:
        return
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], len(column)]):
        yield column.slice(a, b - a)


def worker_value(kind: str, version: str, build: Callable):
    """A value that is costly to build, kept by a Python worker until it needs another version.
    Workers outlive jobs, so only the latest of each kind stays."""
    if _CACHE.get(kind, (None,))[0] != version:
        _CACHE.pop(kind, None)  # free the old one first
        _CACHE[kind] = (version, build())
    return _CACHE[kind][1]


@contextlib.contextmanager
def no_cycle_search():
    """Pause Python's search for reference cycles while very many small objects are made."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def spread(files: DataFrame) -> DataFrame:
    """Deal a list of files out to as many tasks as a shuffle has. The rows are tiny but stand for
    much work, so adaptive execution, which goes by bytes, must not merge the partitions."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n, "path")
