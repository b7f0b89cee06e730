"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive lines with text form a window. Windows are hashed to 128 bits and
compared over the whole corpus; a window that also occurs earlier (smaller document id, or
further up in the same document) covers its lines, and the union of covered lines is removed.
The first occurrence of each passage stays.

The first place of a window is a pre-aggregated minimum, so a passage in a third of all
documents is folded in each task before the shuffle; the joins are ones that adaptive
execution can split.

Defined results: lines are compared without surrounding white space; lines without text are
skipped and go only between removed lines; null and empty texts, and texts of fewer than three
such lines, stay as they are; rows that repeat an id and its text count as one document;
documents without an id come last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType


WINDOW_LINES = 3
_SPACE = " \t\r\v\f"


def line_windows(documents: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """(hash, place) of every window of ``documents`` (place, text); adds its first and last line."""
    lines = F.filter(F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(i.alias("at"), F.btrim(x, F.lit(_SPACE)).alias("line"))),
                     lambda x: x["line"] != "")
    rows = documents.select("place", lines.alias("lines")).filter(F.size("lines") >= window)

    def hashed(i):
        own = [F.element_at("lines", (i + k).cast("int"))["line"] for k in range(window)]
        return F.struct(F.xxhash64(*own).alias("a"), F.xxhash64(F.lit(window), *own).alias("b"),
                        F.element_at("lines", i.cast("int"))["at"].alias("first"),
                        F.element_at("lines", (i + window - 1).cast("int"))["at"].alias("last"))

    windows = F.transform(F.sequence(F.lit(1), F.size("lines") - (window - 1)), hashed)
    return rows.select("place", F.explode(windows).alias("w")).select("place", "w.*")


_CUT = StructType([StructField("text", StringType()), StructField("removed", ArrayType(LongType()))])


@F.arrow_udf(_CUT)
def _without_lines(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Drop the lines inside the spans (first and last line, inclusive) of each text."""
    texts, removed = [], []
    for t, own in zip(text, spans):
        t, own = t.as_py(), own.as_py()
        if not own:
            texts.append(None)
            removed.append([])
            continue
        lines = t.split("\n")
        cover = np.zeros(len(lines) + 1, np.int64)
        np.add.at(cover, [s["first"] for s in own], 1)
        np.add.at(cover, [s["last"] + 1 for s in own], -1)
        covered = np.cumsum(cover[:-1]) > 0
        texts.append("\n".join([x for x, c in zip(lines, covered.tolist()) if not c]))
        removed.append(np.flatnonzero(covered).tolist())
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.int64()))], _CUT.names)


def remove_repeated_lines(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          window: int = WINDOW_LINES) -> DataFrame:
    """All rows and columns of ``documents``, as structs ``row``, with ``new_text`` and ``removed`` (line numbers)."""
    place = F.struct(F.col(doc_id).isNull().alias("last"), F.coalesce(F.col(doc_id), F.lit(0)).alias("id"),
                     F.xxhash64(F.col(text)).alias("text"))
    rows = documents.select(F.struct("*").alias("row"), place.alias("place"), F.col(text).alias("text"))
    windows = line_windows(rows.select("place", "text"), window)
    first = (windows.groupBy("a", "b").agg(F.min(F.struct("place", "first")).alias("origin"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    later = windows.join(first, ["a", "b"]).filter(F.struct("place", "first") > F.col("origin"))
    spans = later.groupBy("place").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    joined = rows.join(spans, "place", "left")
    cut = _without_lines(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans"))
    return (joined.select("row", "text", cut.alias("cut"))
            .select("row", F.coalesce("cut.text", "text").alias("new_text"), F.col("cut.removed").alias("removed")))


def dedupe_lines(documents: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The documents with repeated passages removed from their texts, other columns unchanged."""
    done = remove_repeated_lines(documents, text=text, **options)
    return done.select(*[F.col("new_text").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])


def repeated_lines(spark, data_dir: str) -> DataFrame:
    """The ``documents`` table after removal of repeated passages, with what was removed."""
    done = remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return done.select("row.doc_id", F.size("removed").cast("long").alias("n_removed"), "removed",
                       F.col("new_text").alias("text"))
