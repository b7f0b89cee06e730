"""Benchmark decontamination with one Aho-Corasick automaton over the test items.

Texts are reduced to words: runs of ASCII letters and digits and of all characters
beyond ASCII, with A-Z lower-cased. Every ``window`` consecutive words of an item are a
pattern; an item with fewer words is a single pattern, one without words has none. Each
document is scanned once, and every word inside an occurrence of a pattern is hit.

The automaton runs over word numbers, not characters, and is built in each Python worker
from broadcast items. Items are taken in blocks of at most ``block_chars`` characters. A
worker holds the automaton of one block, about 130 MB, however large the benchmark is; with
more blocks, documents are stored once and scanned once per block, and hits are united.

Defined results: a null or empty text has no words and no hits; an item without an id is
listed as ``null``; repeated items count once; no items means no hits. Documents are
scanned row by row, so repeated rows get equal results and other columns are untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.text import limit_batches, utf8_bytes, worker_value
from natalis.session import new_table_path

WINDOW_WORDS = 10
BLOCK_CHARS = 1 << 20

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))
_SCAN = "struct<n_words:bigint,hits:array<int>,starts:array<int>,ends:array<int>,items:array<string>>"


@dataclass
class Patterns:
    """Numbers of all benchmark words, from 1 on, and the automaton over them."""
    numbers: dict[bytes, int]
    automaton: ahocorasick.Automaton


def build_automaton(items: list[tuple[str | None, str | None]], window: int) -> Patterns:
    """Patterns of all items, each with its length in words and the ids of its items."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        words = [numbers.setdefault(w, len(numbers) + 1) for w in (text or "").encode().translate(_FOLD).split()]
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            owners.setdefault(tuple(words[i:i + size]), set()).add("null" if item_id is None else str(item_id))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    while owners:  # freed while the automaton grows
        pattern, ids = owners.popitem()
        automaton.add_word(pattern, (len(pattern), tuple(ids)))
    automaton.make_automaton()
    return Patterns(numbers, automaton)


def _character_spans(text: bytes, folded: bytes, hits: np.ndarray) -> tuple[list[int], list[int]]:
    """Runs of hit words as character offsets of the original text, end exclusive."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.r_[0, np.frombuffer(folded, np.uint8) != 32, 0].astype(np.int8)
    edge = np.diff(inside)
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    characters = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
    head = np.r_[True, np.diff(hits) > 1]
    tail = np.r_[head[1:], True]
    return (characters[first[hits[head]]].tolist(), characters[last[hits[tail]]].tolist())


def scan(text: bytes, patterns: Patterns) -> tuple:
    """(number of words, hit word positions, span starts, span ends, item ids) of one text."""
    folded = text.translate(_FOLD)
    words = folded.split()
    known = tuple(map(patterns.numbers.get, words, repeat(0)))  # 0: in no pattern
    found = list(patterns.automaton.iter(known)) if any(known) else []
    if not found:
        return len(words), [], [], [], []
    last = np.array([end for end, _ in found])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, last + 1, -1)
    np.add.at(cover, last + 1 - [size for _, (size, _) in found], 1)
    hits = np.flatnonzero(np.cumsum(cover[:-1]))
    starts, ends = _character_spans(text, folded, hits)
    return len(words), hits.tolist(), starts, ends, sorted(set().union(*(ids for _, (_, ids) in found)))


def _scanner(items, window: int):
    key = uuid.uuid4().hex

    @F.arrow_udf(_SCAN)
    def scan_texts(column: pa.Array) -> pa.Array:
        patterns = worker_value("benchmark", key, lambda: build_automaton(items.value, window))
        data, ends = utf8_bytes(column)
        rows = [scan(data[a:b].tobytes(), patterns) for a, b in zip(ends[:-1], ends[1:])]
        names = ("n_words", "hits", "starts", "ends", "items")
        kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.string()))
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return scan_texts


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[list[tuple]]:
    """Items for the driver, read one bounded block at a time (a longer item is a block)."""
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).distinct()
    total = items.agg(F.sum(F.length("t"))).first()[0] or 0
    n = int(total // block_chars) + 1
    for k in range(n):
        part = items.filter(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == k)
        yield [tuple(r) for r in part.collect()]


def with_hits(rows: DataFrame, benchmark: DataFrame, *, item_id: str = "item_id", item_text: str = "text",
              window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Any table with a ``text`` column, with a struct column ``found`` instead of it: ``n_words``, ``hits``
    (positions of hit words), ``spans`` (character offsets of their runs in the original text) and ``items``."""
    spark = rows.sparkSession
    limit_batches(spark)
    scans = [_scanner(spark.sparkContext.broadcast(block), window)
             for block in _item_blocks(benchmark, item_id, item_text, block_chars)]
    rest = [c for c in rows.columns if c != "text"]
    if len(scans) == 1:
        every = rows.select(*rest, F.array(scans[0](F.col("text"))).alias("all"))
    else:
        path = new_table_path(spark, "scanned")
        rows.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
        texts = spark.read.parquet(f"{path}/texts")
        for i, scan_texts in enumerate(scans):  # one job each, so that a worker needs one automaton at a time
            texts.select("row_number", scan_texts(F.col("text")).alias("found")).write.parquet(f"{path}/block-{i}")
        parts = [spark.read.parquet(f"{path}/block-{i}") for i in range(len(scans))]
        united = reduce(DataFrame.unionByName, parts).groupBy("row_number").agg(F.collect_list("found").alias("all"))
        every = texts.drop("text").join(united, "row_number").select(*rest, "all")

    def merged(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.transform("all", lambda x: x[name]))))

    spans = F.flatten(F.transform("all", lambda x: F.arrays_zip(x["starts"].alias("start"), x["ends"].alias("end"))))
    return every.select(*rest, F.struct(F.get("all", F.lit(0))["n_words"].alias("n_words"), merged("hits").alias("hits"),
                                        F.array_sort(F.array_distinct(spans)).alias("spans"), merged("items").alias("items")).alias("found"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                       **options) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hits``, ``spans`` and ``items``."""
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return with_hits(narrow, benchmark, **options).select("doc_id", "found.*")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return with_hits(rows, benchmark, **options).filter(F.size("found.hits") == 0).select("row.*")


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Hit words and items of every document of the ``documents`` table against ``benchmark``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_contamination(documents, benchmark)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        "spans")
