"""Similarity join of documents on their five-word sequences, with MinHash banding.

Texts are lower-cased and cut at white space; a text of fewer than five words is one sequence.
Documents with equal sets of sequences form one node, however many there are. Nodes that share
a band of minima are candidates; numbers of bands and rows are chosen for a target recall at
the threshold. Candidate groups are connected blocks of such nodes, and within a block all
pairs are compared on the full sets, so a pair that missed its band there is found as well.

Pairs are never written out: a block is cut into tiles of bounded size, each task compares two
tiles as matrices and returns per node its number of links and one connection. Hot bands,
equal texts and large classes are folded by pre-aggregated minima.

Defined results: ``class_id`` is the smallest document id of the connected class; ``n_links`` is
the number of other documents at the threshold or above, equal ones included; texts without
words link to nothing; rows that repeat count as documents of their own; documents without an
id take part, and a class without any id has none.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from natalis.llm.components import connected_components
from natalis.llm.text import limit_batches, slices
from natalis.session import ensure_checkpoint_dir, new_table_path

N_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 150
TILE_SEQUENCES = 600_000
TILE_NODES = 1_500
COLUMNS = 4_096


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows) with the most rows whose bands find a pair at the threshold with the given
    probability and need at most ``max_hashes`` minima; more rows mean fewer false candidates."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)) if threshold < 1 else 1
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("the recall needs more hashes")
    return best


def sequence_sets(column: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed sequences of each text, sorted, and the n + 1 bounds of the texts."""
    words = [(t or "").lower().split() for t in column.to_pylist()]
    known = {w: xxhash.xxh3_64_intdigest(w) for w in set().union(*words)}
    sizes = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter((known[w] for own in words for w in own), np.uint64, int(sizes.sum()))
    text = np.repeat(np.arange(len(words)), sizes)
    starts = np.r_[0, np.cumsum(sizes)]
    reach = np.minimum(starts[text] + np.maximum(sizes[text] - n_words, 0), len(flat))
    first = np.flatnonzero(np.arange(len(flat)) <= reach)
    owner, key = text[first], np.zeros(len(first), np.uint64)
    for i in range(n_words):
        inside = first + i < starts[owner + 1]
        key ^= np.where(inside, flat[np.minimum(first + i, len(flat) - 1)], np.uint64(i + 1)) if len(flat) else key
        key *= np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    fresh = np.r_[True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])] if len(key) else np.zeros(0, bool)
    return key[fresh], np.r_[0, np.cumsum(np.bincount(owner[fresh], minlength=len(words)))]


def _signature(n_words: int, bands: int, rows: int):
    """A struct column: two hashes of the whole set, its size, and the bands of its minima."""
    kind = StructType([StructField("x", LongType()), StructField("y", LongType()), StructField("n", LongType()),
                       StructField("bands", ArrayType(LongType()))])
    factors = np.random.default_rng(11).integers(1, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    @F.arrow_udf(kind)
    def sign(column: pa.Array) -> pa.Array:
        parts = []
        for part in slices(column):
            key, bounds = sequence_sets(part, n_words)
            n = np.diff(bounds)
            full = np.flatnonzero(n)
            x, y, found = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64), np.zeros((len(n), bands), np.uint64)
            if len(full):
                at = bounds[full]
                x[full] = np.add.reduceat(key, at)
                mixed = (key ^ key >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
                y[full] = np.add.reduceat(mixed, at)
                for b in range(bands):
                    band = np.full(len(full), b + 1, np.uint64)
                    for r in range(rows):
                        band = (band ^ np.minimum.reduceat(mixed * factors[b, r], at)) * np.uint64(0x9E3779B97F4A7C15)
                        band ^= band >> np.uint64(32)
                    found[full, b] = band
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands), pa.array(found.ravel().view(np.int64)))
            parts.append(pa.StructArray.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64)), pa.array(n), lists], kind.names))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("x", pa.int64()), ("y", pa.int64()), ("n", pa.int64()), ("bands", pa.list_(pa.int64()))]))

    return sign


def _shared(key: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``left`` and ``right``, by products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, column, count = np.unique(key, return_inverse=True, return_counts=True)
    common = count[column] > 1  # others can't be in two sets
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        matrix = np.zeros((len(bounds) - 1, COLUMNS), np.float32)
        matrix[owner[a:b], column[a:b] - low] = 1
        total += matrix[left] @ matrix[right].T
    return total


def _compare(n_words: int, threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links of two tiles of one block, or of one tile with itself."""
        node, tile, copies = (table.column(c).to_numpy() for c in ("node", "tile", "copies"))
        key, bounds = sequence_sets(table.column("text").combine_chunks(), n_words)
        n = np.diff(bounds)
        left, right = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        same = tile.min() == tile.max()
        if same and table.column("low")[0].as_py() != table.column("high")[0].as_py():
            left = right = np.zeros(0, np.int64)  # the other tile is empty
        shared = _shared(key, bounds, left, right)
        linked = shared >= threshold * (n[left][:, None] + n[right][None, :] - shared) - 1e-4
        if same:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(node), np.int64)
        links[left] += linked @ copies[right]
        if not same:
            links[right] += copies[left] @ linked
        root = node.copy()
        while len(left):  # smallest node that is reached inside the two tiles
            low = np.where(linked, root[right][None, :], np.iinfo(np.int64).max)
            new = root.copy()
            new[left] = np.minimum(new[left], low.min(axis=1))
            new[right] = np.minimum(new[right], np.where(linked, new[left][:, None], np.iinfo(np.int64).max).min(axis=0))
            if (new == root).all():
                break
            root = new
        return pa.table({"node": node, "root": root, "links": links})

    return compare


def classify(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", n_words: int = N_WORDS,
             threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``; also ``place`` (id and text hash) and
    ``first`` (the place of the class's first document)."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    limit_batches(spark)
    place = F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("text"))
    path = new_table_path(spark, "signatures")
    sign = _signature(n_words, *choose_bands(threshold, recall))
    (documents.select(place.alias("place"), sign(F.col(text)).alias("s"))
     .select("place", "s.*", F.monotonically_increasing_id().alias("row")).write.parquet(path))
    signed = spark.read.parquet(path)  # row numbers are fixed by now

    nodes = (signed.filter("n > 0").groupBy("x", "y")
             .agg(F.min(F.struct("row", "place", "n", "bands")).alias("r"), F.count(F.lit(1)).alias("copies"))
             .select("x", "y", F.col("r.row").alias("node"), "r.place", "r.n", "r.bands", "copies"))
    nodes = nodes.checkpoint()
    banded = nodes.select("node", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("k")).filter("k > 1").select("band", "b")
    blocks = connected_components(banded.join(heads, "band").select(F.col("node").alias("a"), "b"))

    found = nodes.drop("bands").join(blocks, "node")
    tiles = found.groupBy("component").agg(F.greatest(
        F.ceil(F.sum("n") / TILE_SEQUENCES), F.ceil(F.count(F.lit(1)) / TILE_NODES)).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    found = (found.join(tiles, "component").select("place", "node", "component", "copies", tile.alias("tile"), "tiles"))
    texts = documents.select(place.alias("place"), F.col(text).alias("text")).join(found, "place").dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    paired = (texts.select("*", other.alias("other"))
              .select("component", "node", "copies", "tile", "text", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    links = (paired.groupBy("component", "low", "high")
             .applyInArrow(_compare(n_words, threshold), "node long, root long, links long")).checkpoint()
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))

    known = (nodes.select("x", "y", "node", "copies").join(linked, "node", "left").join(classes, "node", "left")
             .select("x", "y", F.coalesce("component", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    rows = signed.select("place", "n", "x", "y", "row").join(known, ["x", "y"], "left")
    rows = rows.withColumns({"class": F.when(F.col("n") > 0, F.col("class")).otherwise(F.col("row")),
                             "n_links": F.when(F.col("n") > 0, F.col("n_links")).otherwise(F.lit(0))})
    first = rows.groupBy("class").agg(F.min("place").alias("first"))
    return rows.join(first, "class").select(F.col("place.id").alias("doc_id"), F.col("first.id").alias("class_id"), "n_links", "place", "first")


def keep_one_of_each_class(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The first document of each class, with all its columns; texts without words all stay but
    for exact repeats of id and text."""
    place = F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("text"))
    first = classify(documents, doc_id=doc_id, text=text, **options).filter(F.col("place") == F.col("first")).select("place").distinct()
    return (documents.select(F.struct("*").alias("row"), place.alias("place")).join(first, "place")
            .groupBy("place").agg(F.first("row").alias("row")).select("row.*"))


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Classes of similar texts in the ``documents`` table."""
    return classify(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("place", "first")
