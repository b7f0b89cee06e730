"""How far the sources of a language differ in their words.

Every (language, source) group gives each common term of its language a smoothed share of its
own words, in billionths. Two groups differ by the sum of (p - q)^2 / (p + q) over all terms.

The sums come from matrix products. A term's share depends on the group and on how often the
term occurs there, its level. In a block of terms each (group, level) is an indicator column;
the product of these columns with their transpose is the joint table of every two groups: how
many terms have one level here and another there. Each cell is priced once, however many terms
it counts. Blocks hold fewer terms the more frequent these are, so that levels stay few.

All arithmetic is exact. Defined results: null texts, languages and sources count as empty ones;
repeated rows count as documents of their own; a group without common terms has shares all the
same; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.llm.text import limit_batches, slices, utf8_bytes
from natalis.session import new_table_path

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_TERMS = 4096
PANEL = 2048  # columns multiplied at once
UNIT = 1_000_000_000

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_TERM = (_BYTES >= 128) | (_LOWER >= 97) & (_LOWER <= 122)


def _terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts, and the number of the text that each is from."""
    data, ends = utf8_bytes(column)
    inside = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True  # a term also ends with its text
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    letters = _LOWER[data[inside]]
    before = np.cumsum(inside) - inside
    offsets = np.r_[before[starts], len(letters)].astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words, np.searchsorted(ends, starts, "right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each (lang, source, term), summed over slices of texts."""
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text"), 8 << 20):
            own = batch.slice(done, len(texts))
            done += len(texts)
            words, doc = _terms(texts)
            if len(words) == 0:
                continue
            coded = words.dictionary_encode()
            code, n_terms = coded.indices.to_numpy(), len(coded.dictionary)
            labels = pc.binary_join_element_wise(own.column("lang"), own.column("source"), "\0").dictionary_encode()
            group = labels.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            in_doc, n = np.unique(doc * n_terms + code, return_counts=True)
            cell, at = np.unique(group[in_doc // n_terms] * n_terms + in_doc % n_terms, return_inverse=True)
            first = np.unique(group, return_index=True)[1][cell // n_terms]
            yield pa.RecordBatch.from_arrays(
                [own.column("lang").take(pa.array(first)), own.column("source").take(pa.array(first)),
                 coded.dictionary.take(pa.array(cell % n_terms)).cast(pa.binary()).cast(pa.string()),
                 pa.array(np.bincount(at, n).astype(np.int64)), pa.array(np.bincount(at))], ["lang", "source", "term", "n", "docs"])


def term_counts(documents: DataFrame, *, group: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` with it."""
    limit_batches(documents.sparkSession)
    clean = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                               for c, name in ((group, "lang"), (source, "source"), (text, "text"))])
    counted = clean.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (n + 2) / (total + 2 * terms)), exact also where the product passes 64 bits."""
    return F.expr(f"1 + CAST({UNIT} AS DECIMAL(10, 0)) * ({n} + 2) div (CAST({total} AS DECIMAL(20, 0)) + 2 * {terms})")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _priced_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block of terms: the priced joint tables of every two sources, each summed to one value.
    Rows without a term give each source's share of terms that it lacks."""
    table = pa.Table.from_batches(list(batches)).combine_chunks()
    term, source = (table.column(c).combine_chunks().dictionary_encode() for c in ("term", "source"))
    names, share = source.dictionary, table.column("p").to_numpy()
    source = source.indices.to_numpy()
    present = pc.is_valid(table.column("term")).to_numpy()
    term = term.indices.fill_null(-1).to_numpy()

    levels, column = np.unique(np.stack([source, share]), axis=1, return_inverse=True)
    lacking = np.empty(len(names), np.int64)
    lacking[source[~present]] = column[~present]
    ones = np.zeros((term.max() + 1, levels.shape[1]), np.float32)  # exact: a block has few terms
    ones[:, lacking] = 1
    ones[term[present], lacking[source[present]]] = 0
    ones[term[present], column[present]] = 1

    value = np.zeros((len(names), len(names)), np.int64)
    owner, p = levels
    panels = [slice(i, i + PANEL) for i in range(0, len(p), PANEL)]
    for i, a in enumerate(panels):
        for b in panels[i:]:
            joint = (ones[:, a].T @ ones[:, b]).astype(np.int64)
            row, col = np.nonzero(joint)
            x, y = p[a][row], p[b][col]
            priced = joint[row, col] * ((x - y) ** 2 // (x + y))
            cell = owner[a][row] * len(names) + owner[b][col]
            found, at = np.unique(cell, return_inverse=True)
            sums = np.zeros(len(found), np.int64)
            np.add.at(sums, at, priced)
            value.ravel()[found] += sums
            if a != b:
                value[found % len(names), found // len(names)] += sums
    one, other = np.nonzero(value)
    yield pa.RecordBatch.from_arrays([names.take(pa.array(one)), names.take(pa.array(other)), pa.array(value[one, other])],
                                     ["source", "item", "value"])


def divergences(documents: DataFrame, *, group: str = "lang", source: str = "source", text: str = "text",
                min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per group: all other sources by their difference (part ``pair``), and the terms that it uses
    most above its language's share (part ``term``)."""
    spark = documents.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        path = new_table_path(spark, "source-audit")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    counts = stored(term_counts(documents, group=group, source=source, text=text))
    terms = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"))
                   .filter(F.col("docs") >= min_documents).drop("docs")
                   .withColumn("magnitude", F.floor(F.log2("n_lang")).cast("int")))
    kept = stored(counts.drop("docs").join(terms, ["lang", "term"]))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"))
    every = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                               for c, name in ((group, "lang"), (source, "source"))]).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(every.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
                    .na.fill(0, ["total", "terms", "total_lang"]))

    # Blocks: about BLOCK_TERMS terms that occur once or twice, half as many at each doubling.
    per_block = F.greatest(F.expr(f"shiftright({BLOCK_TERMS}, magnitude)"), F.lit(32))
    blocks = (terms.groupBy("lang", "magnitude").agg(F.count(F.lit(1)).alias("n"))
              .select("lang", "magnitude", F.ceil(F.col("n") / per_block).alias("blocks")))
    shares = (kept.join(groups, ["lang", "source"]).join(blocks, ["lang", "magnitude"])
              .withColumns({"block": F.pmod(F.xxhash64("term"), "blocks"), "p": _share("n", "total", "terms"),
                            "q": _share("n_lang", "total_lang", "terms")}))
    lacking = (blocks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .join(groups, "lang").select("lang", "magnitude", "block", F.lit(None).cast("string").alias("term"), "source",
                                            _share("0", "total", "terms").alias("p")))
    # One column names a block: grouped by three, Spark would keep all blocks of a magnitude in one task.
    parts = shares.select(*lacking.columns).unionByName(lacking).groupBy(F.struct("lang", "magnitude", "block"))
    tables = parts.applyInArrow(_block_of_lang, "lang string, source string, item string, value long")
    sums = tables.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").filter("source <> item")
             .join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    top = (shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), _difference("p", "q").alias("value"))
           .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms))
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (pairs.withColumns({"rank": F.row_number().over(order), "part": F.lit("pair")}).select(*columns)
            .unionByName(top.withColumn("part", F.lit("term")).select(*columns)))


def _block_of_lang(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found in _priced_products(batches):
        yield found.add_column(0, "lang", pa.array([key[0].as_py()["lang"]] * len(found), pa.string()))


def audit_sources(spark, data_dir: str) -> DataFrame:
    """Compare the sources of each language in the ``documents`` table."""
    return divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
