"""Personal data: strict patterns, widened by contexts learnt from what they find.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers. These
seeds induce lexical patterns: the word before and the word after an identifier. Spark scores
the graph of patterns and identifiers in turns over the whole corpus:

* a pattern's confidence for a kind is the share of that kind among all identifier-like
  strings that the pattern surrounds, weighted by how sure each is;
* an identifier-like string of a fitting shape is as sure as its patterns make it together.

Strings that end above a threshold are new finds, such as a phone number without a country
code after "phone". A pattern counts only with several different seeds, and chance
neighbours ("the", "of") surround many other strings, so they stay unsure and clean text is
left alone.

Defined results: a null or empty text has no finds; rows that repeat an id are judged each by
itself; an empty table gives an empty result. Offsets are code points, end exclusive.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from natalis.llm.text import limit_batches
from natalis.session import ensure_checkpoint_dir, new_table_path

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
CONFIDENCE = 0.6
MIN_SEEDS = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit or an @, and words of digits and separators after it.
_NUMBER_LIKE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [0-9().-]++(?!\S))*+")
_MARKED = re.compile(r"[0-9@]")
_BEFORE = re.compile(r"([^\W\d_]+)[^\w\n]*$")
_AFTER = re.compile(r"[^\w\n]*([^\W\d_]+)")
_NEAR = 40


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every strict find, in the order of ``KINDS`` and then of the text."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, free))
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def _fitting(value: str) -> list[int]:
    """The kinds whose looser shape a string has."""
    digits, letters = sum(c.isdigit() for c in value), any(c.isalpha() for c in value)
    return [k for k, fits in enumerate((
        "@" in value.strip("@"), not letters and value.count(".") == 3 and 4 <= digits <= 12 or value.count(":") >= 4,
        not letters and 12 <= digits <= 19, not letters and 6 <= digits <= 15)) if fits]


def _context(text: str, start: int, end: int) -> list[str]:
    before, after = _BEFORE.search(text[max(0, start - _NEAR):start]), _AFTER.match(text[end:end + _NEAR])
    return [f"{side}{m[1].lower()}" for side, m in (("<", before), (">", after)) if m]


def identifiers(text: str) -> tuple[list[tuple], list[tuple]]:
    """Strict finds, and every identifier-like string with its contexts: (value, seed kind or
    none, fitting kinds, contexts, start, end)."""
    if not _MARKED.search(text):
        return [], []
    strict = strict_spans(text)
    seen = [(text[a:b], k, [k], _context(text, a, b), a, b) for k, a, b in strict]
    taken = sorted((a, b) for _, a, b in strict)
    i = 0
    for m in _NUMBER_LIKE.finditer(text):
        value = m[0].strip(".,;:!?()[]{}<>\"'")
        if not value:
            continue
        start = m.start() + m[0].index(value)
        end = start + len(value)
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            seen.append((value, None, _fitting(value), _context(text, start, end), start, end))
    return strict, seen


_SPAN = StructType([StructField(n, IntegerType()) for n in ("kind", "start", "end")])
_SEEN = StructType([StructField("value", StringType()), StructField("seed", IntegerType()), StructField("fits", ArrayType(IntegerType())),
                    StructField("contexts", ArrayType(StringType())), StructField("start", IntegerType()), StructField("end", IntegerType())])
_FOUND = StructType([StructField("strict", ArrayType(_SPAN)), StructField("seen", ArrayType(_SEEN))])
_ARROW = (pa.list_(pa.struct([(n, pa.int32()) for n in _SPAN.names])),
          pa.list_(pa.struct([("value", pa.string()), ("seed", pa.int32()), ("fits", pa.list_(pa.int32())),
                              ("contexts", pa.list_(pa.string())), ("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(_FOUND)
def _identifiers(column: pa.Array) -> pa.Array:
    rows = [identifiers(t.as_py() or "") for t in column]
    return pa.StructArray.from_arrays(
        [pa.array([[dict(zip(names, x)) for x in r[i]] for r in rows], kind)
         for i, (names, kind) in enumerate(zip((_SPAN.names, _SEEN.names), _ARROW))], _FOUND.names)


def score_identifiers(seen: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Confidence of each unseeded (value, kind) from the graph of values and contexts.

    ``seen`` has a row per identifier-like string: ``value, seed, fits, contexts``. Links are
    counted once for each value, so a number repeated in copies doesn't vouch for itself.
    """
    links = (seen.select("value", "seed", "fits", F.explode("contexts").alias("context"))
             .groupBy("context", "value").agg(F.max("seed").alias("seed"), F.max("fits").alias("fits")))
    totals = links.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    seeds = links.filter("seed IS NOT NULL").select("context", F.col("seed").alias("kind"), F.lit(1.0).alias("sure"))
    open_links = links.filter("seed IS NULL").select("context", "value", F.explode("fits").alias("kind"))
    sure = None
    for _ in range(rounds):
        known = seeds if sure is None else seeds.unionByName(
            open_links.join(sure.filter(F.col("sure") >= 0.5), ["value", "kind"]).select("context", "kind", "sure"))
        confident = (known.groupBy("context", "kind").agg(F.sum("sure").alias("weight"), F.count(F.lit(1)).alias("k"))
                     .filter(F.col("k") >= min_seeds).join(totals, "context")
                     .select("context", "kind", (F.col("weight") / (F.col("n") + 1)).alias("confidence")))
        sure = (open_links.join(confident, ["context", "kind"]).groupBy("value", "kind")
                .agg((1 - F.exp(F.sum(F.log(1 - F.least("confidence", F.lit(0.999)))))).alias("sure"))).checkpoint()
    return sure


def _listed(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS,
                       confidence: float = CONFIDENCE, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """One row per document: its id, ``strict`` and ``added`` finds as arrays of (kind, start, end),
    where ``kind`` counts from 0 in the order of ``KINDS``."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    limit_batches(spark)
    path = new_table_path(spark, "identifiers")
    (documents.select(F.col(doc_id).alias("doc_id"), _identifiers(F.col(text)).alias("found"))
     .select("doc_id", "found.*", F.monotonically_increasing_id().alias("row")).write.parquet(path))
    stored = spark.read.parquet(path)  # row numbers are fixed by now
    seen = stored.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    sure = score_identifiers(seen, rounds, min_seeds).filter(F.col("sure") >= confidence)
    best = sure.groupBy("value").agg(F.max_by("kind", F.struct("sure", -F.col("kind"))).alias("kind"))
    added = (seen.filter("seed IS NULL").join(best, "value").groupBy("row")
             .agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    none = F.array().cast(ArrayType(_SPAN))
    return stored.join(added, "row", "left").select("doc_id", "strict", F.coalesce("added", none).alias("added"))


def personal_data_report(spark, data_dir: str) -> DataFrame:
    """Finds in every text of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.col("strict.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"),
                        _listed(F.concat("strict", "added")).alias("spans"))
