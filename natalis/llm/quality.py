"""Quality filtering by weak supervision.

Rules look at one measured property each and vote good or bad, or abstain. No rule decides
alone: expectation-maximisation over the votes of the whole corpus estimates how often each
rule is right about good and about bad texts, and the posterior probability of being good
replaces all-must-pass filtering.

Votes depend on the text only, so documents fall into at most 3^rules vote patterns. Spark
counts the patterns over all documents; only these counts, whose number has that bound,
reach the driver for the fit.

Defined results: a null or empty text has no words and fails the base checks; an empty table
gives an empty result; repeated rows count as often as they occur and get equal results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from natalis.llm.text import limit_batches, slices, utf8_bytes

SPACE = b"\t\n\v\f\r "
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
GOOD, BAD, ABSTAIN = 2, 1, 0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
          "n_marks", "n_short_words", "n_letter_starts", "n_plain_ends")


@dataclass(frozen=True)
class Rule:
    """Votes good when ``value`` lies in [good_low, good_high], bad when it lies outside
    [bad_low, bad_high], and abstains between."""
    name: str
    value: str
    good_low: float
    good_high: float
    bad_low: float
    bad_high: float

    def vote(self) -> Column:
        v = F.expr(self.value)
        return (F.when(v.between(self.good_low, self.good_high), GOOD)
                .when((v < self.bad_low) | (v > self.bad_high), BAD).otherwise(ABSTAIN))


RULES = (
    Rule("few symbols", "n_symbols / greatest(n_words, 1)", 0, 0.05, 0, 0.1),
    Rule("mostly lower case", "n_upper / greatest(n_letters, 1)", 0, 0.2, 0, 0.4),
    Rule("few exclamation and question marks", "n_marks / greatest(n_words, 1)", 0, 0.1, 0, 0.3),
    Rule("words begin with letters", "n_letter_starts / greatest(n_words, 1)", 0.9, 1, 0.75, 1),
    Rule("words end plainly", "n_plain_ends / greatest(n_words, 1)", 0.95, 1, 0.8, 1),
    Rule("word length", "word_chars / greatest(n_words, 1)", 3, 8.5, 2.5, 10),
    Rule("short words present", "n_short_words / greatest(n_words, 1)", 0.2, 0.75, 0.12, 0.9),
    Rule("little repetition", "n_repeat_words / greatest(n_words, 1)", 0, 0.05, 0, 0.15),
    Rule("lines differ", "n_dup_lines / greatest(n_lines, 1)", 0, 0.1, 0, 0.3),
    Rule("enough words", "n_words", 50, math.inf, 20, math.inf),
)


def _repeated_words(words: list[bytes], doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Words per document that lie in a window found twice or more in that document."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return np.zeros(n_docs, np.int64)
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        key = (key ^ ids[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
    starts = np.flatnonzero(doc[:n] == doc[WINDOW - 1:])
    key = (key[starts] + doc[starts].astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts[twice], 1)
    np.add.at(cover, starts[twice] + WINDOW, -1)
    return np.bincount(doc[np.cumsum(cover[:-1]) > 0], minlength=n_docs)


def _table(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


_SPACE, _SYMBOL, _CAPITAL = map(_table, (SPACE, SYMBOLS, CAPITALS))
_MARK, _LETTER = _table(b"!?"), _table(CAPITALS + CAPITALS.lower()) | (np.arange(256) >= 128)
_PLAIN_END = _LETTER | _table(b".,;:)\"'0123456789")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _measured(column: pa.Array) -> list[np.ndarray]:
    data, ends = utf8_bytes(column)

    def counted(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags)]
        return total[ends[1:]] - total[ends[:-1]]

    words, sizes, lines = [], [], []
    for a, b in zip(ends[:-1], ends[1:]):
        text = data[a:b].tobytes()
        own = text.split()
        words += own
        sizes.append(len(own))
        filled = [x for x in text.split(b"\n") if x.strip(SPACE)]
        lines.append((len(filled) - len(set(filled)), len(filled)))
    sizes, (dup, filled) = np.array(sizes, np.int64), np.array(lines, np.int64).T
    repeated = _repeated_words(words, np.repeat(np.arange(len(sizes)), sizes), len(sizes))

    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True  # a word also begins and ends with its text
    first = np.flatnonzero(inside & (edge[:-1] | np.r_[True, ~inside[:-1]]))
    last = np.flatnonzero(inside & (edge[1:] | np.r_[~inside[1:], True]))
    characters = np.cumsum(_FIRST_BYTE[data])

    def words_with(flags: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(ends, first[flags], "right") - 1, minlength=len(sizes))

    return [sizes, counted(inside & _FIRST_BYTE[data]), counted(_SYMBOL[data]), dup, repeated, filled,
            counted(_CAPITAL[data]), counted(_LETTER[data] & _FIRST_BYTE[data]), counted(_MARK[data]),
            words_with(characters[last] - characters[first] < 3), words_with(_LETTER[data[first]]),
            words_with(_PLAIN_END[data[last]])]


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(column: pa.Array) -> pa.Array:
    """The counts that the base checks and the rules use; whole texts."""
    parts = [_measured(part) for part in slices(column, 1 << 20)]
    columns = [pa.array(np.concatenate(x)) for x in zip(*parts)] or [pa.array([], pa.int64())] * len(COUNTS)
    return pa.StructArray.from_arrays(columns, COUNTS)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def vote_pattern(rules=RULES) -> Column:
    """All votes as one number, a base-3 digit for each rule."""
    return sum((rule.vote() * 3 ** i for i, rule in enumerate(rules)), F.lit(0))


@dataclass(frozen=True)
class LabelModel:
    """Prior of good texts and, for each rule, log P(vote | good) - log P(vote | bad)."""
    prior: float
    weights: list[dict[int, float]]

    def probability(self, rules=RULES) -> Column:
        """Posterior probability that a text is good, as a native expression over its votes."""
        score = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, w in zip(rules, self.weights):
            vote = rule.vote()
            score = score + F.when(vote == GOOD, w[GOOD]).when(vote == BAD, w[BAD]).otherwise(0.0)
        return 1 / (1 + F.exp(-score))


def fit_label_model(patterns: dict[int, int], n_rules: int, good_share: float = 0.8, rounds: int = 200,
                    tolerance: float = 1e-6) -> LabelModel:
    """Expectation-maximisation over counted vote patterns.

    Votes are taken as independent given the class, and an abstention carries no evidence.
    ``good_share`` is the assumed share of good texts: unlabelled votes that mostly agree
    can't tell it apart from the accuracies. A good text is expected to break one rule in
    twenty and a bad text two in five; estimates start there and are smoothed by ten such
    votes. A rule is never taken to condemn good texts more often than bad ones.
    """
    codes = np.array(sorted(patterns), np.int64)
    n = np.array([patterns[c] for c in codes.tolist()], float)
    votes = codes[:, None] // 3 ** np.arange(n_rules) % 3
    says_good, says_bad = votes == GOOD, votes == BAD
    right_good, right_bad = np.full(n_rules, 0.95), np.full(n_rules, 0.4)
    for _ in range(rounds):
        score = (math.log(good_share / (1 - good_share)) + says_good @ np.log(right_good / (1 - right_bad))
                 + says_bad @ np.log((1 - right_good) / right_bad))
        good = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        g, b = n * good, n * (1 - good)
        new_good = (g @ says_good + 9.5) / (g @ (says_good | says_bad) + 10)
        new_bad = np.maximum((b @ says_bad + 4) / (b @ (says_good | says_bad) + 10), 1 - new_good)
        moved = max(np.abs(new_good - right_good).max(), np.abs(new_bad - right_bad).max())
        right_good, right_bad = new_good, new_bad
        if moved < tolerance:
            break
    return LabelModel(good_share, [{GOOD: math.log(g / (1 - b)), BAD: math.log((1 - g) / b)}
                                   for g, b in zip(right_good.tolist(), right_bad.tolist())])


def fit_on(counts: DataFrame, rules=RULES) -> LabelModel:
    """Fit the label model on every text that passes the base checks."""
    # Failed texts are counted apart, not filtered first: Spark would count every text once more for the filter.
    rows = (counts.groupBy(base_failed().alias("failed"), vote_pattern(rules).alias("pattern"))
            .agg(F.count(F.lit(1)).alias("n")).collect())
    return fit_label_model({r["pattern"]: r["n"] for r in rows if not r["failed"]}, len(rules))


def judge_quality(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5,
                  rules=RULES) -> DataFrame:
    """One row per document: its id, the counts, ``base_failed``, ``quality`` (posterior) and ``kept``."""
    limit_batches(documents.sparkSession)
    narrow = documents.select(F.col(doc_id).alias("doc_id"), text_counts(F.col(text)).alias("counts"))
    counts = narrow.select("doc_id", "counts.*")
    model = fit_on(counts, rules)
    judged = counts.withColumns({"base_failed": base_failed(), "quality": model.probability(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def keep_good(documents: DataFrame, *, text: str = "text", threshold: float = 0.5, rules=RULES) -> DataFrame:
    """The documents judged good, with all their columns."""
    limit_batches(documents.sparkSession)
    model = fit_on(documents.select(text_counts(F.col(text)).alias("counts")).select("counts.*"), rules)
    rows = documents.select(F.struct("*").alias("row"), text_counts(F.col(text)).alias("counts")).select("row", "counts.*")
    return rows.filter(~base_failed() & (model.probability(rules) >= threshold)).select("row.*")


def quality_report(spark, data_dir: str) -> DataFrame:
    """The verdict on every text of the ``documents`` table."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")
