"""BPE encoding and decoding of whole corpora over a trie of distinct words.

A text is cut into words as the vocabulary's normaliser and splitter do. Each task puts the
distinct words it hasn't met yet into a trie and walks it depth first. For every prefix only
the last token of its encoding is computed, from the states of the shorter prefixes:
a token can end a prefix exactly if it and the last token before it stay apart under the
merge rules. Words with a common beginning therefore share that work, and a word's encoding
is read off by following last tokens backwards.

It is a map over documents without a shuffle. A worker keeps encodings of at most
``CACHED_WORDS`` words, so its memory is bounded.

Defined results: a null or empty text has no tokens and decodes to an empty text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from natalis.llm.text import limit_batches, no_cycle_search, slices, worker_value

CACHED_WORDS = 150_000
SLICE_BYTES = 1 << 20
CACHED_PAIRS = 1_000_000
NEVER = 1 << 40

# Texts of these characters only (ASCII and Western European letters) are lower-cased and split
# by the pattern below; it equals the vocabulary's own rule for them. Others go to its library.
_COMMON_TEXT = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
_COMMON_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
_SPELLED = "\0"  # marks words that the library has already spelled in its byte alphabet


class TrieEncoder:
    """Encodes and decodes with a BPE vocabulary file whose words end in a marked symbol or
    in none (``end_of_word_suffix``)."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Which merge makes a token (its rank), and from which parts.
        self.made: dict[int, tuple[int, int, int]] = {}
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right, whole = self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]
            self.merge_rank[left, right] = rank
            self.made.setdefault(whole, (rank, left, right))
        self.longest = max(len(t) for t in self.vocabulary)
        self.apart: dict[int, bool] = {}
        self.whole: dict[int, bool] = {}
        # Only tokens whose own text is encoded as that one token ever occur.
        self.usable = {t: i for t, i in self.vocabulary.items() if self._is_whole(i)}
        self.sizes = {i: len(t) - (len(self.suffix) if self.suffix and t.endswith(self.suffix) else 0)
                      for t, i in self.vocabulary.items()}
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.ids_of: dict[str, str] = {}
        self.tokens_of: dict[str, str] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens: at every moment of their making, the parts
        that touch must not merge before one of them is taken up by its own side."""
        left_taken = right_taken = NEVER
        while True:
            joined = self.merge_rank.get((left, right), NEVER)
            # Equal merges go from left to right.
            if joined < left_taken and joined <= right_taken and joined != NEVER:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                return True
            if made_left is None or made_right is not None and made_right[0] >= made_left[0]:
                right_taken, right, _ = made_right
            else:
                left_taken, _, left = made_left

    def _is_whole(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        known = self.whole.get(token)
        if known is None:
            made = self.made.get(token)
            known = made is None or self._is_whole(made[1]) and self._is_whole(made[2]) and self._parts_survive(made)
            self.whole[token] = known
        return known

    def _parts_survive(self, made: tuple[int, int, int]) -> bool:
        """Whether both parts exist side by side until their own merge."""
        rank, left, right = made
        left_taken = right_taken = rank
        while True:
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                return True
            if made_left is None or made_right is not None and made_right[0] >= made_left[0]:
                right_taken, right, _ = made_right
            else:
                left_taken, _, left = made_left
            joined = self.merge_rank.get((left, right), NEVER)
            if joined < left_taken and joined <= right_taken:
                return False

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Encodings of distinct words, by a depth-first walk of their trie (sorted order).

        ``last[i]`` is the last token of the encoding of the current path's first i symbols;
        a word shares the states of the prefix that it has in common with the one before.
        """
        if len(self.apart) > CACHED_PAIRS:
            self.apart.clear()
        tokens, apart, suffix, longest, sizes = self.usable, self.apart, self.suffix, self.longest, self.sizes
        found, last, before = {}, [0], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(len(last), len(word) + 1):
                ending = suffix if end == len(word) else ""
                for start in range(end - 1, max(-1, end - 1 - longest), -1):
                    token = tokens.get(word[start:end] + ending)
                    if token is None:
                        continue
                    if start == 0:
                        break
                    pair = last[start] << 20 | token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(last[start], token)
                    if fits:
                        break
                last.append(token)
            end, ids = len(word), []
            while end:
                token = last[end]
                ids.append(token)
                end -= sizes[token]
            ids.reverse()
            found[word] = ids
            # With a marked ending, the word's own last state isn't that of a longer word's prefix.
            if suffix:
                last.pop()
            before = word
        return found

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        special = self.special_split is not None and self.special_split.search(text)
        if not special and _COMMON_TEXT.fullmatch(text):
            return _COMMON_WORD.findall(text.lower())
        out: list[str] = []
        for part in self.special_split.split(text) if special else [text]:
            if part in self.special:
                out.append(part)
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                out += [_SPELLED + w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return out

    def learn(self, words: set[str]) -> None:
        """Encode words not met before; keep their ids and tokens as text."""
        if len(self.ids_of) + len(words) > CACHED_WORDS:
            self.ids_of.clear()
            self.tokens_of.clear()
        spelled = {}
        for w in words:
            if w in self.special:
                self.ids_of[w], self.tokens_of[w] = str(self.special[w]), w
            else:
                spelled[w] = w[1:] if w[0] == _SPELLED else w if w.isascii() else self.spell(w)[0][0]
        found = self.encode_words(set(spelled.values()))
        for w, symbols in spelled.items():
            ids = found[symbols]
            self.ids_of[w] = " ".join(map(str, ids))
            self.tokens_of[w] = " ".join(map(self.names.__getitem__, ids))

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text the number of tokens, their ids separated by spaces, and the decoded text."""
        texts = [self.words(text) for text in texts]
        every = set().union(*texts)
        new = every.difference(self.ids_of)
        if len(self.ids_of) + len(new) > CACHED_WORDS:
            new = every
        self.learn(new)
        out = []
        for words in texts:
            ids = " ".join(map(self.ids_of.__getitem__, words))
            out.append((ids.count(" ") + 1 if ids else 0, ids, " ".join(map(self.tokens_of.__getitem__, words))))
        return out


def encode_documents(documents: DataFrame, vocabulary: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens``, ``ids`` (decimal, separated by spaces) and
    ``decoded``. ``vocabulary`` is a file that every executor can read."""
    limit_batches(documents.sparkSession)
    narrow = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = StructType([narrow.schema["doc_id"], StructField("n_tokens", LongType()),
                         StructField("ids", StringType()), StructField("decoded", StringType())])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_value("bpe", vocabulary, lambda: TrieEncoder(vocabulary))
        for batch in batches:
            done = 0
            for part in slices(batch.column("text"), SLICE_BYTES):
                with no_cycle_search():
                    rows = encoder.encode([t or "" for t in part.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(part)), pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.string())],
                    schema.names)
                done += len(part)

    return narrow.mapInArrow(encode_batches, schema)


def encoding_digests(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of the ``documents`` table."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
