"""Token ids of a corpus in wavelet-matrix files that answer queries while compressed.

Documents are put in ascending order of their id and cut into shards of about
``SHARD_TOKENS`` tokens. A shard's ids are stored as a wavelet matrix: one plane of bits per
binary digit of the ids, where each plane moves the ids with bit 0 before those with bit 1.
Planes are cut into blocks, each compressed by itself, with the number of ones before it.
Reading a token, counting an id or finding its k-th occurrence opens one or two blocks per plane.

Each task writes its shards to the shared folder under new names and returns their paths, and
only the list of successful tasks is stored; files of lost or repeated attempts are never read.

Defined results: a null or empty text has the end id alone; documents without an id come last;
repeated rows are stored as often as they occur; an empty table gives no shards.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from natalis.llm.text import limit_batches, no_cycle_search, slices, spread, worker_value
from natalis.session import new_table_path

SHARD_TOKENS = 2_000_000
BLOCK_BITS = 1 << 16
END_ID = 0
CACHED_PIECES = 1_000_000
MAGIC = b"WAVELET1"


class PieceEncoder:
    """Whole-text encoding with a byte-level vocabulary, each distinct piece encoded once.

    Such a vocabulary never joins a character with a blank after it, so a text may be cut
    before every single blank between two other characters.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        names = self.library.get_vocab(with_added_tokens=True)
        added = {t.content for t in self.library.get_added_tokens_decoder().values()}
        self.n_bytes = np.zeros(max(names.values()) + 1, np.int64)
        for name, i in names.items():  # one character for each byte but in added tokens
            self.n_bytes[i] = len(name.encode()) if name in added else len(name)
        self.after_blank: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that follow a blank. A word and the marks after it are encoded apart, as
        the vocabulary does, so a word is encoded once whatever follows it."""
        ending = {}
        for piece in pieces:
            word = piece.rstrip(",.!")
            if word and word[-1].isalpha():
                ending[piece] = word
        words = list(set(ending.values()).union(pieces.difference(ending)).difference(self.after_blank))
        groups = [words[i:i + 500] for i in range(0, len(words), 500)]
        found = self.library.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        for group, encoding in zip(groups, found):
            ids = np.array(encoding.ids, "<u4")
            reached = np.cumsum(self.n_bytes[ids])
            ends = np.searchsorted(reached, np.cumsum([len(p.encode()) + 1 for p in group])) + 1
            data, ends = ids.tobytes(), (ends * 4).tolist()
            self.after_blank.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)]))
        for piece, word in ending.items():
            mark = piece[len(word):]
            if mark not in self.marks:
                self.marks[mark] = self._whole(mark)
            self.after_blank[piece] = self.after_blank[word] + self.marks[mark]

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [t.split(" ") for t in texts]
        heads = self.library.encode_batch_fast([pieces.pop(0) for pieces in cut], add_special_tokens=False)
        if len(self.after_blank) > CACHED_PIECES:
            self.after_blank.clear()
            self.marks = {"": b""}
        known = self.after_blank
        # A piece that is empty or begins with white space belongs to a run of it; such texts go whole.
        self._learn({p for p in set().union(*cut).difference(known) if p and not p[0].isspace()})
        out = []
        for text, head, pieces in zip(texts, heads, cut):
            try:
                out.append(np.array(head.ids, "<u4").tobytes() + b"".join(map(known.__getitem__, pieces)))
            except KeyError:
                out.append(self._whole(text))
        return out


def write_matrix(out, ids: np.ndarray, doc_ids: list[int | None], ends: np.ndarray) -> None:
    """Write one shard: its ids, and the id and last token of each document."""
    planes = max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    head, blocks, at, zeros = [], [], 0, []
    for level in range(planes):
        bit = (ids >> (planes - 1 - level) & 1).astype(bool)
        zeros.append(len(bit) - int(np.count_nonzero(bit)))
        before = 0
        for i in range(0, len(bit), BLOCK_BITS):
            part = bit[i:i + BLOCK_BITS]
            packed = zlib.compress(np.packbits(part).tobytes(), 1)
            head.append((before, at))
            blocks.append(packed)
            at += len(packed)
            before += int(np.count_nonzero(part))
        # Positions move bits that follow no pattern about twice as fast as masks do.
        ids = np.concatenate([ids[np.flatnonzero(~bit)], ids[np.flatnonzero(bit)]])
    known = np.array([d is not None for d in doc_ids])
    out.write(MAGIC + struct.pack("<4q", len(ids), len(doc_ids), planes, at))
    for array in (np.array(zeros, "<i8"), np.array([d or 0 for d in doc_ids], "<i8"), known.astype("u1"),
                  np.asarray(ends, "<i8"), np.array(head, "<i8").reshape(-1, 2)):
        out.write(array.tobytes())
    for packed in blocks:
        out.write(packed)


class WaveletMatrix:
    """Reads one shard from a seekable file; only the blocks that a query needs are opened."""

    def __init__(self, file):
        self.file = file
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a wavelet matrix file")
        self.size, n_docs, self.planes, n_bytes = struct.unpack("<4q", file.read(32))
        self.zeros = np.frombuffer(file.read(8 * self.planes), "<i8")
        ids = np.frombuffer(file.read(8 * n_docs), "<i8").tolist()
        self.doc_ids = [i if k else None for i, k in zip(ids, file.read(n_docs))]
        self.ends = np.frombuffer(file.read(8 * n_docs), "<i8")
        self.per_plane = -(-self.size // BLOCK_BITS)
        self.head = np.frombuffer(file.read(16 * self.per_plane * self.planes), "<i8").reshape(-1, 2)
        self.start, self.stops = file.tell(), np.r_[self.head[1:, 1], n_bytes]

    def _bits(self, level: int, block: int) -> np.ndarray:
        k = level * self.per_plane + block
        self.file.seek(self.start + int(self.head[k, 1]))
        data = zlib.decompress(self.file.read(int(self.stops[k] - self.head[k, 1])))
        return np.unpackbits(np.frombuffer(data, np.uint8), count=min(BLOCK_BITS, self.size - block * BLOCK_BITS))

    def _ones(self, level: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        if i >= self.size:
            return self.size - int(self.zeros[level])
        block, rest = divmod(i, BLOCK_BITS)
        return int(self.head[level * self.per_plane + block, 0]) + int(np.count_nonzero(self._bits(level, block)[:rest]))

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) bit of that value in a plane."""
        ones = self.head[level * self.per_plane:(level + 1) * self.per_plane, 0]
        before = ones if bit else np.arange(self.per_plane) * BLOCK_BITS - ones
        block = int(np.searchsorted(before, k, "right")) - 1
        return block * BLOCK_BITS + int(np.flatnonzero(self._bits(level, block) == bit)[k - int(before[block])])

    def _bit_of(self, token: int, level: int) -> int:
        return token >> (self.planes - 1 - level) & 1

    def access(self, i: int) -> int:
        """The token at position i."""
        token = 0
        for level in range(self.planes):
            bit = int(self._bits(level, i // BLOCK_BITS)[i % BLOCK_BITS])
            ones = self._ones(level, i)
            i = int(self.zeros[level]) + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token among the first ``end`` lie below the last plane."""
        low, high = 0, end
        if token >> self.planes:
            return 0, 0
        for level in range(self.planes):
            a, b = self._ones(level, low), self._ones(level, high)
            if self._bit_of(token, level):
                low, high = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before position ``end``, or in the whole shard."""
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def find(self, token: int, k: int) -> int:
        """Position of the k-th (from 0) occurrence of a token."""
        low, high = self._range(token, self.size)
        if not 0 <= k < high - low:
            raise IndexError(f"token {token} occurs {high - low} times")
        i = low + k
        for level in reversed(range(self.planes)):
            bit = self._bit_of(token, level)
            i = self._select(level, bit, i - int(self.zeros[level]) if bit else i)
        return i

    def tokens(self) -> np.ndarray:
        """All ids in order, by undoing the moves of each plane from the last to the first."""
        kind = np.uint16 if self.planes <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for level in reversed(range(self.planes)):
            bit = np.concatenate([self._bits(level, b) for b in range(self.per_plane)] or [np.zeros(0)]).astype(bool)
            ids[self.zeros[level]:] |= kind(1 << (self.planes - 1 - level))
            above = np.empty_like(ids)
            above[np.concatenate([np.flatnonzero(~bit), np.flatnonzero(bit)])] = ids
            ids = above
        return ids.astype("<u4")


def write_shards(documents: DataFrame, vocabulary: str, folder: str, *, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode all documents into shards under ``folder``; returns the stored list of shards:
    ``path``, ``n_docs``, ``n_tokens`` and ``start`` (tokens of all shards before it)."""
    spark = documents.sparkSession
    limit_batches(spark)

    def store(rows: list[tuple], part: int, number: int) -> tuple:
        path = f"{folder}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.wavelet"
        ids = np.frombuffer(b"".join(r[1] for r in rows), "<u4")
        ends = np.cumsum([len(r[1]) // 4 for r in rows])
        files, name = fs.FileSystem.from_uri(path)
        files.create_dir(os.path.dirname(name))
        with files.open_output_stream(name) as out:
            write_matrix(out, ids, [r[0] for r in rows], ends)
        return part, number, path, len(rows), len(ids)

    def encode_and_store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_value("pieces", vocabulary, lambda: PieceEncoder(vocabulary))
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        rows, size, made = [], 0, []
        for batch in batches:
            own, done = batch.column("doc_id").to_pylist(), 0
            for piece in slices(batch.column("text")):
                with no_cycle_search():
                    found = encoder.encode([t or "" for t in piece.to_pylist()])
                for i, ids in zip(own[done:], found):
                    rows.append((i, ids + end))
                    size += len(ids) // 4 + 1
                    if size >= shard_tokens:
                        made.append(store(rows, part, len(made)))
                        rows, size = [], 0
                done += len(piece)
        if rows:
            made.append(store(rows, part, len(made)))
        names = ("part", "number", "path", "n_docs", "n_tokens")
        yield pa.RecordBatch.from_pylist([dict(zip(names, m)) for m in made], pa.schema(
            [("part", pa.int64()), ("number", pa.int64()), ("path", pa.string()), ("n_docs", pa.int64()),
             ("n_tokens", pa.int64())]))

    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    ordered = (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    listed = f"{folder}/shards"
    (ordered.mapInArrow(encode_and_store, "part long, number long, path string, n_docs long, n_tokens long")
     .write.parquet(listed))
    # One row per shard of millions of tokens, so a single running sum is small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(listed).select(
        "path", "n_docs", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_documents(shards: DataFrame) -> DataFrame:
    """Read shards back: per document its id, ``start``, ``n_tokens`` and its ``ids``
    (little-endian unsigned 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                files, name = fs.FileSystem.from_uri(shard["path"])
                with files.open_input_file(name) as file:
                    matrix = WaveletMatrix(io.BytesIO(file.read()))
                ids, ends = matrix.tokens(), matrix.ends
                starts = np.r_[0, ends[:-1]]
                step = 2000
                for i in range(0, len(ends), step):
                    a, b = starts[i:i + step], ends[i:i + step]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(matrix.doc_ids[i:i + step], pa.int64()), pa.array(a + shard["start"]), pa.array(b - a),
                         pa.array([ids[x:y].tobytes() for x, y in zip(a, b)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return spread(shards.select("path", "start")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_positions(spark, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as token shards, read them back, and give each document's
    place in the token stream with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary,
                          new_table_path(spark, "token-shards"))
    return read_documents(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
