"""Byte-level BPE encoding and decoding.

A text is cut into pieces (contractions, letter runs, number runs, symbol runs,
white space) without a regular expression.  Every code point has a class; the
class pair at a position is a transition function that either continues the
current run (identity) or starts a new one there (a reset).  Such functions
compose associatively, so one running maximum over the reset positions gives
each character the start of its run, and a few shifted comparisons then place
the spaces and contractions.  Each piece is merged by rank once and cached.

Null texts count as empty, and an empty text has no tokens.  Repeated rows are
encoded each time, and a table without rows gives none.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.llm.tables import read_table

OTHER, LETTER, NUMBER, SPACE = range(4)
#: What the split pattern calls letters, numbers and white space.
CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}

#: Pieces kept by a task's cache before it starts afresh; bounds a worker's memory.
CACHED_PIECES = 250_000
#: Documents whose tokens are handed on at once.
ROWS_AT_ONCE = 256
#: Characters handled at once, so that arrays stay small for very long texts.
WINDOW = 1 << 20

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


@functools.cache
def code_point_classes() -> np.ndarray:
    """The class of every code point, in the Unicode version of the tiktoken library.

    The library keeps what its pattern matches, so a pattern of one class, given
    all code points, returns those of the class.
    """
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in CLASSES.items():
        matched = bytes(tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(every))
        table[np.frombuffer(matched.decode().encode("utf-32-le"), np.uint32)] = kind
    return table


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Positions at which the pieces of a text, given as code points, begin."""
    n = len(points)
    if n == 0:
        return np.zeros(0, np.int64)
    kind = code_point_classes()[points]
    index = np.arange(n)
    reset = np.ones(n, bool)
    np.not_equal(kind[1:], kind[:-1], out=reset[1:])
    run = np.maximum.accumulate(np.where(reset, index, 0))
    start = run == index
    # the last white space before other text is a piece of its own, or opens the next one if it is a blank
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE))
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    # contractions: an apostrophe that opens a piece, followed by s t m d, or re ve ll
    quote = np.flatnonzero(points[:-1] == 39)
    quote = quote[start[quote] & (kind[quote + 1] == LETTER)]
    if len(quote):
        first = points[quote + 1]
        second = np.where(quote + 2 < n, points[np.minimum(quote + 2, n - 1)], 0)
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
        start[quote[one | two] + 1] = False
        after = np.concatenate([quote[one] + 2, quote[two] + 3])
        start[after[after < n]] = True
    return np.flatnonzero(start)


def parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of one base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


class Encoder(dict):
    """Encodes pieces to ids (little-endian 32-bit, as bytes), and keeps what it has merged."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
        self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Join the adjacent pair of lowest rank until no pair is in the vocabulary."""
        ranks = self.ranks
        if data in ranks:
            return [ranks[data]]
        parts = [data[i : i + 1] for i in range(len(data))]
        if len(parts) > 200:
            return self._merge_long(parts)
        none = len(self.tokens)
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs:
            best = min(pairs)
            if best == none:
                break
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, parts: list) -> list[int]:
        """The same merges for a long piece, with a heap of pairs and linked neighbours."""
        ranks, n = self.ranks, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= n or parts[i] + parts[j] != joined:
                continue
            parts[i], parts[j], after[i] = joined, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (pair := parts[a] + parts[b]) in ranks:
                    heapq.heappush(heap, (ranks[pair], a, pair))
        return [ranks[p] for p in parts if p is not None]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and the offsets (in code points) at which its pieces begin."""
        found, offsets, at = [], [], 0
        while at < len(text):
            window = text[at : at + WINDOW]
            starts = piece_starts(np.frombuffer(window.encode("utf-32-le"), np.uint32))
            bounds = starts.tolist()
            if at + len(window) < len(text) and len(bounds) > 3:
                bounds = bounds[:-2]  # the last pieces may go on in the next window
                end = int(starts[-2])
            elif at + len(window) < len(text):
                return self._encode_at_once(text)
            else:
                end = len(window)
            bounds.append(end)
            found.append(b"".join([self[window[a:b]] for a, b in zip(bounds, bounds[1:])]))
            offsets.append(np.asarray(bounds[:-1], np.int64) + at)
            at += end
        ids = np.frombuffer(b"".join(found), "<u4")
        return ids, np.concatenate(offsets) if offsets else np.zeros(0, np.int64)

    def _encode_at_once(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """For texts with a piece that is longer than a window."""
        starts = piece_starts(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        bounds = [*starts.tolist(), len(text)]
        return np.frombuffer(b"".join([self[text[a:b]] for a, b in zip(bounds, bounds[1:])]), "<u4"), starts

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(parse_ranks(vocabulary))


def vocabulary_bytes(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """A rank file of the tokenizer folder (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_rows(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids`` and ``offsets`` (code points at which pieces begin) instead of ``text``.

    Results leave the task a few hundred documents at a time, because they take
    several times the room of the texts.  Columns of ``docs`` with the new names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, about a megabyte
    docs = docs.drop("n_tokens", "ids", "offsets")
    kept = [f for f in docs.schema.fields if f.name != "text"]
    new = [T.StructField("n_tokens", T.IntegerType()), T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("offsets", T.ArrayType(T.IntegerType()))]

    def lists(rows: list[np.ndarray]) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).astype(np.int32)))

    def encode(batches):
        own = encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids, offsets = zip(*[own.encode(text or "") for text in part.column("text").to_pylist()])
                columns = [part.column(f.name) for f in kept]
                sizes = pa.array(list(map(len, ids)), pa.int32())
                yield pa.RecordBatch.from_arrays([*columns, sizes, lists(ids), lists(offsets)], names=[f.name for f in [*kept, *new]])

    return docs.mapInArrow(encode, T.StructType([*kept, *new]))


def decode_column(spark: SparkSession, vocabulary: bytes, ids: Column) -> Column:
    """The bytes that a column of id arrays stands for; null ids give null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        own = encoder(shared.value)
        return pd.Series([None if row is None else own.decode(np.asarray(row)) for row in rows], dtype=object)

    return decode(ids)


def round_trip(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode every text, decode the ids again, and return a digest of both per document.

    One row for each row of ``docs``: doc_id, n_tokens, n_pieces, ids_sha256 (ids
    as little-endian 32-bit integers) and decoded_sha256.  Tokens never leave the
    task that made them, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n_tokens bigint, n_pieces bigint, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        own, rows = encoder(shared.value), []
        for text in texts:
            ids, offsets = own.encode(text or "")
            rows.append((len(ids), len(offsets), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "n_pieces", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("_d")).select("doc_id", "_d.*")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    return round_trip(read_table(spark, folder, "documents"), vocabulary_bytes())
