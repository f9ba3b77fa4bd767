"""Token counts from a piece vocabulary compiled to a finite-state transducer.

The vocabulary's merges join neighbouring pieces, best score first.  Whether two
tokens may stand side by side depends on those two alone, so the last token of
every prefix of a text follows from a few earlier ones.  A state holds just
these: for each place from which a longer token may still grow, the way into the
vocabulary's tree, the token that ends there, and how many tokens came since.
Each transition reads one character and carries the change of the token count,
which is negative where a longer token takes the place of several.  States and
transitions are compiled when a text first needs them.

Texts are counted together.  Their characters are cut into chunks, where possible
between two characters that no piece joins, for there the state is always the
first one.  A chunk's state map sends the state before it to the state after it
and a count.  All chunks take each step at once.  Chunks inside longer joined runs
can be entered in several states: a scan composes their maps, and what it finds
missing is evaluated at once for all of them, until nothing is missing.  A prefix
sum of the counts then gives each text's tokens.

This is for models of the sentencepiece library with merges, a blank put before
each text, byte fallback, and no other normalisation.  Characters outside the
vocabulary are one token per UTF-8 byte.  Null and empty texts have no tokens;
repeated rows are counted each time, and a table without rows gives none.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.tables import read_table
from chainlens.llm.words import slices, sums_of

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
#: Characters in a chunk, up to twice as many.
CHUNK = 64
#: Characters that are counted at once.
CHARACTERS_AT_ONCE = 2 << 20
#: States kept by a worker; with more it compiles anew, so that memory stays bounded.
MOST_STATES = 1_000_000
#: Context length above which a model is too large for one.
LIMIT = 4096

START = 0  # the state in which no earlier token matters
ROOT, FREE = 0, 0  # the tree's root, and the mark for "any token may follow"


class Transducer:
    """States are numbers; ``follow`` gives the next one and the change of the count."""

    def __init__(self, scores: dict[str, float]):
        characters = sorted({c for piece in scores for c in piece})
        self.symbols = {c: i for i, c in enumerate(characters, 1)}  # 0 stands for all others
        self.bits = len(characters).bit_length()
        self.scores, self.pieces = scores, ["", *scores]
        self.table = np.zeros(0x110000, np.uint16)
        self.table[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.table[ord(" ")] = self.symbols[BLANK]
        self.joined = np.zeros((len(characters) + 1,) * 2, bool)  # neighbours within some piece
        self.children: dict[int, int] = {}
        self.ends, self.inner = [0], {ROOT}  # the piece that ends at a node; nodes with children
        for number, piece in enumerate(scores, 1):
            node, own = ROOT, [self.symbols[c] for c in piece]
            self.joined[own[:-1], own[1:]] = True
            for symbol in own:
                self.inner.add(node)
                node = self.children.setdefault(node << self.bits | symbol, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(0)
            self.ends[node] = number
        self.side_by_side = functools.lru_cache(maxsize=1 << 20)(self._side_by_side)
        self.clear()

    def clear(self) -> None:
        self.states = [((ROOT, FREE, 0),)]
        self.numbers = {self.states[0]: START}
        self._resize(1 << 16)
        self.used = 0

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _side_by_side(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart if their texts meet."""
        left, right = self.pieces[left], self.pieces[right]
        return self.merged(left + right) == [left, right]

    def compiled(self, key: int) -> tuple[int, int]:
        """The state after another one has read a symbol, and the change of the count."""
        state, symbol = self.states[key >> self.bits], key & ((1 << self.bits) - 1)
        if symbol == 0:
            return START, 0
        grown, token, change = [], 0, 0
        for node, before, since in state:
            child = self.children.get(node << self.bits | symbol)
            if child is None:
                continue
            end = self.ends[child]
            if end and not token and (before == FREE or self.side_by_side(before, end)):
                token, change = end, 1 - since
            if child in self.inner:
                grown.append((child, before, since))
        after = (*((node, before, since + change) for node, before, since in grown), (ROOT, token, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number, change

    def _resize(self, size: int) -> None:
        old = (self.keys, self.nexts, self.changes) if hasattr(self, "keys") and size > 1 << 16 else None
        self.keys, self.nexts, self.changes = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int8)
        if old:
            held = old[0] >= 0
            for key, after, change in zip(*(x[held].tolist() for x in old)):
                self._put(key, after, change)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - (len(self.keys).bit_length() - 1))).astype(np.int64)

    def _put(self, key: int, after: int, change: int) -> None:
        slot = (key * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> (64 - (len(self.keys).bit_length() - 1))
        while self.keys[slot] >= 0:
            slot = (slot + 1) % len(self.keys)
        self.keys[slot], self.nexts[slot], self.changes[slot] = key, after, change

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes of the count for many states and symbols; compiles what is missing."""
        keys = states << self.bits | symbols
        slots = self._slots(keys)
        wrong = np.flatnonzero(self.keys[slots] != keys)
        while len(wrong):
            found = self.keys[slots[wrong]]
            if (found < 0).any():
                for key in np.unique(keys[wrong[found < 0]]).tolist():
                    self._put(key, *self.compiled(key))
                    self.used += 1
                if 3 * self.used > len(self.keys):
                    self._resize(4 * len(self.keys))
                return self.follow(states, symbols)
            wrong = wrong[found != keys[wrong]]
            slots[wrong] = (slots[wrong] + 1) % len(self.keys)
            wrong = wrong[self.keys[slots[wrong]] != keys[wrong]]
        return self.nexts[slots], self.changes[slots]

    def run(self, symbols: np.ndarray, fresh: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate the state maps of chunks: the states after them and their counts, all chunks in step.

        ``fresh`` marks characters that no piece joins to the one before.
        """
        order = np.argsort(starts - ends, kind="stable")  # the longest first, so that those still running come first
        lengths, at, now = (ends - starts)[order], starts[order], states[order]
        counts, left = np.zeros(len(order), np.int64), len(order)
        for step in range(int(lengths[0]) if len(order) else 0):
            left = int(np.searchsorted(-lengths[:left], -step))
            here = at[:left] + step
            now[:left], change = self.follow(np.where(fresh[here], START, now[:left]), symbols[here])
            counts[:left] += change
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return now[back], counts[back]

    def scan(self, symbols: np.ndarray, fresh: np.ndarray, starts: np.ndarray, ends: np.ndarray, after: np.ndarray, counts: np.ndarray) -> None:
        """Compose the state maps of chunks inside joined runs; fills in their states and counts."""
        inside = np.flatnonzero(~fresh[starts]).tolist()
        kinds = [symbols[a:b].tobytes() + fresh[a:b].tobytes() for a, b in zip(starts[inside].tolist(), ends[inside].tolist())]
        maps: dict[bytes, dict[int, tuple[int, int]]] = {kind: {} for kind in kinds}  # equal chunks have one map
        while True:
            missing: dict[tuple[bytes, int], int] = {}
            last, state = -1, START
            for chunk, kind in zip(inside, kinds):
                before = state if chunk == last + 1 else int(after[chunk - 1])
                found = maps[kind].get(before)
                if found is None:
                    missing.setdefault((kind, before), chunk)
                    found = next(iter(maps[kind].values()), (START, 0))  # a guess, so that later chunks can be evaluated too
                last, state = chunk, found[0]
                after[chunk], counts[chunk] = found
            if not missing:
                return
            which = np.fromiter(missing.values(), np.int64)
            results = self.run(symbols, fresh, starts[which], ends[which], np.array([before for _, before in missing]))
            for (kind, before), state, count in zip(missing, *(x.tolist() for x in results)):
                maps[kind][before] = state, count

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.states) > MOST_STATES:
            self.clear()
        own = [BLANK + t if t else "" for t in texts]
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        points = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(points):
            return np.zeros(len(texts), np.int64)
        symbols = self.table[points].astype(np.int64)
        first = (np.cumsum(sizes) - sizes)[sizes > 0]
        fresh = np.ones(len(points), bool)
        np.logical_not(self.joined[symbols[:-1], symbols[1:]], out=fresh[1:])
        fresh[first] = True
        # a chunk begins at the first fresh character of each stretch, or with the stretch if there is none
        stretches = np.pad(fresh, (0, -len(fresh) % CHUNK)).reshape(-1, CHUNK)
        starts = np.union1d(first, np.arange(len(stretches)) * CHUNK + stretches.argmax(1))
        ends = np.append(starts[1:], len(points))
        after, counts = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        known = np.flatnonzero(fresh[starts])
        after[known], counts[known] = self.run(symbols, fresh, starts[known], ends[known], np.zeros(len(known), np.int64))
        self.scan(symbols, fresh, starts, ends, after, counts)
        total = np.concatenate([[0], np.cumsum(counts)])
        bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
        others = np.where(symbols == 0, 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), 0)  # their UTF-8 bytes
        return total[bounds[1:]] - total[bounds[:-1]] + sums_of(others, sizes)


@functools.lru_cache(maxsize=2)
def transducer(model: bytes) -> Transducer:
    """One transducer for all tasks of a Python worker."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
    numbers = [i for i in range(library.get_piece_size()) if not any(test(i) for test in special)]
    own = Transducer({library.id_to_piece(i): library.get_score(i) for i in numbers})
    # other models merge or normalise in another way; they must not be counted wrongly without a word
    probes = ["a", "  The cat's  2,000 cafés ", "ﬁ ①\tx\n\n", "\U0001f600"]
    if own.count(probes).tolist() != [len(library.encode(t)) for t in probes]:
        raise ValueError("the model is not one of merges with a blank put first, byte fallback and no other normalisation")
    return own


def model_bytes(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model of the tokenizer folder (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_count(spark: SparkSession, model: bytes, text: Column) -> Column:
    """Number of tokens of a text column."""
    shared = spark.sparkContext.broadcast(model)  # one vocabulary file, below a megabyte

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        own = transducer(shared.value)
        parts = [own.count(part) for part in slices([t or "" for t in texts], CHARACTERS_AT_ONCE)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return counted(text)


def with_token_counts(documents: DataFrame, model: bytes, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens, and whether there are more tokens than ``limit``, for every row."""
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(documents.sparkSession, model, F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return with_token_counts(read_table(spark, folder, "documents"), model_bytes())
