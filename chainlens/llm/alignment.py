"""Token alignment between two tokenizers: which tokens of one cover the same text as which of the other.

Tokens of a byte-level vocabulary (A) and of a piece vocabulary (B) cut the same
text at different places.  Two tokens are linked if their bytes overlap, and
linked tokens form a group, the smallest stretch that both cut out.  Groups are
found by pointer jumping: every token points to the token of the other side that
overlaps it and reaches farthest right.  Following two pointers at once, again
and again, brings every token to the last one of its group.

Neither side has tokens that go on from a word into the blank after it, so words
are encoded and aligned by themselves, many at a time, and a worker keeps the
alignments of the words it has met.

Counts of linked pairs over a corpus are summed per block of documents, then over
blocks.  Each block gets back the counts of its own pairs, and only those, so no
machine holds the whole table, and a frequent pair is one row per block.

Both tokenizers read a text with a blank put first.  A text that is null or
empty, or that the tokens don't give back byte by byte (the piece vocabulary
takes U+2581 for a blank), has no tokens.  Repeated rows are documents of their
own.  A table without rows gives none.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from dataclasses import dataclass, fields
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.tables import read_table
from chainlens.llm.words import Numbered, slices, sums_of
from chainlens.session import written

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: The split pattern of byte-level vocabularies: contractions, letters, numbers, symbols, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word begins with the blank after something other than white space; blanks at the end belong to the last word.
WORDS = re.compile(r"(?<=\S)(?= +[^ ])")
#: Characters of the documents of a block.
BLOCK_CHARACTERS = 4 << 20
#: Aligned words that a worker keeps before it starts afresh.
MOST_WORDS = 500_000
#: Bits of an id within the key of a pair.
ID_BITS = 20


def byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: visible ones stand for themselves, others follow U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both vocabularies: ids of words, and the bytes of every id."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        rules, characters = json.loads(byte_vocabulary), byte_characters()
        special = {t["content"] for t in rules["added_tokens"]}
        ranks = {bytes(characters[c] for c in t): i for t, i in rules["model"]["vocab"].items() if t not in special}
        # pairs merge in the order of their ids, as the file lists them
        self.left = tiktoken.Encoding("left", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.left_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.left_sizes[i] = len(token)
        self.right = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.right_sizes = np.fromiter(map(len, self.right_bytes), np.int64, len(pieces))
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the piece vocabulary has pieces that go on after a word")

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of each word on both sides, and whether the tokens give the word back.  Words begin with a blank."""
        left = [self.left.encode_ordinary(w) for w in words]
        right = self.right.encode([w[1:] for w in words], num_threads=1) if words else []
        whole = np.fromiter((b"".join(map(self.right_bytes.__getitem__, ids)) == w.encode() for w, ids in zip(words, right)), bool, len(words))
        return left, right, whole


def last_of_group(left_ends: np.ndarray, right_ends: np.ndarray) -> np.ndarray:
    """For all tokens, first the left then the right ones, the last left token of their group.

    Takes the byte offsets at which the tokens end; both sides end together.
    """
    own, n = np.arange(len(left_ends)), len(left_ends)
    over = np.searchsorted(right_ends, left_ends)
    farthest = np.concatenate([np.where(right_ends[over] > left_ends, n + over, own), np.searchsorted(left_ends, right_ends)])
    while True:
        jumped = farthest[farthest]
        if np.array_equal(jumped, farthest):
            return farthest
        farthest = jumped


@dataclass
class Aligned:
    """Alignments of several words: numbers of tokens, groups and links, the links' pair keys, and the groups as text."""

    n_left: np.ndarray
    n_right: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    whole: np.ndarray  # whether the tokens give the word back; if not, it has none
    pairs: np.ndarray  # of all links, word after word
    groups: np.ndarray

    @classmethod
    def of(cls, words: list[str], tokenizers: Tokenizers) -> Aligned:
        left, right, whole = tokenizers.encode(words)
        if not whole.all():
            left, right = ([ids if ok else [] for ids, ok in zip(side, whole)] for side in (left, right))
        n_left, n_right = (np.fromiter(map(len, side), np.int64, len(words)) for side in (left, right))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in ((left, n_left), (right, n_right)))
        a_ends, b_ends = np.cumsum(tokenizers.left_sizes[a]), np.cumsum(tokenizers.right_sizes[b])
        last = last_of_group(a_ends, b_ends)
        ends = np.union1d(a_ends, b_ends)  # between two neighbouring ends lies the overlap of one pair
        at = np.searchsorted(a_ends, ends)
        word = np.repeat(np.arange(len(words)), n_left)  # of each left token
        n_groups = np.bincount(word[np.unique(last)], minlength=len(words))
        return cls(
            n_left, n_right, n_groups, np.bincount(word[at], minlength=len(words)), whole,
            a[at] << ID_BITS | b[np.searchsorted(b_ends, ends)], group_texts(a, b, last, n_left + n_right),
        )

    def and_(self, other: Aligned) -> Aligned:
        return Aligned(*(np.concatenate([getattr(self, f.name), getattr(other, f.name)]) for f in fields(self)))


def group_texts(left: np.ndarray, right: np.ndarray, last: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word its groups as ``a1,a2|b1;a3|b2``: left ids, then right ids, in decimal."""
    side = np.repeat([0, 1], [len(left), len(right)])
    order = np.lexsort((side, last))
    group, side = last[order], side[order]
    mark = np.zeros(len(order), np.int64)
    mark[:-1] = np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1])
    marks = [",", "|", ";"]
    texts = [f"{i}{marks[m]}" for i, m in zip(np.concatenate([left, right])[order].tolist(), mark.tolist())]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    out = np.empty(len(sizes), object)
    out[:] = ["".join(texts[x:y])[:-1].encode() for x, y in zip(bounds, bounds[1:])]
    return out


class Aligner:
    """Aligns texts, and keeps the alignments of their words."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.numbers: dict[str, int] = {}
        self.known = Aligned.of([], tokenizers)

    def words_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, text after text, and how many each text has."""
        if len(self.numbers) > MOST_WORDS:
            self.__init__(self.tokenizers)
        found = Numbered.of([WORDS.split(" " + t) if t else [] for t in texts])
        new = [w for w in found.distinct if w not in self.numbers]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.known = self.known.and_(Aligned.of(new, self.tokenizers))
        return np.fromiter(map(self.numbers.__getitem__, found.distinct), np.int64, len(found.distinct))[found.codes], found.counts

    def block(self, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """Per text its counts, its pairs (places in the block's keys) and how often it has each; the keys, and in how many texts each is."""
        codes, counts = self.words_of(texts)
        own = self.known
        whole = sums_of(~own.whole[codes], counts) == 0
        if not whole.all():
            codes, counts = codes[np.repeat(whole, counts)], np.where(whole, counts, 0)
        rows = pd.DataFrame({
            name: sums_of(values[codes], counts) for name, values in (("n_a", own.n_left), ("n_b", own.n_right), ("n_groups", own.n_groups), ("n_links", own.n_links))
        })
        words, bounds = own.groups[codes].tolist(), np.concatenate([[0], np.cumsum(counts)]).tolist()
        rows["groups_sha256"] = [hashlib.sha256(b";".join(words[a:b])).hexdigest() if b > a else "" for a, b in zip(bounds, bounds[1:])]
        # the links of all texts: each word's run of pairs, one after another
        n = own.n_links[codes]
        run = np.repeat((np.cumsum(own.n_links) - own.n_links)[codes] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        keys, pairs = np.unique(own.pairs[run], return_inverse=True)
        linked, times = np.unique(np.repeat(np.arange(len(texts)), rows["n_links"]) * len(keys) + pairs, return_counts=True)
        text, place = np.divmod(linked, max(1, len(keys)))
        cuts = np.searchsorted(text, np.arange(1, len(texts)))
        rows["pairs"] = [x.tobytes() for x in np.split(place.astype("<u4"), cuts)]
        rows["times"] = [x.tobytes() for x in np.split(times.astype("<u4"), cuts)]
        return rows, keys, np.bincount(place, minlength=len(keys))


@functools.lru_cache(maxsize=1)
def aligner(byte_vocabulary: bytes, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(Tokenizers(byte_vocabulary, piece_model))


BLOCK_ROWS = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary, "
    "block long, keys array<long>, documents array<long>"
)


def aligned_blocks(documents: DataFrame, byte_vocabulary: bytes, piece_model: bytes) -> DataFrame:
    """A row for each document with the block it is in; the first row of a block also holds the block's keys."""
    shared = documents.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))  # two vocabulary files, about two megabytes

    def align(batches):
        own, block = aligner(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in slices([t or "" for t in batch["text"]], BLOCK_CHARACTERS):
                rows, keys, counts = own.block(texts)
                rows.insert(0, "doc_id", batch["doc_id"].iloc[at : at + len(texts)].array)
                rows["block"] = block
                rows["keys"], rows["documents"] = ([x, *[None] * (len(texts) - 1)] for x in (keys, counts))
                at, block = at + len(texts), block + 1
                yield rows

    return documents.select("doc_id", "text").mapInPandas(align, BLOCK_ROWS)


def aligned_documents(documents: DataFrame, byte_vocabulary: bytes, piece_model: bytes) -> DataFrame:
    """Per document: tokens on both sides, groups, links, and what the corpus says about its links.

    The count of a link is the number of documents that have its pair of ids.
    ``count_sum`` adds the counts of all links, and ``n_best`` is the number of
    links whose count no other pair with the same left id exceeds.
    ``groups_sha256`` is the digest of all groups' ids, or empty without tokens.
    """
    blocks = written(aligned_blocks(documents, byte_vocabulary, piece_model), "aligned-blocks")
    own = blocks.where("keys IS NOT NULL").select("block", F.posexplode(F.arrays_zip("keys", "documents")).alias("place", "_p"))
    own = own.select(F.col("block").alias("of_block"), "place", F.col("_p.keys").alias("key"), F.col("_p.documents").alias("documents"))
    totals = written(own.groupBy("key").agg(F.sum("documents").alias("count")), "pair-counts")
    left = F.shiftright("key", ID_BITS).alias("left")
    best = totals.groupBy(left).agg(F.max("count").alias("best"))  # at most one row per id of the byte vocabulary
    counts = totals.withColumn("left", left).join(F.broadcast(best), "left").select("key", "count", (F.col("count") == F.col("best")).alias("is_best"))
    values = own.join(counts, "key").select("of_block", "place", "count", "is_best")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def summed(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("place")
        counts, is_best = known["count"].to_numpy(), known["is_best"].to_numpy(bool)
        out, n = rows[columns].copy(), rows["pairs"].str.len().to_numpy() // 4
        place, times = (np.frombuffer(b"".join(rows[c]), "<u4").astype(np.int64) for c in ("pairs", "times"))
        out["n_best"], out["count_sum"] = sums_of(times * is_best[place], n), sums_of(times * counts[place], n)
        return out

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    joined = blocks.select(*columns, "pairs", "times", "block").groupBy("block").cogroup(values.groupBy("of_block"))
    return joined.applyInPandas(summed, schema).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in both vocabularies of the tokenizer folder (TOKENIZER_DIR), aligned."""
    vocabularies = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            vocabularies.append(file.read())
    return aligned_documents(read_table(spark, folder, "documents"), *vocabularies)
