"""Language-model scores from an n-gram trie in Elias-Fano form.

The first level of the trie maps a word's hash to its place and count.  The
second maps a context's place, times the number of words, plus the word's place,
to how often they were seen together, so a context's successors lie side by side;
a third array holds what each context leaves to words it was not seen with.  All
levels grow with the corpus, live in mapped files, and are searched by context.

Pairs are counted in one exchange: their contexts are dealt to parts, frequent
contexts to several, and the task that adds up a part writes its finished file.

Every word pair is kept.  Pairs seen once, twice, and more often have discounts
of their own.  Counts cover all learning documents.  A text's tokens are its words, A-Z lowered, and
one end; a text begins in the context of an end.  Null texts count as empty, repeated rows
count each time, and a model of no documents gives every token the same chance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.eliasfano import DealtMap, SortedMap, dealt_map, mapped, restored, sorted_map
from chainlens.llm.tables import id_remainder, read_table, text_bytes
from chainlens.llm.words import Numbered, slices
from chainlens.session import written

#: The end of a text; no word holds a line break.
END = b"\n"
#: What contexts leave to other words is kept as steps of its logarithm.
STEPS = 4000.0
#: Learning tokens for each file of pairs; contexts with more are dealt to several files.
TOKENS_PER_PART = 1_000_000
#: Text that is counted at once.
COUNTED_BYTES = 24 << 20


def tokens(texts: list[bytes]) -> Numbered:
    """Words and ends of all texts."""
    return Numbered.of([[*t.lower().split(), END] for t in texts])


def keys_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) >> 1 for w in words), np.int64, len(words))


@dataclass(frozen=True)
class Trie:
    """The model: its levels, all learning tokens, the number of different ones, and the discounts of pairs by count (the last for all higher counts)."""

    words: SortedMap
    pairs: DealtMap | None
    left: SortedMap | None
    total: int
    size: int
    discounts: tuple[float, ...] = (0.0,)
    tokens_per_part: int = TOKENS_PER_PART

    def chances(self, counts: np.ndarray) -> np.ndarray:
        """Chance of a token by its count alone; one more token stands for all unknown ones."""
        return (counts + 0.5) / (self.total + 0.5 * (self.size + 1))

    def pair_keys(self, places: np.ndarray) -> np.ndarray:
        """Key of each token with the one before it; -1 where either is unknown.  The first follows an end."""
        before = np.concatenate([places[-1:], places[:-1]])
        return np.where((before >= 0) & (places >= 0), before * self.size + places, -1)

    @property
    def parts(self) -> int:
        return -(-self.total // self.tokens_per_part) or 1

    def part_of(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The part of each pair, whose context was seen ``times`` times."""
        context, word = np.divmod(keys, max(1, self.size))
        mixed = (context + (word % (1 + times // self.tokens_per_part)) * 0x9E3779B1) * 0x5851F42D4C957F2D
        return (mixed >> 33) % self.parts

    def token_chances(self, found: Numbered) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every different token its count and its chance alone; for every token in turn its chance after the one before."""
        places, counts = self.words.find(keys_of(found.distinct))
        alone = self.chances(counts)
        keys = self.pair_keys(places[found.codes])
        before = np.concatenate([found.codes[-1:], found.codes[:-1]])
        _, rest = self.left.find(np.maximum(places, 0))
        rest = np.where((places >= 0) & (rest > 0), np.exp(-(rest - 1) / STEPS), 1.0)
        chance = alone[found.codes] * rest[before]
        distinct, first, at = np.unique(keys, return_index=True, return_inverse=True)
        seen = self.pairs.find(distinct, self.part_of(distinct, counts[before[first]]))
        seen = seen - np.array(self.discounts)[np.minimum(seen, len(self.discounts) - 1)]
        return counts, alone, chance + seen[at] / np.maximum(counts, 1)[before]

    def score(self, texts: list[bytes]) -> pd.DataFrame:
        found = tokens(texts)
        counts, alone, chance = self.token_chances(found)
        return pd.DataFrame({
            "n_tokens": found.counts, "n_known": found.sums((counts > 0)[found.codes]),
            "base_score": found.sums(np.log10(alone)[found.codes]), "score": found.sums(np.log10(chance)),
        })


def quantised(chance: Column) -> Column:
    """1 for a chance of 1, more for smaller ones; 0 is kept for absent keys."""
    return (F.round(-F.log(chance) * STEPS) + 1).cast("long")


def counted(documents: DataFrame, count, schema: str) -> DataFrame:
    """What ``count(texts)`` gives for the learning texts, some megabytes at a time."""

    def run(batches):
        for batch in batches:
            for texts in slices([t or b"" for t in batch["text"]], COUNTED_BYTES):
                yield pd.DataFrame(count(texts))

    return documents.select(text_bytes().alias("text")).mapInPandas(run, schema)


def of_pairs(spark: SparkSession, pairs: DealtMap, look, schema: str) -> DataFrame:
    """What ``look(keys, counts)`` gives for each file of pairs."""

    def run(batches):
        for batch in batches:
            for name in batch["name"]:
                if file := mapped(name):
                    yield pd.DataFrame(look(file.keys(), restored(file.values)))

    names = spark.createDataFrame([(name,) for _, name in pairs.names], "name string")
    return names.repartition(max(1, len(pairs.names))).mapInPandas(run, schema)


def fit(documents: DataFrame) -> Trie:
    """Count words, then pairs, and build the levels."""
    spark = documents.sparkSession

    def word_counts(texts):
        found = tokens(texts)
        return {"key": keys_of(found.distinct), "n": np.bincount(found.codes, minlength=len(found.distinct))}

    words = written(counted(documents, word_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    size, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    trie = Trie(sorted_map(words.withColumn("value", F.least("n", F.lit(2**32 - 1))), size, "words"), None, None, total, size, tokens_per_part=TOKENS_PER_PART)
    if not size:
        return Trie(trie.words, DealtMap(()), SortedMap(()), 0, 0)

    def pair_counts(texts):
        found = tokens(texts)
        places, times = trie.words.find(keys_of(found.distinct))
        keys, first, n = np.unique(trie.pair_keys(places[found.codes]), return_index=True, return_counts=True)
        return {"part": trie.part_of(keys, times[found.codes[first - 1]]), "key": keys, "n": n}

    pairs = dealt_map(counted(documents, pair_counts, "part int, key long, n int"), trie.parts, "pairs")
    # discounts of pairs seen once, twice and more often, from how many pairs were seen 1, 2, 3 and 4 times
    numbers = of_pairs(spark, pairs, lambda keys, n: {f"n{k}": [np.count_nonzero(n == k)] for k in (1, 2, 3, 4)}, "n1 long, n2 long, n3 long, n4 long")
    n1, n2, n3, n4 = (max(1, n or 0) for n in numbers.agg(*[F.sum(f"n{k}") for k in (1, 2, 3, 4)]).first())
    share = n1 / (n1 + 2 * n2)
    discounts = (0.0, *(min(k - 0.05, max(0.1, k - (k + 1) * share * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))))

    def taken(keys, n):
        contexts, first = np.unique(keys // size, return_index=True)
        return {"key": contexts, "taken": np.add.reduceat(np.array(discounts)[np.minimum(n, 3)], first), "n": np.add.reduceat(n, first)}

    left = of_pairs(spark, pairs, taken, "key long, taken double, n long").groupBy("key").agg((F.sum("taken") / F.sum("n")).alias("rest"))
    rests = sorted_map(left.select("key", quantised(F.col("rest")).alias("value")), size, "rests")
    return replace(trie, pairs=pairs, left=rests, discounts=discounts)


def scores(trie: Trie, text: Column) -> Column:
    """Token counts and log10 chances of texts (as bytes)."""

    @F.pandas_udf("n_tokens bigint, n_known bigint, base_score double, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([trie.score(part) for part in slices([t or b"" for t in texts])], ignore_index=True)

    return scored(text)


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return id_remainder("doc_id", 5) == 1


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its log10 chance by word counts alone and by the trie, learned from four fifths of them."""
    documents = read_table(spark, folder, "documents")
    trie = fit(documents.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), scores(trie, text_bytes()).alias("_s"))
    return scored.select("doc_id", "held_out", "_s.*", F.lit(trie.total).cast("long").alias("train_tokens"))
