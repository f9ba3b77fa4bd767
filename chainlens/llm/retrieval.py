"""Ranked lexical search for a set of queries, by scanning documents with one automaton.

There is no index of the documents.  All terms of the queries ("items") go into
one Aho-Corasick automaton, each between two blanks that guard its boundaries.
Every document is folded (A-Z lowered, all separators made blanks) and read once
by the automaton, whose matches are the documents' term frequencies.  Matches map
to the items that have the term.  One scan gathers the corpus statistics, a
second one scores and keeps each task's best documents per item.

Items are a stated query set.  They are taken ``ITEMS_AT_ONCE`` at a time, so the
automaton that every worker holds stays bounded; each lot of items scans the
documents anew.

A term is a run of ASCII letters and digits and of any characters beyond ASCII.
Null and empty texts have no terms: such documents are never found, and such
items find nothing.  Repeated documents are ranked each for itself, repeated
items (same id and text) once.  Documents without an id come last among equals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.llm.tables import read_table, text_bytes
from chainlens.llm.words import slices, sums_of

#: Documents that each item finds.
BEST = 10
#: Items of one automaton.
ITEMS_AT_ONCE = 1000
#: Bytes of documents that are scanned and scored at once.
SCANNED_BYTES = 1 << 20

#: Bytes of terms stay, A-Z lowered; all other ASCII becomes a blank.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

STATISTICS = "term long, n long"
ALL_DOCUMENTS, ALL_TERMS = -1, -2  # in the statistics, beside the numbers of terms
FOUND = "item long, doc_id long, score long"


def folded(text: bytes) -> bytes:
    return text.translate(FOLD)


@dataclass(frozen=True)
class Queries:
    """Items and their terms: the automaton gives a term's number, and the arrays its items."""

    automaton: ahocorasick.Automaton
    n_items: int
    n_terms: int
    first: np.ndarray  # of each term: where its items begin; one more at the end
    items: np.ndarray
    times: np.ndarray  # how often the item has the term

    @classmethod
    def of(cls, texts: list[bytes]) -> Queries:
        terms: dict[bytes, int] = {}
        own = [[terms.setdefault(t, len(terms)) for t in folded(text).split()] for text in texts]
        key = np.fromiter((t * len(texts) + i for i, numbers in enumerate(own) for t in numbers), np.int64)
        key, times = np.unique(key, return_counts=True)
        term, items = np.divmod(key, max(1, len(texts)))
        automaton = ahocorasick.Automaton()
        for term_bytes, number in terms.items():
            automaton.add_word(f" {term_bytes.decode('latin-1')} ", number)  # one character per byte
        automaton.make_automaton()
        return cls(automaton, len(texts), len(terms), np.searchsorted(term, np.arange(len(terms) + 1)), items, times)

    def frequencies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of all terms of each text; then text, term and frequency of the terms that items have."""
        data = [folded(t) for t in texts]
        lengths = np.fromiter((len(d.split()) for d in data), np.int64, len(data))
        matches = [list(map(itemgetter(1), self.automaton.iter(f" {d.decode('latin-1')} "))) if self.n_terms else [] for d in data]
        n = np.fromiter(map(len, matches), np.int64, len(data))
        found = np.fromiter(chain.from_iterable(matches), np.int64, int(n.sum()))
        key, tf = np.unique(np.repeat(np.arange(len(data)), n) * max(1, self.n_terms) + found, return_counts=True)
        text, term = np.divmod(key, max(1, self.n_terms))
        return lengths, text, term, tf

    def scores(self, lengths: np.ndarray, text: np.ndarray, term: np.ndarray, tf: np.ndarray, statistics: Statistics) -> np.ndarray:
        """Scores by text and item."""
        long = np.array([100 - 75 + 75 * n * statistics.documents // max(1, statistics.terms) for n in lengths.tolist()], np.int64)
        gain = statistics.weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * long[text]))
        n = self.first[term + 1] - self.first[term]
        at = np.repeat(self.first[term] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        scores = np.zeros(len(lengths) * self.n_items, np.int64)
        np.add.at(scores, np.repeat(text, n) * self.n_items + self.items[at], np.repeat(gain, n) * self.times[at])
        return scores.reshape(len(lengths), self.n_items)


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, all their terms, and the weight of each term."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, terms: int, with_term: list[int]) -> Statistics:
        return cls(documents, terms, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in with_term], np.int64))


def best_of(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best rows of each item: highest score, then smallest id."""
    return rows.sort_values(["item", "score", "doc_id"], ascending=[True, False, True]).groupby("item").head(most)


def search(documents: DataFrame, texts: list[bytes], most: int = BEST) -> DataFrame:
    """``item`` (place in ``texts``), ``rank``, ``doc_id`` and ``score`` of the best documents for each text."""
    context = documents.sparkSession.sparkContext
    queries = context.broadcast(Queries.of(texts))  # bounded by ITEMS_AT_ONCE
    rows = documents.select("doc_id", text_bytes().alias("text"))

    def parts(batch: pd.DataFrame) -> Iterator[tuple[pd.Series, list[bytes]]]:
        at = 0
        for part in slices([t or b"" for t in batch["text"]], SCANNED_BYTES):
            yield batch["doc_id"].iloc[at : at + len(part)], part
            at += len(part)

    def count(batches):
        own = queries.value
        total, with_term = np.zeros(2, np.int64), np.zeros(own.n_terms, np.int64)
        for batch in batches:
            for _, part in parts(batch):
                lengths, _, term, _ = own.frequencies(part)
                total += ((lengths > 0).sum(), lengths.sum())
                with_term += np.bincount(term, minlength=own.n_terms)
        yield pd.DataFrame({"term": [ALL_DOCUMENTS, ALL_TERMS, *range(own.n_terms)], "n": [*total, *with_term]})

    # one number for each term of the queries
    found = {r.term: r.n for r in rows.mapInPandas(count, STATISTICS).groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_terms = len(found.keys() - {ALL_DOCUMENTS, ALL_TERMS})
    statistics = context.broadcast(Statistics.of(found.get(ALL_DOCUMENTS, 0), found.get(ALL_TERMS, 0), [found[t] for t in range(n_terms)]))

    def score(batches):
        own, best = queries.value, None
        least = np.zeros(own.n_items, np.int64)  # a later document needs this score at least
        for batch in batches:
            for ids, part in parts(batch):
                scores = own.scores(*own.frequencies(part), statistics.value)
                text, item = np.nonzero((scores > 0) & (scores >= least))
                new = pd.DataFrame({"item": item, "doc_id": ids.array[text], "score": scores[text, item]})
                best = best_of(new if best is None else pd.concat([best, new], ignore_index=True), most)
                full = best.groupby("item")["score"].agg(["size", "min"])
                full = full[full["size"] == most]
                least[full.index] = full["min"]
        if best is not None:
            yield best

    def ranked(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    # each task hands on its best; lots of tasks are ranked before all meet, so no group grows with the input
    lots = rows.mapInPandas(score, FOUND).withColumn("_lot", F.spark_partition_id() % 1000)
    return ranked(ranked(lots, "item", "_lot").drop("rank", "_lot"), "item").select("item", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the best documents for each row of ``items``."""
    spark = documents.sparkSession
    rows = items.select("item_id", text_bytes().alias("text")).distinct().orderBy("item_id", "text").toLocalIterator()
    results = []
    while lot := list(islice(rows, ITEMS_AT_ONCE)):
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(lot)], f"item long, item_id {dict(items.dtypes)['item_id']}")
        found = search(documents, [row["text"] or b"" for row in lot], most)
        results.append(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(lambda a, b: a.unionByName(b), results)


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
