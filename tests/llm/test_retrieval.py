"""Ranked search against a plain scorer over lists of terms."""

import math
import random
import re
from collections import Counter

from chainlens.llm import retrieval

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(documents, items, most=10):
    counts = [(i, Counter(_terms(t))) for i, t in documents]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_documents, n_terms = len(counts), sum(n for *_, n in counts)
    found = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            long, score = 100 - 75 + 75 * n * n_documents // n_terms, 0
            for term in _terms(text):
                df = sum(term in other for _, other, _ in counts)
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * long))
            scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1) if s < 0]
    return sorted(found)


def test_search_equals_a_plain_scorer(spark, monkeypatch):
    luck = random.Random(9)
    words = ["the", "The", "café", "CAFÉ", "É", "x1", "of", "of", "日本", "a", "b", "c's", "d-e", "f_g", "\x1c", "end.", "7"]
    documents = [(i, "".join(luck.choice(words) + luck.choice([" ", "  ", "\n", ", "]) for _ in range(luck.choice([1, 8, 60])))) for i in range(300)]
    documents += [(1000, None), (1001, ""), (1002, " .- "), (1003, documents[5][1]), (1004, documents[5][1])]  # copies tie
    items = [(1, "the CAFÉ of of x1"), (2, "a b c d e f g"), (3, "日本 7"), (4, "absent"), (5, None), (6, ""), (7, "s é É")]
    monkeypatch.setattr(retrieval, "SCANNED_BYTES", 900)
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in documents], "doc_id long, text string, score long, item long").repartition(5)
    queries = spark.createDataFrame([(*i, 0) for i in items + items[:1]], "item_id long, text string, rank int")
    want = _plain(documents, items)
    assert sorted(map(tuple, retrieval.ranked_search(frame, queries).collect())) == want and len(want) > 30
    monkeypatch.setattr(retrieval, "ITEMS_AT_ONCE", 2)
    assert sorted(map(tuple, retrieval.ranked_search(frame, queries).collect())) == want


def test_search_in_empty_tables_finds_nothing(spark):
    documents = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert retrieval.ranked_search(documents.limit(0), items).collect() == []
    assert retrieval.ranked_search(documents, items.limit(0)).collect() == []
    found = [(r.rank, r.doc_id) for r in retrieval.ranked_search(documents, items).orderBy("rank").collect()]
    assert found == [(1, 1), (2, 1), (3, None)]
