"""Budgets, against exhaustive subset sums and a plain sharing loop."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from chainlens.llm import mixing


def test_knapsack_equals_exhaustive_search():
    random.seed(3)
    for _ in range(400):
        n = random.randint(1, 4)
        lengths, counts = np.array(random.sample(range(1, 15), n)), np.array([random.randint(0, 3) for _ in range(n)])
        budget = random.randint(0, 60)
        best = max(s for t in product(*[range(c + 1) for c in counts]) if (s := int(np.dot(t, lengths))) <= budget)
        taken = mixing.knapsack(lengths, counts, budget)
        assert (taken <= counts).all() and np.dot(taken, lengths) == best


def test_subset_meets_large_budgets():
    r = np.random.default_rng(1)
    lengths, counts = np.unique(r.integers(1, 5000, 900)), None
    counts = r.integers(1, 4000, len(lengths))
    for part in (0.0, 0.001, 0.37, 0.999, 1.0):
        budget = int(part * (lengths * counts).sum())
        taken = mixing.subset(lengths, counts, budget)
        assert (taken <= counts).all() and np.dot(taken, lengths) == budget


def shared(sizes):
    """Targets by the plain rule: cap, then share the excess again."""
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    open_, target, left = set(sizes), {}, float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] >= 3 * sizes[s]}
        if not over:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_ -= over
    return target


def test_mixture(spark):
    random.seed(4)
    rows, i = [], 0
    for source, n in (("a", 400), ("b", 9), ("c", 60), (None, 30), ("é", 3), ("empty", 2)):
        for _ in range(n):
            text = None if source == "empty" else " ".join(["w"] * random.choice([0, 1, 7, 7, 7, 30, 31, 90]))
            rows.append((i, text, source, 5))
            i += 1
    rows += [rows[0]] * 3  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mixture(docs).collect()
    assert len(found) == len(rows)
    sizes, taken = {}, {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["times"]
        assert 0 <= r["times"] <= 3
    for r in found:
        assert r["total"] == sizes[r["source"]]
        assert abs(r["target"] - shared(sizes)[r["source"]]) < 1e-6
        assert abs(taken[r["source"]] - r["target"]) <= 30
    again = {tuple(r) for r in mixing.mixture(docs.orderBy(F.rand(1))).collect()}
    assert again == {tuple(r) for r in found}
    assert mixing.mixture(docs.limit(0)).count() == 0
