"""Fingerprints and groups, against a plain count of bits and all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chainlens.llm import simhash
from chainlens.llm.components import components


def by_definition(text):
    words = text.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def joined(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("text", ["", " \n", "One", "a b c É é", "a B c D e f\tg\x0bh", "x " * 5000, "Ä ä z K"])
def test_fingerprint(text):
    assert simhash.fingerprint(text.encode()) == by_definition(text)


@pytest.mark.parametrize("parts", [None, [simhash.Part(tuple(range(0, 64, 2)), 1), simhash.Part(tuple(range(1, 64, 2)), 2)]])
def test_links_equal_all_pairs(spark, parts, monkeypatch):
    if parts:
        monkeypatch.setattr(simhash, "plan", lambda *_: parts)
    monkeypatch.setattr(simhash, "BLOCK", 100)  # so that large buckets are cut
    random.seed(2)
    prints = {random.getrandbits(64) for _ in range(500)}
    for p in list(prints)[:200]:
        prints |= {p ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 6))) for _ in range(4)}
    centre = random.getrandbits(64)  # one dense group
    prints |= {centre ^ (random.getrandbits(9) << 30) for _ in range(600)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4).collect()
    values = np.array(signed).view(np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= 4, 1))
    assert all(bin((r.a ^ r.b) & (1 << 64) - 1).count("1") <= 4 for r in found)
    assert joined(signed, [(r.a, r.b) for r in found]) == joined(signed, [(signed[i], signed[j]) for i, j in near])


def test_groups_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base + " end"), (9, base.upper()), (9, base.upper()), (1, None), (2, ""), (4, "other words here"), (None, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("x")).withColumn("root", F.lit(1))
    found = sorted(map(tuple, simhash.near_duplicate_groups(docs).select("doc_id", "component_id").collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 3), (9, 3), (1, 1), (2, 1), (4, 4), (None, 4)], key=str)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    random.seed(8)
    links = [(i, i + 1) for i in range(100, 400)] + [(7, i) for i in range(1000, 1500)] + [(random.randint(2000, 2400), random.randint(2000, 2400)) for _ in range(220)] + [(3, 3)]
    random.shuffle(links)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [(a, b) for a, b in links if a != b]
    assert found == joined({n for link in links for n in link}, links)


@pytest.mark.parametrize("text", ["one text and its copies", "", None])
def test_table_of_copies(spark, text):
    docs = spark.createDataFrame([(i, text) for i in (4, 3, 9)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()) == [(3, 3), (4, 3), (9, 3)]
    assert [r["doc_id"] for r in simhash.one_of_each_group(docs).collect()] == [3]
