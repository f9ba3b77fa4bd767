"""Links between vectors, against all pairs."""

import numpy as np
import pytest

from chainlens.llm import vectorgraph

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def by_pairs(rows):
    """Links and smallest reachable id of each usable row."""
    near = {}
    for i, (_, v, label, _) in enumerate(rows):
        v = np.array(v if v is not None and None not in v else [0.0], float)
        if label is not None and np.isfinite(v).all() and v.any():
            near[i] = (label, v / np.linalg.norm(v))
    links = {i: [j for j, b in near.items() if i != j and a[0] == b[0] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= 0.98] for i, a in near.items()}
    found = []
    for i, row in enumerate(rows):
        seen, stack = {i}, [i]
        while stack:
            new = set(links.get(stack.pop(), [])) - seen
            seen |= new
            stack += new
        found.append((row[0], len(links.get(i, [])), min(rows[j][0] for j in seen)))
    return sorted(found)


@pytest.mark.parametrize("pivots", [vectorgraph.MOST_PIVOTS, 4])  # with few pivots, shards are split again
def test_equals_all_pairs(spark, monkeypatch, pivots):
    monkeypatch.setattr(vectorgraph, "MOST_PIVOTS", pivots)
    monkeypatch.setattr(vectorgraph, "SHARD", 60)
    monkeypatch.setattr(vectorgraph, "BLOCK", 80)  # so that the dense group is cut
    r = np.random.default_rng(4)
    vectors = [r.normal(size=16) for _ in range(500)]
    vectors += [v + r.normal(size=16) * 0.05 for v in vectors[:150]] + [vectors[0] + r.normal(size=16) * 0.03 for _ in range(250)] + [vectors[7]] * 30
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 2), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, 1, "x"), (5001, [], 1, "x"), (5002, [0.0] * 16, 1, "x"), (5003, [1.0, None], 1, "x"), (5004, [1.0, float("nan")], 1, "x"),
             (5005, rows[0][1], None, "x"), (5006, [3.0], 1, "x"), (5007, [5.0], 1, "x"), (5008, [float("inf"), 1.0], 1, "x")]
    found = sorted(tuple(x) for x in vectorgraph.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    true = by_pairs(rows)
    assert [f[0] for f in found] == [t[0] for t in true]
    assert all(f[1] <= t[1] for f, t in zip(found, true))
    assert sum(f[1] for f in found) >= 0.95 * sum(t[1] for t in true)
    assert sum(f == t for f, t in zip(found, true)) >= 0.95 * len(rows)
    assert found[-9:] == true[-9:]


def test_no_rows(spark):
    assert vectorgraph.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_link_missed_in_one_shard_counts_from_another(spark, monkeypatch):
    monkeypatch.setattr(vectorgraph, "SHARD", 60)
    r = np.random.default_rng(8)
    vectors = [r.normal(size=16) for _ in range(150)]
    vectors += [v + r.normal(size=16) * 0.02 for v in vectors]
    nodes = vectorgraph.nodes_of(spark.createDataFrame([(i, [float(x) for x in v], 1, "x") for i, v in enumerate(vectors)], SCHEMA))
    placed = vectorgraph.sharded(nodes, 300, 3)
    several = placed.where("size(shards) > 1").select("node").distinct().count()  # a node that is linked to its pivot needs one only
    assert several >= 200
    # the search of every node's first shard finds nothing
    later = placed.where("shard <> shards[0]")
    found = {x["node"]: x["n"] for x in vectorgraph.found_links(later).groupBy("node").agg({"links": "sum"}).toDF("node", "n").collect()}
    assert several - 10 <= len(found) <= several and set(found.values()) == {1}


def test_compares_all_pairs_if_the_search_misses_small_groups(spark, monkeypatch):
    monkeypatch.setattr(vectorgraph, "AUDITED", 10)
    r = np.random.default_rng(9)
    hot, vectors = r.normal(size=16), [r.normal(size=16) for _ in range(150)]
    vectors += [v + r.normal(size=16) * 0.02 for v in vectors[:60]] + [hot + r.normal(size=16) * 0.02 for _ in range(80)]
    rows = [(i, [float(np.float32(x)) for x in v], 1, "x") for i, v in enumerate(vectors)]
    search = vectorgraph.found_links
    monkeypatch.setattr(vectorgraph, "found_links", lambda placed: vectorgraph.per_node(search(placed)).where("links > 5").selectExpr("node", "links", "node AS root"))
    found = vectorgraph.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(x) for x in found) == by_pairs(rows)


def test_search_needs_no_links_to_be_judged(spark, monkeypatch):
    """A table without near duplicates never falls back to all pairs, and the search finds nearly all links of planted ones."""
    compared = []
    whole = vectorgraph.all_pairs
    monkeypatch.setattr(vectorgraph, "all_pairs", lambda nodes, asked: compared.append(asked.count()) or whole(nodes, asked))
    r = np.random.default_rng(3)
    vectors = r.normal(size=(4000, 32))
    planted = vectors[:100] + r.normal(size=(100, 32)) * 0.1
    for rows, links in ((vectors, 0), (np.concatenate([vectors, planted]), 200)):
        table = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(rows.tolist())], SCHEMA)
        assert 0.95 * links <= vectorgraph.near_duplicates(table).groupBy().sum("n_links").first()[0] <= links
    assert len(compared) == 2 and max(compared) < 400
