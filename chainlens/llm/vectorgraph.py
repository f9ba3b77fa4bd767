"""Near-duplicate vectors by a pruned neighbour graph.

Only vectors with the same label (and length) are compared.  Equal vectors are
one node.  A hashed sample of nodes, thinned where they lie close together, serves
as pivots, and every node joins the shards of its nearest pivots, so shards
overlap.  A shard of more than ``BLOCK`` nodes is dealt to pivots of its own.  Each
shard builds a graph in which robust pruning keeps few, well-spread neighbours,
and the lists that a node got in its shards are joined.  Search walks greedily
from the shard's medoid to the query and then widens as long as neighbours stay
within range.  Every link is verified in double precision, counts if any shard
finds it, and counts once.

A shard stays large only if its nodes lie around one pivot.  The lists of links in
such a dense group would grow with its square, so it is cut into blocks that are
compared pair by pair, and tasks return counts and one link per node to the root
of its group.

Recall is measured with probes: made-up vectors just within range of sampled
nodes, which go through shards, graph and search like all others and leave no
trace in the result.  Comparing them with all nodes gives their true links, which
takes work in proportion to the table, also where it has no near duplicates.  If
the search finds too small a share of an average probe's links, it is repeated
with more overlap; only if that fails too, all pairs of a label are compared.

A vector that is null, zero, or holds a null or a value that is not finite, or
whose label is null, links with nothing.  Copies of a vector link to each other.
Rows without an id keep a null group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from chainlens.llm.components import components
from chainlens.llm.tables import read_table
from chainlens.session import written

COSINE = 0.98
#: Mean nodes of a shard, and the most pivots of all, which are sent to every task; larger shards are then split by about ``SPLIT`` pivots.
SHARD, MOST_PIVOTS, SPLIT = 500, 16_384, 64
#: Pivots are further apart than this cosine.
APART = 0.9
#: Nodes of one graph, and rows of queries that search it at once.
BLOCK = 1500
#: Neighbours kept by pruning, its slack, the nearest nodes it chooses from, and the width of the greedy search.
DEGREE, SLACK, POOL, BEAM = 16, 1.2, 64, 12
#: Probes that are checked by brute force, the share of a probe's links to be found, and the overlaps tried in turn.
AUDITED, RECALL, OVERLAPS = 256, 0.97, (3, 6, 12)
#: Probes have the number of their node plus this, and a cosine of ``PROBED`` to it.
PROBE, PROBED = 1 << 62, 0.984
NO_SHARD = np.iinfo(np.int64).min


def pruned(near: np.ndarray, sims: np.ndarray, degree: int) -> np.ndarray:
    """Keep up to ``degree`` of each row's candidates (nearest first): none that a kept one covers; -1 fills up."""
    n = len(near)
    rows, kept = np.arange(n), np.full((n, degree), -1)
    own = 1 - np.take_along_axis(sims, near, 1)
    alive = near != rows[:, None]
    for k in range(degree):
        first = alive.argmax(1)
        some = alive[rows, first]
        if not some.any():
            break
        chosen = near[rows, first]
        kept[some, k] = chosen[some]
        alive[rows, first] = False
        alive &= ~(SLACK**2 * (1 - sims[chosen[:, None], near]) <= own) | ~some[:, None]
    return kept


def build(vectors: np.ndarray) -> np.ndarray:
    """Neighbour lists (-1 fills up) of unit vectors: pruned, then made mutual."""
    sims = vectors @ vectors.T
    n, pool = len(vectors), min(len(vectors), POOL)
    near = np.argpartition(-sims, pool - 1, 1)[:, :pool]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, 1), 1, kind="stable"), 1)
    far = np.random.default_rng(1).integers(0, n, (n, 4))  # a few long edges keep the graph in one piece
    out = np.concatenate([pruned(near, sims, DEGREE), far, near[:, 1:3]], 1)
    a, b = np.repeat(np.arange(n), out.shape[1]), out.ravel()
    a, b = a[(b >= 0) & (a != b)], b[(b >= 0) & (a != b)]
    pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
    a, b = pairs // n, pairs % n
    order = np.lexsort((-sims[a, b], a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    lists = np.full((n, 3 * DEGREE), -1)
    few = place < 3 * DEGREE
    lists[a[few], place[few]] = b[few]
    return lists


def search(vectors: np.ndarray, lists: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of about ``least`` or more that a walk over the graph reaches."""
    n, q = len(vectors), len(queries)
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True  # stands for no neighbour
    start = int((vectors @ vectors.mean(0)).argmax())
    lists, rows = np.where(lists < 0, n, lists), np.arange(q)
    beam, sims, open_ = np.full((q, BEAM), start), np.full((q, BEAM), -2.0), np.zeros((q, BEAM), bool)
    sims[:, 0], open_[:, 0], seen[:, start] = queries @ vectors[start], True, True
    padded = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    while len(active := rows[open_.any(1)]):
        best = np.where(open_[active], sims[active], -3).argmax(1)
        open_[active, best] = False
        around = lists[beam[active, best]]
        new = ~seen[active[:, None], around]
        seen[active[:, None], around] = True
        found = np.where(new, np.einsum("qd,qkd->qk", queries[active], padded[around]), -2.0)
        every, score = np.concatenate([beam[active], around], 1), np.concatenate([sims[active], found], 1)
        state = np.concatenate([open_[active], new], 1)
        top = np.argsort(-score, 1, kind="stable")[:, :BEAM]
        beam[active], sims[active], open_[active] = (np.take_along_axis(x, top, 1) for x in (every, score, state))
    # widen: neighbours of nodes in range, while there are new ones in range
    reached = np.zeros((q, n + 1), bool)
    hit = sims >= least
    reached[np.nonzero(hit)[0], beam[hit]] = True
    front_q, front = np.nonzero(reached)
    while len(front):
        next_q, following = [], []
        for at in range(0, len(front), 20_000):
            around = lists[front[at : at + 20_000]]
            who = np.repeat(front_q[at : at + 20_000], around.shape[1])
            around = around.ravel()
            new = ~reached[who, around] & (around < n)
            codes = np.unique(who[new] * (n + 1) + around[new])
            who, around = codes // (n + 1), codes % (n + 1)
            within = np.einsum("kd,kd->k", queries[who], vectors[around]) >= least
            reached[who[within], around[within]] = True
            next_q.append(who[within])
            following.append(around[within])
        front_q, front = np.concatenate(next_q), np.concatenate(following)
    return np.nonzero(reached[:, :n])


def unit(column: pd.Series) -> np.ndarray:
    """Rows as vectors of length 1, in double precision."""
    rows = np.stack(column.to_numpy()).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1, the smallest node that links (a, b) join them to."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def real(ours: np.ndarray, theirs: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (a, b) without probes, which join no groups."""
    good = (ours[a] < PROBE) & (theirs[b] < PROBE)
    return a[good], b[good]


def nodes_of(vectors: DataFrame) -> DataFrame:
    """Different comparable vectors: ``node``, ``grp`` (label and length), ``vec``, ``copies``, and the smallest id."""
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(usable).groupBy("label", F.col("embedding").alias("vec")).agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    return written(rows.withColumn("grp", F.xxhash64("label", F.size("vec"))).withColumn("node", F.monotonically_increasing_id()), "vectors")


def apart(centres: np.ndarray) -> np.ndarray:
    """Places of unit vectors that are no closer than ``APART`` to one kept before them."""
    kept = np.zeros(0, np.int64)
    for at in range(0, len(centres), 512):
        own = np.arange(at, min(at + 512, len(centres)))
        own = own[~(centres[own] @ centres[kept].T > APART).any(1)]
        close = centres[own] @ centres[own].T > APART
        good = np.zeros(len(own), bool)
        for i in range(len(own)):
            good[i] = not close[i, :i][good[:i]].any()
        kept = np.concatenate([kept, own[good]])
    return kept


def nearest(vectors: np.ndarray, centres: np.ndarray, many: int) -> list[np.ndarray]:
    """The places of the ``many`` centres nearest to each vector; only the nearest if it is near enough for a link."""
    sims = vectors @ centres.T
    order = np.argsort(-sims, 1, kind="stable")[:, :many]
    return [row[:1] if linked else row for row, linked in zip(order, sims.max(1) >= COSINE)]


def in_rows(lists: pd.Series) -> np.ndarray:
    """Lists of shards as rows of one width, filled up with ``NO_SHARD``."""
    found = np.full((len(lists), lists.str.len().max()), NO_SHARD)
    for row, own in zip(found, lists):
        row[: len(own)] = own
    return found


def sampled(nodes: DataFrame, share: Column | float, seed: int) -> DataFrame:
    """A hashed ``share`` of the nodes, the same in each run."""
    return nodes.where(F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(1 << 30)) < share * F.lit(1 << 30))


def sharded(nodes: DataFrame, total: int, overlap: int) -> DataFrame:
    """Nodes once for each of their shards, with the list of all their shards and the number of blocks in each."""
    chosen = sampled(nodes.where(F.col("node") < PROBE), min(overlap / SHARD, MOST_PIVOTS / max(1, total)), 3)
    pivots: dict[int, list] = {}
    for r in chosen.select("grp", "node", "vec").orderBy("node").collect():  # about MOST_PIVOTS rows at most
        pivots.setdefault(r["grp"], []).append((r["node"], r["vec"]))
    tables = {}
    for grp, found in pivots.items():
        centres = unit(pd.Series([np.array(p[1]) for p in found]))
        kept = apart(centres)
        tables[grp] = np.array([p[0] for p in found])[kept], centres[kept]
    sent = nodes.sparkSession.sparkContext.broadcast(tables)

    def assign(batches):
        for batch in batches:
            shards = [[min(g, ~g)] for g in batch["grp"].tolist()]  # without pivots, a group is one shard; pivots are not negative
            for grp, places in batch.groupby("grp").indices.items():
                if grp in sent.value:
                    ids, centres = sent.value[grp]
                    for place, near in zip(places, nearest(unit(batch["vec"].iloc[places]), centres, overlap)):
                        shards[place] = ids[near].tolist()
            yield batch[["grp", "node", "vec", "copies"]].assign(shard=shards)

    placed = nodes.mapInPandas(assign, "grp long, node long, vec array<float>, copies long, shard array<long>")
    placed = written(placed.withColumn("shard", F.explode("shard")).withColumn("dense", F.lit(False)), "shards")
    many = 2
    while (sized := in_blocks(placed)).where("blocks > 1 AND NOT dense").limit(1).count():
        placed, many = written(split(sized, many), "shards"), 1  # later splits only part shards, so their nodes don't multiply
    shards = placed.groupBy("node").agg(F.array_sort(F.collect_list("shard")).alias("shards"))
    return written(in_blocks(placed.join(shards, "node")).drop("dense"), "sharded")


def split(placed: DataFrame, many: int) -> DataFrame:
    """Deal nodes of shards of several blocks to their ``many`` nearest pivots of that shard; ``dense`` marks shards with only one."""
    done, large = placed.where("blocks = 1 OR dense"), placed.where("blocks > 1 AND NOT dense")
    rows = large.withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("pivot", F.lit(False))
    chosen = sampled(large.where(F.col("node") < PROBE), F.lit(SPLIT / BLOCK) / (F.col("blocks") - 0.5), 7)
    chosen = chosen.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("pivot", F.lit(True))

    def deal(part: pd.DataFrame) -> pd.DataFrame:
        own, pivots = part[~part["pivot"]], part[part["pivot"]].sort_values("node")
        centres = unit(pivots["vec"]) if len(pivots) else np.zeros((0, 1))
        kept = apart(centres)
        own = own[["grp", "node", "vec", "copies", "shard"]].assign(dense=len(kept) < 2)
        if len(kept) < 2 or not len(own):
            return own
        near = nearest(unit(own["vec"]), centres[kept], min(many, len(kept) // 2))
        names = (pivots["node"].to_numpy()[kept] * 0x5851F42D4C957F2D + own["shard"].iat[0] * 31) & (PROBE - 1)
        return own.loc[own.index.repeat([len(x) for x in near])].assign(shard=names[np.concatenate(near)])

    dealt = rows.unionByName(chosen).groupBy("grp", "shard", "part").applyInPandas(
        deal, "grp long, node long, vec array<float>, copies long, shard long, dense boolean")
    return done.select(dealt.columns).unionByName(dealt)


def in_blocks(placed: DataFrame) -> DataFrame:
    """``placed`` with the number of ``blocks`` of each shard."""
    sizes = placed.groupBy("grp", "shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return placed.join(sizes, ["grp", "shard"])


def graph(placed: DataFrame) -> DataFrame:
    """``node`` and ``around``: its neighbours in the graphs of all its shards, joined."""

    def lists(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["node"].to_numpy()
        return pd.DataFrame({"node": ids, "near": [ids[x[x >= 0]] for x in build(unit(rows["vec"]))]})

    built = placed.groupBy("grp", "shard").applyInPandas(lists, "node long, near array<long>")
    return built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("around"))  # one list per shard of the node


def shared_shards(ours: np.ndarray, theirs: np.ndarray, large: np.ndarray) -> np.ndarray:
    """For rows of shards, which of ``ours`` are large and also in ``theirs``."""
    return (ours[:, :, None] == theirs[:, None, :]).any(2) & np.isin(ours, large)


def walked_links(placed: DataFrame, around: DataFrame, large: np.ndarray) -> DataFrame:
    """Per node and shard: the nodes ``near`` it that a walk over the graph finds, their ``copies``, and ``root`` (a node of its group).

    Pairs that share a large shard are left to ``compared_links``.
    """

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        ids, n = rows["node"].to_numpy(), len(rows)
        ends = np.concatenate(rows["around"].to_numpy()).astype(np.int64)
        counts = rows["around"].str.len().to_numpy()
        at = np.minimum(np.searchsorted(ids, ends), n - 1)
        lists = np.full((n, max(1, counts.max())), -1)
        lists[np.repeat(np.arange(n), counts), np.arange(len(ends)) - np.repeat(np.cumsum(counts) - counts, counts)] = np.where(ids[at] == ends, at, -1)
        vectors, shards = unit(rows["vec"]), in_rows(rows["shards"])
        single = vectors.astype(np.float32)
        q, v = search(single, lists, single, COSINE - 1e-4)
        good = np.zeros(len(q), bool)
        for s in range(0, len(q), 50_000):
            a, b = q[s : s + 50_000], v[s : s + 50_000]
            good[s : s + 50_000] = (a != b) & (np.einsum("kd,kd->k", vectors[a], vectors[b]) >= COSINE) & ~shared_shards(shards[a], shards[b], large).any(1)
        q, v = q[good], v[good]
        q, v = np.divmod(np.unique(np.concatenate([q * n + v, v * n + q])), n)  # a link found from one end holds for both
        some, first = np.unique(q, return_index=True)
        near, copies = (pd.Series(np.split(x[v], first[1:]) if len(q) else [], dtype=object) for x in (ids, rows["copies"].to_numpy()))
        return pd.DataFrame({"node": ids[some], "near": near, "copies": copies, "root": ids[roots(n, *real(ids, ids, q, v))][some]})

    return placed.join(around, "node").groupBy("grp", "shard").applyInPandas(links, "node long, near array<long>, copies array<long>, root long")


def compared_links(placed: DataFrame, asked: DataFrame, large: np.ndarray) -> DataFrame:
    """Per node of ``asked`` and block of ``placed``: ``links`` (vectors it links to there) and ``root`` (a node of its group), from all pairs.

    Two nodes that share several large shards are counted in the first of them.
    """
    columns = ["grp", "shard", "node", "vec", "copies", "shards"]
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    sides = [x.select(*columns, "blocks", block.alias("block")) for x in (placed, asked)]
    sizes = [x.groupBy("grp", "shard").agg(F.max("blocks").alias("others")) for x in sides]
    every = F.explode(F.sequence(F.lit(0), F.col("others") - 1))
    data = sides[0].join(sizes[1], ["grp", "shard"]).select(*columns, F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("data"))
    queries = sides[1].join(sizes[0], ["grp", "shard"]).select(*columns, every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("data"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        own, wanted = rows[rows["data"]], rows[~rows["data"]]
        if not len(own) or not len(wanted):
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        ids, asked_ids = own["node"].to_numpy(), wanted["node"].to_numpy()
        q, v = np.nonzero((unit(wanted["vec"]) @ unit(own["vec"]).T >= COSINE) & (asked_ids[:, None] != ids))
        ours, theirs, shard = in_rows(wanted["shards"]), in_rows(own["shards"]), int(rows["shard"].iat[0])
        good = np.zeros(len(q), bool)
        for s in range(0, len(q), 50_000):
            a, b = q[s : s + 50_000], v[s : s + 50_000]
            good[s : s + 50_000] = ours[a, shared_shards(ours[a], theirs[b], large).argmax(1)] == shard
        q, v = q[good], v[good]
        nodes = np.unique(np.concatenate([ids, asked_ids]))
        a, b = real(asked_ids, ids, q, v)
        root = nodes[roots(len(nodes), np.searchsorted(nodes, asked_ids[a]), np.searchsorted(nodes, ids[b]))]
        total = np.zeros(len(nodes), np.int64)
        np.add.at(total, np.searchsorted(nodes, asked_ids[q]), own["copies"].to_numpy()[v])
        some = (total > 0) | (root != nodes)
        return pd.DataFrame({"node": nodes[some], "links": total[some], "root": root[some]})

    return data.unionByName(queries).groupBy("grp", "shard", "i", "j").applyInPandas(links, "node long, links long, root long")


@F.pandas_udf(LongType())
def copies_once(near: pd.Series, copies: pd.Series) -> pd.Series:
    """Sum of ``copies`` over the different nodes of ``near``."""
    return pd.Series([int(c[np.unique(n, return_index=True)[1]].sum()) for n, c in zip(near, copies)], dtype="int64")


def found_links(placed: DataFrame) -> DataFrame:
    """``node``, ``links`` and ``root``, in one or more rows per node: each link that any shard finds, once."""
    large = np.array([r[0] for r in placed.where("blocks > 1").select("shard").distinct().collect()], np.int64)
    small, dense = placed.where("blocks = 1"), placed.where("blocks > 1")
    walked = written(walked_links(small, graph(small), large), "walked-links")
    lists = walked.groupBy("node").agg(F.collect_list(F.struct("near", "copies")).alias("all"))  # one list per shard of the node
    once = lists.select("node", copies_once(F.flatten("all.near"), F.flatten("all.copies")).alias("links"), F.col("node").alias("root"))
    return once.unionByName(walked.select("node", F.lit(0).cast("long").alias("links"), "root")).unionByName(compared_links(dense, dense, large))


def all_pairs(nodes: DataFrame, asked: DataFrame) -> DataFrame:
    """Links as in ``compared_links`` of the nodes ``asked``, each compared with all ``nodes`` of its group."""
    sides = [in_blocks(x.withColumn("shard", F.lit(-1).cast("long")).withColumn("shards", F.array("shard"))) for x in (nodes, asked)]
    return written(compared_links(*sides, np.array([-1])), "compared-links")


def per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("links").alias("links")).where("links > 0")


def probes(nodes: DataFrame, total: int) -> DataFrame:
    """Made-up nodes without copies, each at a cosine of ``PROBED`` to one of about ``AUDITED`` sampled nodes."""

    def moved(batches):
        for batch in batches:
            if len(batch):
                found = []
                for node, vec in zip(batch["node"], batch["vec"]):
                    own = unit(pd.Series([vec]))[0]
                    side = np.random.default_rng(node).normal(size=len(own))
                    side -= (side @ own) * own
                    found.append(PROBED * own + (1 - PROBED**2) ** 0.5 * side / max(np.linalg.norm(side), 1e-9))
                yield batch.assign(node=batch["node"] + PROBE, vec=found, copies=0)

    picked = sampled(nodes.where(F.size("vec") > 1), min(1.0, AUDITED / max(1, total)), 5)
    return written(picked.select("grp", "node", "vec", "copies").mapInPandas(moved, "grp long, node long, vec array<float>, copies long"), "probes")


def recall(true: DataFrame, links: DataFrame) -> float:
    """Mean share of the ``true`` links of a probe that ``links`` has; 1 without probes."""
    both = per_node(true.where(F.col("node") >= PROBE)).withColumnRenamed("links", "true").join(per_node(links), "node", "left")
    found = both.agg(F.avg(F.coalesce("links", F.lit(0)) / F.col("true"))).first()[0]
    return 1.0 if found is None else found


def links_of(nodes: DataFrame) -> DataFrame:
    """``node``, ``links`` and ``root``, in one or more rows per node."""
    total, nodes = nodes.count(), nodes.select("grp", "node", "vec", "copies")
    asked = probes(nodes, total)
    true = all_pairs(nodes, asked)
    for overlap in OVERLAPS:
        links = written(found_links(sharded(nodes.unionByName(asked), total, overlap)), "vector-links")
        if recall(true, links) >= RECALL:
            return links.where(F.col("node") < PROBE)
    return all_pairs(nodes, nodes)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` (smallest id reachable by links) for every row of ``vectors``."""
    nodes = nodes_of(vectors)
    links = links_of(nodes)
    counted = per_node(links)
    group = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    full = nodes.join(counted, "node", "left").join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = full.groupBy("component").agg(F.min("first").alias("component_id"))
    known = full.join(least, "component").select(
        F.col("label").alias("_l"), F.col("vec").alias("_v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    rows = vectors.select("vec_id", "label", "embedding")
    joined = rows.join(known, (F.col("label") == F.col("_l")) & (F.col("embedding") == F.col("_v")), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near duplicates, its group, and whether it stands for the group."""
    return near_duplicates(read_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
