"""Near-duplicate texts by SimHash fingerprints within a few differing bits.

Search follows the generalised pigeonhole principle.  The 64 bits are grouped
into partitions so that correlated bits stay together.  If each partition i may
differ in t_i bits, and the sum of (t_i + 1) is the distance plus one, then two
fingerprints within the distance must agree within t_i in some partition.  A
dynamic program picks the thresholds with the least estimated work, from
candidate counts in a sample of fingerprints; the sample only steers the cost,
never the result.  Equal fingerprints are one row throughout.

Rows meet by partition value.  Large buckets are cut into blocks that are
compared pair by pair in separate tasks, and a task returns a spanning forest of
the links it verified, not every pair.

Null and empty texts have the fingerprint zero and are linked like any other;
repeated rows share a fingerprint and so a group.  Rows without an id get a
fingerprint and take no part in ids of groups.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.components import components
from chainlens.llm.tables import read_table, text_bytes
from chainlens.session import written

SHINGLE, SEED, DISTANCE = 4, 42, 4
#: Fingerprints that steer the choice of partitions.
SAMPLE = 3000
#: Rows that are compared at once; larger buckets are cut into blocks of about this size.
BLOCK = 1024


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The majority of each bit over the hashes of all shingles, repeats included."""
    words = text.lower().split()  # bytes lower only A-Z and split at ASCII white space
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1).tolist()
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprints as signed 64-bit numbers; null counts as empty."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


class Part(NamedTuple):
    """Some bits, and in how many of them near fingerprints may differ."""

    bits: tuple[int, ...]
    radius: int


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in groups of equal size: each group starts with a free bit and takes those that go with it most."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(0)
    cov = centred.T @ centred
    scale = np.sqrt(np.diag(cov)) + 1e-9
    related, free, groups = np.abs(cov / scale[:, None] / scale), list(range(64)), []
    for left in range(parts, 0, -1):
        group = [free.pop(0)]
        while len(group) < 64 // parts + (left <= 64 % parts) and free:
            group.append(free.pop(int(related[np.ix_(group, free)].mean(0).argmax())))
        groups.append(group)
    return groups


def thresholds(sample: np.ndarray, n: int, distance: int, groups: list[list[int]]) -> tuple[float, list[int]]:
    """Radii with the least estimated work for ``n`` fingerprints, and that work.

    A radius of -1 leaves a partition out.  Work is the rows sent to buckets,
    each as dear as some hundred comparisons, and the expected comparisons.
    """
    pairs = max(1, len(sample) * (len(sample) - 1) // 2)
    table = {0: (0.0, [])}
    for group in groups:
        mask = np.uint64(sum(1 << b for b in group))
        near = np.zeros(65)
        for i in range(0, len(sample), 500):
            near += np.bincount(np.bitwise_count((sample[i : i + 500, None] ^ sample[None]) & mask).ravel(), minlength=65)
        near[0] -= len(sample)
        within = np.maximum(np.cumsum(near) / 2 / pairs, 2.0 ** -len(group))
        step = {}
        for used, (cost, radii) in table.items():
            for radius in range(-1, distance - used + 1):
                values, own = 1, 0.0
                if radius >= 0:
                    values = sum(math.comb(len(group), k) for k in range(radius + 1))
                    own = 100.0 * n * (values + (radius > 0)) + float(n) ** 2 * within[radius]
                key = used + radius + 1
                if key <= distance + 1 and (key not in step or cost + own < step[key][0]):
                    step[key] = (cost + own, [*radii, radius])
        table = step
    return table.get(distance + 1, (np.inf, []))


def plan(sample: np.ndarray, n: int, distance: int) -> list[Part]:
    """Partitions and radii for ``n`` fingerprints."""
    if len(sample) < 2:
        return []
    best = (np.inf, [])
    for parts in range(2, distance + 2):
        groups = correlated_parts(sample, parts)
        cost, radii = thresholds(sample, n, distance, groups)
        if cost < best[0]:
            best = (cost, [Part(tuple(g), r) for g, r in zip(groups, radii) if r >= 0])
    return best[1]


def bucket_keys(prints: np.ndarray, parts: list[Part]) -> tuple[np.ndarray, np.ndarray]:
    """Index into ``prints`` and bucket of every row to send.

    A fingerprint goes to its own value in each partition.  Where a partition
    may differ, it also visits the values around it.
    """
    rows, keys = [], []
    for i, (bits, radius) in enumerate(parts):
        mask = np.uint64(sum(1 << b for b in bits))
        for k in range(radius + 1):
            for flip in itertools.combinations(bits, k):
                value = (prints & mask) ^ np.uint64(sum(1 << b for b in flip))
                rows.append(np.arange(len(prints)))
                # a multiplicative mix keeps buckets of different partitions apart
                keys.append((value * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64((i + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1))
    return np.concatenate(rows), np.concatenate(keys)


def forest(prints: np.ndarray, other: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links of a spanning forest of ``prints`` and ``other``, for the pairs between them within ``distance``.

    Every fingerprint still free looks at all others at once; each node is
    reached once, so there are fewer links than fingerprints.
    """
    same = prints is other
    every = prints if same else np.unique(np.concatenate([prints, other]))
    left, right = (None, None) if same else (np.isin(every, prints), np.isin(every, other))
    free, links = np.ones(len(every), bool), []
    near = np.bitwise_count(every[:, None] ^ every[None]) <= distance
    if not same:
        near &= (left[:, None] & right[None]) | (right[:, None] & left[None])
    np.fill_diagonal(near, False)
    for seed in np.flatnonzero(near.any(1)).tolist():
        stack = [seed] if free[seed] else []
        free[seed] = False
        while stack:
            at = stack.pop()
            found = np.flatnonzero(near[at] & free)
            free[found] = False
            links += [(int(every[at]), int(every[j])) for j in found]
            stack += found.tolist()
    return links


def small_buckets(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within ``distance`` among rows of the same key; rows are sorted by key and each has few fellows."""
    a, b = [], []
    shift, alive = 1, np.arange(len(keys) - 1)
    while len(alive):
        alive = alive[alive + shift < len(keys)]
        alive = alive[keys[alive] == keys[alive + shift]]
        hit = alive[np.bitwise_count(prints[alive] ^ prints[alive + shift]) <= distance]
        a.append(prints[hit])
        b.append(prints[hit + shift])
        shift += 1
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def verified_links(distance: int):
    """A task's work: rows sorted by bucket and block pair come in, links between near fingerprints go out."""

    def links(batches):
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = batch if held is None else pd.concat([held, batch], ignore_index=True)
                last = held[["key", "pair"]].iloc[-1]
                whole = ((held["key"] != last["key"]) | (held["pair"] != last["pair"])).to_numpy()
                if not whole.any():
                    continue
                ready, held = held[whole], held[~whole]
            elif held is None:
                return
            else:
                ready = held
            prints = ready["print"].to_numpy().view(np.uint64)
            new = np.ones(len(ready), bool)
            new[1:] = (np.diff(ready["key"].to_numpy()) != 0) | (np.diff(ready["pair"].to_numpy()) != 0)
            group, sizes = np.cumsum(new) - 1, np.diff(np.append(np.flatnonzero(new), len(ready)))
            few = (sizes < 64)[group]
            a, b = small_buckets(group[few], prints[few], distance)
            a, b = [a], [b]
            side, starts = ready["side"].to_numpy(), np.flatnonzero(new)
            for s, size in zip(starts[sizes >= 64].tolist(), sizes[sizes >= 64].tolist()):
                own, sides = np.unique(prints[s : s + size]), side[s : s + size]
                if sides.any():
                    found = forest(np.unique(prints[s : s + size][~sides]), np.unique(prints[s : s + size][sides]), distance)
                else:
                    found = forest(own, own, distance)
                if found:
                    pairs = np.array(found, np.uint64)
                    a.append(pairs[:, 0])
                    b.append(pairs[:, 1])
            a, b = np.concatenate(a), np.concatenate(b)
            some = a != b
            yield pd.DataFrame({"a": a[some].view(np.int64), "b": b[some].view(np.int64)})

    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance``: ``prints`` has different values in ``print``."""
    sample = prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE).collect()
    if len(sample) < 2:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    parts = plan(np.array([r[0] for r in sample], np.int64).view(np.uint64), prints.count(), distance)

    def keyed(batches):
        for batch in batches:
            for at in range(0, len(batch), 20_000):
                own = batch["print"].to_numpy()[at : at + 20_000]
                rows, keys = bucket_keys(own.view(np.uint64), parts)
                yield pd.DataFrame({"key": keys.view(np.int64), "print": own[rows]})

    rows = prints.select("print").mapInPandas(keyed, "key long, print long")
    # buckets of over BLOCK rows are cut into blocks, and each pair of blocks is a group of its own
    large = rows.groupBy("key").count().where(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    dealt = rows.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("key", "print", (F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other")).alias("pair"), (F.col("own") > F.col("other")).alias("side"))
    grouped = dealt.repartition("key", "pair").sortWithinPartitions("key", "pair")
    return grouped.mapInPandas(verified_links(distance), "a long, b long")


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """For every different ``print``: its smallest id ``first``, ``component_id``, and the print ``kept`` for the group.

    ``prints`` has one row per document.  The kept print is that of the smallest
    id, or the smallest print where no document of the group has an id.
    """
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    group = components(near_links(distinct, distance)).toDF("print", "root")
    rooted = distinct.join(group, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = F.min(F.struct(F.col("first").isNull().alias("none"), "first", "print")).alias("least")
    groups = rooted.groupBy("root").agg(least).select("root", F.col("least.first").alias("component_id"), F.col("least.print").alias("kept"))
    return rooted.join(groups, "root").select("print", "first", "component_id", "kept")


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` (the smallest id of the group) for every document."""
    prints = written(documents.select("doc_id", fingerprints(text_bytes(), shingle).alias("print")), "fingerprints")
    return prints.join(fingerprint_groups(prints, distance).select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def one_of_each_group(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near duplicates: from each group, the one with the smallest id, once.

    Fingerprints are computed once and stored with the texts.  Texts then move a
    single time, by fingerprint and id, so a large group of copies is spread out.
    """
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    own = written(documents.withColumns({"_print": fingerprints(text_bytes(), shingle), "_id": id_text}), "fingerprints")
    groups = fingerprint_groups(own.select("doc_id", F.col("_print").alias("print")), distance).where(F.col("print") == F.col("kept"))
    kept = groups.select(F.col("print").alias("_print"), F.coalesce(F.col("first").cast("string"), F.lit("")).alias("_id"))
    return own.join(kept, ["_print", "_id"]).dropDuplicates(["_print", "_id"]).select(documents.columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
