"""Mixing sources to target weights by fitting subset sums.

Each source has a budget of words.  A source whose budget is its size or more
gives all its documents once, or several times, and what remains is filled by a
subset: documents are counted by their exact length, most of the remainder is
taken in proportion to those counts, and a bounded knapsack solves the rest, so
the source meets its budget to the word wherever lengths allow it.  A hash of
the ids then says which documents of each length are taken.

Only counts are shuffled, never texts.  Null texts have no words, a null source
is a source of its own (the last), and a source without words has the target 0.
Repeated ids are separate rows with the same hash; ties go by the id, and among
equal rows it does not matter which is taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from chainlens.llm.tables import read_table
from chainlens.session import written

#: Weights of the sources in the order of their names, repeating; no document is used more often than ``MOST_COPIES``.
WEIGHTS, MOST_COPIES = (1, 2, 3), 3
#: Documents of a length are dealt to so many buckets by hash; only the bucket that holds the last one taken is ranked.
BUCKETS = 4096
#: Words that the knapsack distributes; the greedy part before it leaves no more unless lengths run out.
KNAPSACK_WORDS = 20_000
SEED = 11


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(groups: DataFrame, column: str, name: str) -> DataFrame:
    """Rows with their place (from 0) in the order of ``column``, nulls last, without a task that sees them all."""
    ordered = groups.orderBy(F.col(column).asc_nulls_last()).withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    ordered = written(ordered, name)
    sizes = sorted((r["_part"], r["n"]) for r in ordered.groupBy("_part").agg(F.count("*").alias("n")).collect())  # one row per partition
    before, total = {}, 0
    for part, n in sizes:
        before[part], total = total, total + n
    offset = F.create_map(*[x for p, n in before.items() for x in (F.lit(p), F.lit(n))]) if before else F.create_map(F.lit(0), F.lit(0))
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ordered.withColumn("place", offset[F.col("_part")] + in_part).drop("_part", "_row")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``size`` and ``target``: all words shared by weight, no source above ``most`` times its size.

    What capped sources cannot take goes to the others by weight, again and
    again until no target is above its cap.  Each pass is one aggregation.
    """
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.col("place") % len(weights)).cast("int")]
    table = numbered(sizes, "source", "source-sizes").select("source", "size", weight.alias("weight"), (F.col("size") * most).cast("double").alias("cap"))
    total = table.agg(F.sum("size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(share)
        r = table.agg(F.sum(F.when(full, F.col("cap"))).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count_if(full).alias("n")).first()
        if not r["open"] or r["n"] == capped:
            break
        share, capped = (total - (r["taken"] or 0.0)) / r["open"], r["n"]
    return table.select("source", "size", F.least("cap", F.col("weight") * F.lit(share)).alias("target"))


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each length to take so that their sum comes as near to ``budget`` from below as possible.

    Reachable sums are the bits of one integer; counts are split into powers of
    two, so a length of which there are many costs few steps.
    """
    reached, steps = 1, []
    full = (1 << (budget + 1)) - 1
    for i in np.argsort(-lengths).tolist():
        left, size, length = min(int(counts[i]), budget // int(lengths[i])), 1, int(lengths[i])
        while left > 0:
            size = min(size, left)
            steps.append((i, size, size * length, reached))
            reached |= (reached << (size * length)) & full
            left, size = left - size, 2 * size
        if reached >> budget & 1:
            break
    taken, at = np.zeros(len(lengths), np.int64), reached.bit_length() - 1
    for i, size, words, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += size
            at -= words
    return taken


def subset(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come near ``budget``."""
    total = int((lengths * counts).sum())
    budget = min(budget, total)
    if budget <= 0:
        return np.zeros(len(lengths), np.int64)
    aim = max(0, budget - KNAPSACK_WORDS // 2)
    taken = np.array([c * aim // total for c in counts.tolist()], np.int64)
    rest = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths).tolist():  # longest first, down to what the knapsack solves
        if rest <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (rest - KNAPSACK_WORDS // 2) // int(lengths[i]))
        if more > 0:
            taken[i] += more
            rest -= more * int(lengths[i])
    return taken + knapsack(lengths, counts - taken, rest)


def quotas(histogram: DataFrame) -> DataFrame:
    """``source``, ``size``, ``copies`` of every document, and ``extra``: documents of that size that are taken once more.

    ``histogram`` has source, size, n, and the source's total and target.  A
    source's rows are its different lengths, far fewer than its documents.
    """

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        total, target = int(rows["total"].iat[0]), float(rows["target"].iat[0])
        copies = int(target // total) if total else 0
        lengths, counts = rows["size"].to_numpy(), rows["n"].to_numpy()
        extra, some = np.zeros(len(rows), np.int64), lengths > 0
        extra[some] = subset(lengths[some], counts[some], round(target - copies * total))
        return pd.DataFrame({"source": rows["source"], "size": lengths, "copies": copies, "extra": extra})

    return histogram.groupBy("source").applyInPandas(plan, "source string, size bigint, copies bigint, extra bigint")


def mixture(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Every document with its size, its source's size and target, and ``times``: how often the mix uses it."""
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(BUCKETS)).cast("int")
    sized = written(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), bucket.alias("bucket")), "document-sizes")
    by_bucket = written(sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "size-counts")
    lengths = by_bucket.groupBy("source", "size").agg(F.sum("n").alias("n"))
    aims = written(targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size")), weights, most), "source-targets")
    aims = aims.select(F.col("source").alias("_s"), F.col("size").alias("total"), "target")
    same = F.col("source").eqNullSafe(F.col("_s"))
    planned = quotas(lengths.join(aims, same).drop("_s")).select(F.col("source").alias("_s"), F.col("size").alias("_z"), "copies", "extra")

    # how many of each bucket: buckets are used up in order, so at most one per length is used in part
    ahead = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("extra") - F.coalesce(F.sum("n").over(ahead), F.lit(0))
    per_bucket = by_bucket.join(planned, same & (F.col("size") == F.col("_z"))).select(
        F.col("source").alias("_s"), F.col("size").alias("_z"), F.col("bucket").alias("_b"), "copies", F.greatest(F.lit(0), F.least("n", left)).alias("some"), "n")
    joined = sized.join(per_bucket, same & (F.col("size") == F.col("_z")) & (F.col("bucket") == F.col("_b"))).drop("_s", "_z", "_b")
    rank = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("doc_id"))
    in_part = (F.col("some") > 0) & (F.col("some") < F.col("n"))
    whole = joined.where(~in_part).withColumn("times", F.col("copies") + (F.col("some") > 0).cast("long"))
    partly = joined.where(in_part).withColumn("times", F.col("copies") + (rank <= F.col("some")).cast("long"))
    columns = ["doc_id", "source", "size", "times"]
    return whole.select(columns).unionByName(partly.select(columns)).join(aims, same).drop("_s")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of all sources by weight takes from it."""
    mixed = mixture(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", F.col("total").alias("source_size"), "target", (F.col("size") * F.col("times")).alias("taken"))
