"""Connected components of a large sparse graph by repeated contraction.

Each round every node joins the neighbour (or itself) that comes first in a
hashed order, links are renamed to those choices, and links inside a node
vanish.  The hashed order makes a constant share of the remaining nodes vanish
per round in any graph, long chains included, so the rounds grow with the
logarithm of its size.  All rounds are grouped minimums and joins; a node with
very many links is aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that ``links`` (a, b: long) names."""
    edges = written(links.select("a", "b").where("a <> b").distinct(), "links")
    levels = []
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(levels))).alias("h"), F.col(c).alias("node"))  # noqa: E731, B023
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = both.groupBy("a").agg(F.min(order("b")).alias("to")).select(F.col("a").alias("node"), F.least("to", order("a"))["node"].alias("to"))
        chosen = written(chosen, "component-level")
        levels.append(chosen)
        start, end = chosen.toDF("a", "_a"), chosen.toDF("b", "_b")
        renamed = edges.join(start, "a").join(end, "b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
        edges = written(renamed.where("a <> b").distinct(), "links")
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    found = levels.pop()
    while levels:  # a node goes where its choice went in later rounds, if that took part in them
        later = found.toDF("to", "_root")
        found = levels.pop().join(later, "to", "left").select("node", F.coalesce("_root", "to").alias("to"))
    found = written(found, "component-roots")
    least = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(least, "to").select("node", "component")
