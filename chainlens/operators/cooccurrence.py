"""Item co-occurrence counts over baskets.

Baskets are short beside the catalogue, so each one lists its own pairs from its
sorted items, and a partial aggregation counts them before the shuffle.  A
basket holds each item once; its pairs are bounded by the catalogue (products),
a small fixed dimension, however many rows the basket has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cooccurrence(memberships: DataFrame, basket: list[str], item: str) -> DataFrame:
    """(item_a, item_b, both, baskets_a, baskets_b) for item_a < item_b appearing together at least once.

    ``memberships`` has one row per basket and item (duplicates are ignored).
    """
    held = memberships.select(*basket, item).where(F.col(item).isNotNull()).distinct()
    sets = held.groupBy(*basket).agg(F.sort_array(F.collect_list(item)).alias("_items")).where(F.size("_items") > 1)
    first = sets.select(F.posexplode("_items").alias("_at", "item_a"), "_items")
    rest = F.slice("_items", F.col("_at") + 2, F.size("_items"))
    both = first.select("item_a", F.explode(rest).alias("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("both"))
    alone = held.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    for side in ("a", "b"):
        both = both.join(alone.select(F.col(item).alias(f"item_{side}"), F.col("_n").alias(f"baskets_{side}")), f"item_{side}")
    return both.select("item_a", "item_b", "both", "baskets_a", "baskets_b")
