"""Current versions of re-sent rows.

Facts arrive more than once: orders first as Pending and later resolved,
snapshots re-sent with corrected stock.  The row with the greatest ``load_ts``
per natural key is the current state.  Picking it is one aggregation with
map-side partial aggregation, not a row-number window, so a key that carries
many versions never forces all of them into one sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_KEY = ("order_id",)
SNAPSHOT_KEY = ("depot_id", "product_id", "date_id")


def latest_by(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ("load_ts",)) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (ties must be copies).

    Every column is an aggregate of its own, so columns that the caller does not
    use are neither read nor shuffled.
    """
    newest = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    rest = [F.max_by(c, newest).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*rest).select(*df.columns)


def current_orders(orders: DataFrame) -> DataFrame:
    """Per order_id, the row with the latest load_ts."""
    return latest_by(orders, ORDER_KEY)


def current_snapshots(inventory: DataFrame) -> DataFrame:
    """Per (depot_id, product_id, date_id), the snapshot with the latest load_ts."""
    return latest_by(inventory, SNAPSHOT_KEY)
