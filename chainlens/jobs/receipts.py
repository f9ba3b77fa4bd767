"""Three-way matching: purchase orders, the goods receipts booked for them, and the stock snapshots that counted those.

Receipts name their order; a receipt without one can't be matched and goes to a
table of its own.  Both facts are reduced to one row per order before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.versions import current_orders
from chainlens.session import scratch_path
from chainlens.sources.star import Star


def match_receipts(star: Star, unassigned: str) -> DataFrame:
    """One row per order found among orders or receipts; receipts without an order id are written to ``unassigned``.

    Counted units are those whose depot, product and snapshot date have a stock
    snapshot, in whatever version.
    """
    receipts = star.table("fact_goods_receipts").dropDuplicates(["receipt_id"])
    receipts.where("order_id IS NULL").write.mode("overwrite").parquet(unassigned)
    snapshots = star.inventory.select("depot_id", "product_id", F.col("date_id").alias("snapshot_date")).distinct().withColumn("_counted", F.lit(True))
    checked = receipts.where("order_id IS NOT NULL").join(snapshots, ["depot_id", "product_id", "snapshot_date"], "left")
    booked = checked.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("received_units").alias("receipt_units"), F.max("receipt_date").alias("last_receipt_date"),
        F.sum(F.when(F.col("_counted"), F.col("received_units"))).alias("counted_units"),
        F.max(F.when(F.col("_counted"), F.col("snapshot_date"))).alias("last_snapshot_date"),
    )
    orders = current_orders(star.orders.select("order_id", "load_ts", "ordered_qty", "received_qty")).drop("load_ts")
    units = F.coalesce("receipt_units", F.lit(0))
    return orders.join(booked, "order_id", "full").select(
        "order_id", "ordered_qty", "received_qty", F.coalesce("receipts", F.lit(0)).alias("receipts"), units.alias("receipt_units"),
        "last_receipt_date", F.coalesce("counted_units", F.lit(0)).alias("counted_units"), "last_snapshot_date",
        (units - F.coalesce("received_qty", F.lit(0))).alias("difference"),
    )


def order_receipt_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match the stored orders and receipts; receipts without an order go to the session's work folder."""
    return match_receipts(Star(spark, tables_dir), scratch_path(spark, "receipts-without-order"))


ORDER_RECEIPT_MATCHING_SQL = """
WITH r AS (SELECT DISTINCT * FROM fact_goods_receipts WHERE order_id IS NOT NULL),
c AS (
  SELECT *, EXISTS (SELECT 1 FROM fact_inventory i WHERE i.depot_id = r.depot_id AND i.product_id = r.product_id
                    AND i.date_id = r.snapshot_date) AS counted FROM r
), b AS (
  SELECT order_id, COUNT(*) AS receipts, SUM(received_units) AS units, MAX(receipt_date) AS last_receipt,
         SUM(received_units) FILTER (counted) AS counted_units, MAX(snapshot_date) FILTER (counted) AS last_snapshot
  FROM c GROUP BY order_id
), o AS (SELECT DISTINCT ON (order_id) order_id, ordered_qty, received_qty FROM fact_orders ORDER BY order_id, load_ts DESC)
SELECT order_id, ordered_qty, received_qty, COALESCE(receipts, 0) AS receipts, CAST(COALESCE(units, 0) AS BIGINT) AS receipt_units,
       last_receipt AS last_receipt_date, CAST(COALESCE(counted_units, 0) AS BIGINT) AS counted_units,
       last_snapshot AS last_snapshot_date, CAST(COALESCE(units, 0) - COALESCE(received_qty, 0) AS BIGINT) AS difference
FROM o FULL JOIN b USING (order_id)
"""
