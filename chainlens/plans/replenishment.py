"""Stock decisions: transfers between depots, the age of stock on hand, and cover against supplier lead times.

All of them look at current snapshots (the latest arriving version per depot,
product and date) and take the table's latest date for all pairs.  Windows are
per product and region, over depots, or per pair, over its weekly snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.measures import ratio
from chainlens.functions.versions import current_orders, current_snapshots
from chainlens.plans.inventory import PAIR, latest_date
from chainlens.sources.star import Star, kpi

#: A depot gives away what it holds beyond this many times its reorder level.
KEPT_LEVELS = 3
#: Days of past dispatches that cover is estimated from.
COVER_DAYS = 84


def matched_amounts(amounts: DataFrame, group: list[str]) -> DataFrame:
    """Serve takers from givers within each ``group``, both in ascending ``depot_id``.

    ``amounts`` has one row per group and depot with ``excess`` and ``need``.
    Laid end to end, the givers' amounts cut a line into ranges, and so do the
    takers'.  Between two neighbouring cuts of either kind, all units go from
    one giver to one taker.  So each cut, sorted, gives one transfer: there is
    no loop, and no pairing of givers with takers.

    Returns the group, ``from_depot_id``, ``to_depot_id`` and ``units``.
    """
    by_depot = Window.partitionBy(*group).orderBy("depot_id")
    ends = amounts.withColumns({"_given": F.sum("excess").over(by_depot), "_taken": F.sum("need").over(by_depot)})
    side = F.explode(F.array(
        F.struct(F.col("_given").alias("cut"), F.when(F.col("excess") > 0, F.col("depot_id")).alias("giver"), F.lit(None).cast("long").alias("taker")),
        F.struct(F.col("_taken").alias("cut"), F.lit(None).cast("long").alias("giver"), F.when(F.col("need") > 0, F.col("depot_id")).alias("taker")),
    ))
    sides = ends.select(*group, side.alias("_side")).select(*group, "_side.*").where("giver IS NOT NULL OR taker IS NOT NULL")
    cuts = sides.groupBy(*group, "cut").agg(F.max("giver").alias("giver"), F.max("taker").alias("taker"))
    # a range belongs to the depot whose end is the next one at or after it
    from_end = Window.partitionBy(*group).orderBy(F.desc("cut")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lead("cut", 1, 0).over(Window.partitionBy(*group).orderBy(F.desc("cut")))
    moved = cuts.select(
        *group, F.last("giver", ignorenulls=True).over(from_end).alias("from_depot_id"),
        F.last("taker", ignorenulls=True).over(from_end).alias("to_depot_id"), (F.col("cut") - before).alias("units"),
    )
    return moved.where("from_depot_id IS NOT NULL AND to_depot_id IS NOT NULL")


def unmatched_amounts(amounts: DataFrame, group: list[str]) -> DataFrame:
    """``amounts`` less what ``matched_amounts`` moves: the depots served last keep the rest."""
    whole, by_depot = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("depot_id")
    matched = F.least(F.sum("excess").over(whole), F.sum("need").over(whole))

    def rest(column: str):
        return F.greatest(F.lit(0), F.least(F.col(column), F.sum(column).over(by_depot) - matched)).alias(column)

    return amounts.select(*[c for c in amounts.columns if c not in ("excess", "need")], rest("excess"), rest("need"))


@kpi
def stock_transfer_plan(star: Star) -> DataFrame:
    """Units of excess stock to send to depots short of the same product, within the region first."""
    inventory = star.inventory
    latest = current_snapshots(inventory.where(F.col("date_id") == latest_date(inventory)))
    stock, level = F.col("closing_stock"), F.col("reorder_level")
    amounts = latest.select(
        "product_id", "depot_id",
        F.greatest(stock - KEPT_LEVELS * level, F.lit(0)).alias("excess"), F.greatest(level - stock, F.lit(0)).alias("need"),
    ).where("excess > 0 OR need > 0")
    placed = amounts.join(star.dimension("dim_depots", "depot_id", "region"), "depot_id", "left")
    near, unplaced = placed.where("region IS NOT NULL"), placed.where("region IS NULL")
    first = matched_amounts(near, ["product_id", "region"])
    left = unmatched_amounts(near, ["product_id", "region"]).unionByName(unplaced).where("excess > 0 OR need > 0")
    second = matched_amounts(left, ["product_id"])
    columns = ["product_id", "from_depot_id", "to_depot_id", "units"]
    return first.select(*columns, F.lit(True).alias("same_region")).unionByName(second.select(*columns, F.lit(False).alias("same_region")))


@kpi
def stock_age_fifo(star: Star) -> DataFrame:
    """Age of the stock on hand per depot and product, if the oldest units leave first.

    The stock on hand then is what the pair received last: a running sum goes
    back in time until it covers the stock, and takes the last receipt in part.
    """
    inventory = star.inventory
    snapshots = current_snapshots(inventory.select(*PAIR, "date_id", "load_ts", "closing_stock", "stock_received"))
    snapshots = snapshots.withColumn("_last", latest_date(inventory))
    pair, back = Window.partitionBy(*PAIR), Window.partitionBy(*PAIR).orderBy(F.desc("date_id"))
    on_hand = F.max(F.when(F.col("date_id") == F.col("_last"), F.col("closing_stock"))).over(pair)
    received = F.greatest("stock_received", F.lit(0))
    taken = F.greatest(F.lit(0), F.least(F.col("_received"), F.col("_stock") - (F.sum("_received").over(back) - F.col("_received"))))
    used = (
        snapshots.withColumns({"_stock": on_hand, "_received": received, "_age": F.datediff("_last", "date_id")})
        .where("_stock > 0").withColumn("_taken", taken)
    )
    per_pair = used.groupBy(*PAIR).agg(
        F.max("_stock").alias("closing_stock"), F.min(F.when(F.col("_taken") > 0, F.col("date_id"))).alias("oldest_receipt_date"),
        F.sum("_taken").alias("_units"), F.sum(F.col("_taken") * F.col("_age")).alias("_unit_days"),
    )
    return per_pair.select(
        *PAIR, "closing_stock", "oldest_receipt_date", ratio("_unit_days", "_units", 1).alias("avg_age_days"),
        (F.col("closing_stock") - F.col("_units")).alias("unexplained_units"),
    )


@kpi
def depot_stock_cover_alerts(star: Star) -> DataFrame:
    """Depot-product pairs whose stock runs out sooner than their supplier's contracted lead time.

    Cover is the stock over the mean daily dispatch of the last twelve weeks.
    The supplier is that of the pair's latest order up to the latest snapshot.
    Fractions are compared as products of whole numbers, so nothing is rounded
    before the comparison.
    """
    inventory = star.inventory
    last = latest_date(inventory)
    recent = inventory.where(F.col("date_id") > F.date_sub(last, COVER_DAYS))
    snapshots = current_snapshots(recent.select(*PAIR, "date_id", "load_ts", "closing_stock", "stock_dispatched"))
    cover = snapshots.withColumn("_last", last).groupBy(*PAIR).agg(
        F.max(F.when(F.col("date_id") == F.col("_last"), F.col("closing_stock"))).alias("closing_stock"),
        F.sum("stock_dispatched").alias("_out"), F.count("stock_dispatched").alias("_weeks"),
    ).where("closing_stock IS NOT NULL AND _out > 0")
    orders = current_orders(star.orders.select("order_id", *PAIR, "supplier_id", "order_date", "load_ts"))
    newest = F.max(F.struct("order_date", "order_id", "supplier_id")).alias("_o")
    sources = orders.where(F.col("order_date") <= last).groupBy(*PAIR).agg(newest).select(
        *PAIR, F.col("_o.supplier_id").alias("supplier_id"), F.col("_o.order_date").alias("last_order_date"),
    )
    known = star.dimension("dim_suppliers", "supplier_id", "lead_time_days")
    stock_days = F.col("closing_stock") * 7 * F.col("_weeks")  # cover times _out
    lead_days = F.col("lead_time_days") * F.col("_out")
    return cover.join(sources, PAIR).join(known, "supplier_id").where(stock_days < lead_days).select(
        *PAIR, "supplier_id", "last_order_date", "closing_stock", ratio(stock_days, "_out", 1).alias("days_of_supply"),
        "lead_time_days", ratio(lead_days - stock_days, "_out", 1).alias("gap_days"),
    )


STOCK_TRANSFER_PLAN_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (depot_id, product_id) depot_id, product_id, closing_stock AS s, reorder_level AS l
  FROM fact_inventory WHERE date_id = (SELECT MAX(date_id) FROM fact_inventory)
  ORDER BY depot_id, product_id, load_ts DESC
), a AS (
  SELECT product_id, depot_id, region, greatest(s - 3 * l, 0) AS excess, greatest(l - s, 0) AS need
  FROM cur LEFT JOIN dim_depots USING (depot_id)
), r1 AS (
  SELECT *, SUM(excess) OVER w AS ge, SUM(need) OVER w AS te FROM a WHERE region IS NOT NULL
  WINDOW w AS (PARTITION BY product_id, region ORDER BY depot_id)
), t1 AS (
  SELECT g.product_id, g.depot_id AS f, t.depot_id AS t, least(g.ge, t.te) - greatest(g.ge - g.excess, t.te - t.need) AS units
  FROM r1 g JOIN r1 t ON g.product_id = t.product_id AND g.region = t.region AND g.excess > 0 AND t.need > 0
    AND g.ge - g.excess < t.te AND t.te - t.need < g.ge
), b AS (
  SELECT product_id, depot_id,
         excess - COALESCE((SELECT SUM(units) FROM t1 WHERE t1.product_id = a.product_id AND f = a.depot_id), 0) AS excess,
         need - COALESCE((SELECT SUM(units) FROM t1 WHERE t1.product_id = a.product_id AND t = a.depot_id), 0) AS need
  FROM a
), r2 AS (
  SELECT *, SUM(excess) OVER w AS ge, SUM(need) OVER w AS te FROM b WINDOW w AS (PARTITION BY product_id ORDER BY depot_id)
)
SELECT product_id, f AS from_depot_id, t AS to_depot_id, CAST(units AS BIGINT) AS units, true AS same_region FROM t1
UNION ALL
SELECT g.product_id, g.depot_id, t.depot_id,
       CAST(least(g.ge, t.te) - greatest(g.ge - g.excess, t.te - t.need) AS BIGINT), false
FROM r2 g JOIN r2 t ON g.product_id = t.product_id AND g.excess > 0 AND t.need > 0
  AND g.ge - g.excess < t.te AND t.te - t.need < g.ge
"""

STOCK_AGE_FIFO_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (depot_id, product_id, date_id) * FROM fact_inventory ORDER BY depot_id, product_id, date_id, load_ts DESC
), d AS (SELECT MAX(date_id) AS last FROM fact_inventory),
h AS (SELECT depot_id, product_id, closing_stock AS stock FROM cur, d WHERE date_id = last AND closing_stock > 0),
r AS (
  SELECT c.depot_id, c.product_id, c.date_id, h.stock, greatest(c.stock_received, 0) AS got,
         SUM(greatest(c.stock_received, 0)) OVER (PARTITION BY c.depot_id, c.product_id ORDER BY c.date_id DESC) AS run
  FROM cur c JOIN h USING (depot_id, product_id)
), t AS (SELECT *, greatest(least(got, stock - (run - got)), 0) AS taken FROM r)
SELECT depot_id, product_id, MAX(stock) AS closing_stock, MIN(date_id) FILTER (taken > 0) AS oldest_receipt_date,
       (SUM(taken * (last - date_id)) * 20 + SUM(taken)) // NULLIF(2 * SUM(taken), 0) / 10.0 AS avg_age_days,
       CAST(MAX(stock) - SUM(taken) AS BIGINT) AS unexplained_units
FROM t, d GROUP BY 1, 2
"""

DEPOT_STOCK_COVER_ALERTS_SQL = """
WITH cur AS (
  SELECT DISTINCT ON (depot_id, product_id, date_id) * FROM fact_inventory ORDER BY depot_id, product_id, date_id, load_ts DESC
), d AS (SELECT MAX(date_id) AS last FROM fact_inventory),
s AS (
  SELECT depot_id, product_id, MAX(closing_stock) FILTER (date_id = last) AS stock, SUM(stock_dispatched) AS gone, COUNT(*) AS n
  FROM cur, d WHERE date_id > last - 84 GROUP BY 1, 2
), o AS (
  SELECT DISTINCT ON (depot_id, product_id) depot_id, product_id, supplier_id, order_date
  FROM (SELECT DISTINCT ON (order_id) * FROM fact_orders ORDER BY order_id, load_ts DESC), d
  WHERE order_date <= last ORDER BY depot_id, product_id, order_date DESC, order_id DESC
)
SELECT depot_id, product_id, supplier_id, order_date AS last_order_date, stock AS closing_stock,
       (140 * stock * n + gone) // (2 * gone) / 10.0 AS days_of_supply, lead_time_days,
       (20 * (lead_time_days * gone - 7 * stock * n) + gone) // (2 * gone) / 10.0 AS gap_days
FROM s JOIN o USING (depot_id, product_id) JOIN dim_suppliers USING (supplier_id)
WHERE stock IS NOT NULL AND gone > 0 AND 7 * stock * n < lead_time_days * gone
"""
