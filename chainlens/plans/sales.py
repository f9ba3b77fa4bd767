"""Sales dispatch KPIs: channels, distributors, regions, trends, rollups and prices.

``fact_sales_dispatch`` is the largest fact and is skewed (one SKU carries a
tenth of all rows, distributors follow a long tail).  Each KPI first reduces it
with a partially aggregated hash aggregation to the grain of the dimension it
joins (depot, product or distributor), so the join and any window see one row
per key instead of one per dispatch.  Windows only ever run over those reduced
rows (per depot and day, per region and product, per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.measures import day_start_micros, pct, ratio, ts_micros
from chainlens.functions.text import CHANNELS, canonical
from chainlens.functions.totals import dispatch_totals
from chainlens.functions.versions import latest_by
from chainlens.sources.star import Star, kpi


def sale_channel(col: str = "channel"):
    """The dispatch's channel in canonical spelling (GT, MT, HoReCa; other text trimmed)."""
    return canonical(col, CHANNELS)


CHANNEL_SQL = (
    "CASE lower(trim(channel)) WHEN 'gt' THEN 'GT' WHEN 'mt' THEN 'MT' WHEN 'horeca' THEN 'HoReCa' "
    "ELSE trim(channel) END"
)


@kpi
def channel_revenue(star: Star) -> DataFrame:
    """Dispatches, cases, revenue and revenue share per channel recorded on the dispatch."""
    per_spelling = dispatch_totals(star, ["channel"], ["dispatches", "cases", "revenue"])
    per = per_spelling.groupBy(sale_channel().alias("channel")).agg(
        F.sum("dispatches").alias("total_dispatches"),
        F.sum("cases").alias("total_cases"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
    )
    return per.withColumn("revenue_share_pct", pct("total_revenue", F.sum("total_revenue").over(Window.partitionBy())))


CHANNEL_REVENUE_SQL = f"""
SELECT {CHANNEL_SQL} AS channel, COUNT(*) AS total_dispatches, SUM(dispatched_cases) AS total_cases,
       SUM(total_revenue) AS total_revenue,
       round(SUM(total_revenue) * 100.0 / NULLIF(SUM(SUM(total_revenue)) OVER (), 0), 2) AS revenue_share_pct
FROM fact_sales_dispatch GROUP BY 1
"""


def current_distributors(distributors: DataFrame) -> DataFrame:
    """Each distributor's latest row by updated_at."""
    return latest_by(distributors, ["distributor_id"], ["updated_at"])


@kpi
def distributor_performance(star: Star) -> DataFrame:
    """Per distributor and depot region: dispatches, cases, revenue and mean unit price."""
    per_pair = dispatch_totals(star, ["depot_id", "distributor_id"], ["dispatches", "cases", "revenue", "prices", "priced"])
    per_region = per_pair.join(star.depots.select("depot_id", "region"), "depot_id").groupBy(
        "distributor_id", "region"
    ).agg(
        F.sum("dispatches").cast("long").alias("total_orders"), F.sum("cases").cast("long").alias("total_cases"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"), F.sum("prices").alias("_p"), F.sum("priced").alias("_pn"),
    )
    dist = current_distributors(star.distributors).select("distributor_id", "distributor_name", "channel", "city", "state")
    return per_region.join(dist, "distributor_id").select(
        "distributor_id", "region", "distributor_name", "channel", "city", "state",
        "total_orders", "total_cases", "total_revenue", ratio("_p", "_pn", 2).alias("avg_unit_price"),
    )


def _distinct_per_region(dispatch: DataFrame, regions: DataFrame, col: str, name: str) -> DataFrame:
    pairs = dispatch.where(F.col(col).isNotNull()).select("depot_id", col).distinct()
    per = pairs.join(regions, "depot_id").groupBy("region").agg(F.countDistinct(col).alias(name))
    return per.withColumnRenamed("region", f"_{name}_region")


@kpi
def region_dispatch(star: Star) -> DataFrame:
    """Per depot region: cases, revenue, distinct distributors and distinct products sold."""
    regions = star.depots.select("depot_id", "region")
    sums = dispatch_totals(star, ["depot_id"], ["cases", "revenue"]).join(regions, "depot_id").groupBy("region").agg(
        F.sum("cases").cast("long").alias("total_cases"), F.sum("revenue").cast("decimal(28,2)").alias("total_revenue")
    )
    per_distributor, per_product = (dispatch_totals(star, ["depot_id", key], ["cases"]) for key in ("distributor_id", "product_id"))
    dists = _distinct_per_region(per_distributor, regions, "distributor_id", "distributors")
    skus = _distinct_per_region(per_product, regions, "product_id", "skus_sold")
    out = sums.join(dists, sums["region"].eqNullSafe(dists["_distributors_region"]), "left").join(
        skus, sums["region"].eqNullSafe(skus["_skus_sold_region"]), "left"
    )
    return out.select(
        "region", "total_cases", "total_revenue",
        F.coalesce("distributors", F.lit(0)).alias("distributors"), F.coalesce("skus_sold", F.lit(0)).alias("skus_sold"),
    )


@kpi
def mom_revenue_growth(star: Star) -> DataFrame:
    """Monthly revenue with the previous listed month's revenue and percentage growth."""
    monthly = dispatch_totals(star, ["year", "month"], ["revenue"])
    # one row per month: the ordered window is tiny
    prev = F.lag("revenue").over(Window.orderBy("year", "month"))
    out = monthly.withColumn("prev_month_revenue", prev)
    return out.withColumn(
        "mom_growth_pct", pct(F.col("revenue") - F.col("prev_month_revenue"), "prev_month_revenue")
    )


MOM_REVENUE_GROWTH_SQL = """
WITH m AS (SELECT year, month, SUM(total_revenue) AS revenue FROM fact_sales_dispatch GROUP BY 1, 2)
SELECT year, month, revenue, lag(revenue) OVER (ORDER BY year, month) AS prev_month_revenue,
       round((revenue - lag(revenue) OVER (ORDER BY year, month)) * 100.0
             / NULLIF(lag(revenue) OVER (ORDER BY year, month), 0), 2) AS mom_growth_pct
FROM m
"""


@kpi
def depot_revenue(star: Star) -> DataFrame:
    """Revenue and cases for every known depot with sales."""
    per = dispatch_totals(star, ["depot_id"], ["revenue", "cases"])
    return per.join(star.depots.select("depot_id", "depot_name", "city", "region"), "depot_id").select(
        "depot_id", "depot_name", "city", "region", F.col("revenue").alias("total_revenue"), F.col("cases").alias("total_cases")
    )


@kpi
def top_skus_per_region(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products by cases in each region; tied products share a rank."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    per_depot = rows.groupBy("depot_id", "product_id").agg(F.sum("dispatched_cases").alias("_c"))
    per_region = per_depot.join(star.depots.select("depot_id", "region"), "depot_id").groupBy(
        "region", "product_id"
    ).agg(F.sum("_c").cast("long").alias("cases"))
    ranked = per_region.withColumn(
        "rank", F.rank().over(Window.partitionBy("region").orderBy(F.col("cases").desc_nulls_last()))
    )
    return ranked.where(F.col("rank") <= n).select("region", "product_id", "cases", F.col("rank").cast("int"))


TOP_SKUS_PER_REGION_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch),
c AS (
  SELECT dep.region, s.product_id, SUM(s.dispatched_cases) AS cases
  FROM s JOIN dim_depots dep ON s.depot_id = dep.depot_id GROUP BY 1, 2
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY cases DESC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

# Length of the trailing revenue window, in calendar days including the day itself.
ROLLING_DAYS = 28


@kpi
def rolling_28d_depot_revenue(star: Star, days: int = ROLLING_DAYS) -> DataFrame:
    """Per depot and sales day: that day's revenue and the trailing window's revenue and active days."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    daily = rows.groupBy("depot_id", "dispatch_date").agg(F.sum("total_revenue").alias("day_revenue"))
    trailing = (
        Window.partitionBy("depot_id").orderBy(F.unix_date("dispatch_date")).rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "depot_id", "dispatch_date", "day_revenue",
        F.sum("day_revenue").over(trailing).cast("decimal(28,2)").alias("revenue_28d"),
        F.count(F.lit(1)).over(trailing).alias("active_days_28d"),
    )


ROLLING_28D_DEPOT_REVENUE_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch),
d AS (SELECT depot_id, dispatch_date, SUM(total_revenue) AS day_revenue FROM s GROUP BY 1, 2)
SELECT depot_id, dispatch_date, day_revenue,
       SUM(day_revenue) OVER w AS revenue_28d, COUNT(*) OVER w AS active_days_28d
FROM d WINDOW w AS (PARTITION BY depot_id ORDER BY dispatch_date
                    RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
"""


@kpi
def region_channel_rollup(star: Star) -> DataFrame:
    """Revenue and cases by region and channel, with region subtotals and a grand total."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    per = rows.groupBy("depot_id", sale_channel().alias("channel")).agg(
        F.sum("total_revenue").alias("_r"), F.sum("dispatched_cases").alias("_c")
    )
    joined = per.join(star.depots.select("depot_id", "region"), "depot_id")
    rolled = joined.rollup("region", "channel").agg(
        F.sum("_r").cast("decimal(28,2)").alias("revenue"), F.sum("_c").cast("long").alias("cases"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region", "channel", "revenue", "cases")


REGION_CHANNEL_ROLLUP_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch),
j AS (SELECT dep.region, {CHANNEL_SQL.replace('channel', 's.channel')} AS channel, s.total_revenue, s.dispatched_cases
      FROM s JOIN dim_depots dep ON s.depot_id = dep.depot_id)
SELECT CASE GROUPING(region, channel) WHEN 0 THEN 'detail' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, channel, SUM(total_revenue) AS revenue, SUM(dispatched_cases) AS cases
FROM j GROUP BY ROLLUP (region, channel)
"""


@kpi
def channel_mix_pivot(star: Star) -> DataFrame:
    """One row per region with revenue pivoted into GT, MT, HoReCa and other-or-null columns."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    ch = sale_channel()
    bucket = F.when(ch == "GT", "gt").when(ch == "MT", "mt").when(ch == "HoReCa", "horeca").otherwise("other_or_null")
    per = rows.groupBy("depot_id", bucket.alias("_b")).agg(F.sum("total_revenue").alias("_r"))
    joined = per.join(star.depots.select("depot_id", "region"), "depot_id")
    cols = ["gt", "mt", "horeca", "other_or_null"]
    wide = joined.groupBy("region").pivot("_b", cols).agg(F.sum("_r"))
    money = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in cols]
    wide = wide.select("region", *money)
    total = F.col("gt") + F.col("mt") + F.col("horeca") + F.col("other_or_null")
    return wide.withColumn("mt_share_pct", pct("mt", total))


CHANNEL_MIX_PIVOT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch),
j AS (SELECT dep.region, {CHANNEL_SQL.replace('channel', 's.channel')} AS ch, s.total_revenue
      FROM s JOIN dim_depots dep ON s.depot_id = dep.depot_id),
p AS (
  SELECT region,
         COALESCE(SUM(CASE WHEN ch = 'GT' THEN total_revenue END), 0) AS gt,
         COALESCE(SUM(CASE WHEN ch = 'MT' THEN total_revenue END), 0) AS mt,
         COALESCE(SUM(CASE WHEN ch = 'HoReCa' THEN total_revenue END), 0) AS horeca,
         COALESCE(SUM(CASE WHEN ch IS NULL OR ch NOT IN ('GT', 'MT', 'HoReCa') THEN total_revenue END), 0)
           AS other_or_null
  FROM j GROUP BY region
)
SELECT *, round(mt * 100.0 / NULLIF(gt + mt + horeca + other_or_null, 0), 2) AS mt_share_pct FROM p
"""

# Units in one case, for the list value of a case at the unit MRP.
UNITS_PER_CASE = 24


@kpi
def price_realisation(star: Star, units_per_case: int = UNITS_PER_CASE) -> DataFrame:
    """Per product: realised revenue per case against the list value of a case at MRP."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"]).where(F.col("dispatched_cases") > 0)
    per = rows.groupBy("product_id").agg(F.sum("dispatched_cases").alias("cases"), F.sum("total_revenue").alias("revenue"))
    joined = per.join(star.dimension("dim_products", "product_id", "mrp"), "product_id")
    list_value = (F.col("cases").cast("decimal(20,0)") * units_per_case * F.col("mrp")).cast("decimal(38,2)")
    return joined.select(
        "product_id", "cases", "revenue", list_value.alias("list_value"),
    ).withColumn("realisation_pct", pct("revenue", "list_value"))


PRICE_REALISATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch WHERE dispatched_cases > 0),
a AS (SELECT product_id, SUM(dispatched_cases) AS cases, SUM(total_revenue) AS revenue FROM s GROUP BY 1)
SELECT a.product_id, a.cases, a.revenue, a.cases * 24 * p.mrp AS list_value,
       round(a.revenue * 100.0 / NULLIF(a.cases * 24 * p.mrp, 0), 2) AS realisation_pct
FROM a JOIN dim_products p ON a.product_id = p.product_id
"""


@kpi
def returns_summary(star: Star) -> DataFrame:
    """Per product: returned cases and revenue (negative dispatches) and the return rate."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    neg = F.col("dispatched_cases") < 0
    per = rows.groupBy("product_id").agg(
        (-F.coalesce(F.sum(F.when(neg, F.col("dispatched_cases"))), F.lit(0))).cast("long").alias("returned_cases"),
        (-F.coalesce(F.sum(F.when(neg, F.col("total_revenue"))), F.lit(0))).cast("decimal(28,2)").alias("returned_revenue"),
        F.coalesce(F.sum(F.when(F.col("dispatched_cases") > 0, F.col("dispatched_cases"))), F.lit(0)).cast("long").alias("sold_cases"),
    )
    return per.withColumn("return_rate_pct", pct("returned_cases", "sold_cases"))


RETURNS_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch)
SELECT product_id,
       -COALESCE(SUM(CASE WHEN dispatched_cases < 0 THEN dispatched_cases END), 0) AS returned_cases,
       -COALESCE(SUM(CASE WHEN dispatched_cases < 0 THEN total_revenue END), 0) AS returned_revenue,
       COALESCE(SUM(CASE WHEN dispatched_cases > 0 THEN dispatched_cases END), 0) AS sold_cases,
       round(-COALESCE(SUM(CASE WHEN dispatched_cases < 0 THEN dispatched_cases END), 0) * 100.0
             / NULLIF(COALESCE(SUM(CASE WHEN dispatched_cases > 0 THEN dispatched_cases END), 0), 0), 2)
         AS return_rate_pct
FROM s GROUP BY product_id
"""

# A month's books close at 00:00 UTC on this day of the following month.
CLOSE_DAY = 8


@kpi
def monthly_revenue_restatement(star: Star, close_day: int = CLOSE_DAY) -> DataFrame:
    """Monthly revenue known at month close against final revenue, and the late rows behind the change."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    month_start = F.trunc("dispatch_date", "month")
    close = day_start_micros(F.date_add(F.add_months(month_start, 1), close_day - 1))
    on_time = ts_micros("load_ts") < close
    per = rows.groupBy(F.year("dispatch_date").alias("year"), F.month("dispatch_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(on_time, F.col("total_revenue"))), F.lit(0)).cast("decimal(28,2)").alias("revenue_at_close"),
        F.sum("total_revenue").alias("revenue_final"),
        F.sum(F.when(on_time, 0).otherwise(1)).cast("long").alias("late_rows"),
    )
    return per.select(
        "year", "month", "revenue_at_close", "revenue_final",
        (F.col("revenue_final") - F.col("revenue_at_close")).cast("decimal(28,2)").alias("restated_revenue"),
        "late_rows",
        pct(F.col("revenue_final") - F.col("revenue_at_close"), "revenue_at_close").alias("restated_pct"),
    )


MONTHLY_REVENUE_RESTATEMENT_SQL = """
WITH s AS (SELECT DISTINCT ON (dispatch_id) * FROM fact_sales_dispatch),
t AS (SELECT *, (date_trunc('month', dispatch_date) + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP AS close FROM s)
SELECT CAST(year(dispatch_date) AS INTEGER) AS year, CAST(month(dispatch_date) AS INTEGER) AS month,
       COALESCE(SUM(CASE WHEN load_ts < close::TIMESTAMPTZ THEN total_revenue END), 0) AS revenue_at_close,
       SUM(total_revenue) AS revenue_final,
       SUM(total_revenue) - COALESCE(SUM(CASE WHEN load_ts < close::TIMESTAMPTZ THEN total_revenue END), 0)
         AS restated_revenue,
       SUM(CASE WHEN load_ts < close::TIMESTAMPTZ THEN 0 ELSE 1 END) AS late_rows,
       round((SUM(total_revenue) - COALESCE(SUM(CASE WHEN load_ts < close::TIMESTAMPTZ THEN total_revenue END), 0))
             * 100.0 / NULLIF(COALESCE(SUM(CASE WHEN load_ts < close::TIMESTAMPTZ THEN total_revenue END), 0), 0), 2)
         AS restated_pct
FROM t GROUP BY 1, 2
"""


def distributor_intervals(distributors: DataFrame) -> DataFrame:
    """Validity intervals of distributor versions in epoch microseconds, plus a pre-history interval.

    Each distinct version is valid from its updated_at until the next one; an
    extra interval before the first version carries no attributes.  Every
    instant then falls in exactly one interval per distributor, and each row
    carries the distributor's current channel.  One row per version: small.
    """
    versions = distributors.distinct().select(
        "distributor_id", ts_micros("updated_at").alias("_from"),
        sale_channel().alias("channel"), "city",
    )
    by_time = Window.partitionBy("distributor_id").orderBy("_from")
    latest = Window.partitionBy("distributor_id").orderBy(F.col("_from").desc())
    ranged = versions.select(
        "distributor_id", "_from", F.lead("_from").over(by_time).alias("_to"), "channel", "city",
        F.first("channel").over(latest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("channel_current"),
        F.row_number().over(by_time).alias("_i"),
    )
    before = ranged.where(F.col("_i") == 1).select(
        "distributor_id", F.lit(None).cast("long").alias("_from"), F.col("_from").alias("_to"),
        F.lit(None).cast("string").alias("channel"), F.lit(None).cast("string").alias("city"), "channel_current",
    )
    return ranged.drop("_i").unionByName(before)


@kpi
def dispatch_channel_as_of(star: Star) -> DataFrame:
    """Each dispatch with the distributor's channel and city in effect that day, and its current channel.

    The version in effect is the latest update before the end of the dispatch
    day.  A single equi-join on distributor_id with an interval condition finds
    it: every dispatch meets at most one interval, so the join neither fans out
    nor needs a per-distributor sort of all its dispatches (AQE splits a hot
    distributor's partition when the version table is not broadcast).
    """
    rows = star.dispatch.dropDuplicates(["dispatch_id"]).select(
        "dispatch_id", "distributor_id", "dispatch_date", sale_channel().alias("sale_channel"),
        day_start_micros(F.date_add("dispatch_date", 1)).alias("_cut"),
    )
    iv = distributor_intervals(star.distributors)
    cond = (
        (rows["distributor_id"] == iv["distributor_id"])
        & (iv["_from"].isNull() | (iv["_from"] < rows["_cut"]))
        & (iv["_to"].isNull() | (iv["_to"] >= rows["_cut"]))
    )
    joined = rows.join(iv, cond, "left")
    return joined.select(
        "dispatch_id", rows["distributor_id"], "dispatch_date", "sale_channel",
        iv["channel"].alias("channel_as_of"), iv["city"].alias("city_as_of"), "channel_current",
        (F.col("sale_channel") == iv["channel"]).alias("channel_matches"),
    )


DISPATCH_CHANNEL_AS_OF_SQL = f"""
WITH s AS (SELECT DISTINCT ON (dispatch_id) * FROM fact_sales_dispatch),
v AS (SELECT DISTINCT distributor_id, updated_at, {CHANNEL_SQL} AS channel, city FROM dim_distributors),
cur AS (SELECT DISTINCT ON (distributor_id) distributor_id, channel FROM v ORDER BY distributor_id, updated_at DESC),
x AS (
  SELECT s.dispatch_id, s.distributor_id, s.dispatch_date, {CHANNEL_SQL.replace('channel', 's.channel')} AS sale_channel,
         (SELECT v.channel FROM v WHERE v.distributor_id = s.distributor_id
            AND v.updated_at < (s.dispatch_date + INTERVAL 1 DAY)::TIMESTAMP::TIMESTAMPTZ
            ORDER BY v.updated_at DESC LIMIT 1) AS channel_as_of,
         (SELECT v.city FROM v WHERE v.distributor_id = s.distributor_id
            AND v.updated_at < (s.dispatch_date + INTERVAL 1 DAY)::TIMESTAMP::TIMESTAMPTZ
            ORDER BY v.updated_at DESC LIMIT 1) AS city_as_of
  FROM s
)
SELECT x.*, cur.channel AS channel_current, x.sale_channel = x.channel_as_of AS channel_matches
FROM x LEFT JOIN cur ON x.distributor_id = cur.distributor_id
"""


@kpi
def monthly_orders_vs_dispatch_reconciled(star: Star) -> DataFrame:
    """Monthly orders beside dispatches, each fact row counted once, for months in either fact."""
    o = star.orders.groupBy("year", "month").agg(
        F.countDistinct("order_id").alias("total_orders"), F.sum("ordered_qty").alias("ordered_qty")
    )
    d = star.dispatch.groupBy("year", "month").agg(
        F.sum("dispatched_cases").alias("dispatched_cases"), F.sum("total_revenue").alias("monthly_revenue")
    )
    cond = o["year"].eqNullSafe(d["year"]) & o["month"].eqNullSafe(d["month"])
    both = o.join(d, cond, "full")
    return both.select(
        F.coalesce(o["year"], d["year"]).alias("year"), F.coalesce(o["month"], d["month"]).alias("month"),
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"), "ordered_qty", "dispatched_cases", "monthly_revenue",
    )


MONTHLY_ORDERS_VS_DISPATCH_RECONCILED_SQL = """
WITH o AS (SELECT year, month, COUNT(DISTINCT order_id) AS total_orders, SUM(ordered_qty) AS ordered_qty
           FROM fact_orders GROUP BY 1, 2),
d AS (SELECT year, month, SUM(dispatched_cases) AS dispatched_cases, SUM(total_revenue) AS monthly_revenue
      FROM fact_sales_dispatch GROUP BY 1, 2)
SELECT COALESCE(o.year, d.year) AS year, COALESCE(o.month, d.month) AS month, COALESCE(o.total_orders, 0) AS total_orders,
       o.ordered_qty, d.dispatched_cases, d.monthly_revenue
FROM o FULL JOIN d ON o.year IS NOT DISTINCT FROM d.year AND o.month IS NOT DISTINCT FROM d.month
"""
