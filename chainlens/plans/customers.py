"""Distributor and network analytics: RFM, cohorts, churn, baskets, ABC-XYZ, reconciliations.

Distributors follow a long tail, so one distributor may carry a large share of
all dispatches.  Every measure here first reduces dispatches per distributor
(or per distributor and month, per basket) with partial aggregation; global
orderings use ``count_below`` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.measures import pct, ratio
from chainlens.functions.text import is_code
from chainlens.functions.versions import current_orders, current_snapshots, latest_by
from chainlens.operators.cooccurrence import cooccurrence
from chainlens.operators.graph import bipartite_components
from chainlens.operators.ranking import count_below
from chainlens.plans.inventory import abc_letters
from chainlens.sources.star import Star, kpi

# Number of score bands for recency, frequency and monetary value.
RFM_BANDS = 5


@kpi
def distributor_rfm(star: Star, bands: int = RFM_BANDS) -> DataFrame:
    """Recency, frequency and monetary value per distributor with 1-5 scores (ties share a score)."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    last = star.dispatch.select(F.max("dispatch_date")).scalar()  # copies don't change it
    per = rows.groupBy("distributor_id").agg(
        F.max("dispatch_date").alias("_last"),
        F.countDistinct("dispatch_id").alias("frequency"),
        F.sum("total_revenue").alias("monetary"),
    ).withColumn("recency_days", F.datediff(last, F.col("_last"))).withColumn("_neg_recency", -F.col("recency_days"))
    n = per.select(F.count(F.lit(1))).scalar()
    # the three measures are stacked, exactly, as one decimal column and ranked in one pass
    exact = T.DecimalType(38, 2)
    stacked = per.select(
        "distributor_id", "recency_days", "frequency", "monetary",
        F.explode(F.array(
            F.struct(F.lit("r").alias("_k"), F.col("_neg_recency").cast(exact).alias("_v")),
            F.struct(F.lit("f").alias("_k"), F.col("frequency").cast(exact).alias("_v")),
            F.struct(F.lit("m").alias("_k"), F.col("monetary").cast(exact).alias("_v")),
        )).alias("_s"),
    ).select("*", "_s._k", "_s._v").drop("_s")
    ranked = count_below(stacked, "_v", "_below", by=["_k"])
    score = (F.lit(1) + F.floor(F.lit(bands) * F.coalesce(F.col("_below"), F.lit(0)) / n)).cast("int")
    scored = ranked.groupBy("distributor_id", "recency_days", "frequency", "monetary").agg(
        *[F.max(F.when(F.col("_k") == k, score)).alias(f"{k}_score") for k in ("r", "f", "m")]
    )
    return scored.select(
        "distributor_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


DISTRIBUTOR_RFM_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch),
p AS (
  SELECT distributor_id, CAST((SELECT MAX(dispatch_date) FROM s) - MAX(dispatch_date) AS INTEGER) AS recency_days,
         COUNT(DISTINCT dispatch_id) AS frequency, SUM(total_revenue) AS monetary
  FROM s GROUP BY distributor_id
), n AS (SELECT COUNT(*) AS n FROM p)
SELECT distributor_id, recency_days, frequency, monetary,
       CAST(1 + floor(5.0 * (SELECT COUNT(*) FROM p q WHERE q.recency_days > p.recency_days) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5.0 * (SELECT COUNT(*) FROM p q WHERE q.frequency < p.frequency) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5.0 * (SELECT COUNT(*) FROM p q WHERE q.monetary < p.monetary) / n.n) AS INTEGER) AS m_score
FROM p, n
"""


@kpi
def distributor_cohort_retention(star: Star) -> DataFrame:
    """Cohorts by first dispatch month and the share of each still buying k months later."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    active = rows.select("distributor_id", F.trunc("dispatch_date", "month").alias("_m")).distinct()
    cohorts = active.groupBy("distributor_id").agg(F.min("_m").alias("cohort_month"))
    last_month = active.select(F.max("_m")).scalar()
    offsets = active.join(cohorts, "distributor_id").select(
        "cohort_month", F.months_between("_m", "cohort_month").cast("int").alias("month_offset"), "distributor_id"
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("month_offset"),
    )
    out = grid.join(counts, ["cohort_month", "month_offset"], "left").withColumn(
        "active", F.coalesce("active", F.lit(0)).cast("long")
    )
    return out.select(
        "cohort_month", "month_offset", "cohort_size", "active", pct("active", "cohort_size").alias("retention_pct")
    )


DISTRIBUTOR_COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch),
a AS (SELECT DISTINCT distributor_id, CAST(date_trunc('month', dispatch_date) AS DATE) AS m FROM s),
c AS (SELECT distributor_id, MIN(m) AS cohort_month FROM a GROUP BY 1),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (
  SELECT z.cohort_month, z.cohort_size, CAST(unnest(range(0, CAST(date_diff('month', z.cohort_month,
         (SELECT MAX(m) FROM a)) AS BIGINT) + 1)) AS INTEGER) AS month_offset
  FROM z
),
act AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset, COUNT(*) AS active
  FROM a JOIN c USING (distributor_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.month_offset, g.cohort_size, COALESCE(act.active, 0) AS active,
       round(COALESCE(act.active, 0) * 100.0 / g.cohort_size, 2) AS retention_pct
FROM g LEFT JOIN act USING (cohort_month, month_offset)
"""

# Churn windows: recent activity and the look-back year before it, in days.
CHURN_RECENT_DAYS = 90
CHURN_LOOKBACK_DAYS = 365


@kpi
def distributor_churn_risk(
    star: Star, recent_days: int = CHURN_RECENT_DAYS, lookback_days: int = CHURN_LOOKBACK_DAYS
) -> DataFrame:
    """Distributors who bought in the year before the recent window but not within it."""
    rows = star.dispatch.dropDuplicates(["dispatch_id"])
    last = star.dispatch.select(F.max("dispatch_date")).scalar()  # copies don't change it
    d = F.col("dispatch_date")
    prior = (d > F.date_sub(last, lookback_days)) & (d <= F.date_sub(last, recent_days))
    recent = (d > F.date_sub(last, recent_days)) & (d <= last)
    per = rows.groupBy("distributor_id").agg(
        F.max("dispatch_date").alias("last_dispatch_date"),
        F.sum(F.when(prior, F.col("total_revenue"))).alias("prior_revenue"),
        F.max(F.when(prior, 1).otherwise(0)).alias("_prior"),
        F.max(F.when(recent, 1).otherwise(0)).alias("_recent"),
    ).where((F.col("_prior") == 1) & (F.col("_recent") == 0))
    current = latest_by(star.distributors, ["distributor_id"], ["updated_at"]).select("distributor_id", "channel")
    return per.join(current, "distributor_id", "left").select(
        "distributor_id", "last_dispatch_date", F.col("prior_revenue").cast("decimal(28,2)"), "channel"
    )


DISTRIBUTOR_CHURN_RISK_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch), r AS (SELECT MAX(dispatch_date) AS r FROM s),
p AS (
  SELECT distributor_id, MAX(dispatch_date) AS last_dispatch_date,
         SUM(CASE WHEN dispatch_date > r.r - INTERVAL 365 DAY AND dispatch_date <= r.r - INTERVAL 90 DAY
                  THEN total_revenue END) AS prior_revenue,
         MAX(CASE WHEN dispatch_date > r.r - INTERVAL 365 DAY AND dispatch_date <= r.r - INTERVAL 90 DAY
                  THEN 1 ELSE 0 END) AS pr,
         MAX(CASE WHEN dispatch_date > r.r - INTERVAL 90 DAY AND dispatch_date <= r.r THEN 1 ELSE 0 END) AS rc
  FROM s, r GROUP BY distributor_id
), cur AS (
  SELECT DISTINCT ON (distributor_id) distributor_id, channel FROM dim_distributors ORDER BY distributor_id, updated_at DESC
)
SELECT p.distributor_id, p.last_dispatch_date, p.prior_revenue, cur.channel
FROM p LEFT JOIN cur USING (distributor_id) WHERE pr = 1 AND rc = 0
"""

# Pairs need at least this many shared baskets, and at least this share of all baskets.
AFFINITY_MIN_BASKETS = 5
AFFINITY_MIN_SHARE = 0.001


@kpi
def product_pair_affinity(
    star: Star, min_baskets: int = AFFINITY_MIN_BASKETS, min_share: float = AFFINITY_MIN_SHARE
) -> DataFrame:
    """Product pairs often sent to the same distributor on the same day, with support and lift."""
    rows = star.dispatch.where((F.col("dispatched_cases") > 0) & F.col("distributor_id").isNotNull())
    basket = ["distributor_id", "dispatch_date"]
    baskets = rows.select(*basket).distinct().select(F.count(F.lit(1))).scalar()
    pairs = cooccurrence(rows, basket, "product_id")
    threshold = F.greatest(F.lit(min_baskets), F.ceil(baskets * F.lit(min_share)))
    kept = pairs.where(F.col("both") >= threshold)
    b = F.lit(baskets).cast("decimal(38,0)")
    return kept.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("both").alias("pair_baskets"),
        ratio("both", baskets, 6).alias("support"),
        ratio(F.col("both").cast("decimal(38,0)") * b, F.col("baskets_a").cast("decimal(38,0)") * F.col("baskets_b"), 4, scale=0).alias("lift"),
    )


PRODUCT_PAIR_AFFINITY_SQL = """
WITH m AS (
  SELECT DISTINCT distributor_id, dispatch_date, product_id FROM fact_sales_dispatch
  WHERE dispatched_cases > 0 AND distributor_id IS NOT NULL AND product_id IS NOT NULL
), b AS (SELECT COUNT(*) AS b FROM (SELECT DISTINCT distributor_id, dispatch_date FROM fact_sales_dispatch
                                    WHERE dispatched_cases > 0 AND distributor_id IS NOT NULL)),
n AS (SELECT product_id, COUNT(*) AS n FROM m GROUP BY 1),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_baskets
  FROM m x JOIN m y ON x.distributor_id = y.distributor_id AND x.dispatch_date = y.dispatch_date
   AND x.product_id < y.product_id
  GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.pair_baskets, round(p.pair_baskets * 1.0 / b.b, 6) AS support,
       round(p.pair_baskets * 1.0 * b.b / (na.n * nb.n), 4) AS lift
FROM p, b, n na, n nb
WHERE na.product_id = p.product_a AND nb.product_id = p.product_b
  AND p.pair_baskets >= greatest(5, ceil(0.001 * b.b))
"""

# Coefficient-of-variation limits for the X and Y demand classes.
XYZ_X_LIMIT = 0.5
XYZ_Y_LIMIT = 1.0


@kpi
def abc_xyz_classification(star: Star) -> DataFrame:
    """ABC revenue class combined with the XYZ class of monthly demand variability per product."""
    known = star.dispatch.join(star.dimension("dim_products", "product_id"), "product_id")
    monthly = known.groupBy("product_id", "year", "month").agg(
        F.sum("dispatched_cases").alias("_c"), F.sum("total_revenue").alias("_r")
    )
    month = F.col("year") * 12 + F.col("month")
    span = star.dispatch.agg((F.max(month) - F.min(month) + 1).alias("_span"))  # unknown products' months count too
    months = span.select("_span").scalar()
    per = monthly.groupBy("product_id").agg(
        F.sum("_r").alias("sku_revenue"),
        F.sum(F.col("_c").cast("decimal(38,0)")).alias("_s"),
        F.sum(F.col("_c").cast("decimal(38,0)") * F.col("_c")).alias("_ss"),
    )
    # population cv over all months (absent months 0) = sqrt(M * sumsq - sum^2) / sum
    spread = (months * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
    cv_exact = F.when(F.col("_s") > 0, F.sqrt(F.greatest(spread, F.lit(0.0))) / F.col("_s").cast("double"))
    lettered = abc_letters(per).withColumn("_cv", F.round(cv_exact, 4))
    xyz = F.when(F.col("_cv").isNull(), "Z").when(F.col("_cv") <= XYZ_X_LIMIT, "X").when(F.col("_cv") <= XYZ_Y_LIMIT, "Y").otherwise("Z")
    return lettered.select(
        "product_id", "abc", F.col("_cv").alias("cv"), xyz.alias("xyz"), F.concat("abc", xyz).alias("segment")
    )


@kpi
def dispatch_vs_inventory_reconciliation(star: Star) -> DataFrame:
    """Cases sold from each depot against stock dispatched in inventory, per product and month."""
    keys = ["depot_id", "product_id", "year", "month"]
    sold = star.dispatch.dropDuplicates(["dispatch_id"]).groupBy(
        "depot_id", "product_id", F.year("dispatch_date").alias("year"), F.month("dispatch_date").alias("month")
    ).agg(F.sum("dispatched_cases").alias("sold_cases"))
    out_stock = current_snapshots(star.inventory).groupBy(
        "depot_id", "product_id", F.year("date_id").alias("year"), F.month("date_id").alias("month")
    ).agg(F.sum("stock_dispatched").alias("stock_out"))
    cond = [sold[k].eqNullSafe(out_stock[k]) for k in keys]
    both = sold.join(out_stock, cond, "full")
    return both.select(
        *[F.coalesce(sold[k], out_stock[k]).alias(k) for k in keys], "sold_cases", "stock_out",
        (F.coalesce("stock_out", F.lit(0)) - F.coalesce("sold_cases", F.lit(0))).alias("gap"),
    )


DISPATCH_VS_INVENTORY_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM fact_sales_dispatch),
a AS (SELECT depot_id, product_id, CAST(year(dispatch_date) AS INTEGER) AS year,
             CAST(month(dispatch_date) AS INTEGER) AS month, SUM(dispatched_cases) AS sold_cases FROM s GROUP BY 1, 2, 3, 4),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY depot_id, product_id, date_id ORDER BY load_ts DESC) AS rn
    FROM fact_inventory) WHERE rn = 1
),
b AS (SELECT depot_id, product_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
             SUM(stock_dispatched) AS stock_out FROM cur GROUP BY 1, 2, 3, 4)
SELECT COALESCE(a.depot_id, b.depot_id) AS depot_id, COALESCE(a.product_id, b.product_id) AS product_id,
       COALESCE(a.year, b.year) AS year, COALESCE(a.month, b.month) AS month, a.sold_cases, b.stock_out,
       COALESCE(b.stock_out, 0) - COALESCE(a.sold_cases, 0) AS gap
FROM a FULL JOIN b ON a.depot_id IS NOT DISTINCT FROM b.depot_id AND a.product_id IS NOT DISTINCT FROM b.product_id
 AND a.year = b.year AND a.month = b.month
"""


@kpi
def supply_network_components(star: Star) -> DataFrame:
    """Connected groups of depots and distributors linked by dispatches, labelled by smallest depot id."""
    edges = star.dispatch.where(F.col("depot_id").isNotNull() & F.col("distributor_id").isNotNull())
    depots, dists = bipartite_components(edges, "depot_id", "distributor_id")
    nodes = depots.select(
        F.lit("depot").alias("node_type"), F.col("depot_id").alias("node_id"), F.col("label").alias("component_id")
    ).unionByName(dists.select(
        F.lit("distributor").alias("node_type"), F.col("distributor_id").alias("node_id"), F.col("label").alias("component_id")
    ))
    sizes = nodes.groupBy("component_id").agg(
        F.sum(F.when(F.col("node_type") == "depot", 1).otherwise(0)).cast("long").alias("component_depots"),
        F.sum(F.when(F.col("node_type") == "distributor", 1).otherwise(0)).cast("long").alias("component_distributors"),
    )
    return nodes.join(sizes, "component_id").select(
        "node_type", "node_id", "component_id", "component_depots", "component_distributors"
    )


# Depots whose estimate falls below this are recounted exactly.
EXACT_BELOW = 150


@kpi
def approx_distinct_distributors_by_depot(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct distributors per depot (HyperLogLog++), exact for small depots.

    The sketch is mergeable, so a depot with a third of all rows is still
    partially aggregated.  Depots whose estimate is small are recounted
    exactly from their own rows only, which are few by definition.
    """
    d = star.dispatch.where(F.col("depot_id").isNotNull())
    est = d.groupBy("depot_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("distributor_id", rsd).alias("_est")
    )
    small = est.where(F.col("_est") < EXACT_BELOW).select("depot_id")
    exact = d.join(small, "depot_id").groupBy("depot_id").agg(F.countDistinct("distributor_id").alias("_exact"))
    return est.join(exact, "depot_id", "left").select(
        "depot_id", "rows", F.coalesce("_exact", "_est").cast("long").alias("distributors")
    )


@kpi
def depot_month_scorecard(star: Star) -> DataFrame:
    """One wide row per depot and month joining current orders, dispatches and shipments."""
    keys = ["depot_id", "year", "month"]
    orders = current_orders(star.orders).where(F.col("depot_id").isNotNull())
    o = orders.groupBy("depot_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("ordered_qty").alias("ordered_qty"),
        F.sum("received_qty").alias("received_qty"),
    )
    s = star.dispatch.dropDuplicates(["dispatch_id"]).groupBy(
        "depot_id", F.year("dispatch_date").alias("year"), F.month("dispatch_date").alias("month")
    ).agg(F.sum("dispatched_cases").alias("dispatched_cases"), F.sum("total_revenue").alias("revenue"))
    sh = star.shipments.dropDuplicates(["shipment_id"]).groupBy(
        "depot_id", F.year("shipment_date").alias("year"), F.month("shipment_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("freight_cost").alias("freight_cost"),
        F.sum(F.when(is_code("delivery_status", "on time"), 1).otherwise(0)).alias("_on_time"),
    )
    both = o.join(s, keys, "full").join(sh, keys, "full")
    zero = F.lit(0)
    return both.select(
        *keys,
        F.coalesce("orders", zero).cast("long").alias("orders"),
        F.coalesce("ordered_qty", zero).cast("long").alias("ordered_qty"),
        F.coalesce("received_qty", zero).cast("long").alias("received_qty"),
        F.coalesce("dispatched_cases", zero).cast("long").alias("dispatched_cases"),
        F.coalesce("revenue", zero).cast("decimal(28,2)").alias("revenue"),
        F.coalesce("shipments", zero).cast("long").alias("shipments"),
        F.coalesce("freight_cost", zero).cast("decimal(28,2)").alias("freight_cost"),
        pct("_on_time", "shipments").alias("on_time_pct"),
    ).where(F.col("depot_id").isNotNull())


DEPOT_MONTH_SCORECARD_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_ts DESC) AS rn FROM fact_orders) WHERE rn = 1
),
o AS (SELECT depot_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             COUNT(*) AS orders, SUM(ordered_qty) AS ordered_qty, SUM(received_qty) AS received_qty
      FROM cur WHERE depot_id IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT depot_id, CAST(year(dispatch_date) AS INTEGER) AS year, CAST(month(dispatch_date) AS INTEGER) AS month,
             SUM(dispatched_cases) AS dispatched_cases, SUM(total_revenue) AS revenue
      FROM (SELECT DISTINCT ON (dispatch_id) * FROM fact_sales_dispatch) GROUP BY 1, 2, 3),
h AS (SELECT depot_id, CAST(year(shipment_date) AS INTEGER) AS year, CAST(month(shipment_date) AS INTEGER) AS month,
             COUNT(*) AS shipments, SUM(freight_cost) AS freight_cost,
             SUM(CASE WHEN lower(trim(delivery_status)) = 'on time' THEN 1 ELSE 0 END) AS on_time
      FROM (SELECT DISTINCT ON (shipment_id) * FROM fact_shipments) GROUP BY 1, 2, 3),
k AS (SELECT depot_id, year, month FROM o UNION SELECT depot_id, year, month FROM s
      UNION SELECT depot_id, year, month FROM h)
SELECT k.depot_id, k.year, k.month, COALESCE(o.orders, 0) AS orders, COALESCE(o.ordered_qty, 0) AS ordered_qty,
       COALESCE(o.received_qty, 0) AS received_qty, COALESCE(s.dispatched_cases, 0) AS dispatched_cases,
       COALESCE(s.revenue, 0) AS revenue, COALESCE(h.shipments, 0) AS shipments,
       COALESCE(h.freight_cost, 0) AS freight_cost, round(h.on_time * 100.0 / NULLIF(h.shipments, 0), 2) AS on_time_pct
FROM k LEFT JOIN o USING (depot_id, year, month) LEFT JOIN s USING (depot_id, year, month)
LEFT JOIN h USING (depot_id, year, month)
WHERE k.depot_id IS NOT NULL
"""

