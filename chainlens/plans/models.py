"""Learned KPIs with Spark ML: order delay risk, next-month demand, distributor segments.

Features are built with DataFrame aggregations and joins (target encodings are
grouped means over the training rows), and models are Spark ML estimators that
train with distributed passes over the feature table, so nothing is collected
to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.text import CHANNELS, canonical, is_code
from chainlens.functions.versions import current_orders, latest_by
from chainlens.session import written
from chainlens.sources.star import Star, kpi

# Orders placed from this date are scored; earlier closed orders train the model.
SCORE_FROM = dt.date(2025, 10, 1)
# Pseudo-count that shrinks target encodings of rarely seen keys towards the overall rate.
ENCODING_WEIGHT = 20.0


def _encode(train: DataFrame, key: str, label: str, prior, name: str) -> DataFrame:
    stats = train.groupBy(key).agg(F.sum(label).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return stats.select(key, ((F.col("_s") + prior * ENCODING_WEIGHT) / (F.col("_n") + ENCODING_WEIGHT)).alias(name))


@kpi
def order_delay_risk(star: Star, score_from: dt.date = SCORE_FROM) -> DataFrame:
    """Probability that a closed order is delayed, learned from orders placed before ``score_from``.

    Only what is known when the order is placed feeds the model: the supplier,
    product and depot and their attributes, the order date, quantity and cost.
    """
    cur = current_orders(star.orders)
    closed = cur.where(is_code("order_status", "delivered") | is_code("order_status", "delayed")).withColumn(
        "label", is_code("order_status", "delayed").cast("double")
    )
    sup = star.dimension("dim_suppliers", "supplier_id", "rating", "lead_time_days", "supplier_type")
    prod = star.dimension("dim_products", "product_id", "category", "pack_size_ml")
    dep = star.depots.select("depot_id", "region")
    base = (
        closed.join(sup, "supplier_id", "left")
        .join(prod, "product_id", "left")
        .join(dep, "depot_id", "left")
        .select(
            "order_id", "supplier_id", "product_id", "depot_id", "label", "order_date",
            F.coalesce(F.col("rating").cast("double"), F.lit(3.0)).alias("rating"),
            F.coalesce(F.col("lead_time_days").cast("double"), F.lit(0.0)).alias("lead_time"),
            F.coalesce("supplier_type", F.lit("unknown")).alias("supplier_type"),
            F.coalesce("category", F.lit("unknown")).alias("category"),
            F.coalesce("region", F.lit("unknown")).alias("region"),
            F.month("order_date").cast("double").alias("month"),
            F.log1p(F.greatest(F.col("ordered_qty").cast("double"), F.lit(0.0))).alias("log_qty"),
            F.log1p(F.greatest(F.col("total_cost").cast("double"), F.lit(0.0))).alias("log_cost"),
        )
    )
    train = base.where(F.col("order_date") < F.lit(score_from))
    score = base.where(F.col("order_date") >= F.lit(score_from))
    prior = train.select(F.avg("label")).scalar()
    enc = {
        "supplier_id": _encode(train, "supplier_id", "label", prior, "supplier_rate"),
        "product_id": _encode(train, "product_id", "label", prior, "product_rate"),
        "depot_id": _encode(train, "depot_id", "label", prior, "depot_rate"),
    }

    def featured(df: DataFrame) -> DataFrame:
        for key, table in enc.items():
            df = df.join(table, key, "left")
        # a supplier, product or depot without earlier orders gets the overall rate
        rates = ("supplier_rate", "product_rate", "depot_rate")
        return df.withColumns({rate: F.coalesce(rate, prior, F.lit(0.0)) for rate in rates})

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("supplier_type", "category", "region")]
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in ("supplier_type", "category", "region")],
                           outputCols=[f"{c}_oh" for c in ("supplier_type", "category", "region")], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["rating", "lead_time", "month", "log_qty", "log_cost", "supplier_rate", "product_rate", "depot_rate",
                   "supplier_type_oh", "category_oh", "region_oh"],
        outputCol="features",
    )
    model = Pipeline(stages=[*indexers, onehot, assembler, LogisticRegression(maxIter=50, regParam=0.01)])
    known = featured(train).persist()  # every stage of the pipeline reads them
    model = model.fit(known)
    known.unpersist()
    scored = model.transform(featured(score))
    return scored.select("order_id", vector_to_array("probability")[1].alias("delay_risk"))


@kpi
def demand_forecast_next_month(star: Star, weights: tuple[float, float, float] = (3.0, 2.0, 1.0)) -> DataFrame:
    """Next month's cases per depot and product: weighted mean of the last three months (months without sales are 0).

    Monthly cases come from one aggregation; the last three months are picked
    with conditional sums against the table's last month, so no per-pair sort
    runs.  The mean of the three months before those is returned beside it as
    a back-test of the same rule.
    """
    monthly = star.dispatch.where(F.col("depot_id").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        "depot_id", "product_id", (F.col("year") * 12 + F.col("month") - 1).alias("_mi")
    ).agg(F.sum("dispatched_cases").alias("_c"))
    last = monthly.select(F.max("_mi")).scalar()
    lag = F.lit(last) - F.col("_mi")

    def month_cases(k: int):
        return F.coalesce(F.sum(F.when(lag == k, F.col("_c"))), F.lit(0)).cast("double")

    per = monthly.groupBy("depot_id", "product_id").agg(
        month_cases(0).alias("m0"), month_cases(1).alias("m1"), month_cases(2).alias("m2"),
        month_cases(3).alias("m3"), month_cases(4).alias("m4"), month_cases(5).alias("m5"),
        F.count(F.lit(1)).alias("months_with_sales"),
    )
    w0, w1, w2 = weights
    total = w0 + w1 + w2
    forecast = (F.col("m0") * w0 + F.col("m1") * w1 + F.col("m2") * w2) / total
    backtest = (F.col("m3") * w0 + F.col("m4") * w1 + F.col("m5") * w2) / total
    nxt = F.lit(last) + 1
    return per.select(
        "depot_id", "product_id",
        (F.floor(nxt / 12)).cast("int").alias("forecast_year"), (nxt % 12 + 1).cast("int").alias("forecast_month"),
        F.round(F.greatest(forecast, F.lit(0.0)), 2).alias("forecast_cases"),
        F.col("m0").cast("long").alias("last_month_cases"),
        F.round((F.col("m0") + F.col("m1") + F.col("m2")) / 3, 2).alias("mean_3m_cases"),
        F.round(F.abs(backtest - F.col("m2")), 2).alias("backtest_abs_error"),
        "months_with_sales",
    )


# Number of purchasing segments.
SEGMENTS = 4
# Dispatches that one task compares, so that its memory does not grow with the table.
ROWS_PER_TASK = 500_000


def purchases(star: Star) -> DataFrame:
    """Per distributor: cases, dispatches, distinct products and active days, revenue; copies of a dispatch count once.

    Each dispatch is listed under its product and under its day.  Rows are dealt by
    these pairs, into more parts for a larger table, and only counts and sums of
    pairs are then brought together per distributor.
    """
    rows = star.dispatch.where(F.col("distributor_id").isNotNull())
    parts = max(star.spark.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)
    once = rows.repartition(parts, "dispatch_id").dropDuplicates(["dispatch_id"])
    listed = once.select("distributor_id", F.inline(F.array(
        F.struct("product_id", F.lit(None).cast("date").alias("day"), F.col("dispatch_id").isNotNull().cast("long").alias("n"),
                 F.col("dispatched_cases").alias("cases"), F.col("total_revenue").alias("revenue")),
        F.struct(F.lit(None).cast("long").alias("product_id"), F.col("dispatch_date").alias("day"), F.lit(0).cast("long").alias("n"),
                 F.lit(None).cast("long").alias("cases"), F.lit(None).cast("decimal(18,2)").alias("revenue")),
    )))
    pair = ["distributor_id", "product_id", "day"]
    pairs = listed.repartition(parts, *pair).groupBy(*pair).agg(*[F.sum(c).alias(c) for c in ("n", "cases", "revenue")])
    return pairs.groupBy("distributor_id").agg(
        F.sum("cases").alias("cases"), F.sum("n").alias("dispatches"), F.count("product_id").alias("products"),
        F.count("day").alias("active_days"), F.sum("revenue").alias("revenue"),
    )


@kpi
def distributor_segments(star: Star, k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Cluster distributors by volume, frequency, product mix and channel (k-means on scaled features)."""
    per = purchases(star)
    current = latest_by(star.distributors, ["distributor_id"], ["updated_at"]).select(
        "distributor_id", canonical("channel", CHANNELS).alias("channel")
    )
    feats = per.join(current, "distributor_id", "left").select(
        "distributor_id", "cases", "dispatches", "products", "revenue",
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        F.log1p(F.greatest(F.col("cases").cast("double"), F.lit(0.0))).alias("log_cases"),
        F.log1p(F.col("dispatches").cast("double")).alias("log_dispatches"),
        (F.col("products") / F.col("dispatches")).cast("double").alias("product_breadth"),
        F.log1p(F.col("active_days").cast("double")).alias("log_active_days"),
    )
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix"], outputCols=["channel_oh"], handleInvalid="keep"),
        VectorAssembler(inputCols=["log_cases", "log_dispatches", "product_breadth", "log_active_days", "channel_oh"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    feats = written(feats, "distributor-features")  # every stage of the pipeline reads them
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "distributor_id", F.col("segment").cast("int").alias("segment"), "channel", "cases", "dispatches",
        "products", F.col("revenue").cast("decimal(28,2)").alias("revenue"),
    )
