"""Publish every dashboard KPI as its own table, page by page, and report what a refresh changed.

Each KPI is written as a new version ``<output>/<kpi>/v=<run>``.  When all
tables of a run are there, the run's index ``<output>/runs/v=<run>`` is written:
it names the version of every published table.  Readers follow the newest index,
so all tables switch over at once, and never see a half-written table or run.

Every call is a new run over the present data.  A run that broke off is resumed
on request, by its number or as the last one without an index; the KPIs that it
already committed are then skipped.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.totals import SHARED, dispatch_totals
from chainlens.plans import executive, inventory, logistics, sales, suppliers
from chainlens.session import join_path, scratch_path
from chainlens.sources.star import Star
from chainlens.streaming.sinks import committed_versions, version_path

# Dashboard pages and the KPIs shown on each, in page order.
PAGES = {
    "executive": [
        executive.order_totals, executive.revenue_totals, executive.on_time_delivery, executive.inventory_health,
        executive.monthly_orders_vs_dispatch, executive.region_performance, executive.top_skus,
    ],
    "inventory": [
        inventory.latest_stock, inventory.reorder_alerts, inventory.abc_classification, inventory.monthly_stock_flow,
        inventory.depot_utilisation,
    ],
    "supplier": [
        suppliers.supplier_scorecard, suppliers.supplier_on_time, suppliers.supplier_product_fulfillment,
        suppliers.delayed_orders,
    ],
    "logistics": [
        logistics.delivery_status_mix, logistics.transporter_performance, logistics.freight_by_region,
        logistics.shipment_cost_per_km, logistics.monthly_shipments,
    ],
    "sales": [
        sales.channel_revenue, sales.distributor_performance, sales.region_dispatch, sales.mom_revenue_growth,
        sales.depot_revenue,
    ],
    "cross_page": [executive.efficiency_score, inventory.inventory_turnover, executive.perfect_order_rate],
}

INDEX, INDEX_SCHEMA = "runs", "kpi_name string, page string, version long"
CHANGES_SCHEMA = "kpi_name string, page string, rows_before long, rows_after long, rows_removed long, rows_added long"
#: KPIs computed at once; most are too small to keep a cluster busy alone.
AT_ONCE = 4


def published_versions(spark: SparkSession, output: str, run: int | None = None) -> dict[str, tuple[str, int]]:
    """Page and version of every published KPI, as of a finished run (the last one by default)."""
    runs = committed_versions(spark, join_path(output, INDEX))
    if run is None and not runs:
        return {}
    path = version_path(join_path(output, INDEX), runs[-1] if run is None else run)
    return {r.kpi_name: (r.page, r.version) for r in spark.read.schema(INDEX_SCHEMA).parquet(path).collect()}  # one row per KPI


def read_published(
    spark: SparkSession, output: str, kpi_name: str, run: int | None = None, index: dict[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """A published KPI table, as of a finished run (the last one by default), whose ``index`` may be given."""
    _, version = (index or published_versions(spark, output, run))[kpi_name]
    return spark.read.parquet(version_path(join_path(output, kpi_name), version))


def publish(
    spark: SparkSession, tables_dir: str, output: str, run: int | None = None, pages: Iterable[str] | None = None,
    resume: bool = False, arrived_before: str | None = None,
) -> DataFrame:
    """Write the KPIs of ``pages`` (all by default); return (kpi_name, page, rows_written).

    ``run`` names a run to resume, and ``resume`` the last one that broke off; by
    default a new run starts.  ``arrived_before`` (a timestamp as text) leaves out
    fact rows that arrived later.
    """
    star = Star(spark, tables_dir)
    if arrived_before:
        star = star.as_of(arrived_before)
    chosen = list(pages) if pages is not None else list(PAGES)
    if run is None:
        begun = {v for fns in PAGES.values() for fn in fns for v in committed_versions(spark, join_path(output, fn.__name__))}
        finished = committed_versions(spark, join_path(output, INDEX))
        last = max([*begun, *finished], default=0)
        run = last if resume and last and last not in finished else last + 1

    def write(fn) -> str:
        base = join_path(output, fn.__name__)
        if run not in committed_versions(spark, base):
            fn(star).write.mode("overwrite").parquet(version_path(base, run))
        return version_path(base, run)

    kpis = [(fn, page) for page in chosen for fn in PAGES[page]]
    # computed when a KPI first reads them
    star.totals = [(grain, dispatch_totals(star, grain, sums).persist(StorageLevel.DISK_ONLY)) for grain, sums in SHARED]
    try:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            paths = list(pool.map(write, [fn for fn, _ in kpis]))
    finally:
        for _, totals in star.totals:
            totals.unpersist()
    index = published_versions(spark, output) | {fn.__name__: (page, run) for fn, page in kpis}
    rows = spark.createDataFrame([(name, page, version) for name, (page, version) in index.items()], INDEX_SCHEMA)
    rows.coalesce(1).write.mode("overwrite").parquet(version_path(join_path(output, INDEX), run))
    counts = [
        spark.read.parquet(path).agg(F.lit(fn.__name__).alias("kpi_name"), F.lit(page).alias("page"), F.count(F.lit(1)).alias("rows_written"))
        for (fn, page), path in zip(kpis, paths)
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows in either table, rows only before (removed), rows only after (added).

    Rows are compared on all columns, nulls are equal, and a repeated row counts
    as often as it occurs.  Equal rows are counted together before the shuffle.
    """
    sides = before.withColumns({"_b": F.lit(1), "_a": F.lit(0)}).unionByName(after.withColumns({"_b": F.lit(0), "_a": F.lit(1)}))
    rows = sides.groupBy(*before.columns).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))

    def total(value, name: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)

    return rows.agg(
        total(F.col("_b"), "rows_before"), total(F.col("_a"), "rows_after"),
        total(F.greatest(F.col("_b") - F.col("_a"), F.lit(0)), "rows_removed"),
        total(F.greatest(F.col("_a") - F.col("_b"), F.lit(0)), "rows_added"),
    )


def refresh_report(spark: SparkSession, output: str, before: int, after: int) -> DataFrame:
    """What changed in each published table between two finished runs.

    Every table is compared by a query of its own: Spark plans a query over all of
    them anew after each of its many stages, which costs the driver time and memory.
    """
    old, new = (published_versions(spark, output, run) for run in (before, after))

    def changes(name: str) -> tuple:
        return tuple(row_changes(*(read_published(spark, output, name, index=index) for index in (old, new))).first())

    with ThreadPoolExecutor(AT_ONCE) as pool:
        rows = [(name, page, *counts) for (name, (page, _)), counts in zip(new.items(), pool.map(changes, new))]
    return spark.createDataFrame(rows, CHANGES_SCHEMA)


def publish_dashboard_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all pages into a fresh folder under the session's checkpoint folder."""
    return publish(spark, tables_dir, scratch_path(spark, "dashboard"))


def refresh_dashboard_tables(spark: SparkSession, tables_dir: str, cut_off: str = "2026-01-01 00:00:00Z") -> DataFrame:
    """Publish the dashboard from the rows that arrived before ``cut_off``, refresh it from all rows, and report the changes."""
    output = scratch_path(spark, "dashboard")
    publish(spark, tables_dir, output, arrived_before=cut_off)
    publish(spark, tables_dir, output)
    before, after = committed_versions(spark, join_path(output, INDEX))
    return refresh_report(spark, output, before, after)
