"""Load and merge jobs that write tables.

* ``load_star`` reads the eight raw tables, from Parquet or CSV, with their declared schemas (failing
  on a missing or mistyped column), drops exact repeats, normalises coded text,
  and writes clean rows to ``<output>/<table>`` and facts with a null or unknown
  dimension key to ``<output>/quarantine/<table>``, with the failing key named.
  A rerun overwrites the earlier output.
* ``merge_current`` streams fact files in arrival order into a keyed table that
  keeps, per key, the version with the latest ``load_ts``.
* ``merge_distributor_history`` maintains a validity-dated (type 2) history of
  distributor attributes; ``merge_distributor_months`` does so month by month and
  logs what each merge changed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.text import CHANNELS, DELIVERY_STATUSES, ORDER_STATUSES, REORDER_FLAGS, canonical, folded
from chainlens.session import join_path, scratch_path
from chainlens.sources.star import DIMENSIONS, FACT_KEYS, SCHEMAS, TABLES, read_csv_table, read_table
from chainlens.streaming.sinks import append_batch, committed_versions, read_appended, read_current, upsert_batch
from chainlens.streaming.streams import arrivals

# Folder, beside the clean tables, of the rows that a load sets aside.
QUARANTINE = "quarantine"

SUMMARY_SCHEMA = "table_name string, rows_read long, exact_repeats long, rows_quarantined long, rows_loaded long"

# Coded text columns and their canonical spellings, per table.
CODED = {
    "fact_orders": {"order_status": ORDER_STATUSES},
    "fact_shipments": {"delivery_status": DELIVERY_STATUSES},
    "fact_inventory": {"reorder_flag": REORDER_FLAGS},
    "fact_sales_dispatch": {"channel": CHANNELS},
    "dim_distributors": {"channel": CHANNELS},
}
# Name columns trimmed on load.
NAMES = {
    "dim_products": ["product_name"], "dim_suppliers": ["supplier_name"], "dim_depots": ["depot_name"],
    "dim_distributors": ["distributor_name"], "fact_shipments": ["transporter_name"],
}
DIMENSION_KEYS = {
    "dim_products": "product_id", "dim_suppliers": "supplier_id",
    "dim_depots": "depot_id", "dim_distributors": "distributor_id",
}


def normalise(df: DataFrame, table: str) -> DataFrame:
    """Canonical spellings for coded text and trimmed names."""
    for col, spellings in CODED.get(table, {}).items():
        df = df.withColumn(col, canonical(col, spellings))
    for col in NAMES.get(table, []):
        df = df.withColumn(col, F.trim(col))
    return df


def _tag_bad_keys(df: DataFrame, table: str, ids: dict[str, DataFrame]) -> DataFrame:
    """Add ``failed_key``: the first key column that is null or not among the dimension's ``ids``, else null."""
    failed = F.lit(None).cast("string")
    for i, (key, dim) in enumerate(FACT_KEYS[table]):
        known = ids[dim].select(F.col(DIMENSION_KEYS[dim]).alias(key), F.lit(True).alias(f"_k{i}"))
        df = df.join(known, key, "left")
    for i, (key, _) in enumerate(reversed(FACT_KEYS[table])):
        j = len(FACT_KEYS[table]) - 1 - i
        failed = F.when(F.col(key).isNull() | F.col(f"_k{j}").isNull(), F.lit(key)).otherwise(failed)
    return df.withColumn("failed_key", failed).drop(*[f"_k{i}" for i in range(len(FACT_KEYS[table]))])


def load_star(spark: SparkSession, tables_dir: str, output: str, format: str = "parquet") -> DataFrame:
    """Load the eight tables from files of ``format`` (parquet or csv), clean and write them; return one summary row per table."""
    if format not in ("parquet", "csv"):
        raise ValueError(f"format is parquet or csv, not {format}")
    raw = {t: read_csv_table(spark, tables_dir, t) if format == "csv" else read_table(spark, tables_dir, t, validate=True) for t in TABLES}
    # several facts are checked against the same dimension
    ids = {dim: raw[dim].select(key).distinct().persist(StorageLevel.DISK_ONLY) for dim, key in DIMENSION_KEYS.items() if dim in raw}
    summaries = []
    for table in TABLES:
        distinct = raw[table].groupBy(*raw[table].columns).agg(F.count(F.lit(1)).alias("_copies"))
        if table in DIMENSIONS:
            tagged = distinct.withColumn("failed_key", F.lit(None).cast("string"))
        else:
            tagged = _tag_bad_keys(distinct, table, ids)
        out = normalise(tagged, table).persist(StorageLevel.DISK_ONLY)  # joined once, written to two folders
        clean, bad = join_path(output, table), join_path(output, QUARANTINE, table)
        counts = Observation()  # taken while the clean rows are written
        counted = out.observe(
            counts, F.sum("_copies").alias("read"), F.count(F.lit(1)).alias("distinct"), F.count("failed_key").alias("quarantined")
        )
        counted.where("failed_key IS NULL").select(raw[table].columns).write.mode("overwrite").parquet(clean)
        out.where("failed_key IS NOT NULL").select(*raw[table].columns, "failed_key").write.mode("overwrite").parquet(bad)
        out.unpersist()
        read, distinct, quarantined = (counts.get[name] or 0 for name in ("read", "distinct", "quarantined"))
        summaries.append((table, read, read - distinct, quarantined, distinct - quarantined))
    for frame in ids.values():
        frame.unpersist()
    return spark.createDataFrame(summaries, SUMMARY_SCHEMA)


def load_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ``load_star`` into a fresh folder under the session's checkpoint folder."""
    return load_star(spark, tables_dir, scratch_path(spark, "star-load"))


def merge_current(
    spark: SparkSession, source: str, table: str, keys: list[str], output: str, checkpoint: str,
    file_glob: str | None = None, max_files: int | None = None,
):
    """Stream a fact's files into a keyed table holding each key's latest-arriving version."""
    rows = normalise(arrivals(spark, source, table, max_files=max_files, file_glob=file_glob), table)
    query = (
        rows.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: upsert_batch(batch, batch_id, output, keys, ["load_ts"]))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, output, SCHEMAS[table])


def current_orders_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge order rows into a current-orders table keyed by order_id (latest arrival wins)."""
    out = scratch_path(spark, "current-orders")
    return merge_current(
        spark, tables_dir, "fact_orders", ["order_id"], join_path(out, "table"), join_path(out, "checkpoint"),
        file_glob="fact_orders.parquet",
    ).select(*SCHEMAS["fact_orders"].fieldNames())


def current_inventory_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge snapshots so each (depot, product, date) keeps its latest-arriving version."""
    out = scratch_path(spark, "current-snapshots")
    return merge_current(
        spark, tables_dir, "fact_inventory", ["depot_id", "product_id", "date_id"],
        join_path(out, "table"), join_path(out, "checkpoint"), file_glob="fact_inventory.parquet",
    ).select(*SCHEMAS["fact_inventory"].fieldNames())


HISTORY_SCHEMA = (
    "distributor_id long, valid_from timestamp, valid_to timestamp, is_current boolean, "
    "distributor_name string, channel string, city string, state string"
)
HISTORY_COLUMNS = [column.split()[0] for column in HISTORY_SCHEMA.split(", ")]
CHANGES_SCHEMA = "batch_month date, versions long, new_distributors long, closed_versions long, channel_changes long, city_changes long"


# Updates per part of a new history, which is merged part by part.
VERSIONS_PER_PART = 100_000


def _undated(updates: DataFrame) -> DataFrame:
    """Update rows as versions of a history whose validity is still open."""
    return updates.select(
        "distributor_id", F.col("updated_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"), "distributor_name", canonical("channel", CHANNELS).alias("channel"), "city", "state",
    )


def _dated(versions: DataFrame, *dealt_by: str) -> DataFrame:
    """Versions, each once, valid until the distributor's next one; ``dealt_by`` names columns that the distributor decides."""
    keys = [*dealt_by, "distributor_id"]
    by_time = Window.partitionBy(*keys).orderBy("valid_from")
    # rows equal in (distributor_id, updated_at) are copies of one version
    dated = versions.dropDuplicates([*keys, "valid_from"]).withColumn("valid_to", F.lead("valid_from").over(by_time))
    return dated.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS, *dealt_by)


def distributor_history(updates: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Merge distributor update rows into a validity-dated history.

    Each distinct (distributor, updated_at) is one version, valid until the
    distributor's next update; the latest is current.  Merging re-derives the
    validity of the affected distributors' versions, which closes the previous
    current row.  The window is per distributor over its few versions.
    """
    new = _undated(updates)
    return _dated(new if history is None else history.select(new.columns).unionByName(new))


def merge_distributor_history(spark: SparkSession, updates: DataFrame, history_path: str, version: int) -> DataFrame:
    """Merge updates into the history table stored at ``history_path`` as a new committed version.

    Only the parts that hold distributors with updates are read and dated anew; a
    version that is already committed is not merged again.
    """
    upsert_batch(_undated(updates), version, history_path, ["distributor_id"], merge=_dated)
    return read_current(spark, history_path, HISTORY_SCHEMA)


def distributor_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every update row of the table into a stored distributor history and return it."""
    updates = read_table(spark, tables_dir, "dim_distributors")
    return merge_distributor_history(spark, updates, scratch_path(spark, "distributor-history"), 0)


def history_changes(history: DataFrame) -> DataFrame:
    """Per month, what the updates of that month changed in the history."""
    before = F.lag(F.struct(folded("channel").alias("channel"), "city")).over(Window.partitionBy("distributor_id").orderBy("valid_from"))
    follows = F.col("_b").isNotNull()

    def number(condition, name: str):
        return F.sum(condition.cast("long")).alias(name)

    return history.withColumn("_b", before).groupBy(_month("valid_from").alias("batch_month")).agg(
        F.count(F.lit(1)).alias("versions"), number(~follows, "new_distributors"), number(follows, "closed_versions"),
        number(follows & ~folded("channel").eqNullSafe(F.col("_b.channel")), "channel_changes"),
        number(follows & ~F.col("city").eqNullSafe(F.col("_b.city")), "city_changes"),
    )


def _month(moment: str):
    return F.trunc(F.to_date(moment), "month")


def merge_distributor_months(spark: SparkSession, updates: DataFrame, output: str) -> DataFrame:
    """Merge updates month by month (UTC) into ``<output>/history``; return the log of what each merge changed.

    A month's number is its version, so merging a month again changes neither the
    history nor the log.  Months must be merged in the order of time, so a month's
    changes can be told from the history later, and are logged after the last merge.
    """
    history, log = join_path(output, "history"), join_path(output, "log")
    monthly = updates.withColumn("_month", _month("updated_at")).persist(StorageLevel.DISK_ONLY)  # read for every month
    counts = {month.year * 12 + month.month - 1: (month, n) for month, n in monthly.groupBy("_month").count().collect()}
    parts = sum(n for _, n in counts.values()) // VERSIONS_PER_PART + 1
    merged = max(committed_versions(spark, history), default=-1)
    for version in sorted(v for v in counts if v > merged):
        batch = monthly.where(F.col("_month") == F.lit(counts[version][0]))
        upsert_batch(_undated(batch), version, history, ["distributor_id"], merge=_dated, parts=parts)
    monthly.unpersist()
    merged, logged = (max(committed_versions(spark, path), default=-1) for path in (history, log))
    if merged > logged:
        changes = history_changes(read_current(spark, history, HISTORY_SCHEMA))
        append_batch(changes.where(F.year("batch_month") * 12 + F.month("batch_month") - 1 > logged), merged, log)
    so_far = Window.orderBy("batch_month")  # one row per month
    merges = read_appended(spark, log, schema=CHANGES_SCHEMA)
    return merges.select(*[c.split()[0] for c in CHANGES_SCHEMA.split(", ")], F.sum("new_distributors").over(so_far).alias("current_distributors"))


def distributor_master_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all distributor updates month by month into a fresh history and return the log of changes."""
    return merge_distributor_months(spark, read_table(spark, tables_dir, "dim_distributors"), scratch_path(spark, "distributor-master"))


CURRENT_ORDERS_UPSERT_SQL = """
SELECT order_id, supplier_id, product_id, depot_id, order_date, expected_date, actual_date, year, month, ordered_qty,
       received_qty, total_cost, lead_time_actual,
       CASE lower(trim(order_status)) WHEN 'delivered' THEN 'Delivered' WHEN 'delayed' THEN 'Delayed'
            WHEN 'pending' THEN 'Pending' ELSE trim(order_status) END AS order_status, load_ts
FROM (SELECT DISTINCT ON (order_id) * FROM fact_orders ORDER BY order_id, load_ts DESC)
"""

CURRENT_INVENTORY_SNAPSHOTS_SQL = """
SELECT depot_id, product_id, date_id, stock_received, stock_dispatched, closing_stock, reorder_level,
       CASE lower(trim(reorder_flag)) WHEN 'yes' THEN 'YES' WHEN 'no' THEN 'NO' ELSE trim(reorder_flag) END
         AS reorder_flag, load_ts
FROM (SELECT DISTINCT ON (depot_id, product_id, date_id) * FROM fact_inventory
      ORDER BY depot_id, product_id, date_id, load_ts DESC)
"""

DISTRIBUTOR_HISTORY_SCD2_SQL = """
WITH v AS (SELECT DISTINCT * FROM dim_distributors)
SELECT distributor_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY distributor_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY distributor_id ORDER BY updated_at) IS NULL AS is_current,
       distributor_name,
       CASE lower(trim(channel)) WHEN 'gt' THEN 'GT' WHEN 'mt' THEN 'MT' WHEN 'horeca' THEN 'HoReCa'
            ELSE trim(channel) END AS channel, city, state
FROM v
"""

DISTRIBUTOR_MASTER_MERGE_SQL = """
WITH v AS (
  SELECT DISTINCT distributor_id, updated_at, lower(trim(channel)) AS channel, city FROM dim_distributors
), p AS (
  SELECT *, CAST(date_trunc('month', updated_at) AS DATE) AS batch_month, row_number() OVER w AS nth,
         lag(channel) OVER w AS old_channel, lag(city) OVER w AS old_city
  FROM v WINDOW w AS (PARTITION BY distributor_id ORDER BY updated_at)
)
SELECT batch_month, COUNT(*) AS versions, COUNT(*) FILTER (nth = 1) AS new_distributors, COUNT(*) FILTER (nth > 1) AS closed_versions,
       COUNT(*) FILTER (nth > 1 AND channel IS DISTINCT FROM old_channel) AS channel_changes,
       COUNT(*) FILTER (nth > 1 AND city IS DISTINCT FROM old_city) AS city_changes,
       CAST(SUM(COUNT(*) FILTER (nth = 1)) OVER (ORDER BY batch_month) AS BIGINT) AS current_distributors
FROM p GROUP BY batch_month
"""


def _load_sql() -> str:
    parts = []
    for t in TABLES:
        if t in DIMENSIONS:
            bad = "FALSE"
        else:
            bad = " OR ".join(
                f"{k} IS NULL OR {k} NOT IN (SELECT {DIMENSION_KEYS[d]} FROM {d})" for k, d in FACT_KEYS[t]
            )
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, "
            f"(SELECT COUNT(*) FROM {t}) - COUNT(*) AS exact_repeats, "
            f"SUM(CASE WHEN {bad} THEN 1 ELSE 0 END) AS rows_quarantined, "
            f"COUNT(*) - SUM(CASE WHEN {bad} THEN 1 ELSE 0 END) AS rows_loaded "
            f"FROM (SELECT DISTINCT * FROM {t})"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_STAR_TABLES_SQL = _load_sql()
