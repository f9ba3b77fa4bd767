"""Data-quality reports over the raw star tables.

Each report reduces a table before comparing it with anything: fact keys are
first counted per distinct key value, so the check against a dimension joins
distinct keys, not fact rows; duplicate detection groups full rows once and
derives every count from those groups.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from chainlens.functions.measures import MICROS_PER_DAY, count_if, day_start_micros, pct, ts_micros
from chainlens.sources.star import FACT_KEYS, FACTS, SCHEMAS, TABLES, Star, kpi

DIMENSION_KEYS = {
    "dim_products": "product_id", "dim_suppliers": "supplier_id",
    "dim_depots": "depot_id", "dim_distributors": "distributor_id",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


@kpi
def referential_integrity_report(star: Star) -> DataFrame:
    """Per fact table and key column: rows, null keys, rows with unknown keys and distinct unknown keys."""
    parts = []
    for table, keys in FACT_KEYS.items():
        for key, dim in keys:
            per_key = star.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            known = star.table(dim).select(F.col(DIMENSION_KEYS[dim]).alias(key)).distinct().withColumn("_known", F.lit(True))
            tagged = per_key.join(known, key, "left")
            orphan = F.col(key).isNotNull() & F.col("_known").isNull()
            parts.append(tagged.agg(
                F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.coalesce(count_if(orphan), F.lit(0)).cast("long").alias("orphan_keys"),
            ))
    return _union(parts)


def _integrity_sql() -> str:
    parts = []
    for table, keys in FACT_KEYS.items():
        for key, dim in keys:
            dkey = DIMENSION_KEYS[dim]
            parts.append(
                f"SELECT '{table}' AS table_name, '{key}' AS key_column, COUNT(*) AS rows, "
                f"SUM(CASE WHEN f.{key} IS NULL THEN 1 ELSE 0 END) AS null_keys, "
                f"SUM(CASE WHEN f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {dkey} FROM {dim}) THEN 1 ELSE 0 END) "
                f"AS orphan_rows, COUNT(DISTINCT CASE WHEN f.{key} NOT IN (SELECT {dkey} FROM {dim}) THEN f.{key} END) "
                f"AS orphan_keys FROM {table} f"
            )
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = _integrity_sql()


@kpi
def null_profile(star: Star) -> DataFrame:
    """Null count and share of every column of the eight tables (one scan per table)."""
    parts = []
    for table in TABLES:
        df = star.table(table)
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[(F.count(F.lit(1)) - F.count(F.col(c))).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
        long = counts.selectExpr("_rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, nulls)")
        parts.append(long.select(
            F.lit(table).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
            F.col("nulls").cast("long").alias("nulls"), pct("nulls", "_rows", 4).alias("null_pct"),
        ))
    return _union(parts)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({f.name}) AS nulls, "
    f"round((COUNT(*) - COUNT({f.name})) * 100.0 / NULLIF(COUNT(*), 0), 4) AS null_pct FROM {t}"
    for t in TABLES for f in SCHEMAS[t].fields
)


@kpi
def duplicate_rows_report(star: Star) -> DataFrame:
    """Per table: rows, distinct rows, extra copies and natural keys carrying several versions."""
    parts = []
    for table in TABLES:
        df = star.table(table)
        key = ["depot_id", "product_id", "date_id"] if table == "fact_inventory" else [df.columns[0]]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = groups.groupBy(*key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
        parts.append(per_key.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.coalesce(F.sum("_rows") - F.sum("_versions"), F.lit(0)).cast("long").alias("repeated_copies"),
            F.coalesce(count_if(F.col("_versions") > 1), F.lit(0)).cast("long").alias("keys_with_versions"),
        ))
    return _union(parts)


def _duplicates_sql() -> str:
    parts = []
    for t in TABLES:
        key = "depot_id, product_id, date_id" if t == "fact_inventory" else SCHEMAS[t].fields[0].name
        parts.append(
            f"(WITH g AS (SELECT *, COUNT(*) AS c FROM {t} GROUP BY ALL) "
            f"SELECT '{t}' AS table_name, COALESCE(SUM(c), 0) AS rows, COUNT(*) AS distinct_rows, "
            f"COALESCE(SUM(c), 0) - COUNT(*) AS repeated_copies, "
            f"(SELECT COUNT(*) FROM (SELECT {key} FROM g GROUP BY {key} HAVING COUNT(*) > 1)) AS keys_with_versions "
            f"FROM g)"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_ROWS_REPORT_SQL = _duplicates_sql()

BUSINESS_DATES = {
    "fact_orders": "coalesce(actual_date, order_date)",
    "fact_inventory": "date_id",
    "fact_shipments": "shipment_date",
    "fact_sales_dispatch": "dispatch_date",
}

# Rows arriving more than this many days after their business date are late.
LATE_AFTER_DAYS = 7


@kpi
def late_arrivals_report(star: Star, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per fact table: rows arriving more than ``late_after`` days after their business date, and the worst lag."""
    parts = []
    for table in FACTS:
        lag = F.floor((ts_micros("load_ts") - day_start_micros(F.expr(BUSINESS_DATES[table]))) / F.lit(MICROS_PER_DAY))
        lagged = star.table(table).select(lag.alias("_lag"))
        parts.append(lagged.agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.coalesce(count_if(F.col("_lag") > late_after), F.lit(0)).cast("long").alias("late_rows"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        ))
    out = _union(parts)
    return out.select("table_name", "rows", "late_rows", pct("late_rows", "rows").alias("late_pct"), "max_lag_days")


LATE_ARRIVALS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, "
    f"SUM(CASE WHEN floor((epoch_us(load_ts) - epoch_us(({d})::TIMESTAMP)) / 86400000000.0) > 7 THEN 1 ELSE 0 END) AS late_rows, "
    f"round(SUM(CASE WHEN floor((epoch_us(load_ts) - epoch_us(({d})::TIMESTAMP)) / 86400000000.0) > 7 THEN 1 ELSE 0 END)"
    f" * 100.0 / NULLIF(COUNT(*), 0), 2) AS late_pct, "
    f"CAST(MAX(floor((epoch_us(load_ts) - epoch_us(({d})::TIMESTAMP)) / 86400000000.0)) AS INTEGER) AS max_lag_days "
    f"FROM {t}"
    for t, d in BUSINESS_DATES.items()
)

_SPACES = re.compile(r"\s+")


def name_key_text(name: str | None) -> str | None:
    """NFKC form, trimmed, inner white-space runs collapsed to one space, full Unicode lower case."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name)
    return _SPACES.sub(" ", text.strip()).lower()


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Vectorised ``name_key_text`` (Spark has no Unicode normalisation built in)."""
    return names.map(name_key_text, na_action="ignore")


@kpi
def product_name_collisions(star: Star) -> DataFrame:
    """Groups of distinct SKUs whose names are equal after normalising Unicode form, spacing and case.

    The catalogue is a small fixed dimension, so collecting each group's ids
    is bounded by the number of products.
    """
    keyed = star.products.where(F.col("product_name").isNotNull()).select(
        "product_id", name_key("product_name").alias("name_key")
    )
    groups = keyed.groupBy("name_key").agg(
        F.countDistinct("product_id").alias("skus"), F.sort_array(F.collect_set("product_id")).alias("product_ids")
    )
    return groups.where(F.col("skus") >= 2)

