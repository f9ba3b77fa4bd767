"""The eight star-schema tables: declared schemas and a lazy loader.

``Star`` opens a table only when a KPI first asks for it, always with the
declared schema, so Catalyst prunes columns and pushes filters into the parquet
scan.  A KPI function takes a ``Star`` (or ``spark, path``) and returns a lazy
DataFrame.  The one action here is ``Star.dimension``'s row-count check,
which runs once per dimension table before that table is broadcast.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.session import join_path

# A dimension is broadcast to every task only when it provably has at most this
# many rows; the few label columns a join needs then stay within tens of MB.
# A larger dimension joins by shuffle (AQE may still switch to a broadcast at
# run time when the filtered side turns out small).
BROADCAST_MAX_ROWS = 1_000_000

MONEY = T.DecimalType(18, 2)
UTC_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dim_products": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()), ("brand", T.StringType()),
        ("category", T.StringType()), ("pack_size_ml", T.IntegerType()), ("mrp", MONEY),
        ("launch_date", T.DateType()),
    ),
    "dim_suppliers": _schema(
        ("supplier_id", T.LongType()), ("supplier_name", T.StringType()), ("supplier_type", T.StringType()),
        ("rating", T.DecimalType(3, 1)), ("lead_time_days", T.IntegerType()), ("city", T.StringType()),
    ),
    "dim_depots": _schema(
        ("depot_id", T.LongType()), ("depot_name", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("region", T.StringType()), ("depot_capacity_units", T.LongType()),
        ("opened_on", T.DateType()),
    ),
    "dim_distributors": _schema(
        ("distributor_id", T.LongType()), ("distributor_name", T.StringType()), ("channel", T.StringType()),
        ("city", T.StringType()), ("state", T.StringType()), ("updated_at", UTC_TS),
    ),
    "fact_orders": _schema(
        ("order_id", T.LongType()), ("supplier_id", T.LongType()), ("product_id", T.LongType()),
        ("depot_id", T.LongType()), ("order_date", T.DateType()), ("expected_date", T.DateType()),
        ("actual_date", T.DateType()), ("year", T.IntegerType()), ("month", T.IntegerType()),
        ("ordered_qty", T.LongType()), ("received_qty", T.LongType()), ("total_cost", MONEY),
        ("lead_time_actual", T.IntegerType()), ("order_status", T.StringType()), ("load_ts", UTC_TS),
    ),
    "fact_inventory": _schema(
        ("depot_id", T.LongType()), ("product_id", T.LongType()), ("date_id", T.DateType()),
        ("stock_received", T.LongType()), ("stock_dispatched", T.LongType()), ("closing_stock", T.LongType()),
        ("reorder_level", T.LongType()), ("reorder_flag", T.StringType()), ("load_ts", UTC_TS),
    ),
    "fact_shipments": _schema(
        ("shipment_id", T.LongType()), ("depot_id", T.LongType()), ("shipment_date", T.DateType()),
        ("transporter_name", T.StringType()), ("delivery_status", T.StringType()), ("delay_days", T.IntegerType()),
        ("dispatched_qty", T.LongType()), ("distance_km", T.DecimalType(10, 2)), ("freight_cost", MONEY),
        ("remarks", T.StringType()), ("load_ts", UTC_TS),
    ),
    "fact_sales_dispatch": _schema(
        ("dispatch_id", T.LongType()), ("depot_id", T.LongType()), ("product_id", T.LongType()),
        ("distributor_id", T.LongType()), ("channel", T.StringType()), ("dispatch_date", T.DateType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()), ("dispatched_cases", T.LongType()),
        ("unit_price", MONEY), ("total_revenue", MONEY), ("load_ts", UTC_TS),
    ),
    # goods booked in at depots; kept beside the star, which the dashboard reads without it
    "fact_goods_receipts": _schema(
        ("receipt_id", T.LongType()), ("order_id", T.LongType()), ("depot_id", T.LongType()), ("product_id", T.LongType()),
        ("receipt_date", T.DateType()), ("received_units", T.LongType()), ("snapshot_date", T.DateType()), ("load_ts", UTC_TS),
    ),
}

DIMENSIONS = ("dim_products", "dim_suppliers", "dim_depots", "dim_distributors")
FACTS = ("fact_orders", "fact_inventory", "fact_shipments", "fact_sales_dispatch")
TABLES = DIMENSIONS + FACTS

# Fact key columns and the dimension each must resolve to.
FACT_KEYS: dict[str, tuple[tuple[str, str], ...]] = {
    "fact_orders": (("supplier_id", "dim_suppliers"), ("product_id", "dim_products"), ("depot_id", "dim_depots")),
    "fact_inventory": (("product_id", "dim_products"), ("depot_id", "dim_depots")),
    "fact_shipments": (("depot_id", "dim_depots"),),
    "fact_sales_dispatch": (
        ("product_id", "dim_products"), ("depot_id", "dim_depots"), ("distributor_id", "dim_distributors"),
    ),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def check_schema(stored: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or has a different type."""
    found = {f.name: f.dataType for f in stored.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        have = found[field.name]
        if have != field.dataType and not (
            isinstance(field.dataType, T.TimestampType) and isinstance(have, T.TimestampNTZType)
        ):
            raise SchemaMismatch(f"{name}.{field.name}: expected {field.dataType.simpleString()}, found {have.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read one table with its declared schema (validation reads only the footer)."""
    path = table_path(root, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_csv_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<name>.csv`` (with a header; quotes in quoted text are doubled) with the declared schema.

    Columns are matched by name, whatever their order.  A missing column fails
    here, a value of another type when it is read.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"', mode="FAILFAST", enforceSchema=False)
    path, declared = join_path(root, f"{name}.csv"), SCHEMAS[name]
    found = reader.csv(path).columns
    for column in declared.fieldNames():
        if column not in found:
            raise SchemaMismatch(f"{name}: missing column {column}")
    stored = T.StructType([declared[c] if c in declared.fieldNames() else T.StructField(c, T.StringType()) for c in found])
    return reader.schema(stored).csv(path).select(*declared.fieldNames())


class Star:
    """Lazy holder of the eight tables, read from a folder or given as DataFrames."""

    def __init__(self, spark: SparkSession, root: str | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._bounded: dict[str, bool] = {}
        #: Sums of dispatches kept for several KPIs, each with the columns it is grouped by (see ``functions.totals``).
        self.totals: list[tuple[list[str], DataFrame]] = []

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Star":
        return cls(spark, None, frames)

    def as_of(self, moment: str) -> "Star":
        """The same tables with only the fact rows that arrived before ``moment`` (a timestamp as text)."""
        arrived = F.col("load_ts") < F.lit(moment).cast("timestamp")
        return Star(self.spark, None, {t: self.table(t).where(arrived) if t in FACTS else self.table(t) for t in TABLES})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def dimension(self, name: str, *cols: str) -> DataFrame:
        """Columns of a dimension table, hinted for broadcast only after its size is checked.

        The check counts at most ``BROADCAST_MAX_ROWS + 1`` rows, once per table.
        """
        frame = self.table(name)
        if name not in self._bounded:
            self._bounded[name] = frame.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
        picked = frame.select(*cols) if cols else frame
        return F.broadcast(picked) if self._bounded[name] else picked

    @property
    def products(self) -> DataFrame:
        return self.table("dim_products")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("dim_suppliers")

    @property
    def depots(self) -> DataFrame:
        return self.table("dim_depots")

    @property
    def distributors(self) -> DataFrame:
        return self.table("dim_distributors")

    @property
    def orders(self) -> DataFrame:
        return self.table("fact_orders")

    @property
    def inventory(self) -> DataFrame:
        return self.table("fact_inventory")

    @property
    def shipments(self) -> DataFrame:
        return self.table("fact_shipments")

    @property
    def dispatch(self) -> DataFrame:
        return self.table("fact_sales_dispatch")


def kpi(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a KPI be called as ``fn(star, **params)`` or ``fn(spark, path, **params)``."""

    @functools.wraps(fn)
    def wrapper(source, path: str | None = None, **params):
        star = source if isinstance(source, Star) else Star(source, path)
        return fn(star, **params)

    return wrapper
