"""Alerts as events: a log of when each key went on alert and off it.

A key's state is its latest row so far.  Rows are taken in the order of their
arrival (``load_ts``), rows of equal arrival together, and each change between
"on alert" and "off alert" becomes one event.  A key starts off alert, so its
events alternate and begin with ``raised``.

A micro-batch joins its rows with the stored state of their keys, replays the
arrivals of each key with a running maximum, appends the events to the log and
replaces the state.  The stored state carries all that later rows need, so the
log does not depend on how the stream was cut into batches.  Both tables number
their batches, so a restart writes no event twice.

The source's files must come in the order of ``load_ts``.  Rows of a file that
comes later than it should still reach the right state; their events bear their
own ``load_ts`` and follow those already written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.text import is_code
from chainlens.session import join_path
from chainlens.sources.star import SCHEMAS
from chainlens.streaming.sinks import append_batch, read_appended, read_current, stored_rows, upsert_batch


@dataclass(frozen=True)
class AlertRule:
    """What is watched: a key's latest row has the greatest ``newest_by``, and is on alert where ``on`` holds."""

    table: str
    keys: tuple[str, ...]
    newest_by: tuple[str, ...]
    details: tuple[str, ...]
    on: Callable[[], Column]

    def fields(self, names: tuple[str, ...]) -> list[T.StructField]:
        return [SCHEMAS[self.table][n] for n in names]

    @property
    def state_schema(self) -> T.StructType:
        """The latest row of each key, and the first arrival of a row that was on alert by itself."""
        version = dict.fromkeys([*self.newest_by, *self.details])
        return T.StructType([
            *self.fields(self.keys), T.StructField("latest", T.StructType(self.fields(tuple(version)))),
            T.StructField("on_alert", T.BooleanType()), T.StructField("first_alert_ts", T.TimestampType()),
        ])

    @property
    def event_schema(self) -> T.StructType:
        own = [T.StructField("event_ts", T.TimestampType()), T.StructField("event", T.StringType())]
        return T.StructType([*self.fields(self.keys), *own, *self.fields(self.details)])


#: Purchase orders whose latest version says Delayed.
ORDER_DELAYS = AlertRule(
    "fact_orders", ("order_id",), ("load_ts",), ("supplier_id", "depot_id", "expected_date", "actual_date"),
    lambda: is_code("order_status", "delayed"),
)

#: Depot-product pairs whose latest snapshot is below its reorder level; the stored flag is not used.
LOW_STOCK = AlertRule(
    "fact_inventory", ("depot_id", "product_id"), ("date_id", "load_ts"), ("date_id", "closing_stock", "reorder_level"),
    lambda: F.coalesce(F.col("closing_stock") < F.col("reorder_level"), F.lit(False)),
)


def replayed(rows: DataFrame, known: DataFrame, rule: AlertRule) -> DataFrame:
    """Every moment at which rows of a key arrived, with the key's state after it and before it.

    ``known`` holds the state that earlier rows left.  Its rows stand before all
    arrivals, with a null ``event_ts``.
    """
    latest = rule.state_schema["latest"].dataType
    version = F.struct(F.struct(*latest.names).cast(latest).alias("latest"), rule.on().alias("on_alert")).alias("version")
    arrived = rows.select(
        *rule.keys, F.col("load_ts").alias("event_ts"), version, F.when(rule.on(), F.col("load_ts")).alias("first_alert_ts"),
    )
    stored = known.select(
        *rule.keys, F.lit(None).cast("timestamp").alias("event_ts"), F.struct("latest", "on_alert").alias("version"), "first_alert_ts",
    )
    # one row per key and arrival: copies and rows of equal arrival meet before the shuffle where they can
    moments = arrived.unionByName(stored).groupBy(*rule.keys, "event_ts").agg(
        F.max("version").alias("version"), F.min("first_alert_ts").alias("first_alert_ts"),
    )
    in_turn = Window.partitionBy(*rule.keys).orderBy("event_ts")  # the stored state first, as nulls are
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = moments.withColumns({"version": F.max("version").over(so_far), "first_alert_ts": F.min("first_alert_ts").over(so_far)})
    return states.select(
        *rule.keys, "event_ts", "version.latest", "version.on_alert", "first_alert_ts",
        F.coalesce(F.lag("version.on_alert").over(in_turn), F.lit(False)).alias("was_on_alert"),
        F.lead("version").over(in_turn).isNull().alias("is_last"),
    )


def advance(batch: DataFrame, batch_id: int, output: str, rule: AlertRule) -> None:
    """Take one micro-batch: append its events to ``<output>/events`` and renew ``<output>/state``."""
    events, state = join_path(output, "events"), join_path(output, "state")
    batch = batch.persist()
    moments = replayed(batch, stored_rows(batch, batch_id, state, rule.keys, rule.state_schema), rule).persist()
    changed = moments.where(F.col("event_ts").isNotNull() & (F.col("on_alert") != F.col("was_on_alert")))
    event = F.when(F.col("on_alert"), F.lit("raised")).otherwise(F.lit("cleared")).alias("event")
    append_batch(changed.select(*rule.keys, "event_ts", event, *[F.col(f"latest.{d}").alias(d) for d in rule.details]), batch_id, events)
    upsert_batch(moments.where("is_last").select(rule.state_schema.names), batch_id, state, rule.keys)
    moments.unpersist()
    batch.unpersist()


def alert_events(spark: SparkSession, output: str, rule: AlertRule) -> DataFrame:
    """The whole log."""
    return read_appended(spark, join_path(output, "events"), schema=rule.event_schema).select(rule.event_schema.names)


def current_alerts(spark: SparkSession, output: str, rule: AlertRule) -> DataFrame:
    """The keys that are on alert now: keys, details of the latest row, and ``first_alert_ts``."""
    state = read_current(spark, join_path(output, "state"), rule.state_schema)
    return state.where("on_alert").select(*rule.keys, *[F.col(f"latest.{d}").alias(d) for d in rule.details], "first_alert_ts")
