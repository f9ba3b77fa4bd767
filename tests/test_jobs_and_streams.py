"""Streaming and table-writing jobs: restarts, replays and reruns on rows built by the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlens.jobs import loads, publish
from chainlens.sources.star import SCHEMAS, TABLES, SchemaMismatch, read_csv_table, read_table

UTC = dt.timezone.utc


def _dispatch_row(i, day, cases, revenue, arrived, depot=1):
    d = dt.date(2025, 3, day)
    return (i, depot, 5100001, 10 + i % 3, "GT", d, 2025, 3, cases, Decimal("10.00"), Decimal(revenue),
            dt.datetime(2025, 3, arrived, 12, tzinfo=UTC))


def _write(spark, rows, table, folder, name):
    """Land one batch of files in its own sub-folder; jobs read ``folder/*``."""
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _paths(scratch):
    return os.path.join(scratch, "src"), os.path.join(scratch, "src", "*"), os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="chainlens-test-")


def _order(i, status, arrived):
    return (i, 1, 5100001, 7, dt.date(2025, 2, 1), dt.date(2025, 2, 5), None, 2025, 2, 10, None,
            Decimal("100.00"), None, status, dt.datetime(2025, 2, arrived, tzinfo=UTC))


def test_current_orders_keep_newest_whatever_the_batches(spark, scratch):
    src, glob, out, ckpt = _paths(scratch)
    _write(spark, [_order(1, "Pending", 1), _order(1, " delayed", 9), _order(2, "PENDING ", 2)], "fact_orders", src, "a")
    loads.merge_current(spark, glob, "fact_orders", ["order_id"], out, ckpt)
    # an older version of order 1 arrives after the newer one
    _write(spark, [_order(1, "Delivered", 5), _order(2, "Delivered", 6)], "fact_orders", src, "b")
    got = {r.order_id: r.order_status for r in loads.merge_current(spark, glob, "fact_orders", ["order_id"], out, ckpt).collect()}
    assert got == {1: "Delayed", 2: "Delivered"}


def test_current_orders_of_stored_folders_with_and_without_rows(spark, scratch):
    orders = [_order(1, "Pending", 1), _order(1, " delayed", 9), _order(2, "PENDING ", 2)]
    for name, rows in {"some": orders, "none": []}.items():
        frame = spark.createDataFrame(rows, SCHEMAS["fact_orders"])
        frame.repartition(2).write.parquet(os.path.join(scratch, name, "fact_orders.parquet"))
    some, none = (loads.current_orders_upsert(spark, os.path.join(scratch, name)) for name in ("some", "none"))
    assert sorted((r.order_id, r.order_status) for r in some.collect()) == [(1, "Delayed"), (2, "Pending")]
    assert none.schema == some.schema and none.count() == 0


def test_distributor_history_closes_previous_row(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    first = spark.createDataFrame([(1, "A", " gt", "X", "S", t0), (1, "A", " gt", "X", "S", t0)], SCHEMAS["dim_distributors"])
    hist = loads.distributor_history(first)
    later = spark.createDataFrame([(1, "A", "MT", "Y", "S", t0 + dt.timedelta(days=30))], SCHEMAS["dim_distributors"])
    rows = sorted(loads.distributor_history(later, hist).collect(), key=lambda r: r.valid_from)
    closed_at = (t0 + dt.timedelta(days=30)).replace(tzinfo=None)
    assert [(r.channel, r.is_current, r.valid_to) for r in rows] == [("GT", False, closed_at), ("MT", True, None)]


def test_stored_history_takes_later_updates_once(spark, scratch):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    t1 = t0 + dt.timedelta(days=30)
    schema, out = SCHEMAS["dim_distributors"], os.path.join(scratch, "history")
    first = spark.createDataFrame([(1, " A ", "gt", "X", "S", t0), (2, "B", "MT", "Y", "S", t0)], schema)
    later = spark.createDataFrame([(1, " A ", "MT", "X", "S", t1)], schema)
    for version, updates in enumerate([first, later]):
        loads.merge_distributor_history(spark, updates, out, version)
    again = loads.merge_distributor_history(spark, later, out, 1)  # a repeated merge changes nothing
    rows = sorted((r.distributor_id, r.distributor_name, r.channel, r.valid_to, r.is_current) for r in again.collect())
    assert rows == [(1, " A ", "GT", t1.replace(tzinfo=None), False), (1, " A ", "MT", None, True), (2, "B", "MT", None, True)]


def test_load_rejects_mistyped_column(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "product_id string, product_name string")
    bad.write.parquet(os.path.join(scratch, "dim_products.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "dim_products", validate=True)


def test_load_rerun_replaces_output(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "load")
    first = {r.table_name: r for r in loads.load_star(spark, root, out).collect()}
    second = {r.table_name: r for r in loads.load_star(spark, root, out).collect()}
    assert first == second and set(first) == set(TABLES)
    for t, r in first.items():
        assert r.rows_loaded + r.rows_quarantined + r.exact_repeats == r.rows_read
        clean = spark.read.parquet(os.path.join(out, t))
        bad = spark.read.parquet(os.path.join(out, "quarantine", t))
        assert (clean.count(), bad.count()) == (r.rows_loaded, r.rows_quarantined)
        assert clean.columns == SCHEMAS[t].fieldNames()
        assert bad.where(F.col("failed_key").isNull()).count() == 0
    assert first["fact_orders"].rows_quarantined > 0


def test_load_counts_rows_as_it_writes_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(loads, "TABLES", ["dim_depots", "fact_shipments"])
    depots = [(7, "D", "X", "S", "R", 1, None)]
    ships = [(i, depot, None, None, " delayed", None, None, None, None, None, None) for i, depot in ((1, 7), (1, 7), (1, 7), (2, None), (3, 8), (3, 8))]
    for name, rows in {"some": (depots, ships), "none": ([], [])}.items():
        for table, stored in zip(loads.TABLES, rows):
            spark.createDataFrame(stored, SCHEMAS[table]).write.parquet(os.path.join(scratch, name, f"{table}.parquet"))
    some, none = (loads.load_star(spark, os.path.join(scratch, name), os.path.join(scratch, f"{name}-out")) for name in ("some", "none"))
    assert [tuple(r) for r in some.collect()] == [("dim_depots", 1, 0, 0, 1), ("fact_shipments", 6, 3, 2, 1)]
    assert [tuple(r) for r in none.collect()] == [("dim_depots", 0, 0, 0, 0), ("fact_shipments", 0, 0, 0, 0)]
    assert not some.inputFiles()  # no table is read again for the summary


def test_load_from_csv_equals_load_from_parquet(spark, data_root, scratch, monkeypatch):
    tables = ["dim_depots", "fact_shipments"]
    monkeypatch.setattr(loads, "TABLES", tables)
    root, csv = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "csv")
    for t in tables:  # columns in another order, and one that is not declared
        rows = read_table(spark, root, t).select(*reversed(SCHEMAS[t].fieldNames()), F.lit('a "b",\nc').alias("extra"))
        # the writer trims text and cuts microseconds otherwise
        kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        rows.write.options(header=True, escape='"', **kept).csv(os.path.join(csv, f"{t}.csv"))
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    assert loads.load_star(spark, csv, b, format="csv").collect() == loads.load_star(spark, root, a).collect()
    for t in tables:
        one, other = (spark.read.parquet(os.path.join(x, t)) for x in (a, b))
        assert one.schema == other.schema
        assert sorted(map(repr, one.collect())) == sorted(map(repr, other.collect()))


def test_csv_with_missing_column_or_mistyped_value_fails(spark, scratch):
    path = os.path.join(scratch, "dim_suppliers.csv")
    spark.createDataFrame([(1, "x")], "supplier_id int, city string").write.csv(path, header=True)
    with pytest.raises(SchemaMismatch):
        read_csv_table(spark, scratch, "dim_suppliers")
    columns = SCHEMAS["dim_suppliers"].fieldNames()
    spark.createDataFrame([tuple("x" for _ in columns)], columns).write.mode("overwrite").csv(path, header=True)
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv_table(spark, scratch, "dim_suppliers").collect()


def test_receipts_are_matched_with_orders_and_snapshots(spark, scratch):
    from chainlens.jobs.receipts import match_receipts
    from chainlens.sources.star import Star

    day, late = dt.date(2025, 2, 2), dt.date(2025, 2, 9)
    receipts = [
        (1, 1, 7, 5, day, 4, day, None), (1, 1, 7, 5, day, 4, day, None), (2, 1, 7, 5, late, 3, late, None), (3, None, 7, 5, day, 9, day, None),
        (4, 8, None, 5, day, 2, day, None),
    ]
    stock = [(7, 5, day, 0, 0, s, 1, "NO", dt.datetime(2025, 2, s)) for s in (3, 4)]
    frames = {"fact_goods_receipts": receipts, "fact_inventory": stock, "fact_orders": [_order(1, "Pending", 1), _order(2, "Pending", 1)]}
    star = Star.of(spark, **{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in frames.items()})
    path = os.path.join(scratch, "unassigned")
    assert sorted(tuple(r) for r in match_receipts(star, path).collect()) == [
        (1, 10, None, 2, 7, late, 4, day, 7), (2, 10, None, 0, 0, None, 0, None, 0), (8, None, None, 1, 2, day, 0, None, 2),
    ]
    assert [r.receipt_id for r in spark.read.parquet(path).collect()] == [3]
