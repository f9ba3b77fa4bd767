"""Dashboard KPIs on a tiny star whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from chainlens.plans import  sales
from chainlens.sources.star import SCHEMAS, Star

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
MARCH, APRIL = dt.date(2025, 3, 2), dt.date(2025, 4, 6)


@pytest.fixture(scope="module")
def star(spark):
    rows = {
        "dim_products": [(1, "Cola", "B", "Soda", 500, D(20), MARCH), (2, "Lime", "B", "Soda", 500, D(10), MARCH)],
        "dim_suppliers": [(1, "S1", "CO2", D("4.0"), 5, "X"), (2, "S2", "CO2", D("3.0"), 7, "Y")],
        "dim_depots": [(1, "D1", "X", "S", "North", 200, MARCH), (2, "D2", "Y", "S", "South", 0, MARCH)],
        "dim_distributors": [(1, "A", "GT", "X", "S", T0)],
        "fact_orders": [
            (1, 1, 1, 1, MARCH, MARCH, MARCH, 2025, 3, 10, 8, D(100), 9, " delayed", T0),
            (2, 1, 1, 1, MARCH, MARCH, MARCH, 2025, 3, 30, 30, D(200), 4, "Delivered", T0)],
        "fact_inventory": [
            (1, 1, MARCH, 5, 40, 10, 20, "YES", T0), (1, 1, APRIL, 5, 20, 50, 20, "no", T0), (2, 2, APRIL, 0, 8, 4, 9, "yes ", T0)],
        "fact_shipments": [(1, 1, MARCH, "Acme", "On Time", 0, 10, D(5), D(30), None, T0), (2, 1, MARCH, "Acme", "Delayed", 2, 20, D(5), D(60), None, T0)],
        "fact_sales_dispatch": [
            (1, 1, 1, 1, "GT", MARCH, 2025, 3, 5, D(10), D(50), T0), (2, 1, 2, 1, "GT", MARCH, 2025, 3, 7, D(10), D(70), T0),
            (3, 2, 1, 9, "GT", APRIL, 2025, 4, 4, D(5), D(20), T0)],
    }
    return Star.of(spark, **{name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def picked(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_distributors_and_regions(star):
    assert rows(sales.distributor_performance(star)) == [(1, "North", "A", "GT", "X", "S", 2, 12, D(120), 10.0)]
    assert rows(sales.region_dispatch(star)) == [("North", 12, D(120), 1, 2), ("South", 4, D(20), 1, 1)]


def _sale(i, product, revenue, depot=1, month=3, cases=1):
    return (i, depot, product, 1, "GT", MARCH, 2025, month, cases, D(10), D(revenue), T0)


def _order(i, depot, month, qty):
    return (i, 1, 1, depot, MARCH, MARCH, None, 2025, month, qty, None, D(1), None, "Pending", T0)
