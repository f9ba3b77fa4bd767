"""Stock decisions against plain loops over small tables that the tests build."""

import datetime as dt
import random
from decimal import Decimal

from chainlens.plans import replenishment
from chainlens.sources.star import SCHEMAS, Star

LAST = dt.date(2025, 12, 28)


def _snapshot(depot, product, weeks_ago, stock, level=10, received=0, sent=0, arrived=1):
    day = LAST - dt.timedelta(weeks=weeks_ago)
    return (depot, product, day, received, sent, stock, level, "NO", dt.datetime(2025, 12, arrived))


def _depot(i, region):
    return (i, f"D{i}", "City", "State", region, 100, dt.date(2020, 1, 1))


def _star(spark, **rows):
    return Star.of(spark, **{t: spark.createDataFrame(r, SCHEMAS[t]) for t, r in rows.items()})


def _serve(givers, takers):
    """Each giver in turn fills the first taker still in need."""
    moves = []
    for g in sorted(givers):
        for t in sorted(takers):
            units = min(givers[g], takers[t])
            if units > 0:
                moves.append((g, t, units))
                givers[g] -= units
                takers[t] -= units
    return moves


def test_transfers_equal_a_loop_over_givers_and_takers(spark):
    luck = random.Random(3)
    regions = {d: luck.choice(["North", "South", "East"]) for d in range(1, 25)}  # depots 25 to 28 are unknown
    stock = {(d, p): luck.choice([0, 3, 10, 30, 31, 47, 90]) for d in range(1, 29) for p in range(1, 7)}
    rows = [_snapshot(d, p, 0, s) for (d, p), s in stock.items()]
    rows += [_snapshot(d, p, 1, 9999) for (d, p) in stock]  # last week's stock counts for nothing
    want = []
    for p in range(1, 7):
        give = {d: stock[d, p] - 30 for d in range(1, 29) if stock[d, p] > 30}
        take = {d: 10 - stock[d, p] for d in range(1, 29) if stock[d, p] < 10}
        for region in sorted(set(regions.values())):
            near = [{d: n for d, n in side.items() if regions.get(d) == region} for side in (give, take)]
            want += [(p, *move, True) for move in _serve(*near)]
            for side, rest in zip((give, take), near):
                side.update(rest)
        want += [(p, *move, False) for move in _serve(give, take)]
    star = _star(spark, fact_inventory=rows, dim_depots=[_depot(d, r) for d, r in regions.items()])
    got = [tuple(r) for r in replenishment.stock_transfer_plan(star).collect()]
    assert sorted(got) == sorted(want) and {r[-1] for r in want} == {True, False}


def test_stock_age_takes_the_latest_receipts_first(spark):
    rows = [
        # 25 on hand: 10 of today, 0 for the negative receipt, 15 of the 40 received three weeks ago
        _snapshot(1, 1, 0, 25, received=10), _snapshot(1, 1, 1, 0, received=-4), _snapshot(1, 1, 3, 0, received=40), _snapshot(1, 1, 9, 0, received=7),
        # a corrected snapshot replaces the first version; 3 units are unexplained
        _snapshot(1, 2, 0, 90, received=90, arrived=1), _snapshot(1, 2, 0, 9, received=2, arrived=5), _snapshot(1, 2, 2, 9, received=4),
        _snapshot(2, 1, 0, 6), _snapshot(2, 2, 0, 0, received=5), _snapshot(2, 3, 1, 50, received=50),
    ]
    got = sorted(tuple(r) for r in replenishment.stock_age_fifo(_star(spark, fact_inventory=rows)).collect())
    assert got == [
        (1, 1, 25, LAST - dt.timedelta(weeks=3), 12.6, 0),
        (1, 2, 9, LAST - dt.timedelta(weeks=2), 9.3, 3),
        (2, 1, 6, None, None, 6),
    ]


def test_cover_alerts_use_the_supplier_of_the_latest_order(spark):
    def order(i, supplier, day, arrived=1, depot=1):
        return (i, supplier, 1, depot, day, day, None, 2025, 12, 5, None, Decimal(1), None, "Pending", dt.datetime(2025, 12, arrived))

    def supplier(i, days):
        return (i, f"S{i}", "CO2", None, days, "City")

    day = dt.date(2025, 12, 1)
    orders = [
        order(1, 7, day), order(2, 8, day), order(3, 7, LAST + dt.timedelta(days=1)),  # the last one comes after the snapshot
        order(4, 7, day, depot=2), order(5, 8, day, depot=3), order(6, 99, day, depot=4),
    ]
    rows = [  # 10 a week are sent, so 20 on hand last 14 days
        *[_snapshot(d, 1, w, 20, sent=10) for d in (1, 2, 4) for w in (0, 1, 11)], _snapshot(1, 1, 12, 20, sent=9999), _snapshot(3, 1, 0, 20, sent=0),
    ]
    star = _star(spark, fact_inventory=rows, fact_orders=orders, dim_suppliers=[supplier(7, 14), supplier(8, 15)])
    got = [tuple(r) for r in replenishment.depot_stock_cover_alerts(star).collect()]
    assert got == [(1, 1, 8, day, 20, 14.0, 15, 1.0)]
