"""Exact ratio rounding, code normalisation and version picking on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from chainlens.functions.measures import pct, ratio
from chainlens.functions.text import CHANNELS, canonical, is_code
from chainlens.functions.versions import latest_by


def test_ratio_rounds_half_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (3, 8), (1, 3), (2, 3), (5, 0), (None, 4), (7, None), (123456789, 1000000000)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [12.5, -12.5, 37.5, 33.33, 66.67, None, None, None, 12.35]
    got2 = [r[0] for r in df.select(ratio("a", "b", 1)).collect()]
    assert got2 == [0.1, -0.1, 0.4, 0.3, 0.7, None, None, None, 0.1]


def test_ratio_on_money(spark):
    df = spark.createDataFrame([(Decimal("10.05"), Decimal("2.00")), (Decimal("0.01"), Decimal("3.00"))], "a decimal(18,2), b decimal(18,2)")
    assert [r[0] for r in df.select(ratio("a", "b", 2)).collect()] == [5.03, 0.0]
    assert [r[0] for r in df.select(ratio("a", "b", 4)).collect()] == [5.025, 0.0033]


def test_codes_ignore_case_and_spaces(spark):
    df = spark.createDataFrame([(" On Time ",), ("ON TIME",), ("on  time",), (None,), ("Delayed",)], "s string")
    assert [r[0] for r in df.select(is_code("s", "on time")).collect()] == [True, True, False, False, False]
    ch = spark.createDataFrame([(" gt",), ("HORECA ",), ("Mt",), ("other ",), (None,)], "c string")
    assert [r[0] for r in ch.select(canonical("c", CHANNELS)).collect()] == ["GT", "HoReCa", "MT", "other", None]


def test_latest_version_wins_whatever_arrival_order(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "Pending", t), (1, "Delivered", t + dt.timedelta(days=3)), (1, "Pending", t),
        (2, "Delayed", t + dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(list(reversed(rows)), "order_id long, order_status string, load_ts timestamp")
    got = {r.order_id: r.order_status for r in latest_by(df, ["order_id"]).collect()}
    assert got == {1: "Delivered", 2: "Delayed"}


def test_dimension_is_broadcast_only_within_its_row_bound(spark, monkeypatch):
    import chainlens.sources.star as star_module
    from chainlens.sources.star import Star

    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "product_id int, product_name string")
    fact = spark.createDataFrame([(1, 5), (3, 7), (3, 1), (9, 2)], "product_id int, qty int")

    def plan(star):
        joined = fact.join(star.dimension("dim_products", "product_id", "product_name"), "product_id")
        return joined, joined._jdf.queryExecution().analyzed().toString()

    small, text = plan(Star.of(spark, dim_products=dim))
    assert "broadcast" in text.lower()
    monkeypatch.setattr(star_module, "BROADCAST_MAX_ROWS", 2)
    large, text = plan(Star.of(spark, dim_products=dim))
    assert "broadcast" not in text.lower()
    expected = [(1, 5, "a"), (3, 1, "c"), (3, 7, "c")]
    for joined in (small, large):
        assert sorted(tuple(r) for r in joined.select("product_id", "qty", "product_name").collect()) == expected


def test_count_below_matches_brute_force_per_group(spark):
    from chainlens.operators.ranking import count_below

    # ties, a value held by a third of the rows, nulls and a group with one row
    rows = [(i, "a", 7 if i % 3 == 0 else i % 11) for i in range(60)]
    rows += [(100 + i, "b", None if i % 4 == 0 else -i) for i in range(20)]
    rows += [(200, "c", 5)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    got = {r.id: r.below for r in count_below(df, "v", "below", partitions=4, by=["g"]).collect()}
    for i, g, v in rows:
        want = None if v is None else sum(1 for _, g2, v2 in rows if g2 == g and v2 is not None and v2 < v)
        assert got[i] == want
    plain = {r.id: r.below for r in count_below(df, "v", "below", partitions=3).collect()}
    for i, _, v in rows:
        want = None if v is None else sum(1 for _, _, v2 in rows if v2 is not None and v2 < v)
        assert plain[i] == want


def test_ratio_equals_fractions_for_large_totals(spark):
    import random
    from fractions import Fraction

    random.seed(9)
    pairs = [(random.randint(-(10 ** random.randint(1, 27)), 10 ** random.randint(1, 27)), random.randint(1, 10 ** random.randint(1, 27))) for _ in range(500)]
    pairs = [(a, b) for a, b in pairs if abs(a) < b * 10**9] + [(12344996, 10**8), (12345000, 10**8), (-12345000, 10**8)]
    df = spark.createDataFrame([(i, Decimal(a), Decimal(b)) for i, (a, b) in enumerate(pairs)], "i int, a decimal(38,0), b decimal(38,0)")
    for i, got in df.select("i", ratio("a", "b", 2, times=100, scale=0)).collect():
        exact = Fraction(pairs[i][0] * 10_000, pairs[i][1])
        units = int(abs(exact) + Fraction(1, 2))
        assert got == (units if exact >= 0 else -units) / 100, pairs[i]


def test_count_below_does_not_depend_on_exchange_reuse(spark):
    from chainlens.operators.ranking import count_below

    df = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = count_below(df, "v", "below", partitions=8)
        again = df.orderBy("v").rdd.map(lambda r: r.v).zipWithIndex().toDF(["v", "place"])
        assert ranked.join(again, "v").where("below <> place").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_comparison_tells_neighbours_apart():
    from compare import _close

    assert not _close(5, 6) and not _close(5100001, 5100002) and not _close(Decimal("1.00"), Decimal("1.01")) and not _close(12.34, 12.35)
    assert _close(5, Decimal(5)) and _close(0.1 + 0.2, 0.3) and not _close(None, 0.0) and _close((1, "a"), (1, "a"))
