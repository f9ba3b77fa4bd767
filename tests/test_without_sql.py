"""Queries whose result SQL cannot state exactly: checked against brute force, bounds or held-out accuracy."""

import datetime as dt
import math
import os
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from chainlens.functions.text import is_code
from chainlens.functions.versions import current_orders
from chainlens.plans import customers, models, quality
from chainlens.sources.star import SCHEMAS, Star


def _pdf(spark, root, table):
    return Star(spark, root).table(table).toPandas()


def _lower_quantile(values, q):
    vals = sorted(values)
    n = len(vals)
    k = max(1, math.ceil(q * n - 1e-12))
    return vals[k - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_distributors_estimate(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    got = {r.depot_id: r for r in customers.approx_distinct_distributors_by_depot(spark, root).collect()}
    disp = _pdf(spark, root, "fact_sales_dispatch")
    disp = disp[disp.depot_id.notna()]
    for d, grp in disp.groupby("depot_id"):
        exact = grp.distributor_id.dropna().nunique()
        est = got[int(d)].distributors
        assert got[int(d)].rows == len(grp)
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for dep, dist in edges:
        a, b = find(("depot", dep)), find(("distributor", dist))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "depot")
        deps = sum(1 for n in members if n[0] == "depot")
        for n in members:
            out[n] = (label, deps, len(members) - deps)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_network_components_match_union_find(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    disp = _pdf(spark, root, "fact_sales_dispatch")
    edges = {(int(a), int(b)) for a, b in zip(disp.depot_id, disp.distributor_id) if not pd.isna(a) and not pd.isna(b)}
    want = _components_brute(edges)
    got = {(r.node_type, r.node_id): (r.component_id, r.component_depots, r.component_distributors)
           for r in customers.supply_network_components(spark, root).collect()}
    assert got == want


def test_components_join_separate_groups(spark):
    # two separate groups, one linked through a shared distributor
    edges = spark.createDataFrame([(5, 100), (7, 100), (7, 101), (2, 300), (9, 400)], "depot_id long, distributor_id long")
    star = Star.of(spark, fact_sales_dispatch=edges)
    got = {(r.node_type, r.node_id): r.component_id for r in customers.supply_network_components(star).collect()}
    assert got == {("depot", 5): 5, ("depot", 7): 5, ("distributor", 100): 5, ("distributor", 101): 5,
                   ("depot", 2): 2, ("distributor", 300): 2, ("depot", 9): 9, ("distributor", 400): 9}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_collisions_match_python(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    prods = _pdf(spark, root, "dim_products")
    groups = defaultdict(set)
    for pid, name in zip(prods.product_id, prods.product_name):
        if name is not None:
            key = " ".join(unicodedata.normalize("NFKC", name).split()).lower()
            groups[key].add(int(pid))
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.name_key: list(r.product_ids) for r in quality.product_name_collisions(spark, root).collect()}
    assert got == want
    assert all(r.skus == len(r.product_ids) for r in quality.product_name_collisions(spark, root).collect())


def test_name_key_ignores_case_spacing_and_width(spark):
    # product names made up for the test
    rows = [(1, "Mango  Fizz "), (2, "MANGO FIZZ"), (3, "ｍａｎｇｏ fizz"), (4, "Māngo Fizz"), (5, None)]
    star = Star.of(spark, dim_products=spark.createDataFrame(rows, "product_id long, product_name string"))
    got = {r.name_key: list(r.product_ids) for r in quality.product_name_collisions(star).collect()}
    assert got == {"mango fizz": [1, 2, 3]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_abc_xyz_matches_pandas(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    disp = _pdf(spark, root, "fact_sales_dispatch")
    prods = set(_pdf(spark, root, "dim_products").product_id)
    disp = disp[disp.product_id.isin(prods)]
    mi = disp.year * 12 + disp.month
    months = int(mi.max() - mi.min() + 1)
    got = {r.product_id: r for r in customers.abc_xyz_classification(spark, root).collect()}
    rev = disp.groupby("product_id").total_revenue.sum()
    g = sum(rev)
    for pid, r in rev.items():
        cum = sum(v for v in rev if v >= r)
        want_abc = "C" if g == 0 else ("A" if cum * 100 <= g * 70 else "B" if cum * 100 <= g * 90 else "C")
        monthly = disp[disp.product_id == pid].groupby(mi).dispatched_cases.sum()
        vals = list(monthly) + [0] * (months - len(monthly))
        mean = sum(vals) / months
        cv = None if mean <= 0 else round(math.sqrt(sum((v - mean) ** 2 for v in vals) / months) / mean, 4)
        xyz = "Z" if cv is None else "X" if cv <= 0.5 else "Y" if cv <= 1.0 else "Z"
        row = got[int(pid)]
        assert row.abc == want_abc and row.xyz == xyz and row.segment == want_abc + xyz
        assert (row.cv is None and cv is None) or abs(row.cv - cv) < 1e-4


def test_delay_risk_beats_chance_on_later_orders(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    risk = models.order_delay_risk(spark, root)
    truth = current_orders(Star(spark, root).orders).select(
        "order_id", is_code("order_status", "delayed").cast("double").alias("label"),
        (F.col("order_date") >= F.lit("2025-10-01")).alias("late_period"),
        (is_code("order_status", "delayed") | is_code("order_status", "delivered")).alias("closed"),
    )
    joined = risk.join(truth, "order_id")
    assert joined.where(~F.col("late_period") | ~F.col("closed")).count() == 0
    assert joined.count() == truth.where("late_period AND closed").count()
    assert joined.where((F.col("delay_risk") < 0) | (F.col("delay_risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="delay_risk", labelCol="label").evaluate(joined)
    assert auc >= 0.60


def test_forecast_weighted_mean_of_recent_months(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    disp = _pdf(spark, root, "fact_sales_dispatch").dropna(subset=["depot_id", "product_id"])
    disp["mi"] = disp.year * 12 + disp.month - 1
    last = disp.mi.max()
    got = {(r.depot_id, r.product_id): r for r in models.demand_forecast_next_month(spark, root).collect()}
    per = disp.groupby(["depot_id", "product_id", "mi"]).dispatched_cases.sum()
    assert len(got) == disp.groupby(["depot_id", "product_id"]).ngroups
    for (d, p), row in list(got.items())[:200]:
        m = [per.get((d, p, last - k), 0) for k in range(3)]
        assert abs(row.forecast_cases - round(max(0, (3 * m[0] + 2 * m[1] + m[2]) / 6), 2)) < 1e-6
        assert (row.forecast_year * 12 + row.forecast_month - 1) == last + 1


def test_segments_cover_every_distributor_with_sales(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    seg = models.distributor_segments(spark, root)
    disp = Star(spark, root).dispatch.where(F.col("distributor_id").isNotNull())
    assert seg.count() == disp.select("distributor_id").distinct().count() == seg.select("distributor_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(models.SEGMENTS))


def test_purchases_are_dealt_into_more_parts_as_they_grow(spark, monkeypatch, capsys):
    # distributor 1 buys a product twice on a day, and another on the next; each dispatch was sent four times
    sold = [(1, 5, 1), (2, 5, 1), (3, 6, 2)]
    rows = [(i, 7, p, 1, "GT", dt.date(2025, 3, d), 2025, 3, 4, Decimal("2.00"), Decimal("8.00"), dt.datetime(2025, 3, d)) for i, p, d in sold * 4]
    star = Star.of(spark, fact_sales_dispatch=spark.createDataFrame(rows, SCHEMAS["fact_sales_dispatch"]))
    monkeypatch.setattr(models, "ROWS_PER_TASK", 1)
    per = models.purchases(star)
    assert [tuple(r) for r in per.collect()] == [(1, 12, 3, 2, 2, Decimal("24.00"))]
    per.explain()
    assert len(re.findall(r"hashpartitioning\(.*, 13\), REPARTITION_BY_NUM", capsys.readouterr().out)) >= 2


def test_components_raise_rather_than_stop_early(spark):
    from chainlens.operators.graph import ComponentsDidNotConverge, bipartite_components

    # a chain 1-a-2-b-...-40 with a separate pair: the smallest label needs several passes to reach node 40
    n = 40
    chain = [(i, 100 + i) for i in range(1, n)] + [(i + 1, 100 + i) for i in range(1, n)] + [(500, 900)]
    edges = spark.createDataFrame(chain, "l long, r long")
    with pytest.raises(ComponentsDidNotConverge):
        bipartite_components(edges, "l", "r", max_passes=2)
    lefts, rights = bipartite_components(edges, "l", "r")
    assert {r.l: r.label for r in lefts.collect()} == {**{i: 1 for i in range(1, n + 1)}, 500: 500}
    assert {r.r: r.label for r in rights.collect()} == {**{100 + i: 1 for i in range(1, n)}, 900: 500}


def _half_up(x, places=2):
    from fractions import Fraction

    scaled = abs(x) * 10**places
    whole = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    return math.copysign(whole / 10**places, x)
