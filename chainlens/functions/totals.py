"""Sums of dispatches that several KPIs share.

A KPI names the columns it groups by and the sums it needs.  They are taken from
the dispatch rows, or from finer totals if the star keeps some, so KPIs that are
computed together read the largest fact a few times in all instead of once each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.sources.star import Star

#: Totals worth keeping for a dashboard, the shortest first: columns grouped by, and sums.
SHARED = [
    (["depot_id", "year", "month"], ["dispatches", "cases", "revenue"]),
    (["depot_id", "product_id"], ["cases", "revenue"]),
    (["depot_id", "distributor_id"], ["dispatches", "cases", "revenue", "prices", "priced"]),
]


def _sums() -> dict[str, Column]:
    return {
        "dispatches": F.count(F.lit(1)), "cases": F.sum("dispatched_cases"), "revenue": F.sum("total_revenue"),
        "prices": F.sum("unit_price"), "priced": F.count("unit_price"),
    }


def dispatch_totals(star: Star, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """The named sums of dispatches per ``keys``."""
    for grain, kept in star.totals:
        if {*keys} == {*grain} and {*sums} <= {*kept.columns}:
            return kept.select(*keys, *sums)
        if {*keys, *sums} <= {*kept.columns}:
            return kept.groupBy(*keys).agg(*[F.sum(name).cast(kept.schema[name].dataType).alias(name) for name in sums])
    return star.dispatch.groupBy(*keys).agg(*[_sums()[name].alias(name) for name in sums])
