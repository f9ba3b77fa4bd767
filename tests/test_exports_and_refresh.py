"""CSV loads that keep every record, and dashboard refreshes that switch over at once."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from chainlens.jobs import publish
from chainlens.sources.star import TABLES

# Made-up texts that CSV files are known to lose or change.
TEXTS = ["", " ", " a ", '"', '""', 'a "b", c', "two\nlines", "a\r\nb", "back\\", '\\"', "#x", "ā é 😀", ",", "null", "\ttab\t", None]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="chainlens-test-")


def _supplier(i, name, days=5):
    return (i, name, "CO2", None, days, name)


def test_row_changes_count_repeats_and_nulls(spark):
    before = [(1, "a", 0.5), (1, "a", 0.5), (2, None, None), (3, "c", 1.0)]
    after = [(1, "a", 0.5), (2, None, None), (2, None, None), (4, "c", 1.0), (4, "c", 1.0)]
    frames = [spark.createDataFrame(rows, "id long, s string, x double") for rows in (before, after)]
    lost, new = Counter(before) - Counter(after), Counter(after) - Counter(before)
    assert tuple(publish.row_changes(*frames).first()) == (4, 5, lost.total(), new.total()) == (4, 5, 2, 3)
    assert tuple(publish.row_changes(frames[0].limit(0), frames[0].limit(0)).first()) == (0, 0, 0, 0)


def test_published_kpis_read_kept_totals_of_dispatches(spark, data_root, folder, monkeypatch):
    plans = []

    def planned(fn):
        def call(star):
            out = fn(star)
            plans.append(out._jdf.queryExecution().withCachedData().toString())
            return out

        call.__name__ = fn.__name__
        return call

    sharing = [fn for fn in publish.PAGES["sales"] if fn.__name__ != "channel_revenue"]  # no totals are kept by channel
    monkeypatch.setitem(publish.PAGES, "sales", [planned(fn) for fn in sharing])
    publish.publish(spark, os.path.join(data_root, "sf0.001"), folder, pages=["sales"])
    assert len(plans) == len(publish.PAGES["sales"]) and all("InMemoryRelation" in plan for plan in plans)
    # what is read besides the kept totals are dimensions
    assert not any("dispatch_id" in line for plan in plans for line in plan.splitlines() if line.lstrip(" :+-").startswith("Relation"))


def test_later_arrivals_are_left_out(spark, data_root):
    from chainlens.sources.star import Star

    star = Star(spark, os.path.join(data_root, "sf0.001"))
    early = star.as_of("2025-07-01 00:00:00Z")
    assert 0 < early.orders.count() < star.orders.count() and early.products.count() == star.products.count()
    assert early.orders.where("load_ts >= timestamp'2025-07-01 00:00:00Z'").count() == 0 and len(TABLES) == 8
