"""Helpers that compare a Spark result with a DuckDB result over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from chainlens.sources.star import SCHEMAS


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    """Whole numbers, money, dates and text must be equal; doubles may differ by the error of their last bits."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, f"{x:.4f}" if isinstance(x, (int, float, decimal.Decimal)) and not isinstance(x, bool) else str(x)) for x in row)


def assert_same(spark_df, sql: str, root: str, ordered: bool = False):
    got_cols = spark_df.columns
    cols, want = duck_rows(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not (len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)))]
    assert not bad, bad[:5]
