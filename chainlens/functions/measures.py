"""Exact ratios and rounding built from Spark column expressions.

Dashboard percentages are defined as the exact quotient rounded half away from
zero.  Floating-point division can land on the wrong side of a .5 boundary, and
decimal division rounds once before the final rounding, so ``ratio`` computes
the integer quotient and remainder in decimal arithmetic and rounds from the
remainder.  Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def ratio(num, den, places: int = 2, times: int = 1, scale: int = 4) -> Column:
    """``times * num / den`` rounded half away from zero to ``places``, as a double.

    Null when either side is null or the denominator is 0.  Both sides are taken
    with 31 digits, ``scale`` of them after the point; use 0 for products of
    totals.  The quotient is split into whole units and a remainder, and only
    the remainder decides the rounding.
    """
    n, d = (_col(c).cast(f"decimal(31,{scale})") for c in (num, den))
    bottom = F.abs(F.when(d != 0, d))

    def split(value: Column) -> tuple[Column, Column]:
        rest = value % bottom
        return ((value - rest) / bottom).cast("decimal(38,0)"), rest

    whole, rest = split(F.abs(n))
    part, rest = split(rest * F.lit(times * 10**places))
    units = whole * F.lit(times * 10**places) + part + F.when(rest * 2 >= bottom, 1).otherwise(0)
    size = units.cast("double") / F.lit(float(10**places))
    return F.when(((n < 0) != (d < 0)) & (units != 0), -size).otherwise(size)


def pct(num, den, places: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded half away from zero."""
    return ratio(num, den, places, times=100)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (nulls count as false), as a long.

    Like SQL ``SUM(CASE ...)`` it is null over an empty input.
    """
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


MICROS_PER_DAY = 86_400_000_000


def day_start_micros(date_col) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date, independent of the session time zone."""
    return F.unix_date(_col(date_col)).cast("long") * F.lit(MICROS_PER_DAY)


def ts_micros(ts_col) -> Column:
    """Microseconds since the epoch of a timestamp (an absolute instant)."""
    return F.unix_micros(_col(ts_col))
