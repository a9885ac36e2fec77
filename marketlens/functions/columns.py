"""Scalar column expressions.

Every helper returns a ``Column`` built from built-in Spark functions, so it stays inside
whole-stage code generation. Division always goes through ``try_divide`` because ANSI mode
raises on a zero divisor, and NaN is turned into SQL NULL on entry so that it can neither
sort above every number nor pass a ``>`` threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def null_double() -> Column:
    return F.lit(None).cast("double")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.nanvl(col(c), null_double())


def finite_or_null(c: str | Column) -> Column:
    """Clears +inf, -inf and NaN (NaN compares above infinity in Spark, so it fails too)."""
    c = col(c)
    return F.when(F.abs(c) < F.lit(math.inf), c)


def is_missing(c: str | Column, is_double: bool) -> Column:
    """NULL, or NaN for doubles."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def parse_money(c: str | Column) -> Column:
    """'$12.50' -> 12.5; text that does not parse gives NULL."""
    return F.translate(col(c), "$", "").try_cast("double")


def parse_percent(c: str | Column) -> Column:
    """'-1.234%' -> -1.234 (not divided by 100); text that does not parse gives NULL."""
    return F.translate(col(c), "%", "").try_cast("double")


def truncate(c: str | Column, n: int) -> Column:
    """First n characters (code points); NULL stays NULL."""
    return F.substring(col(c), 1, n)


def fill_label(c: str | Column, label: str = "Not Available") -> Column:
    return F.coalesce(col(c), F.lit(label))


def round_even(c: str | Column, places: int = 2) -> Column:
    """Half-to-even rounding on the scaled double: rint(x * 10^p) / 10^p.

    Matches pandas/NumPy rounding (1.015 -> 1.01, 2.675 -> 2.68), unlike Spark's
    half-up ``round``.
    """
    c = col(c)
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def growth(start: str | Column, end: str | Column, positive_base: bool = False) -> Column:
    """(end - start) / start; NULL for a zero base (or any base <= 0 when positive_base)."""
    start, end = col(start), col(end)
    rate = F.try_divide(end - start, start)
    if positive_base:
        rate = F.when(start > 0, rate)
    return finite_or_null(rate)


def flag(c: Column) -> Column:
    """1 when the condition holds, else 0 (NULL gives 0)."""
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def weighted_coef(r2: str | Column, coef: str | Column) -> Column:
    """R-squared times slope: the ranking score of a trend."""
    return col(r2) * col(coef)


def market_date(ts: str | Column, zone: str = "America/New_York") -> Column:
    """Calendar date of a UTC instant in a market's time zone."""
    return F.to_date(F.from_utc_timestamp(col(ts), zone))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a UTC instant (the session time zone is UTC)."""
    return F.to_date(F.from_utc_timestamp(col(ts), "UTC"))


def is_weekday(d: str | Column) -> Column:
    """Monday to Friday."""
    return F.weekday(col(d)) < 5


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def price_at_first(value: str | Column, order: str | Column) -> Column:
    """Value on the least ``order``; the highest value if several rows tie; NULL values lose."""
    v, o = col(value), col(order)
    return F.min_by(v, F.struct(o, v.isNull(), -v))


def price_at_last(value: str | Column, order: str | Column) -> Column:
    """Value on the greatest ``order``; the highest value if several rows tie; NULL values lose."""
    v, o = col(value), col(order)
    return F.max_by(v, F.struct(o, v.isNotNull(), v))


def first_valid_at(value: str | Column, order: str | Column) -> Column:
    """Value on the least ``order`` among rows where the value is not NULL (highest on ties)."""
    v, o = col(value), col(order)
    return F.min_by(v, F.when(v.isNotNull(), F.struct(o, -v)))


def last_valid_at(value: str | Column, order: str | Column) -> Column:
    """Value on the greatest ``order`` among rows where the value is not NULL (highest on ties)."""
    v, o = col(value), col(order)
    return F.max_by(v, F.when(v.isNotNull(), F.struct(o, v)))
