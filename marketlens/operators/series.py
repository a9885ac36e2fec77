"""Per-stock time-series operators over the price history.

All windows are ``partitionBy('stock')`` ordered by date (then ``se``, so that dual-listed
rows have a fixed order), and frames count rows, not calendar days. Windows with the same
partitioning share one shuffle. Where a contract collapses a (stock, date) to one value, the
collapse is a partial aggregate before any window, so repeated rows are combined map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (first_valid_at, flag, growth, last_valid_at, nan_to_null,
                                          round_even)
from marketlens.sources.schemas import HISTORY_COLUMNS



def by_date() -> Window:
    """Each stock's rows by date, then listing exchange, then close (NULL first).

    The close breaks ties between repeated (stock, date, se) keys, so outputs that carry
    the close do not depend on row order; rows still tied are equal in every output column. NaN
    closes must be NULL already: ordering by plain columns lets all windows share one sort.
    """
    return Window.partitionBy("stock").orderBy("date", "se", F.asc_nulls_first("close"))


def running() -> Window:
    return by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def moving_average(history: DataFrame, n: int = 30) -> DataFrame:
    """Trailing mean of the non-null closes among a row and the n - 1 rows before it."""
    frame = by_date().rowsBetween(-(n - 1), Window.currentRow)
    return (history.select("date", "stock", "se", nan_to_null("close").alias("close"))
            .withColumn("ma", F.avg("close").over(frame)))


def daily_returns(history: DataFrame) -> DataFrame:
    """Close over the previous row's close minus one, after filling NULL closes forward.

    NULL on a stock's first row, when either filled close is NULL, or when the previous is 0.
    """
    df = history.select("date", "stock", "se", nan_to_null("close").alias("close"))
    df = df.withColumn("_filled", F.last("close", ignorenulls=True).over(running()))
    prev = F.lag("_filled").over(by_date())
    pct = F.try_divide(F.col("_filled"), prev) - F.lit(1.0)
    return df.withColumn("pct_change", pct).drop("_filled")


def recent_momentum(returns: DataFrame, n: int = 30) -> DataFrame:
    """Mean of the non-null returns among each stock's last n rows by date (NULL if none).

    Rows with n or more rows on later dates go first, so that only the few others are ranked.
    """
    stock = Window.partitionBy("stock")
    later = F.count(F.lit(1)).over(stock) - F.count(F.lit(1)).over(stock.orderBy("date"))
    returns = returns.withColumn("_later", later).where(F.col("_later") < n).drop("_later")
    latest = Window.partitionBy("stock").orderBy(F.col("date").desc(), F.col("se").desc(),
                                                 F.col("close").desc_nulls_last(),
                                                 F.col("pct_change").desc_nulls_last())
    ranked = returns.withColumn("_rn", F.row_number().over(latest))
    return ranked.groupBy("stock").agg(F.avg(F.when(F.col("_rn") <= n, F.col("pct_change"))).alias("momentum"))


def latest_momentum(history: DataFrame, n: int = 30) -> DataFrame:
    """(stock, momentum): the mean return over each stock's last ``n`` rows, missing closes filled forward.

    Rows tied on date and exchange go by close, missing ones last. One ordering serves all steps, so
    each stock is sorted once."""
    order = Window.partitionBy("stock").orderBy("date", "se", F.asc_nulls_last("close"))
    rows = history.select("stock", "date", "se", nan_to_null("close").alias("close"))
    rows = rows.withColumns({"place": F.row_number().over(order), "filled": F.last("close", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))})
    rows = rows.withColumn("ret", F.try_divide("filled", F.lag("filled").over(order)) - 1)
    rows = rows.withColumn("momentum", F.avg("ret").over(order.rowsBetween(1 - n, Window.currentRow)))
    return rows.groupBy("stock").agg(F.max_by("momentum", "place").alias("momentum"))


def last_bars(history: DataFrame, n: int = 10) -> DataFrame:
    """Each stock's latest n rows (date descending, se ascending, refresh_date descending)."""
    w = Window.partitionBy("stock").orderBy(F.col("date").desc(), F.col("se").asc(),
                                            F.col("refresh_date").desc())
    ranked = history.withColumn("rn", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rn") <= n)


def first_last_bars(history: DataFrame) -> DataFrame:
    """Rows on each stock's least date (edge 'first') and greatest date (edge 'last')."""
    w = Window.partitionBy("stock")
    df = history.withColumns({"_lo": F.min("date").over(w), "_hi": F.max("date").over(w)})
    edges = F.array_compact(F.array(F.when(F.col("date") == F.col("_lo"), F.lit("first")),
                                    F.when(F.col("date") == F.col("_hi"), F.lit("last"))))
    return df.select(*HISTORY_COLUMNS, F.explode(edges).alias("edge"))


def period_growth(history: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Per stock: first and last date with a close, the close there (highest on ties), growth.

    Stocks without any close in the range are absent. Not ranked; see ``rank_growth``.
    """
    df = history
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    close = nan_to_null("close")
    valid = df.select("stock", "date", close.alias("close")).where(F.col("close").isNotNull())
    out = valid.groupBy("stock").agg(
        F.min("date").alias("start_date"), first_valid_at("close", "date").alias("start_price"),
        F.max("date").alias("end_date"), last_valid_at("close", "date").alias("end_price"))
    out = out.withColumn("growth_rate", growth("start_price", "end_price"))
    return out.withColumn("pos_growth", flag(F.col("growth_rate") > 0).cast("int"))


def price_series(history: DataFrame, as_of: dt.date, days: int = 360,
                 stocks: Sequence[str] | None = None) -> DataFrame:
    """Closes of the trailing ``days`` with whole-number closes (half to even), of the given
    ``stocks`` or of all."""
    start = as_of - dt.timedelta(days=days)
    if stocks is not None:
        history = history.where(F.col("stock").isin(list(stocks)))
    close = nan_to_null("close")
    return (history.where(F.col("date").between(F.lit(start), F.lit(as_of)))
            .select("date", "stock", close.alias("close"), round_even(close, 0).alias("close_rounded")))


def to_long(ma: DataFrame) -> DataFrame:
    """Close and moving average stacked as (type, vals), NULLs kept."""
    return ma.unpivot(["date", "stock"], ["close", "ma"], "type", "vals")


def daily_closes(history: DataFrame) -> DataFrame:
    """One row per (stock, date): the greatest non-null close of that date, and the row count."""
    close = nan_to_null("close")
    return history.groupBy("stock", "date").agg(F.max(close).alias("close"),
                                                F.count(F.lit(1)).alias("_rows"))


def adjusted_closes(bars: DataFrame) -> DataFrame:
    """One row per (stock, date) of landed bars: the greatest positive adjusted close as ``close``; a
    row without one counts with its close. NaN is missing."""
    price = F.coalesce(nan_to_null("adj_close"), nan_to_null("close"))
    return (bars.where(price > 0).groupBy("stock", "date").agg(F.max(price).alias("close")))


def close_returns(closes: DataFrame) -> DataFrame:
    """Each close over the stock's previous one, less 1, as ``ret``; null on the first date."""
    before = F.lag("close").over(Window.partitionBy("stock").orderBy("date"))
    return closes.select("stock", "date", (F.col("close") / before - 1).alias("ret"))


def future_dates(history: DataFrame, periods: int = 60, freq: str = "D") -> DataFrame:
    """Each stock's distinct history dates, then ``periods`` further dates after its last:
    calendar days ('D') or Monday-to-Friday days ('B', holidays not skipped)."""
    dates = history.select("stock", "date").distinct()
    past = dates.select("stock", F.col("date").alias("ds"), F.lit(False).alias("is_future"))
    last = dates.groupBy("stock").agg(F.max("date").alias("_last"))
    if freq == "D":
        seq = F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))
    elif freq == "B":
        span = periods // 5 * 7 + 7
        days = F.sequence(F.date_add("_last", 1), F.date_add("_last", span))
        seq = F.slice(F.filter(days, lambda d: F.weekday(d) < 5), 1, periods)
    else:
        raise ValueError(f"unknown frequency {freq!r}")
    future = last.select("stock", F.explode(seq).alias("ds"), F.lit(True).alias("is_future"))
    return past.unionByName(future)
