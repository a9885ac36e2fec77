"""What the two portfolio screens would have earned, had their lists been traded every month.

The short lists of all months come from one pass over the history: running sums along each stock's rows
give the trend as it stood on every date. Only the prices of stocks while they are held, at most ``k``
a day, then meet in one task for each kind of portfolio, which follows the money from month to month.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import nan_to_null
from marketlens.operators import screens
from marketlens.workers import share_package

KINDS = ("whole", "fractional")


def trading_days(closes: DataFrame, start: dt.date) -> DataFrame:
    """(month, trade_day, previous): the greatest date of each month from ``start``, and the one before it."""
    months = closes.where(F.col("date") >= F.lit(start)).groupBy(F.trunc("date", "month").alias("month"))
    return months.agg(F.max("date").alias("trade_day")).withColumn(
        "previous", F.lag("trade_day").over(Window.orderBy("month")))


def running_trends(history: DataFrame, start: dt.date, momentum_rows: int = 30) -> DataFrame:
    """For each stock and date from ``start``, what ``screens.series_trends`` finds up to that date, as far
    as the short lists need it."""
    rows = history.where(F.col("date") >= F.lit(start)).select("stock", "date", "se", nan_to_null("close").alias("close"))
    order = Window.partitionBy("stock").orderBy("date", "se", "close")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({
        "x": F.dense_rank().over(Window.partitionBy("stock").orderBy("date")).cast("double"),
        "filled": F.last("close", ignorenulls=True).over(so_far), "num_records": F.row_number().over(order)})
    rows = rows.withColumn("ret", F.try_divide("filled", F.lag("filled").over(order)) - 1)
    x = F.when(F.col("close").isNotNull(), F.col("x"))
    rows = rows.withColumns({
        "n": F.count("close").over(so_far), "sxx": F.var_pop(x).over(so_far), "syy": F.var_pop("close").over(so_far),
        "sxy": F.covar_pop("close", "x").over(so_far),
        "end_price": F.max(F.when(F.col("close").isNotNull(), F.struct("date", "close"))).over(so_far)["close"],
        "momentum": F.avg("ret").over(order.rowsBetween(1 - momentum_rows, Window.currentRow))})
    coef = F.try_divide("sxy", "sxx")
    r2 = F.least(F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")), F.lit(1.0))
    rows = rows.withColumns({"coef": coef, "r_squared": r2}).withColumn("wt_coef", F.col("coef") * F.col("r_squared"))
    measures = F.struct("num_records", "r_squared", "coef", "wt_coef", "end_price", "momentum")
    return rows.groupBy("stock", "date").agg(F.max_by(measures, "num_records").alias("trend"))


def monthly_picks(history: DataFrame, closes: DataFrame, days: DataFrame, start: dt.date, k: int) -> DataFrame:
    """(kind, trade_day, stock, close): the first ``k`` stocks of each short list that have a close that day."""
    asked = closes.join(F.broadcast(days.select(F.col("trade_day").alias("date"))), "date")
    trends = running_trends(history, start).join(asked, ["stock", "date"], "full")
    latest = Window.partitionBy("stock").orderBy("date")  # a stock's trend stands until it has a new bar
    known = (trends.withColumn("trend", F.last("trend", ignorenulls=True).over(latest)).where("close is not null")
             .select("stock", F.col("date").alias("trade_day"), "close", "trend.*"))
    lists = [known.where(screens.portfolio_condition(kind)).withColumn("kind", F.lit(kind)) for kind in KINDS]
    best = Window.partitionBy("kind", "trade_day").orderBy(F.desc("wt_coef"), "stock")
    return (lists[0].union(lists[1]).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .select("kind", "trade_day", "stock", "close"))


def follow_money(rows: pd.DataFrame, budget: float) -> pd.DataFrame:
    """One portfolio day by day. Rows without a stock are the calendar, with the benchmark's close and, on
    trading days, trade_day; the others are closes of the stocks bought on trade_day."""
    kind = rows["kind"].iloc[0]
    calendar = rows[rows["stock"].isna()].sort_values("date")
    held = dict(list(rows[rows["stock"].notna()].groupby("trade_day")))
    dates, trades = calendar["date"].to_numpy(), np.flatnonzero(calendar["trade_day"].notna())
    if not len(trades):
        return pd.DataFrame(columns=["kind", "date", "value", "invested", "positions", "peak", "benchmark"])
    money, parts = budget, []
    for first, after in zip(trades, [*trades[1:], len(dates)]):
        span = dates[first:after + 1]
        price = np.zeros((len(span), 0))
        if span[0] in held:
            price = held[span[0]].pivot(index="date", columns="stock", values="close").reindex(span).ffill().to_numpy()
        shares = money / max(price.shape[1], 1) / price[0]
        if kind == "whole":
            shares = np.floor(shares)
        invested = price @ shares
        cash = money - invested[0]
        parts.append(pd.DataFrame({"date": span, "value": cash + invested, "invested": invested,
                                   "positions": int((shares > 0).sum())})[:after - first])
        money = cash + invested[-1]
    found = pd.concat(parts, ignore_index=True)
    market = calendar["close"].ffill().to_numpy()[trades[0]:]
    return found.assign(kind=kind, peak=found["value"].cummax(), benchmark=budget * market / market[0])


def simulate_portfolio(history: DataFrame, closes: DataFrame, benchmark: str, start: dt.date,
                       budget: float = 100_000.0, k: int = 25) -> DataFrame:
    """(kind, date, value, invested, positions, peak, benchmark) for each date from the first trading day.

    ``closes`` has one positive close for each stock and date. On the last date of each month all shares
    are sold, and the money is split evenly over the first ``k`` stocks of that day's short list that have
    a close. Portfolios of the kind 'whole' buy whole shares. Shares count at their latest close, and
    trades cost nothing. benchmark is what ``budget`` would have become in that stock; null if it had no
    close by the first trading day. Later prices change no earlier row.
    """
    share_package(history.sparkSession)
    days = trading_days(closes, start)
    picks = monthly_picks(history, closes, days, start, k)
    # A close up to a month's trading day belongs to what was bought on the one before.
    since = closes.join(F.broadcast(days.where("previous is not null")), F.trunc("date", "month") == F.col("month"))
    later = (since.select("stock", F.col("previous").alias("trade_day"), "date", "close")
             .join(picks.select("kind", "trade_day", "stock"), ["trade_day", "stock"]))
    calendar = (closes.groupBy("date").agg(F.max(F.when(F.col("stock") == benchmark, F.col("close"))).alias("close"))
                .join(days.select("trade_day"), F.col("date") == F.col("trade_day"), "left")
                .withColumns({"stock": F.lit(None).cast("string"), "kind": F.explode(F.array(*map(F.lit, KINDS)))}))
    columns = ["kind", "trade_day", "stock", "date", "close"]
    rows = picks.withColumn("date", F.col("trade_day")).select(columns).union(later.select(columns)).union(calendar.select(columns))
    return rows.groupBy("kind").applyInPandas(
        lambda part: follow_money(part, budget),
        "kind string, date date, value double, invested double, positions long, peak double, benchmark double")
