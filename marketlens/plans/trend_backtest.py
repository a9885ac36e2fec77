"""How well the trend ranking would have picked stocks in the past.

At each month's last trading date the trailing window is gated, cleaned and fitted as in the nightly
run, for all months in one plan. The strong rising trends are the picks; their growth over the next
month is compared with that of all fitted stocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import trends as tr


def month_ends(history: DataFrame) -> DataFrame:
    """(month, as_of): the greatest date of each calendar month but the last. One row a month."""
    months = history.groupBy(F.trunc("date", "month").alias("month")).agg(F.max("date").alias("as_of"))
    return months.where(F.col("month") < F.trunc(history.select(F.max("date")).scalar(), "month"))


def scaled_gates(history: DataFrame, dates: DataFrame, days: int, share: float) -> DataFrame:
    """The ``dates`` (as_of) with more bars than ``share`` times the median of their window's dates."""
    per_day = history.groupBy("date").agg(F.count(F.lit(1)).alias("bars"))
    window = dates.join(per_day, F.col("date").between(F.date_sub("as_of", days), F.col("as_of")))
    found = window.groupBy(*dates.columns).agg(F.median("bars").alias("usual"), F.max_by("bars", "date").alias("bars"))
    return found.where(F.col("bars") > share * F.col("usual")).select(*dates.columns)


def window_fits(history: DataFrame, dates: DataFrame, universe_one: DataFrame, days: int) -> DataFrame:
    """The trends fitted to the cleaned window that ends on each of ``dates`` (as_of).

    A bar is copied into every window that holds it, three for monthly dates and 60 days."""
    in_window = dates.select("as_of", F.explode(F.sequence(F.date_sub("as_of", days), F.col("as_of"))).alias("date"))
    cleaned = tr.clean_window(history.join(F.broadcast(in_window), "date"), universe_one, by=["as_of"])
    return tr.fit_trends(cleaned, "date_order", F.lit(None).cast("timestamp"), by=["as_of"])


def next_month_growth(fits: DataFrame, closes: DataFrame, ends: DataFrame) -> DataFrame:
    """``fits`` (stock, month, as_of) with outcome: the last close of the next month over the last one up
    to as_of, less 1; null if either is missing."""
    month = F.trunc("date", "month")
    # A close counts from the first as-of date that is not before it.
    dated = closes.join(F.broadcast(ends), month == F.col("month")).withColumn(
        "from_month", F.when(F.col("date") <= F.col("as_of"), F.col("month")).otherwise(F.add_months("month", 1)))
    entries = dated.groupBy("stock", F.col("from_month").alias("month")).agg(F.max_by("close", "date").alias("entry"))
    known = fits.select("stock", "month").withColumn("entry", F.lit(None).cast("double")).union(entries.select("stock", "month", "entry"))
    known = known.groupBy("stock", "month").agg(F.max("entry").alias("entry"))
    latest = Window.partitionBy("stock").orderBy("month")
    known = known.withColumn("entry", F.last("entry", ignorenulls=True).over(latest))
    exits = closes.groupBy("stock", F.add_months(month, -1).alias("month")).agg(F.max_by("close", "date").alias("exit"))
    return (fits.join(known, ["stock", "month"], "left").join(exits, ["stock", "month"], "left")
            .withColumn("outcome", F.col("exit") / F.col("entry") - 1).drop("entry", "exit"))


def backtest_trend_picks(history: DataFrame, closes: DataFrame, universe_one: DataFrame, days: int = 60,
                         share: float = 0.9, min_r2: float = 0.8) -> DataFrame:
    """One row for each month whose last date passes the gate: month, as_of, fitted, picks,
    picks_growth, all_growth and hit_rate.

    ``closes`` has one positive close for each stock and date, on one price basis. Picks are trends with
    R-squared of ``min_r2`` or more and a positive slope. Growth is the mean over stocks whose outcome is
    known, hit_rate the share of the picks' outcomes above 0; both are null if there are none. Prices
    after as_of don't affect which stocks are fitted and picked.
    """
    ends = month_ends(history)
    passed = scaled_gates(history, ends, days, share)
    fits = window_fits(history, passed, universe_one, days).join(passed, "as_of")
    pick = F.coalesce((F.col("r_squared") >= min_r2) & (F.col("coef") > 0), F.lit(False))
    judged = next_month_growth(fits.select("stock", "month", "as_of", pick.alias("pick")), closes, ends)
    outcome, picked = F.col("outcome"), F.when(F.col("pick"), F.col("outcome"))
    found = judged.groupBy("month").agg(
        F.count(F.lit(1)).alias("fitted"), F.count_if("pick").alias("picks"), F.avg(picked).alias("picks_growth"),
        F.avg(outcome).alias("all_growth"), F.avg((picked > 0).cast("int")).alias("hit_rate"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("fitted", "picks")}
    return (passed.join(found, "month", "left").withColumns(counts)
            .select("month", "as_of", "fitted", "picks", "picks_growth", "all_growth", "hit_rate"))
