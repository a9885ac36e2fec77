"""Replay and incremental rules of the nightly price load.

A load run is the set of landed rows sharing one ``refresh_date``. The nightly loader keeps,
from each run, the bars dated strictly after the history's last date: one high-water mark for
all stocks. Replaying every run in order therefore needs only each run's high-water mark,
which is the running maximum of the per-run greatest dates over the earlier runs (a run adds
rows exactly when its greatest date beats the mark, and then it sets the mark to that date).
So the replay is one small aggregate per run, a running max over runs, and one join, with no
loop over runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import is_weekday, market_date, nan_to_null
from marketlens.sources.schemas import HISTORY_COLUMNS



def earliest() -> F.Column:
    """A date before any bar, standing in for the mark of an empty history."""
    return F.lit("0001-01-01").cast("date")


def run_marks(bars: DataFrame, start_mark: dt.date | None = None) -> DataFrame:
    """One row per load run: its greatest date, the high-water mark before it and after it.

    ``start_mark`` is the history's greatest date before the first of these runs (None for
    an empty history).
    """
    runs = bars.groupBy("refresh_date").agg(F.max("date").alias("run_last_date"))
    # One row per load run (a nightly schedule), so this ordered window is small.
    before = Window.orderBy("refresh_date").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(start_mark).cast("date")
    runs = runs.withColumn("mark", F.greatest(F.max("run_last_date").over(before), start))
    return runs.withColumn("as_of", F.greatest("mark", "run_last_date"))


def load_history(bars: DataFrame, start_mark: dt.date | None = None) -> DataFrame:
    """Replays every run with the global high-water-mark rule; nine history columns.

    From the first run every row is kept (unless a ``start_mark`` from earlier loads is
    given); from later runs only rows dated after the mark, so late, re-delivered and missed
    bars are dropped. Kept rows keep their repeats.
    """
    marks = run_marks(bars, start_mark).select("refresh_date", "mark")
    # One mark per load run: few enough to send to the bars, which then needn't be shuffled.
    kept = bars.join(F.broadcast(marks), "refresh_date").where(F.col("date") > F.coalesce("mark", earliest()))
    return kept.select(*HISTORY_COLUMNS)


def load_history_per_stock(bars: DataFrame) -> DataFrame:
    """Replays every run with a per-stock rule: a (stock, date) is taken from the earliest run
    that delivered it, with all that run's rows for it; later deliveries are dropped."""
    w = Window.partitionBy("stock", "date")
    first = bars.withColumn("_first_run", F.min("refresh_date").over(w))
    return first.where(F.col("refresh_date") == F.col("_first_run")).select(*HISTORY_COLUMNS)


def history_last_date(history: DataFrame) -> F.Column:
    """The history's greatest date as a scalar subquery (NULL when empty)."""
    return history.select(F.max("date")).scalar()


def append_new_bars(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of an incoming run dated strictly after the history's last date; all of them when
    the history is empty. Repeats inside the run are kept."""
    mark = F.coalesce(history_last_date(history), earliest())
    return batch.where(F.col("date") > mark).select(*HISTORY_COLUMNS)


def load_status(history: DataFrame, run_ts: dt.datetime, zone: str = "America/New_York") -> DataFrame:
    """One row: is the history up to date for a run at ``run_ts``, or should it load or skip?

    ``ny_date`` is the run's calendar date in the market's zone. Up to date when the last bar
    is on or after it; otherwise load on Monday to Friday and skip on weekends. An empty
    history loads.
    """
    ts = F.lit(run_ts).cast("timestamp")
    ny = market_date(ts, zone)
    last = F.col("last_bar_date")
    status = (F.when(last.isNotNull() & (last >= F.col("ny_date")), F.lit("up_to_date"))
              .when(is_weekday("ny_date") | last.isNull(), F.lit("load"))
              .otherwise(F.lit("skip")))
    return (history.agg(F.max("date").alias("last_bar_date"))
            .select(ts.alias("run_ts"), "last_bar_date", ny.alias("ny_date"))
            .withColumn("status", status))


def find_repairs(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars that the history lacks or has in an outdated version, from all landed deliveries.

    Of all deliveries of one (stock, se, date), the best has a close, then the greatest refresh_date,
    volume, close, open, high and low; missing values rank last. NaN is missing and comes out as null. A
    row is 'missing' if the history has nothing for its key, and 'revised' if none of what it has equals
    the best one in prices and volume.

    Equal versions are combined first, so no key's deliveries are ever gathered in one place.
    """
    key, prices = ["stock", "se", "date"], ["open", "high", "low", "close"]

    def versions(df: DataFrame, delivered: F.Column, held: bool) -> DataFrame:
        return df.select(*key, *[nan_to_null(c).alias(c) for c in prices], "volume", delivered.alias("refresh_date"), F.lit(held).alias("held"))

    both = versions(bars, F.col("refresh_date"), False).union(versions(history, F.lit(None).cast("timestamp"), True))
    both = both.groupBy(*key, *prices, "volume").agg(F.max("refresh_date").alias("refresh_date"), F.max("held").alias("held"))
    order = F.struct(F.col("close").isNotNull().alias("priced"), "refresh_date", "volume", "close", "open", "high", "low", "held")
    best = both.groupBy(*key).agg(F.max(F.when(F.col("refresh_date").isNotNull(), order)).alias("best"), F.max("held").alias("known"))
    status = F.when(F.col("known"), "revised").otherwise("missing")
    return (best.where("best is not null and not best.held")
            .select(*key, status.alias("status"), *[f"best.{c}" for c in (*prices, "volume", "refresh_date")]))


def repaired_history(history: DataFrame, repairs: DataFrame) -> DataFrame:
    """The history with all rows of each repaired (stock, se, date) replaced by the one best row."""
    return (history.join(repairs.select("stock", "se", "date"), ["stock", "se", "date"], "left_anti").select(*HISTORY_COLUMNS)
            .unionByName(repairs.select(*HISTORY_COLUMNS)))


def load_duplicates(history: DataFrame, batch: DataFrame) -> DataFrame:
    """(stock, date) pairs held by more than one row across the history and an incoming run."""
    both = history.select("stock", "date").unionByName(batch.select("stock", "date"))
    return (both.groupBy("stock", "date").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
