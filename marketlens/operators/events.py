"""What prices did after analysts spoke: consensus months and single rating actions.

Closes have one positive close for each stock and date, on one price basis, as ``adjusted_closes`` gives
them. Prices are looked up by day with one window over a stock's closes and the days asked for, so no
event is paired with all of its stock's closes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_date
from marketlens.operators.stats import exact_quantiles


def closes_at(days: DataFrame, closes: DataFrame, later: bool = False) -> DataFrame:
    """(stock, day, found) for each distinct (stock, day): ``found`` has the other columns of ``closes``
    from the stock's last date up to the day or, with ``later``, its first date from the day on; null if
    there is none."""
    row = F.struct(*[c for c in closes.columns if c != "stock"])
    both = closes.select("stock", F.col("date").alias("day"), row.alias("found"), F.lit(False).alias("asked")).unionByName(
        days.select("stock", "day", F.lit(True).alias("asked")).distinct(), allowMissingColumns=True)
    order = Window.partitionBy("stock").orderBy(F.desc("day") if later else F.asc("day"), "asked")  # a day's close comes first
    return both.withColumn("found", F.last("found", ignorenulls=True).over(order)).where("asked").drop("asked")


def consensus_growth(consensus: DataFrame, closes: DataFrame, horizons: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Each consensus month with each horizon in months: grade_cat, horizon, growth.

    Growth runs from the stock's first close on or after first_date to its last one up to as many
    months later. Left out are horizons that end after the greatest date of all closes, and those
    without two different dates."""
    end = F.add_months("first_date", F.col("horizon"))
    asked = (consensus.select("stock", "grade_cat", "first_date", F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
             .withColumn("end_day", end).where(F.col("end_day") <= closes.select(F.max("date")).scalar()))
    start = closes_at(asked.select("stock", F.col("first_date").alias("day")), closes, later=True)
    last = closes_at(asked.select("stock", F.col("end_day").alias("day")), closes)
    found = (asked.join(start.select("stock", F.col("day").alias("first_date"), F.col("found").alias("start")), ["stock", "first_date"])
             .join(last.select("stock", F.col("day").alias("end_day"), F.col("found").alias("end")), ["stock", "end_day"]))
    return (found.where("start.date < end.date")
            .select("grade_cat", "horizon", (F.col("end.close") / F.col("start.close") - 1).alias("growth")))


def consensus_accuracy(growth: DataFrame) -> DataFrame:
    """Per category and horizon: months_judged, avg_growth, median_growth and hit_rate, the share that
    rose for Buy and that fell for Sell; Neutral has none."""
    by = ["grade_cat", "horizon"]
    hit = F.when(F.col("grade_cat") == "Buy", F.col("growth") > 0).when(F.col("grade_cat") == "Sell", F.col("growth") < 0)
    found = growth.groupBy(*by).agg(F.count(F.lit(1)).alias("months_judged"), F.avg("growth").alias("avg_growth"),
                                    F.avg(hit.cast("int")).alias("hit_rate"))
    return (found.join(exact_quantiles(growth, "growth", [0.5], ["median_growth"], by), by)
            .select(*by, "months_judged", "avg_growth", "median_growth", "hit_rate"))


def reaction_paths(ratings: DataFrame, closes: DataFrame, benchmark: str, before: int = 10, after: int = 20,
                   most_days: int = 7) -> DataFrame:
    """(action, day, excess) for every rating action and each of its stock's trading days around it.

    Day 0 is the stock's first trading day from the rating's UTC date on, ``most_days`` later at most. A
    trading day has a close of the stock and of the benchmark. Excess is the close over that of day -1,
    less the same for the benchmark. Ratings of one stock, action and day 0 are one event; an event
    needs a day -1 and a non-null action."""
    market = closes.where(F.col("stock") == benchmark).select("date", F.col("close").alias("market"))
    number = F.row_number().over(Window.partitionBy("stock").orderBy("date"))
    traded = closes.join(F.broadcast(market), "date").select("stock", "date", "close", "market", number.alias("number"))
    rated = ratings.where("action is not null").select("stock", "action", utc_date("date").alias("day")).distinct()
    first = closes_at(rated.select("stock", "day"), traded, later=True)
    events = (rated.join(first, ["stock", "day"]).where(F.datediff("found.date", "day") <= most_days)
              .select("stock", "action", F.col("found.number").alias("zero")).distinct())
    base = traded.select("stock", (F.col("number") + 1).alias("zero"), F.col("close").alias("close_before"), F.col("market").alias("market_before"))
    around = (events.join(base, ["stock", "zero"]).withColumn("day", F.explode(F.sequence(F.lit(-before), F.lit(after))))
              .withColumn("number", F.col("zero") + F.col("day")))
    excess = F.col("close") / F.col("close_before") - F.col("market") / F.col("market_before")
    return around.join(traded, ["stock", "number"]).select("action", "day", excess.alias("excess"))


def rating_reactions(paths: DataFrame) -> DataFrame:
    """Per action and day: events, mean_excess, median_excess and share_above, the share above 0."""
    by = ["action", "day"]
    found = paths.groupBy(*by).agg(F.count(F.lit(1)).alias("events"), F.avg("excess").alias("mean_excess"),
                                   F.avg((F.col("excess") > 0).cast("int")).alias("share_above"))
    return (found.join(exact_quantiles(paths, "excess", [0.5], ["median_excess"], by), by)
            .select(*by, "events", "mean_excess", "median_excess", "share_above"))
