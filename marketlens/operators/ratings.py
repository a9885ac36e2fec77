"""Analyst ratings: consensus, alignment with bars, the one-month back-test and its reports.

Labels and firm names compare exactly (case and spaces matter). A rating's day is the UTC
calendar date of its timestamp.

The back-test pairs each rating with its stock's bars from the rating day to one month later.
Joining on stock alone would compare every rating with every bar of that stock, so each
rating is expanded into the (at most two) calendar months its window touches and the join
key is (stock, month), with the exact day range as a residual filter. A hot stock is split by
month, and the candidate pairs per match stay bounded by the bars of one month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (flag, growth, month_start, nan_to_null, price_at_first,
                                          price_at_last, utc_date)
from marketlens.functions.grades import grade_category, grade_score
from marketlens.operators.ranking import rank_rows, top_k

OUTCOME_KEYS = ["se", "stock", "recom_date", "recom_end_date", "firm", "to_grade"]


# ---------------------------------------------------------------- ratings on their own

def grade_counts(snapshot: DataFrame) -> DataFrame:
    """Ratings per exact grade label, with its score (NULL for unmapped labels)."""
    return (snapshot.groupBy("to_grade").agg(F.count(F.lit(1)).alias("ratings"))
            .select("to_grade", grade_score("to_grade").alias("score"), "ratings"))


def rating_coverage(snapshot: DataFrame) -> DataFrame:
    """Per stock: ratings, distinct firms (exact strings) and the span of rating times."""
    return snapshot.groupBy("stock").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("firm").alias("firms"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def monthly_firm_counts(snapshot: DataFrame) -> DataFrame:
    """Per calendar month: ratings, distinct firms and distinct stocks."""
    df = snapshot.withColumn("month", month_start(utc_date("date")))
    return df.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("firm").alias("firms"),
        F.count_distinct("stock").alias("stocks"))


def monthly_consensus(snapshot: DataFrame) -> DataFrame:
    """Per stock and month: counts, mean score, positive share and a consensus category.

    Unmapped labels count in ``num_ratings`` and in the positive share's denominator, but not
    in the mean score.
    """
    day = utc_date("date")
    score = grade_score("to_grade")
    df = snapshot.select("stock", "firm", day.alias("_day"), score.alias("_score"))
    out = df.groupBy("stock", month_start("_day").alias("month")).agg(
        F.min("_day").alias("first_date"), F.count(F.lit(1)).alias("num_ratings"),
        F.count_distinct("firm").alias("num_firms"),
        F.count_if(F.col("_score") > 0).alias("pos_ratings"),
        F.count_if(F.col("_score") < 0).alias("neg_ratings"),
        F.avg("_score").alias("grade_average"))
    return out.withColumns({
        "pos_share": F.try_divide(F.col("pos_ratings"), F.col("num_ratings")).cast("double"),
        "grade_cat": grade_category("grade_average"),
    })


def standing_ratings(events: DataFrame) -> DataFrame:
    """(stock, firm, day, date, score): each firm's last rating of a stock on a day. Of ratings at the same
    time the greatest score counts; unmapped labels score null and come last."""
    last = F.max(F.struct("date", grade_score("to_grade").alias("score")))
    return (events.groupBy("stock", "firm", utc_date("date").alias("day")).agg(last.alias("last"))
            .select("stock", "firm", "day", "last.*"))


def consensus_changes(standing: DataFrame) -> DataFrame:
    """The rating days on which a stock's consensus turned, and its first one.

    ``standing`` is the output of ``standing_ratings``, which may repeat a firm's day. Every firm stands by
    its latest rating; one without a score ends the firm's earlier score. What each rating adds to or takes
    from the sum of scores is added up along the days, so no day's set of firms is ever put together.
    """
    last = F.max(F.struct("date", "score"))
    each = standing.groupBy("stock", "firm", "day").agg(last["score"].alias("score"))
    before = F.lag("score").over(Window.partitionBy("stock", "firm").orderBy("day"))
    each = each.withColumn("before", before)
    moves = each.groupBy("stock", "day").agg(
        F.sum(F.coalesce("score", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("score"),
        F.sum(flag(F.col("score").isNotNull()) - flag(F.col("before").isNotNull())).alias("firms"))
    days = Window.partitionBy("stock").orderBy("day")
    found = moves.select("stock", "day", F.sum("score").over(days).alias("score"), F.sum("firms").over(days).alias("firms"))
    found = found.withColumn("grade_average", F.try_divide(F.col("score").cast("double"), F.col("firms")))
    found = found.withColumn("grade_cat", grade_category("grade_average"))
    found = found.withColumn("previous_cat", F.lag("grade_cat").over(days))
    return (found.where(~F.col("grade_cat").eqNullSafe(F.col("previous_cat")))
            .select("stock", "day", "grade_cat", "previous_cat", "grade_average", "firms"))


def overlay_consensus(history: DataFrame, consensus: DataFrame, min_firms: int = 3) -> DataFrame:
    """Bars of rated stocks, with each month's consensus on the bar of its first rating day."""
    rated = consensus.select("stock").distinct()
    bars = history.join(rated, "stock", "left_semi").select("date", "stock", nan_to_null("close").alias("close"))
    marks = consensus.select("stock", F.col("first_date").alias("date"), "grade_average", "grade_cat",
                             "num_firms", F.lit(True).alias("_matched"))
    out = bars.join(marks, ["stock", "date"], "left")
    marker = F.coalesce(F.col("_matched") & (F.col("num_firms") >= min_firms), F.lit(False))
    return out.select("date", "stock", "close", "grade_average", "grade_cat", "num_firms",
                      marker.alias("marker"))


def unmatched_consensus_dates(consensus: DataFrame, history: DataFrame) -> DataFrame:
    """Consensus rows whose first rating day has no bar of that stock."""
    bar_days = history.select("stock", F.col("date").alias("first_date")).distinct()
    return consensus.join(bar_days, ["stock", "first_date"], "left_anti").select(*consensus.columns)


def snap_to_trading_day(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Each rating with the least bar date of its stock on or after the rating day.

    A forward as-of join without pairs: ratings and the distinct bar dates are stacked per
    stock, ordered by day descending (bars before ratings on the same day), and a running
    minimum of bar dates gives each rating its next trading day.
    """
    ratings = snapshot.select("date", "firm", "to_grade", "stock", utc_date("date").alias("rating_day"),
                              F.lit(1).alias("_kind"), F.lit(None).cast("date").alias("_bar"))
    bars = history.select("stock", "date").distinct().select(
        F.lit(None).cast("timestamp").alias("date"), F.lit(None).cast("string").alias("firm"),
        F.lit(None).cast("string").alias("to_grade"), "stock", F.col("date").alias("rating_day"),
        F.lit(0).alias("_kind"), F.col("date").alias("_bar"))
    w = (Window.partitionBy("stock").orderBy(F.col("rating_day").desc(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = ratings.unionByName(bars).withColumn("trade_date", F.min("_bar").over(w))
    return both.where(F.col("_kind") == 1).select("date", "firm", "to_grade", "stock", "rating_day", "trade_date")


def ratings_in_months(snapshot: DataFrame, consensus: DataFrame, category: str = "Buy") -> DataFrame:
    """The ratings behind the stock-months whose consensus category is ``category``."""
    months = consensus.where(F.col("grade_cat") == category).select("stock", "month")
    df = snapshot.withColumn("month", month_start(utc_date("date")))
    return (df.join(months, ["stock", "month"], "left_semi")
            .select("date", "firm", "to_grade", "from_grade", "action", "stock", "month"))


# ---------------------------------------------------------------- back-test

def rating_windows(snapshot: DataFrame, history: DataFrame, months: int = 1) -> DataFrame:
    """Each distinct rating (stock, time, firm, grade) with its stock's bars from the rating
    day to ``months`` calendar months later (clamped to month end), both ends inclusive."""
    ratings = snapshot.select("stock", F.col("date").alias("recom_date"), "firm", "to_grade").distinct()
    day = utc_date("recom_date")
    ratings = ratings.withColumns({"_day": day, "recom_end_date": F.add_months(day, months)})
    ratings = ratings.withColumn("_month", F.explode(F.sequence(
        month_start("_day"), month_start("recom_end_date"), F.expr("INTERVAL 1 MONTH"))))
    bars = history.select("se", "stock", "date", "open", "close", month_start("date").alias("_month"))
    pairs = bars.join(ratings, ["stock", "_month"])
    pairs = pairs.where(F.col("date").between(F.col("_day"), F.col("recom_end_date")))
    return pairs.select("se", "stock", "recom_date", "recom_end_date", "firm", "to_grade",
                        "date", "open", "close")


def rating_outcomes(windows: DataFrame) -> DataFrame:
    """One row per rating window: first and last bar, the close there, growth and a rise flag.

    Rows with a NULL or NaN open are dropped first. The price on a date is its greatest valid
    close (NULL if none); growth is NULL when a price is missing or the start is <= 0, and the
    rise flag is 0 unless growth > 0.
    """
    valid = windows.where(F.col("open").isNotNull() & ~F.isnan("open"))
    valid = valid.withColumn("close", nan_to_null("close"))
    out = valid.groupBy(*OUTCOME_KEYS).agg(
        F.min("date").alias("period_start"), F.max("date").alias("period_end"),
        price_at_first("close", "date").alias("start_price"),
        price_at_last("close", "date").alias("end_price"))
    out = out.withColumn("growth_rate", growth("start_price", "end_price", positive_base=True))
    return out.withColumn("pos_growth", flag(F.col("growth_rate") > 0).cast("int"))


# ---------------------------------------------------------------- reports on outcomes

def grade_accuracy(outcomes: DataFrame, min_n: int | None = 100, firm: str | None = None) -> DataFrame:
    """Per grade: ratings, rises and share that rose; optionally one firm; ranked by count."""
    df = outcomes if firm is None else outcomes.where(F.col("firm") == firm)
    out = df.groupBy("to_grade").agg(F.count(F.lit(1)).alias("num_records"),
                                     F.sum("pos_growth").cast("bigint").alias("pos_count"))
    if min_n is not None:
        out = out.where(F.col("num_records") >= min_n)
    out = out.withColumn("pos_rate", (F.col("pos_count") / F.col("num_records")).cast("double"))
    out = rank_rows(out, F.col("num_records").desc(), F.col("to_grade").asc())
    return out.select("rank", "to_grade", "num_records", "pos_count", "pos_rate")


def firm_buy_accuracy(outcomes: DataFrame, more_than: int = 100, grade: str = "Buy") -> DataFrame:
    """Per firm with more than ``more_than`` Buy ratings: share followed by a rise, best first."""
    out = (outcomes.where(F.col("to_grade") == grade).groupBy("firm")
           .agg(F.count(F.lit(1)).alias("num_records"), F.avg("pos_growth").alias("pos_rate"))
           .where(F.col("num_records") > more_than))
    out = rank_rows(out, F.col("pos_rate").desc(), F.col("firm").asc())
    return out.select("rank", "firm", "num_records", "pos_rate")


def firm_sell_accuracy(outcomes: DataFrame, min_n: int = 30, k: int = 20, grade: str = "Sell") -> DataFrame:
    """The k firms whose Sell ratings were most often followed by a fall (>= min_n ratings)."""
    out = (outcomes.where(F.col("to_grade") == grade).groupBy("firm")
           .agg(F.count(F.lit(1)).alias("num_records"),
                F.count_if(F.col("growth_rate") < 0).alias("neg_count"))
           .where(F.col("num_records") >= min_n)
           .withColumn("neg_rate", (F.col("neg_count") / F.col("num_records")).cast("double")))
    out = top_k(out, k, F.col("neg_rate").desc(), F.col("firm").asc())
    return out.select("rank", "firm", "num_records", "neg_count", "neg_rate")


def exchange_accuracy(outcomes: DataFrame, min_total: int = 200) -> DataFrame:
    """Per grade and exchange: counts, rises, mean growth; grades with >= min_total ratings."""
    out = outcomes.groupBy("to_grade", "se").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.sum("pos_growth").cast("bigint").alias("pos_growth_count"),
        F.avg("growth_rate").alias("avg_growth_rate"))
    total = F.sum("num_records").over(Window.partitionBy("to_grade")).cast("bigint")
    out = out.withColumns({
        "pos_growth_rate": (F.col("pos_growth_count") / F.col("num_records")).cast("double"),
        "total_num_records_grade": total})
    return (out.where(F.col("total_num_records_grade") >= min_total)
            .select("to_grade", "se", "num_records", "pos_growth_count", "pos_growth_rate",
                    "avg_growth_rate", "total_num_records_grade"))


def most_rated(outcomes: DataFrame, year: int, grades: Sequence[str], k: int, label: str) -> DataFrame:
    """Per stock in one UTC year: ratings in ``grades``, all ratings and their share; top k."""
    df = outcomes.where(F.year(utc_date("recom_date")) == year)
    count_col, rate_col = f"{label}_records", f"{label}_rate"
    out = df.groupBy("stock").agg(F.count_if(F.col("to_grade").isin(list(grades))).alias(count_col),
                                  F.count(F.lit(1)).alias("total_records"))
    out = out.withColumn(rate_col, (F.col(count_col) / F.col("total_records")).cast("double"))
    out = top_k(out, k, F.col(count_col).desc(), F.col("stock").asc())
    return out.select("rank", "stock", count_col, "total_records", rate_col)


def monthly_accuracy(outcomes: DataFrame, grade: str, rise: bool) -> DataFrame:
    """Per month of the rating: ratings of one grade and the hit rate (rise, or fall)."""
    hit = F.col("growth_rate") > 0 if rise else F.col("growth_rate") < 0
    df = outcomes.where(F.col("to_grade") == grade).withColumn("month", month_start(utc_date("recom_date")))
    return df.groupBy("month").agg(F.count(F.lit(1)).alias("num_records"),
                                   F.avg(flag(hit).cast("double")).alias("hit_rate"))
