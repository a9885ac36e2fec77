"""Screens and reports over fitted trends: the dashboard table, filters, top lists and the
portfolio short lists.

Dashboard values are rounded half to even before they are compared with a threshold, so a
displayed 0.80 passes 0.8 even when the fit was 0.796.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (fill_label, finite_or_null, first_valid_at, growth,
                                          last_valid_at, nan_to_null, round_even, truncate,
                                          weighted_coef)
from marketlens.functions.distributions import slope_p_value_udf
from marketlens.operators.joins import with_company
from marketlens.operators.ranking import distributed_rank, rank_rows, top_k
from marketlens.workers import share_package

ROUNDED = ["r_squared", "coef", "p_value", "start_price", "end_price", "growth_rate"]


def latest_run(results: DataFrame) -> DataFrame:
    """Rows of the newest model run (greatest model_date)."""
    return results.where(F.col("model_date") == results.select(F.max("model_date")).scalar())


def trend_report(latest: DataFrame) -> DataFrame:
    """Display table: name cut to 50 characters, industry filled then cut to 30, six measures
    rounded to 2 places; weighted slope and model date unrounded."""
    return latest.select(
        "model_date", "stock", truncate("name", 50).alias("name"),
        truncate(fill_label("industry"), 30).alias("industry"),
        *[round_even(c, 2).alias(c) for c in ["r_squared", "coef", "p_value", "start_price",
                                               "end_price", "growth_rate"]],
        "wt_coef")


def passes_thresholds(min_r2: float, min_coef: float, min_growth: float) -> F.Column:
    cond = ((F.col("r_squared") >= min_r2) & (F.col("coef") >= min_coef)
            & (F.col("growth_rate") >= min_growth))
    return F.coalesce(cond, F.lit(False))


def threshold_screen(report: DataFrame, min_r2: float = 0.8, min_coef: float = 0.0,
                     min_growth: float = 0.0) -> DataFrame:
    """Rows meeting all three thresholds on the displayed (rounded) values."""
    return (report.where(passes_thresholds(min_r2, min_coef, min_growth))
            .select("stock", "name", "industry", "r_squared", "coef", "start_price", "end_price",
                    "growth_rate"))


def highlight(report: DataFrame, pick: str = "RCZH", min_r2: float = 0.8, min_coef: float = 0.0,
              min_growth: float = 0.0) -> DataFrame:
    """Scatter points with -5 < coef <= 10 and growth < 2, labelled picked, selected or other."""
    pts = report.where((F.col("coef") > -5) & (F.col("coef") <= 10) & (F.col("growth_rate") < 2))
    label = (F.when(F.col("stock") == pick, F.lit("picked"))
             .when(passes_thresholds(min_r2, min_coef, min_growth), F.lit("selected"))
             .otherwise(F.lit("other")))
    size = F.when(F.col("stock") == pick, F.lit(20)).otherwise(F.lit(10))
    return pts.select("stock", "r_squared", "coef", "growth_rate", label.alias("label"), size.alias("size"))


def strong_trends(results: DataFrame, min_r2: float = 0.85, after: dt.datetime | None = None) -> DataFrame:
    """Rising trends with R^2 > min_r2 over all runs (optionally after a time), newest run
    first, then by weighted slope."""
    df = results.where((F.col("r_squared") > min_r2) & (F.col("coef") > 0))
    if after is not None:
        df = df.where(F.col("model_date") > F.lit(after).cast("timestamp"))
    # One row per model run and stock: this table grows with the runs, so no single-partition rank.
    df = distributed_rank(df, F.col("model_date").desc(), F.col("wt_coef").desc(), F.col("stock").asc())
    return df.select("rank", *[c for c in results.columns])


TOP_COLUMNS = ["rank", "stock", "name", "industry", "r_squared", "coef", "wt_coef", "growth_rate"]


def top_weighted_trends(trends: DataFrame, k: int = 15, min_r2: float | None = None) -> DataFrame:
    """Top k by R^2 times slope (NULLs last), optionally among fits with R^2 >= min_r2."""
    df = trends if min_r2 is None else trends.where(F.col("r_squared") >= min_r2)
    return top_k(df, k, F.col("wt_coef").desc_nulls_last(), F.col("stock").asc()).select(*TOP_COLUMNS)


def top_r2_trends(trends: DataFrame, k: int = 10, min_r2: float | None = None) -> DataFrame:
    """Top k rising trends (slope > 0) by R^2 alone."""
    df = trends.where(F.col("coef") > 0)
    if min_r2 is not None:
        df = df.where(F.col("r_squared") >= min_r2)
    return top_k(df, k, F.col("r_squared").desc_nulls_last(), F.col("stock").asc()).select(*TOP_COLUMNS)


def mix(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of a category column."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("stocks")))


SHORT_LIST_COLUMNS = ["rank", "stock", "name", "sector", "industry", "r_squared", "coef", "wt_coef",
                      "start_price", "end_price", "growth_rate", "num_records", "momentum"]


def series_trends(history: DataFrame, universe_one: DataFrame, start: dt.date, as_of: dt.date,
                  momentum_rows: int = 30) -> DataFrame:
    """Per stock over [start, as_of]: a dense-rank trend fit over rows with a close, first and
    last valid close, row count and recent momentum, in one partitioning by stock."""
    share_package(history.sparkSession)
    df = history.where(F.col("date").between(F.lit(start), F.lit(as_of)))
    df = df.select("stock", "date", "se", nan_to_null("close").alias("close"))
    by_date = Window.partitionBy("stock").orderBy("date", "se", "close")
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = Window.partitionBy("stock").orderBy(F.col("date").desc(), F.col("se").desc(), F.col("close").desc())
    df = df.withColumns({
        "_x": F.dense_rank().over(Window.partitionBy("stock").orderBy("date")).cast("double"),
        "_filled": F.last("close", ignorenulls=True).over(running),
    })
    df = df.withColumns({
        "_pct": F.try_divide(F.col("_filled"), F.lag("_filled").over(by_date)) - F.lit(1.0),
        "_rn": F.row_number().over(latest),
    })
    agg = df.groupBy("stock").agg(
        F.regr_count("close", "_x").alias("_n"), F.regr_sxx("close", "_x").alias("_sxx"),
        F.regr_sxy("close", "_x").alias("_sxy"), F.regr_syy("close", "_x").alias("_syy"),
        first_valid_at("close", "date").alias("start_price"),
        last_valid_at("close", "date").alias("end_price"),
        F.count(F.lit(1)).alias("num_records"),
        F.avg(F.when(F.col("_rn") <= momentum_rows, F.col("_pct"))).alias("momentum"))
    coef = finite_or_null(F.try_divide(F.col("_sxy"), F.col("_sxx")))
    r2 = finite_or_null(F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy")))
    r2 = F.when(r2.isNotNull(), F.least(r2, F.lit(1.0)))  # rounding can pass 1 on a perfect line
    agg = agg.withColumns({"coef": coef, "r_squared": r2})
    agg = agg.withColumns({
        "wt_coef": finite_or_null(weighted_coef("r_squared", "coef")),
        "growth_rate": growth("start_price", "end_price"),
        "p_value": F.when(F.col("r_squared").isNotNull() & (F.col("_n") >= 3),
                          finite_or_null(slope_p_value_udf(F.col("r_squared"), F.col("_n")))),
    })
    return with_company(agg, universe_one, ["name", "sector", "industry"])


def portfolio_condition(kind: str, min_records: int = 100) -> Column:
    """Which trends a portfolio screen takes. Whole-share list: end price <= 200, slope >= 0.05, R^2 >= 0.9;
    fractional list: end price >= 200, R^2 >= 0.9. Both need >= min_records rows and positive momentum."""
    cond = (F.col("num_records") >= min_records) & (F.col("momentum") > 0) & (F.col("r_squared") >= 0.9)
    if kind == "whole":
        return cond & (F.col("end_price") <= 200) & (F.col("coef") >= 0.05)
    if kind == "fractional":
        return cond & (F.col("end_price") >= 200)
    raise ValueError(f"unknown portfolio kind {kind!r}")


def short_list(trends: DataFrame, kind: str, min_records: int = 100) -> DataFrame:
    """The trends that the portfolio screen of this kind takes, by weighted slope."""
    out = rank_rows(trends.where(portfolio_condition(kind, min_records)), F.col("wt_coef").desc(), F.col("stock").asc())
    return out.select(*SHORT_LIST_COLUMNS)


def screen_pages(trends: DataFrame, page_rows: int = 10) -> DataFrame:
    """(page, position, stock) of the trends that pass the default screen on their displayed values,
    best weighted slope first, in pages of ``page_rows``."""
    shown = threshold_screen(trend_report(trends)).select("stock")
    ranked = distributed_rank(trends.join(shown, "stock", "left_semi").select("stock", "wt_coef"),
                              F.desc_nulls_last("wt_coef"), F.asc("stock"), name="position")
    return ranked.select(F.ceil(F.col("position") / page_rows).alias("page"), F.col("position").cast("long").alias("position"), "stock")


def price_lines(history: DataFrame, pages: DataFrame, stocks: Sequence[str] | None = None, page: int | None = None,
                windows: Sequence[int] = (60, 360)) -> DataFrame:
    """Closes of the picked stocks over each of the trailing ``windows`` of days, with whole-number closes.

    Picked are ``stocks``, by default all of the screen's ``pages``, on one ``page`` or all. A stock that
    isn't on the screen has no page or position. A bar of the shorter window comes again in the longer.
    """
    if stocks is not None:
        picked = history.sparkSession.createDataFrame([(s,) for s in set(stocks)], "stock string")
        pages = picked.join(pages, "stock", "left")
    if page is not None:
        pages = pages.where(F.col("page") == page)
    last, close = history.select(F.max("date")).scalar(), nan_to_null("close")
    days = F.explode(F.array(*map(F.lit, windows))).alias("days")
    lines = history.join(pages, "stock").select("page", "position", "stock", days, "date", close.alias("close"))
    return (lines.where(F.col("date") >= F.date_sub(last, F.col("days")))
            .withColumn("close_rounded", round_even("close", 0)))
