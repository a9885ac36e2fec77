"""Trailing-window cleaning and one linear trend per stock.

The fit is ordinary least squares of close on a day number, computed from the centred sums
``regr_sxx``, ``regr_sxy`` and ``regr_syy`` in one hash aggregate (partial aggregation runs
map-side, so a stock with many rows is combined before the shuffle). Only the slope p-value
needs a special function; it runs as an Arrow-batched pandas UDF on the aggregated rows,
one per stock.

Every function accepts ``by`` columns: with ``by=()`` the window is one as-of date; with
``by=("as_of",)`` many trailing windows (one per load run) are cleaned and fitted in the same
plan, which is how a history of model runs is replayed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (finite_or_null, growth, price_at_first, price_at_last,
                                          weighted_coef)
from marketlens.functions.distributions import slope_p_value_udf
from marketlens.operators.joins import with_company
from marketlens.sources.schemas import HISTORY_COLUMNS, TREND_COLUMNS
from marketlens.workers import share_package

PRICE_COLUMNS = ["open", "high", "low", "close"]
COMPANY_COLUMNS = ["name", "country", "ipo_year", "sector", "industry"]
CLEAN_COLUMNS = HISTORY_COLUMNS + ["date_order"] + COMPANY_COLUMNS
WINDOW_CELLS = 1 << 20  # closes of sliding windows held at a time


def trailing_window(history: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Rows with as_of - days <= date <= as_of (literal bounds, so the filter reaches the scan)."""
    start = as_of - dt.timedelta(days=days)
    return history.where(F.col("date").between(F.lit(start), F.lit(as_of)))


def completeness_gate(window: DataFrame, min_rows: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows on the window's last date, counted before any cleaning; passes when > min_rows.

    One row (per ``by`` group): last_date, rows_on_last_date, passed. An empty window gives
    NULL, 0 and false.
    """
    per_day = window.groupBy(*by, "date").agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.coalesce(F.max_by("_rows", "date"), F.lit(0)).cast("bigint")
    gate = per_day.groupBy(*by).agg(F.max("date").alias("last_date"), rows.alias("rows_on_last_date"))
    return gate.withColumn("passed", F.col("rows_on_last_date") > F.lit(min_rows))


def is_complete() -> Column:
    """Whether a history row has all its columns, and no NaN among its prices."""
    cond = F.lit(True)
    for c in HISTORY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    for c in PRICE_COLUMNS:
        cond = cond & ~F.isnan(c)
    return cond


def complete_rows(df: DataFrame) -> DataFrame:
    """Drops rows with NULL in any history column or NaN in any price."""
    return df.where(is_complete())


def drop_negative_series(df: DataFrame, keys: Sequence[str] = ("stock",), value: str = "close") -> DataFrame:
    """Removes every row of a series having any value < 0 (zero stays)."""
    w = Window.partitionBy(*keys)
    return (df.withColumn("_min_value", F.min(value).over(w))
            .where(F.col("_min_value").isNull() | (F.col("_min_value") >= 0)).drop("_min_value"))


def keep_active(df: DataFrame, by: Sequence[str] = (), since: dt.date | None = None) -> DataFrame:
    """Keeps series with a row on or after ``since``, by default on the greatest date present (per
    ``by`` group)."""
    keys = [*by, "stock"]
    df = df.withColumn("_series_last", F.max("date").over(Window.partitionBy(*keys)))
    if since is not None:
        return df.where(F.col("_series_last") >= F.lit(since)).drop("_series_last")
    if not by:
        return df.where(F.col("_series_last") == df.select(F.max("date")).scalar()).drop("_series_last")
    greatest = df.groupBy(*by).agg(F.max("date").alias("_greatest"))
    return (df.join(greatest, list(by))
            .where(F.col("_series_last") == F.col("_greatest")).drop("_series_last", "_greatest"))


def day_order(df: DataFrame, by: Sequence[str] = (), method: str = "first", name: str = "date_order") -> DataFrame:
    """Numbers each stock's rows 1..n by date then se ('first'), or by dense rank of date.

    Rows equal in date and se are numbered in order of close, so the numbering (and a fit on
    it) does not depend on the order rows arrive in.
    """
    keys = [*by, "stock"]
    if method == "dense":
        return df.withColumn(name, F.dense_rank().over(Window.partitionBy(*keys).orderBy("date")).cast("bigint"))
    w = Window.partitionBy(*keys).orderBy("date", "se", "close")
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def clean_window(window: DataFrame, universe_one: DataFrame, by: Sequence[str] = (),
                 number: bool = True) -> DataFrame:
    """Cleaning steps after the gate: complete rows, no negative series, active stocks only,
    day numbers, then company data from the one-row-per-symbol universe."""
    keys = [*by, "stock"]
    df = keep_active(drop_negative_series(complete_rows(window), keys), by)
    if number:
        df = day_order(df, by)
    return with_company(df, universe_one, COMPANY_COLUMNS)


def _regression(x: Column, y: Column) -> list[Column]:
    return [F.regr_count(y, x).alias("_n"), F.regr_sxx(y, x).alias("_sxx"),
            F.regr_sxy(y, x).alias("_sxy"), F.regr_syy(y, x).alias("_syy")]


def _fit_columns() -> dict[str, Column]:
    """R^2, slope, p and weighted slope from the centred sums.

    Slope and R^2 are NULL for fewer than 2 points (Sxx = 0); R^2 (and so p and the weighted
    slope) is NULL when Syy = 0, because a flat series has no defined fit quality.
    """
    coef = finite_or_null(F.try_divide(F.col("_sxy"), F.col("_sxx")))
    r2 = finite_or_null(F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy")))
    r2 = F.when(r2.isNotNull(), F.least(r2, F.lit(1.0)))  # rounding can pass 1 on a perfect line
    return {"coef": coef, "r_squared": r2}


def trend_sums(df: DataFrame, x: str, by: Sequence[str] = (), y: str = "close") -> DataFrame:
    """Per stock (per ``by`` group): the regression sums, first and last date and price,
    distinct dates, and the company name and industry; the input of ``finish_trends``."""
    keys = [*by, "stock"]
    return df.groupBy(*keys).agg(
        *_regression(F.col(x).cast("double"), F.col(y)),
        F.max("name").alias("name"), F.max("industry").alias("industry"),
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        price_at_first(y, "date").alias("start_price"), price_at_last(y, "date").alias("end_price"),
        F.count_distinct("date").cast("bigint").alias("num_records_dist"))


def finish_trends(sums: DataFrame, model_date: Column | dt.datetime | None, by: Sequence[str] = ()) -> DataFrame:
    """The fourteen result columns from the per-stock sums (one row per stock and ``by`` group)."""
    share_package(sums.sparkSession)
    fit = sums.withColumns(_fit_columns())
    p = finite_or_null(slope_p_value_udf(F.col("r_squared"), F.col("_n")))
    fit = fit.withColumns({
        "p_value": F.when(F.col("r_squared").isNotNull() & (F.col("_n") >= 3), p),
        "wt_coef": finite_or_null(weighted_coef("r_squared", "coef")),
        "growth_rate": growth("start_price", "end_price"),
        "num_records_dist": F.col("num_records_dist").cast("bigint"),
    })
    if model_date is None:
        md = F.col("model_date")
    elif isinstance(model_date, Column):
        md = model_date
    else:
        md = F.lit(model_date).cast("timestamp")
    extra = [c for c in by if c != "model_date"]
    return fit.select(*extra, md.alias("model_date"), *[c for c in TREND_COLUMNS if c != "model_date"])


def fit_trends(df: DataFrame, x: str, model_date: Column | dt.datetime | None, by: Sequence[str] = (),
               y: str = "close") -> DataFrame:
    """One trend row per stock (per ``by`` group) with the fourteen result columns.

    start/end price are the close on the first and last date (the highest if several rows);
    growth_rate is NULL for a zero start; num_records_dist counts distinct dates.
    """
    return finish_trends(trend_sums(df, x, by, y), model_date, by)


def window_sums(day: np.ndarray, close: np.ndarray, days: int) -> dict[str, np.ndarray]:
    """For each distinct day of one stock, the sums of the rows of the ``days`` before it and its own.

    Rows come ordered by day; x is a row's place in its window. Closes are taken relative to the
    window's first one, so a flat window has exactly no spread."""
    last, first_row = np.unique(day, return_index=True)
    end = np.append(first_row[1:], len(day))
    first = np.searchsorted(last, last - days)
    start = first_row[first]
    n = end - start
    highest = np.maximum.reduceat(close, first_row)
    sxy, syy, least = np.empty(len(last)), np.empty(len(last)), np.empty(len(last))
    done = 0
    while done < len(last):  # as many windows at a time as WINDOW_CELLS allows
        fits = max(1, WINDOW_CELLS // int(n[done:done + 512].max()))
        at = slice(done, done + min(fits, 512))
        place = np.arange(n[at].max())
        inside = place < n[at, None]
        y = close[np.minimum(start[at, None] + place, len(close) - 1)]
        least[at] = np.where(inside, y, np.inf).min(axis=1)
        with np.errstate(invalid="ignore", over="ignore"):
            y = np.where(inside, y - y[:, :1], 0.0)
            y = np.where(inside, y - (y.sum(axis=1) / n[at])[:, None], 0.0)
            sxy[at] = np.einsum("ij,ij->i", place - (n[at, None] - 1) / 2, y)
            syy[at] = np.einsum("ij,ij->i", y, y)
        done = at.stop
    size = n.astype(float)
    return {"day": last, "_n": n, "_sxx": size * (size * size - 1) / 12, "_sxy": sxy, "_syy": syy, "least": least,
            "start_day": last[first], "start_price": highest[first], "end_price": highest,
            "num_records_dist": np.arange(len(last)) - first + 1}


def sliding_trend_sums(history: DataFrame, as_of_dates: DataFrame, universe_one: DataFrame,
                       days: int) -> DataFrame:
    """``trend_sums`` of the cleaned trailing window ending on each of ``as_of_dates``, in one pass.

    Each bar is shuffled once, by stock, and a window of the ``days`` calendar days up to each
    date slides along the stock's rows (``window_sums``), so no bar is copied into every window
    that holds it. x numbers the window's complete rows by date, se and close. The company data of
    a stock meet its bars, so the sums, of which there are nearly as many as bars, aren't shuffled.

    Rows come out for the stocks that have a complete row on the as-of date and no negative
    close in the window. That equals ``clean_window`` followed by ``trend_sums`` for every
    as-of date on which at least one such stock exists (the window's greatest cleaned date is
    then the as-of date itself); the caller handles the other dates. ``as_of_dates`` holds one
    row per date (column ``as_of``) and must be small.
    """
    share_package(history.sparkSession)

    def slide(rows: pa.Table, company: pa.Table) -> pa.Table:
        if not rows.num_rows:  # a company without bars
            return pa.table({})
        rows = rows.sort_by([("day", "ascending"), ("se", "ascending"), ("close", "ascending")])
        sums = window_sums(rows.column("day").to_numpy(), rows.column("close").to_numpy(), days)
        kept = np.flatnonzero(sums.pop("least") >= 0)
        labels = {"stock": rows["stock"][0]} | {c: company[c][0] if company.num_rows else pa.scalar(None, rows["stock"].type)
                                                for c in ("name", "industry")}
        return pa.table({c: pa.repeat(label, len(kept)) for c, label in labels.items()}
                        | {name: values[kept] for name, values in sums.items()})

    bars = complete_rows(history).select("stock", F.unix_date("date").alias("day"), "se", "close")
    # Bars are few bytes for the work they give. By their size, Spark would join them into a few long tasks.
    bars = bars.repartition(int(history.sparkSession.conf.get("spark.sql.shuffle.partitions")), "stock")
    companies = universe_one.select("symbol", "name", "industry")
    sums = bars.groupBy("stock").cogroup(companies.groupBy("symbol")).applyInArrow(
        slide, "stock string, name string, industry string, day int, _n long, _sxx double, _sxy double, _syy double, "
               "start_day int, start_price double, end_price double, num_records_dist long")
    anchors = sums.join(F.broadcast(as_of_dates.select("as_of")), F.col("day") == F.unix_date("as_of")).withColumns(
        {"start_date": F.date_from_unix_date("start_day"), "end_date": F.col("as_of")})
    return anchors.select("as_of", "stock", "_n", "_sxx", "_sxy", "_syy", "name", "industry",
                          "start_date", "end_date", "start_price", "end_price", "num_records_dist")


def cleaned_dates(history: DataFrame, days: int) -> DataFrame:
    """The dates (column ``as_of``) on which some stock has a complete row and no negative close in the
    ``days`` up to it."""
    rows = complete_rows(history).select("stock", F.unix_date("date").alias("_day"), "close", "date")
    negative = F.max(F.when(F.col("close") < 0, F.col("_day"))).over(Window.partitionBy("stock").orderBy("_day"))
    rows = rows.groupBy("stock", "_day", "date").agg(F.min("close").alias("close")).withColumn("_negative", negative)
    return rows.where(F.coalesce(F.col("_negative") < F.col("_day") - days, F.lit(True))).select(F.col("date").alias("as_of")).distinct()
