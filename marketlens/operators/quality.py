"""Audits and coverage summaries of landed and loaded tables.

Column profiles are one wide aggregate (one pass, partial aggregation) followed by an
``unpivot`` of the single result row; per-key summaries aggregate twice, first per
(stock, date) and then per stock, so repeated rows are combined before the second shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from marketlens.functions.columns import is_missing, nan_to_null
from marketlens.operators.trends import is_complete

PRICE_NUMERIC = ["open", "high", "low", "close", "adj_close", "volume"]


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _profile(df: DataFrame, counts: dict[str, F.Column], name: str) -> DataFrame:
    wide = df.agg(*[v.alias(k) for k, v in counts.items()])
    wide = wide.select(*[F.col(k).cast("bigint").alias(k) for k in counts])
    long = wide.unpivot([], list(counts), "column", name)
    return long.where(F.col(name) > 0)


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN for doubles), only columns that have some."""
    counts = {c: F.count_if(is_missing(c, _is_double(df, c))) for c in df.columns}
    return _profile(df, counts, "nulls")


def negative_profile(df: DataFrame, columns: list[str] = PRICE_NUMERIC) -> DataFrame:
    """Values < 0 per numeric column (zero, NULL and NaN are not negative)."""
    counts = {c: F.count_if(nan_to_null(c) < 0 if _is_double(df, c) else F.col(c) < 0) for c in columns}
    return _profile(df, counts, "negatives")


def _any_missing(df: DataFrame) -> F.Column:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | is_missing(c, _is_double(df, c))
    return cond


def null_rows_by_stock(bars: DataFrame) -> DataFrame:
    """Per stock with any incomplete bar: incomplete rows and all rows."""
    out = bars.groupBy("stock").agg(F.count_if(_any_missing(bars)).alias("incomplete_rows"),
                                    F.count(F.lit(1)).alias("rows"))
    return out.where(F.col("incomplete_rows") > 0)


def negative_rows_by_stock(bars: DataFrame, columns: list[str] = PRICE_NUMERIC) -> DataFrame:
    """Per stock with any bar having a negative price or volume: the number of such bars."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (nan_to_null(c) < 0 if _is_double(bars, c) else F.col(c) < 0)
    out = bars.groupBy("stock").agg(F.count_if(cond).alias("negative_rows"))
    return out.where(F.col("negative_rows") > 0)


def table_summary(history: DataFrame) -> DataFrame:
    """One row: rows, distinct stocks, first and last date, last refresh stamp."""
    return history.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("stock").alias("stocks"),
                       F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                       F.max("refresh_date").alias("last_refresh"))


def series_coverage(history: DataFrame) -> DataFrame:
    """Per stock: rows, distinct dates, span, close range over valid closes, repeated flag."""
    close = nan_to_null("close")
    per_day = history.groupBy("stock", "date").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(close).alias("_lo"), F.max(close).alias("_hi"))
    out = per_day.groupBy("stock").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("dates"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min("_lo").alias("min_close"), F.max("_hi").alias("max_close"))
    return out.withColumn("repeated", F.col("rows") > F.col("dates"))


def daily_coverage(history: DataFrame) -> DataFrame:
    """Per date: rows with repeats and distinct stocks."""
    per = history.groupBy("date", "stock").agg(F.count(F.lit(1)).alias("_rows"))
    return per.groupBy("date").agg(F.sum("_rows").cast("bigint").alias("rows"),
                                   F.count(F.lit(1)).alias("stocks"))


def listing_counts(universe: DataFrame) -> DataFrame:
    """Per exchange: universe rows and distinct symbols."""
    return universe.groupBy("se").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct("symbol").alias("symbols"))


def sample_symbols(universe: DataFrame, n: int = 25, seed: int = 42) -> DataFrame:
    """A reproducible sample: symbols ordered by md5(symbol || seed digits), ties by symbol."""
    symbols = universe.select("symbol").distinct()
    key = F.md5(F.concat(F.col("symbol"), F.lit(str(seed))))
    top = symbols.withColumn("_key", key).orderBy("_key", "symbol").limit(n)
    w = Window.orderBy("_key", "symbol")
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), "symbol")


def universe_coverage(universe: DataFrame, history: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Which listed symbols have bars, and which stocks with bars are listed; matched by exact text.

    One row for each symbol or stock: listed, status, and bars, first_date and last_date of its
    complete history rows. The status is 'no bars', 'active' if the last date is ``since`` or later (by
    default a week before the last complete row of all), else 'inactive'.
    """
    dated = F.when(is_complete(), F.col("date"))
    both = (universe.select(F.col("symbol").alias("stock"), F.lit(None).cast("date").alias("date"), F.lit(True).alias("listed"))
            .union(history.select("stock", dated, F.lit(False))))
    found = both.where("stock is not null").groupBy("stock").agg(
        F.max("listed").alias("listed"), F.count("date").alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    start = F.lit(since) if since else F.date_sub(history.select(F.max(dated)).scalar(), 7)
    status = F.when(F.col("bars") == 0, "no bars").when(F.col("last_date") >= start, "active").otherwise("inactive")
    return found.select("stock", "listed", status.alias("status"), "bars", "first_date", "last_date")
