"""Spells in which a stock's trailing trend stays strong and rising.

The trend is refitted on every date of every stock. Running sums make each fit a difference of two
entries, so a stock costs as much as it has dates, however long the window is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.workers import share_package


def _fit(y: np.ndarray) -> tuple[float, float]:
    """(R-squared, slope's sign) of the line through ``y`` by position; 0 if it doesn't vary."""
    x = np.arange(len(y)) - (len(y) - 1) / 2
    y = y - y.mean()
    return (x @ y) ** 2 / ((x @ x) * (y @ y)) if y.any() else 0.0, x @ y


def strong_dates(day: np.ndarray, price: np.ndarray, days: int, min_dates: int, min_r2: float) -> np.ndarray:
    """Whether the trend over each date's trailing ``days`` is strong and rising.

    Differences of running sums lose digits where prices hardly vary. Fits that this could put on the
    wrong side of ``min_r2`` are made again from the window itself."""
    end = np.arange(1, len(day) + 1)
    start = np.searchsorted(day, day - days)
    n, x, y = end - start, np.arange(len(day), dtype=float), price - price[0]
    totals = [np.concatenate([[0.0], np.cumsum(v)]) for v in (y, x * y, y * y, x * np.abs(y))]
    sum_y, sum_xy, sum_yy = (t[end] - t[start] for t in totals[:3])
    sxx = n * (n * n - 1.0) / 12
    sxy, syy = sum_xy - (start + end - 1) / 2 * sum_y, sum_yy - sum_y ** 2 / n
    changes = np.concatenate([[0], np.cumsum(price[1:] != price[:-1])])
    usable = (n >= max(min_dates, 2)) & (changes[end - 1] > changes[start])
    with np.errstate(invalid="ignore", divide="ignore"):
        r2 = sxy ** 2 / (sxx * syy)
        doubt = 1e-9 + 1e-12 * (totals[2][end] / syy + totals[3][end] / np.sqrt(sxx * syy))
        sure = (syy > 0) & (np.abs(r2 - min_r2) > doubt)
    strong = usable & (r2 > min_r2) & (sxy > 0)
    for i in np.flatnonzero(usable & ~sure):
        exact, slope = _fit(price[start[i]:end[i]])
        strong[i] = exact > min_r2 and slope > 0
    return strong


def trend_spells(closes: DataFrame, days: int = 60, min_dates: int = 30, min_r2: float = 0.85) -> DataFrame:
    """One row for each spell: stock, start_date, end_date, dates, start_price, end_price, growth, ongoing.

    ``closes`` has one positive close for each stock and date. A date is strong if the line through the
    closes of its trailing ``days``, by their order, rises with an R-squared above ``min_r2`` and has
    ``min_dates`` dates or more. A spell is a longest run of strong dates; it is ongoing if it ends on the
    greatest date of all stocks. Later closes never change whether a date is strong.
    """
    share_package(closes.sparkSession)

    def find(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("day")
        day, price = rows.column("day").to_numpy(), rows.column("close").to_numpy()
        edges = np.diff(strong_dates(day, price, days, min_dates, min_r2).astype(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
        return pa.table({"stock": rows.column("stock").take(pa.array(first)), "start": day[first], "end": day[last],
                         "dates": last - first + 1, "start_price": price[first], "end_price": price[last]})

    series = closes.select("stock", F.unix_date("date").alias("day"), "close")
    spells = series.groupBy("stock").applyInArrow(
        find, "stock string, start int, end int, dates long, start_price double, end_price double")
    return spells.select(
        "stock", F.date_from_unix_date("start").alias("start_date"), F.date_from_unix_date("end").alias("end_date"), "dates",
        "start_price", "end_price", (F.col("end_price") / F.col("start_price") - 1).alias("growth"),
        (F.col("end") == series.select(F.max("day")).scalar()).alias("ongoing"))
