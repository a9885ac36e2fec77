"""Local linear regression (LOESS, tricube weights) through each series, per key.

Spark groups and shuffles the points by key; each group is one series (a stock's daily
closes or a grade's monthly hit rates, so its size is bounded by the calendar, not by the
data volume), smoothed in NumPy inside ``applyInPandas``. Only the q nearest points of each
point are looked at, in blocks, so memory stays bounded.

At each point x: q = min(n, max(3, ceil(span * n))); dmax is the q-th smallest distance from
x; weights are (1 - (d/dmax)^3)^3 for d < dmax; the smooth is the weighted least-squares line
at x, or y itself when fewer than two distinct x have positive weight.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.workers import share_package

BLOCK = 1 << 15  # weights held at a time, few enough for a core's cache


def nearest(x: np.ndarray, q: int) -> np.ndarray:
    """Where the ``q`` points nearest to each of the sorted, distinct ``x`` begin; they lie side by side."""
    low = np.maximum(np.arange(len(x)) - q + 1, 0)
    high = np.minimum(np.arange(len(x)), len(x) - q)
    while (low < high).any():
        middle = (low + high) // 2
        # The window moves right while the point behind its end is nearer than its first one.
        right = (low < high) & (x[np.minimum(middle + q, len(x) - 1)] - x < x - x[middle])
        low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
    return low


def loess(x: np.ndarray, y: np.ndarray, span: float) -> np.ndarray:
    """The smoothed ``y`` at each of the sorted, distinct ``x``. Only a point's q nearest have a weight."""
    n = len(x)
    out = y.astype(float).copy()
    if n == 0:
        return out
    q = min(n, max(3, math.ceil(span * n)))
    begin = nearest(x, q)
    xs, ys = (np.lib.stride_tricks.sliding_window_view(v, q) for v in (x, out.copy()))
    rows = max(1, BLOCK // q)
    for start in range(0, n, rows):
        at = slice(start, start + rows)
        dx = xs[begin[at]] - x[at, None]
        near_y = ys[begin[at]]
        d = np.abs(dx)
        with np.errstate(divide="ignore", invalid="ignore"):
            u = d / np.maximum(d[:, 0], d[:, -1])[:, None]
            w = 1.0 - u * u * u
            w = np.where(u < 1, w * w * w, 0.0)
            sw = w.sum(axis=1)
            xm, ym = (np.einsum("ij,ij->i", w, v) / sw for v in (dx, near_y))
            dx -= xm[:, None]
            wdx = w * dx
            sxx = np.einsum("ij,ij->i", wdx, dx)
            fit = ym - np.einsum("ij,ij->i", wdx, near_y - ym[:, None]) / sxx * xm
        ok = ((w > 0).sum(axis=1) >= 2) & (sxx > 0) & np.isfinite(fit)
        out[at][ok] = fit[ok]
    return out


def smooth(points: DataFrame, key: str, x: str, y: str, span: float, out: str = "smooth") -> DataFrame:
    """Adds the LOESS value of ``y`` on ``x`` per ``key``; x must be unique within a key."""
    share_package(points.sparkSession)
    schema = points.select(key, x, y).schema.add(out, "double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x).reset_index(drop=True)
        xs = pdf[x].to_numpy(float)
        ys = pdf[y].to_numpy(float)
        pdf[out] = loess(xs, ys, span)
        return pdf[[key, x, y, out]]

    return points.select(key, x, y).groupBy(key).applyInPandas(run, schema)


def smooth_by_day(points: DataFrame, key: str, date: str, y: str, span: float) -> DataFrame:
    """LOESS with x = days since 1970-01-01 of a date column."""
    df = points.select(key, date, y, F.datediff(F.col(date), F.lit("1970-01-01").cast("date"))
                       .cast("double").alias("_x"))
    sm = smooth(df.select(key, "_x", y), key, "_x", y, span)
    back = sm.select(key, F.date_add(F.lit("1970-01-01").cast("date"), F.col("_x").cast("int")).alias(date),
                     y, "smooth")
    return back
