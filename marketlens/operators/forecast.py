"""Trend-plus-seasonality forecasts for many series in parallel.

The model form follows the additive decomposition of Taylor and Letham (2018):
y = g(t) + s(t), or y = g(t) * (1 + s(t)) in multiplicative mode. g is piecewise linear with
25 potential changepoints in the first 80% of the history, whose slope changes are shrunk
toward zero; s is a Fourier series with a weekly term of order 3 and, given two years of
history, a yearly term of order 10. The fit is a deterministic penalised least-squares
solve (no sampling), so results are reproducible.

Past the last close the forecast starts from that close, not from the fitted curve, and the last
slope fades out, since prices seldom keep a trend. The interval is normal: around the history by
the residuals, and ahead by the daily changes, whose variance adds up with every day.

Spark collapses bars to one close per (stock, date), adds the future dates with the
``future_dates`` operator, and shuffles each stock's rows to one ``applyInPandas`` call; a
series is bounded by the trading calendar.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.series import daily_closes, future_dates
from marketlens.workers import share_package

FORECAST_SCHEMA = ("stock string, ds date, y double, trend double, weekly double, yearly double, "
                   "yhat double, yhat_lower double, yhat_upper double, is_future boolean")

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 0.01
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
SLOPE_KEPT_PER_DAY = 0.5


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        arg = 2.0 * math.pi * k * days / period
        cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols) if cols else np.empty((len(days), 0))


class _Design:
    def __init__(self, days_train: np.ndarray):
        self.t0 = days_train.min()
        self.scale = max(days_train.max() - self.t0, 1.0)
        t = (days_train - self.t0) / self.scale
        n_hist = int(math.floor(len(t) * CHANGEPOINT_RANGE))
        n_cp = min(N_CHANGEPOINTS, max(n_hist - 1, 0))
        if n_cp > 0:
            idx = np.linspace(0, n_hist - 1, n_cp + 1).round().astype(int)[1:]
            self.cps = np.unique(t[idx])
        else:
            self.cps = np.empty(0)
        self.yearly = (days_train.max() - days_train.min()) >= 730

    def trend(self, days: np.ndarray) -> np.ndarray:
        t = (days - self.t0) / self.scale
        cols = [np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in self.cps]
        return np.column_stack(cols)

    def weekly(self, days: np.ndarray) -> np.ndarray:
        return _fourier(days, 7.0, WEEKLY_ORDER)

    def yearly_terms(self, days: np.ndarray) -> np.ndarray:
        return _fourier(days, 365.25, YEARLY_ORDER if self.yearly else 0)


def _solve(x: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    a = x.T @ x + np.diag(penalty)
    return np.linalg.lstsq(a, x.T @ y, rcond=None)[0]


def _fit_series(days: np.ndarray, y: np.ndarray, days_all: np.ndarray, multiplicative: bool,
                z: float) -> dict[str, np.ndarray]:
    n = len(y)
    m = len(days_all)
    if n == 0:
        nan = np.full(m, np.nan)
        return {"trend": nan, "weekly": nan, "yearly": nan, "yhat": nan, "lower": nan, "upper": nan}
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    d = _Design(days)
    tr, wk, yr = d.trend(days), d.weekly(days), d.yearly_terms(days)
    n_tr, n_wk = tr.shape[1], wk.shape[1]
    # Slope changes shrink with the changepoint prior; seasonal terms with the seasonality prior.
    pen_tr = np.r_[0.0, 0.0, np.full(n_tr - 2, 1.0 / (2.0 * CHANGEPOINT_PRIOR ** 2))] / n * 10.0
    pen_s = np.full(n_wk + yr.shape[1], 1.0 / SEASONALITY_PRIOR ** 2)
    seas = np.column_stack([wk, yr])
    if not multiplicative:
        beta = _solve(np.column_stack([tr, seas]), ys, np.r_[pen_tr, pen_s])
        bt, bs = beta[:n_tr], beta[n_tr:]
    else:
        bt = _solve(tr, ys, pen_tr)
        bs = np.zeros(seas.shape[1])
        for _ in range(5):
            g = tr @ bt
            g_safe = np.where(np.abs(g) < 1e-9, 1e-9, g)
            bs = _solve(seas * g_safe[:, None], ys - g, pen_s)
            s = seas @ bs
            if np.abs(s).max(initial=0.0) > 0.5:  # too few points to tell seasons from the trend
                bs = np.zeros(seas.shape[1])
                break
            bt = _solve(tr * (1.0 + s)[:, None], ys, pen_tr)
    tr_a, wk_a, yr_a = d.trend(days_all), d.weekly(days_all), d.yearly_terms(days_all)
    trend = tr_a @ bt
    weekly = wk_a @ bs[:n_wk]
    yearly = yr_a @ bs[n_wk:] if yr_a.shape[1] else np.zeros(m)
    if multiplicative:
        yhat = trend * (1.0 + weekly + yearly)
        fitted = (tr @ bt) * (1.0 + seas @ bs)
        weekly, yearly = trend * weekly, trend * yearly
    else:
        yhat = trend + weekly + yearly
        fitted = tr @ bt + seas @ bs
    sd = np.full(m, float(np.sqrt(np.sum((ys - fitted) ** 2) / max(n - 1, 1))))
    ahead = np.maximum(days_all - days[-1], 0.0)
    future = ahead > 0
    if future.any():
        slope = float((d.trend(days[-1:]) - d.trend(days[-1:] - 1)) @ bt) if n > 1 else 0.0
        kept = SLOPE_KEPT_PER_DAY * (1 - SLOPE_KEPT_PER_DAY ** ahead) / (1 - SLOPE_KEPT_PER_DAY)
        straight = float(tr[-1] @ bt) + slope * kept + float(ys[-1] - fitted[-1])
        yhat = np.where(future, straight + yhat - trend, yhat)
        trend = np.where(future, straight, trend)
        per_day = np.sum(np.diff(ys) ** 2) / max(np.ptp(days), 1.0)
        sd = np.where(future, np.sqrt(per_day * ahead), sd)
    return {"trend": trend * scale, "weekly": weekly * scale, "yearly": yearly * scale,
            "yhat": yhat * scale, "lower": (yhat - z * sd) * scale, "upper": (yhat + z * sd) * scale}


def _forecaster(multiplicative: bool, z: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        days_all = (pd.to_datetime(pdf["ds"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(float)
        train = (~pdf["is_future"].to_numpy(bool)) & pdf["y"].notna().to_numpy()
        res = _fit_series(days_all[train], pdf["y"].to_numpy(float)[train], days_all, multiplicative, z)
        return pd.DataFrame({"stock": pdf["stock"], "ds": pdf["ds"], "y": pdf["y"],
                             "trend": res["trend"], "weekly": res["weekly"], "yearly": res["yearly"],
                             "yhat": res["yhat"], "yhat_lower": res["lower"], "yhat_upper": res["upper"],
                             "is_future": pdf["is_future"]})
    return run


def forecast(history: DataFrame, periods: int = 60, freq: str = "D", mode: str = "additive",
             train_before=None, interval: float = 0.8) -> DataFrame:
    """Fits each stock's daily closes and predicts its history dates and ``periods`` more.

    With ``train_before`` only closes dated before it are used, and the future dates follow
    the last training date.
    """
    share_package(history.sparkSession)
    hist = history if train_before is None else history.where(F.col("date") < F.lit(train_before))
    closes = daily_closes(hist)
    ahead = future_dates(closes, periods, freq).where("is_future").select("stock", "ds", F.lit(None).cast("double").alias("y"), "is_future")
    rows = closes.select("stock", F.col("date").alias("ds"), F.col("close").alias("y"), F.lit(False).alias("is_future")).union(ahead)
    z = NormalDist().inv_cdf(0.5 + interval / 2)
    return rows.groupBy("stock").applyInPandas(_forecaster(mode == "multiplicative", z), FORECAST_SCHEMA)


def backtest_cutoffs(first: dt.date, last: dt.date, horizon: int = 60, step: int = 180, least: int = 365) -> list[dt.date]:
    """``horizon`` days before the last date, then every ``step`` days back, as long as ``least`` days
    of history come before."""
    days = range(horizon, (last - first).days - least + 1, step)
    return [last - dt.timedelta(days=d) for d in days]


def forecast_backtest(closes: DataFrame, cutoffs: Sequence[dt.date], horizon: int = 60, min_dates: int = 100,
                      interval: float = 0.8) -> DataFrame:
    """What the additive forecast said at each cutoff about the ``horizon`` days that followed.

    ``closes`` has one close for each stock and date. At a cutoff, every stock with ``min_dates`` closes
    up to it is fitted to those alone. One row for each later close in reach: stock, cutoff, ds, close,
    naive (the last close before), yhat, yhat_lower and yhat_upper. A stock's series is sent to one task
    once, where it is refitted for all cutoffs.
    """
    share_package(closes.sparkSession)
    z = NormalDist().inv_cdf(0.5 + interval / 2)
    ends = sorted((c - dt.date(1970, 1, 1)).days for c in cutoffs)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        day, close = pdf["day"].to_numpy(float), pdf["close"].to_numpy(float)
        parts = [pd.DataFrame(columns=["stock", "cutoff", "ds", "close", "naive", "yhat", "yhat_lower", "yhat_upper"])]
        for end in ends:
            known, ahead = int(np.searchsorted(day, end, "right")), int(np.searchsorted(day, end + horizon, "right"))
            if min_dates <= known < ahead:
                fit = _fit_series(day[:known], close[:known], day[known:ahead], False, z)
                parts.append(pd.DataFrame({
                    "stock": pdf["stock"].iloc[0], "cutoff": end, "ds": day[known:ahead].astype(int), "close": close[known:ahead],
                    "naive": close[known - 1], "yhat": fit["yhat"], "yhat_lower": fit["lower"], "yhat_upper": fit["upper"]}))
        return pd.concat(parts[1:] or parts)

    found = (closes.select("stock", F.unix_date("date").alias("day"), "close").groupBy("stock").applyInPandas(
        run, "stock string, cutoff int, ds int, close double, naive double, yhat double, yhat_lower double, yhat_upper double"))
    return found.withColumns({"cutoff": F.date_from_unix_date("cutoff"), "ds": F.date_from_unix_date("ds")})


def forecast_components(fc: DataFrame) -> DataFrame:
    """Effects of a forecast as rows: trend per date, weekly effect per weekday, yearly effect
    per day of year (means over the forecast's dates)."""
    trend = fc.select("stock", F.lit("trend").alias("component"),
                      F.date_format("ds", "yyyy-MM-dd").alias("period"), F.col("trend").alias("effect"))
    weekly = (fc.groupBy("stock", F.date_format("ds", "EEEE").alias("period"))
              .agg(F.avg("weekly").alias("effect"))
              .select("stock", F.lit("weekly").alias("component"), "period", "effect"))
    yearly = (fc.groupBy("stock", F.lpad(F.dayofyear("ds").cast("string"), 3, "0").alias("period"))
              .agg(F.avg("yearly").alias("effect"))
              .select("stock", F.lit("yearly").alias("component"), "period", "effect"))
    return trend.unionByName(weekly).unionByName(yearly)
