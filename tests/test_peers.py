import datetime as dt
import os

import numpy as np
import pandas as pd

from marketlens.operators import series
from marketlens.plans import queries


def plain_peers(closes, k, min_dates):
    """Correlates every pair of stocks with pandas."""
    table = closes.pivot(index="date", columns="stock", values="close").sort_index()
    returns = pd.DataFrame({s: table[s].dropna().pct_change() for s in table})
    rows = []
    for stock in returns:
        both = [(other, returns[[stock, other]].dropna()) for other in returns if other != stock]
        found = [(-round(b[stock].corr(b[other]), 9), other, len(b)) for other, b in both
                 if len(b) >= min_dates and b[stock].nunique() > 1 and b[other].nunique() > 1]
        rows += [(stock, rank, other, -c, n) for rank, (c, other, n) in enumerate(sorted(found)[:k], 1)]
    return rows


def compare(found, wanted):
    found = sorted((r.stock, r["rank"], r.peer, r.correlation, r.dates) for r in found.collect())
    assert [r[:3] + r[4:] for r in found] == [r[:3] + r[4:] for r in wanted]
    assert np.allclose([r[3] for r in found], [r[3] for r in wanted], atol=1e-8)


def test_adjusted_close_comes_before_the_close(spark):
    rows = [("A", 1, 5.0, 4.0), ("A", 1, 9.0, float("nan")), ("A", 2, 8.0, None), ("A", 3, 8.0, -1.0), ("A", 4, 0.0, None)]
    df = spark.createDataFrame(rows, "stock string, day int, close double, adj_close double").selectExpr(
        "*", "date_add(date'2021-01-01', day) as date")
    closes = series.adjusted_closes(df)
    assert sorted((r.date.day, r.close) for r in closes.collect()) == [(2, 9.0), (3, 8.0)]
    assert [r.ret for r in series.close_returns(closes).orderBy("date").collect()] == [None, 8 / 9 - 1]
