import datetime as dt
import random

import pandas as pd
import pytest
from market_rows import bars, ts

from marketlens.operators import screens, series
from marketlens.plans import portfolio

START = dt.date(2020, 1, 1)


def by_hand(dates, price, lists, benchmark, budget=100_000.0, k=25):
    """The same portfolio, followed one day after the other. ``price`` maps (stock, date) to closes."""
    latest, cash, shares, out, peak = {}, budget, {}, [], 0.0
    for day in dates:
        latest.update({s: p for (s, d), p in price.items() if d == day})
        if day in lists:
            cash, shares = cash + sum(n * latest[s] for s, n in shares.items()), {}
            picks = [s for s in lists[day][1] if (s, day) in price][:k]
            part = cash / max(len(picks), 1)
            for s in picks:
                n = part / latest[s]
                shares[s] = float(int(n)) if lists[day][0] == "whole" else n
                cash -= shares[s] * latest[s]
            base = latest.get(benchmark) if not out else base
        if out or day in lists:
            invested = sum(n * latest[s] for s, n in shares.items())
            peak = max(peak, cash + invested)
            out.append((day, cash + invested, invested, sum(n > 0 for n in shares.values()), peak, budget * latest[benchmark] / base))
    return out


def made_up_market(spark):
    """Ten stocks with steady or broken trends over 40 weeks, with some days missing. T0 is the benchmark."""
    r, rows = random.Random(5), []
    for i in range(10):
        level, slope = (20, 150, 190, 300, 2500)[i % 5], (0.1, 0.4, 0.9)[i % 3]
        for n in range(280):
            day = START + dt.timedelta(days=n)
            if day.weekday() < 5 and r.random() > 0.04:
                fall = 2 * slope * max(0, n - 200) if i % 4 == 3 else 0
                rows.append((str(day), round(level + slope * n - fall + r.gauss(0, 4 * slope), 2), f"T{i}", ts(2021, 1, 1)))
    return bars(spark, rows)


def test_equals_trading_the_lists_by_hand(spark):
    market = made_up_market(spark).cache()
    history, closes = market.drop("adj_close"), series.adjusted_closes(market)
    companies = spark.createDataFrame([], "symbol string, name string, sector string, industry string")
    rows = closes.toPandas()
    days = rows.groupby(pd.to_datetime(rows.date).dt.to_period("M")).date.max().tolist()
    found = portfolio.simulate_portfolio(history, closes, "T0", START, k=3).toPandas()
    price = {(r.stock, r.date): r.close for r in rows.itertuples()}
    lists = {kind: {day: (kind, []) for day in days} for kind in portfolio.KINDS}
    for day in days[4:]:  # there are too few records before
        trends = screens.series_trends(history, companies, START, day).cache()
        for kind in portfolio.KINDS:
            lists[kind][day] = kind, [r.stock for r in screens.short_list(trends, kind).orderBy("rank").collect()]
    for kind in portfolio.KINDS:
        assert max(len(stocks) for _, stocks in lists[kind].values()) > 2
        want = by_hand(sorted(set(rows.date)), price, lists[kind], "T0", k=3)
        got = found[found.kind == kind].sort_values("date")
        got = list(got[["date", "value", "invested", "positions", "peak", "benchmark"]].itertuples(index=False, name=None))
        assert len(got) == len(want) > 150
        for g, w in zip(got, want):
            assert g[0] == w[0] and g[1:] == pytest.approx(w[1:]), g[0]


def test_no_prices_give_no_portfolio(spark):
    market = made_up_market(spark)
    history, closes = market.drop("adj_close"), series.adjusted_closes(market)
    assert portfolio.simulate_portfolio(history.limit(0), closes.limit(0), "X", START).count() == 0
    assert portfolio.simulate_portfolio(history, closes, "X", dt.date(2100, 1, 1)).count() == 0
