import os

import numpy as np
import pandas as pd
import pytest

from marketlens.operators import events, series
from marketlens.plans import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def closes(spark, folder):
    """Each stock's closes by date, in pandas."""
    rows = series.adjusted_closes(queries.landed(spark, folder).price_bars).toPandas()
    rows["date"] = pd.to_datetime(rows["date"])
    return {stock: r.set_index("date")["close"].sort_index() for stock, r in rows.groupby("stock")}


def compare(found, wanted):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert found.keys() == wanted.keys() and found
    for key, values in wanted.items():
        assert np.allclose(np.array(found[key], float), np.array(values, float), equal_nan=True), key


def test_consensus_accuracy_equals_judging_month_by_month(spark, folder, closes):
    last = max(c.index[-1] for c in closes.values())
    growth = {}
    for r in queries.consensus(spark, folder).collect():
        for horizon in (1, 2, 3):
            start = pd.Timestamp(r.first_date)
            end = start + pd.DateOffset(months=horizon)
            held = closes.get(r.stock, pd.Series(dtype=float, index=pd.DatetimeIndex([])))[start:end]
            if end <= last and len(held) > 1:
                growth.setdefault((r.grade_cat, horizon), []).append(held.iloc[-1] / held.iloc[0] - 1)
    hits = {"Buy": lambda g: np.mean(g > 0), "Sell": lambda g: np.mean(g < 0), "Neutral": lambda g: np.nan}
    wanted = {k: (len(g), np.mean(g), np.median(g), hits[k[0]](np.array(g))) for k, g in growth.items()}
    compare(queries.consensus_accuracy(spark, folder), wanted)


def test_rating_reactions_equal_following_each_event(spark, folder, closes):
    market = closes[queries.BENCHMARK]
    found = set()
    for r in queries.rating_snapshot(spark, folder).collect():
        if r.action is not None and r.stock in closes:
            days = closes[r.stock].index.intersection(market.index)
            day = pd.Timestamp(r.date).normalize()
            zero = days.searchsorted(day)
            if 0 < zero < len(days) and (days[zero] - day).days <= 7:
                found.add((r.stock, r.action, zero))
    excess = {}
    for stock, action, zero in found:
        days = closes[stock].index.intersection(market.index)
        own, other = closes[stock][days].to_numpy(), market[days].to_numpy()
        for k in range(-10, 21):
            if 0 <= zero + k < len(days):
                excess.setdefault((action, k), []).append(own[zero + k] / own[zero - 1] - other[zero + k] / other[zero - 1])
    wanted = {k: (len(x), np.mean(x), np.median(x), np.mean(np.array(x) > 0)) for k, x in excess.items()}
    compare(queries.rating_reactions(spark, folder), wanted)


def test_closes_are_found_before_and_after_a_day(spark):
    closes = spark.createDataFrame([("A", 3, 1.5), ("A", 6, 2.5)], "stock string, n int, close double").selectExpr(
        "stock", "date_add(date'2021-01-01', n) as date", "close")
    days = spark.createDataFrame([("A", n) for n in (1, 3, 4, 4, 9)] + [("B", 4)], "stock string, n int").selectExpr(
        "stock", "date_add(date'2021-01-01', n) as day")

    def found(later):
        return sorted((r.stock, r.day.day - 1, r.found and r.found.close) for r in events.closes_at(days, closes, later).collect())

    assert found(False) == [("A", 1, None), ("A", 3, 1.5), ("A", 4, 1.5), ("A", 9, 2.5), ("B", 4, None)]
    assert found(True) == [("A", 1, 1.5), ("A", 3, 1.5), ("A", 4, 2.5), ("A", 9, None), ("B", 4, None)]


def test_days_are_looked_up_by_one_sort_without_grouping_closes(spark, capsys):
    closes = spark.sql("select 'A' as stock, date'2022-01-03' as date, 2.0D as close")
    events.closes_at(spark.sql("select 'A' as stock, date'2022-01-04' as day"), closes).explain()
    plan = capsys.readouterr().out
    assert plan.count(" Sort [") == 1 and "SortAggregate" not in plan


def test_closes_meet_the_benchmark_without_a_shuffle_by_date(spark, capsys):
    closes = spark.range(3).selectExpr("'A' as stock", "date_add(date'2022-01-03', cast(id as int)) as date", "2.0D as close")
    ratings = spark.sql("select 'A' as stock, 'up' as action, timestamp'2022-01-04' as date")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        events.reaction_paths(ratings, closes, "A").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(date" not in capsys.readouterr().out
