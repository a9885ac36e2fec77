import pytest
from market_rows import bars, ts

from marketlens.operators import quality, series, smoothing

RUN = ts(2022, 6, 1)


def closes(spark, stock, values, start=3):
    return [(f"2022-01-{start + i:02d}", v, stock, RUN) for i, v in enumerate(values)]


def test_moving_average_returns_and_momentum(spark):
    hist = bars(spark, closes(spark, "A", [10.0, None, 12.0, 6.0]))
    ma = [r.ma for r in series.moving_average(hist, 30).orderBy("date").collect()]
    assert ma == pytest.approx([10.0, 10.0, 11.0, 9.333333], abs=1e-6)
    ret = [r.pct_change for r in series.daily_returns(hist).orderBy("date").collect()]
    assert ret[0] is None and ret[1:] == pytest.approx([0.0, 0.2, -0.5])
    mom = series.recent_momentum(series.daily_returns(hist), 30).first().momentum
    assert mom == pytest.approx(-0.1)


def test_last_and_edge_bars(spark):
    hist = bars(spark, closes(spark, "A", [1.0, 2.0, 3.0]) + closes(spark, "B", [5.0]))
    assert series.last_bars(hist, 2).count() == 3
    edges = sorted((r.stock, r.edge, str(r.date)) for r in series.first_last_bars(hist).collect())
    assert edges == [("A", "first", "2022-01-03"), ("A", "last", "2022-01-05"),
                     ("B", "first", "2022-01-03"), ("B", "last", "2022-01-03")]


def test_future_dates(spark):
    hist = bars(spark, closes(spark, "A", [1.0, 2.0], start=6))  # 2022-01-06 and 07 (Thu, Fri)
    b = series.future_dates(hist, 3, "B").where("is_future").orderBy("ds").collect()
    assert [str(r.ds) for r in b] == ["2022-01-10", "2022-01-11", "2022-01-12"]
    assert series.future_dates(hist, 60, "D").count() == 62


def test_loess_matches_hand_rule():
    import numpy as np
    x = np.arange(10, dtype=float)
    y = 2 * x + 1
    assert smoothing.loess(x, y, 0.3) == pytest.approx(y)
    assert smoothing.loess(np.array([1.0]), np.array([4.0]), 0.2) == pytest.approx([4.0])
    assert smoothing.loess(np.array([1.0, 2.0]), np.array([4.0, 6.0]), 0.2) == pytest.approx([4.0, 6.0])


def test_series_coverage_and_profiles(spark):
    hist = bars(spark, closes(spark, "A", [1.0, float("nan")]) + [("2022-01-03", 2.0, "A", RUN, "NYSE")])
    cov = quality.series_coverage(hist).first()
    assert (cov.rows, cov.dates, cov.min_close, cov.max_close, cov.repeated) == (3, 2, 1.0, 2.0, True)
    prof = {r.column: r.nulls for r in quality.null_profile(hist).collect()}
    assert prof == {"open": 1, "high": 1, "low": 1, "close": 1, "adj_close": 3}


def sorts(df, capsys):
    df.explain()
    return capsys.readouterr().out.count(" Sort [")


def test_returns_sort_each_stock_once(spark, capsys):
    rows = spark.createDataFrame([("A", "NYSE", 1.0)], "stock string, se string, close double").selectExpr("*", "date'2022-01-03' as date")
    assert sorts(series.daily_returns(rows), capsys) == 1


def test_momentum_ranks_only_rows_that_may_count(spark, capsys):
    rows = spark.range(2000).selectExpr("'A' as stock", "'NYSE' as se", "date_add(date'2015-01-01', cast(id div 2 as int)) as date",
                                        "cast(id as double) as close", "cast(id as double) as pct_change")
    found = series.recent_momentum(rows, 3)
    assert found.first().momentum == 1998
    found.explain()
    assert "count(1) windowspecdefinition" in capsys.readouterr().out.split("row_number", 1)[1]
