"""Physical plans: filters reach the scan, joins are equi-joins, small sides are broadcast."""

import datetime as dt
import os

import pytest

from marketlens.operators import ratings, series, trends
from marketlens.plans import jobs, queries


def plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_trailing_window_filter_is_pushed_to_the_scan(spark, folder, capsys):
    h = queries.history(spark, folder)
    text = plan(series.price_series(h, dt.date(2022, 6, 30), 360), capsys)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2021-07-05)" in text


def test_scan_reads_only_needed_columns(spark, folder, capsys):
    text = plan(queries.listing_counts(spark, folder), capsys)
    assert "ReadSchema: struct<symbol:string,market_cap:double,exchange:string>" in text


def test_trend_fit_has_no_cartesian_product(spark, folder, capsys):
    text = plan(queries.latest_trends(spark, folder, min_rows=0), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    assert "BroadcastHashJoin" in text


def test_rating_windows_join_on_stock_and_month(spark, folder, capsys):
    df = ratings.rating_windows(queries.rating_snapshot(spark, folder), queries.history(spark, folder))
    text = plan(df, capsys)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    key_lines = [line for line in text.splitlines() if "keys" in line]
    assert any("stock" in line and "_month" in line for line in key_lines)


def test_load_replay_broadcasts_the_run_marks(spark, folder, capsys):
    text = plan(queries.history(spark, folder), capsys)
    assert "BroadcastHashJoin" in text


def test_replayed_runs_use_equi_joins(spark, folder, capsys):
    bars = queries.landed(spark, folder).price_bars
    text = plan(jobs.replay_trend_runs(bars, queries.universe_one(spark, folder), min_rows=0), capsys)
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_sums_of_sliding_windows_are_not_shuffled(spark, folder, capsys):
    dates = spark.createDataFrame([(dt.date(2022, 6, 30),)], "as_of date")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to be sent to the tasks
    try:
        sums = trends.sliding_trend_sums(queries.history(spark, folder), dates, queries.universe_one(spark, folder), 60)
        assert "SortMergeJoin" not in plan(sums, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
