import numpy as np
import pytest
from market_rows import bars, d, ts
from pyspark.sql import functions as F

from marketlens.operators import trends as tr
from marketlens.plans import jobs
from marketlens.sources import feeds, loads
from marketlens.sources.store import session_store

RUN = ts(2022, 1, 1)
LISTING_DDL = ("symbol string, name string, last_sale string, net_change double, pct_change string, "
               "market_cap double, country string, ipo_year int, volume bigint, sector string, "
               "industry string, exchange string")


def universe(spark):
    rows = [("UP", "Up Corp", "$10", 0.1, "1%", 5e9, "US", 2000, 1, "Tech", "Software", "NASDAQ"),
            ("UP", "Up Corp NY", "$10", 0.1, "1%", 1e9, "US", 2000, 1, "Tech", "Software", "NYSE"),
            ("FLAT", "Flat Inc", "$1", 0.0, "0%", 2e9, None, None, 1, None, None, "NYSE")]
    return feeds.one_per_symbol(feeds.build_universe(spark.createDataFrame(rows, LISTING_DDL)))


def series(spark, stock, closes, start_day=3):
    return [(f"2022-01-{start_day + i:02d}", c, stock, RUN) for i, c in enumerate(closes)]


def test_fit_example_and_flat_series(spark):
    rows = series(spark, "UP", [10, 12, 11, 15, 17]) + series(spark, "FLAT", [5, 5, 5, 5, 5])
    hist = bars(spark, [(a, float(b), c, r) for a, b, c, r in rows])
    clean, gate = jobs.clean_price_window(hist, universe(spark), min_rows=1)
    assert gate.first().passed is True
    out = {r.stock: r for r in jobs.trend_run(clean, RUN).collect()}
    up = out["UP"]
    assert up.coef == pytest.approx(1.7)
    assert up.r_squared == pytest.approx(0.85)
    assert up.p_value == pytest.approx(0.025865, abs=1e-6)
    assert up.wt_coef == pytest.approx(1.445)
    assert up.growth_rate == pytest.approx(0.7)
    assert up.name == "Up Corp" and up.industry == "Software"
    assert up.num_records_dist == 5
    flat = out["FLAT"]
    assert flat.coef == 0.0 and flat.r_squared is None and flat.p_value is None and flat.wt_coef is None


def test_gate_counts_before_cleaning_and_equal_fails(spark):
    rows = [("2022-01-03", 1.0, "A", RUN), ("2022-01-04", 1.0, "A", RUN), ("2022-01-04", float("nan"), "B", RUN)]
    hist = bars(spark, rows)
    gate = tr.completeness_gate(hist, 2).first()
    assert (gate.rows_on_last_date, gate.passed) == (2, False)
    assert tr.completeness_gate(hist, 1).first().passed is True
    empty = tr.completeness_gate(hist.where(F.lit(False)), 1).first()
    assert (empty.last_date, empty.rows_on_last_date, empty.passed) == (None, 0, False)
    clean, _ = jobs.clean_price_window(hist, universe(spark), min_rows=2)
    assert clean.count() == 0


def test_cleaning_steps(spark):
    rows = (series(spark, "UP", [1, 2, 3, 4]) + series(spark, "NEG", [1, -1, 2, 3])
            + series(spark, "OLD", [1, 2]) + series(spark, "ZERO", [0, 0, 1, 2]))
    hist = bars(spark, [(a, float(b), c, r) for a, b, c, r in rows])
    clean, _ = jobs.clean_price_window(hist, universe(spark), min_rows=0)
    got = {r.stock for r in clean.collect()}
    assert got == {"UP", "ZERO"}  # negative series removed, inactive stock removed, zero stays
    orders = sorted(r.date_order for r in clean.where("stock = 'UP'").collect())
    assert orders == [1, 2, 3, 4]
    assert clean.where("stock = 'ZERO'").first().name is None


def test_single_point_and_two_points(spark):
    hist = bars(spark, [("2022-01-03", 5.0, "ONE", RUN), ("2022-01-02", 1.0, "TWO", RUN),
                        ("2022-01-03", 2.0, "TWO", RUN)])
    clean, _ = jobs.clean_price_window(hist, universe(spark), min_rows=0)
    out = {r.stock: r for r in jobs.trend_run(clean, RUN).collect()}
    assert out["ONE"].coef is None and out["ONE"].r_squared is None
    assert out["TWO"].coef == pytest.approx(1.0) and out["TWO"].r_squared == pytest.approx(1.0)
    assert out["TWO"].p_value is None


def test_trend_model_job_appends_once_and_failed_gate_appends_nothing(spark):
    rows = series(spark, "UP", [10, 12, 11, 15, 17])
    hist = bars(spark, [(a, float(b), c, r) for a, b, c, r in rows])
    store = session_store(spark, "test-trend-job")
    first = jobs.trend_model_job(hist, universe(spark), store, RUN, min_rows=0).count()
    again = jobs.trend_model_job(hist, universe(spark), store, RUN, min_rows=0).count()
    assert first == again == 1
    assert jobs.trend_model_job(hist, universe(spark), store, ts(2022, 1, 2), min_rows=5).count() == 0
    from marketlens.sources import schemas
    assert store.read(jobs.RESULTS_TABLE, schemas.TREND_RESULTS).count() == 1


def test_replayed_model_runs_match_fits_per_run(spark):
    r1, r2, r3 = ts(2022, 1, 5), ts(2022, 1, 6), ts(2022, 1, 7)
    rows = ([(f"2022-01-0{i}", float(c), "UP", r1) for i, c in zip(range(1, 5), [1, 3, 2, 5])]
            + [("2022-01-05", 6.0, "UP", r2), ("2022-01-04", 9.0, "UP", r3)])
    landed = bars(spark, rows)
    replay = {r.model_date: r for r in jobs.replay_trend_runs(landed, universe(spark), min_rows=0).collect()}
    assert set(replay) == {r1.replace(tzinfo=None), r2.replace(tzinfo=None), r3.replace(tzinfo=None)}
    from marketlens.sources import loads
    for run in (r1, r2):
        hist = loads.load_history(landed.where(F.col("refresh_date") <= F.lit(run)))
        clean, _ = jobs.clean_price_window(hist, universe(spark), min_rows=0)
        direct = jobs.trend_run(clean, run).first()
        assert replay[run.replace(tzinfo=None)].coef == pytest.approx(direct.coef)
        assert replay[run.replace(tzinfo=None)].end_date == direct.end_date
    # run 3 delivers only a late bar, so it refits the same window as run 2
    assert replay[r3.replace(tzinfo=None)].coef == pytest.approx(replay[r2.replace(tzinfo=None)].coef)
    assert d("2022-01-05") == replay[r3.replace(tzinfo=None)].end_date


def test_replayed_runs_match_per_run_fits_on_odd_rows(spark):
    """Sliding-frame replay against a direct clean-and-fit of each run's history.

    Covers a series that is negative inside some windows only, repeated (date, se) keys with
    different closes, a stock that stops trading, and a run whose only new bar has no close:
    on that as-of date no stock keeps a cleaned row, so the window's last cleaned date is
    earlier.
    """
    r1, r2, r3, r4 = ts(2022, 3, 1), ts(2022, 3, 2), ts(2022, 3, 3), ts(2022, 3, 4)
    rows = [(f"2022-01-{i:02d}", float(c), "UP", r1) for i, c in zip(range(3, 9), [4, 6, 5, 8, 9, 7])]
    rows += [("2022-01-04", -1.0, "FLAT", r1), ("2022-01-06", 2.0, "FLAT", r1), ("2022-01-08", 3.0, "FLAT", r1)]
    rows += [("2022-01-05", 3.0, "DUP", r1), ("2022-01-05", 1.0, "DUP", r1), ("2022-01-08", 2.0, "DUP", r1),
             ("2022-01-08", 2.0, "DUP", r1, "NYSE")]
    rows += [("2022-01-03", 5.0, "GONE", r1), ("2022-01-04", 6.0, "GONE", r1)]
    rows += [("2022-03-06", 9.0, "UP", r2), ("2022-03-06", 4.0, "FLAT", r2), ("2022-03-06", 2.5, "DUP", r2)]
    rows += [("2022-03-07", None, "UP", r3)]
    rows += [("2022-03-08", 8.0, "UP", r4), ("2022-03-08", 5.0, "FLAT", r4)]
    landed = bars(spark, rows)
    got = jobs.replay_trend_runs(landed, universe(spark), min_rows=0).collect()
    from marketlens.sources import loads
    for run in (r1, r2, r3, r4):
        hist = loads.load_history(landed.where(F.col("refresh_date") <= F.lit(run)))
        clean, _ = jobs.clean_price_window(hist, universe(spark), min_rows=0)
        want = {r.stock: r for r in jobs.trend_run(clean, run).collect()}
        have = {r.stock: r for r in got if r.model_date == run.replace(tzinfo=None)}
        assert set(have) == set(want), run
        for stock, w in want.items():
            h = have[stock]
            for c in ("start_date", "end_date", "num_records_dist", "name", "industry"):
                assert getattr(h, c) == getattr(w, c), (run, stock, c)
            for c in ("coef", "r_squared", "p_value", "wt_coef", "growth_rate", "start_price", "end_price"):
                assert getattr(h, c) == pytest.approx(getattr(w, c), nan_ok=True), (run, stock, c)
    by_run = {}
    for r in got:
        by_run.setdefault(r.model_date, set()).add(r.stock)
    assert by_run[r1.replace(tzinfo=None)] == {"UP", "DUP"}  # FLAT negative in window, GONE inactive
    assert by_run[r3.replace(tzinfo=None)] == by_run[r2.replace(tzinfo=None)] == {"UP", "FLAT", "DUP"}


def test_saved_model_runs_equal_the_replay(spark):
    r1, r2, r3 = ts(2022, 1, 5), ts(2022, 1, 6), ts(2022, 1, 7)
    rows = [(f"2022-01-0{i}", float(c), stock, r1) for stock in ("UP", "OTHER") for i, c in zip(range(1, 5), [1, 3, 2, 5])]
    # On the second run's date no stock has a close, so its window is cleaned and fitted by itself.
    landed = bars(spark, rows + [("2022-01-05", None, "UP", r2), ("2022-01-06", 4.0, "UP", r3)])
    saved = jobs.save_model_runs(session_store(spark, "test-runs"), loads.load_history(landed), jobs.model_runs(landed),
                                 universe(spark), min_rows=0).collect()
    assert set(saved) == set(jobs.replay_trend_runs(landed, universe(spark), min_rows=0).collect())
    assert sorted((r.model_date.day, r.stock) for r in saved) == [(5, "OTHER"), (5, "UP"), (6, "OTHER"), (6, "UP"), (7, "UP")]


def test_stocks_are_fitted_in_many_tasks(spark):
    hist = bars(spark, [("2022-01-03", 1.0, f"S{i}", RUN) for i in range(50)])
    dates = spark.createDataFrame([(d("2022-01-03"),)], "as_of date")
    sums = tr.sliding_trend_sums(hist, dates, universe(spark), 60)
    assert sums.select(F.spark_partition_id()).distinct().count() > 4


def test_two_year_variant_uses_dense_rank(spark):
    rows = [("2022-01-03", 1.0, "UP", RUN), ("2022-01-03", 1.0, "UP", RUN, "NYSE"),
            ("2022-01-04", 2.0, "UP", RUN), ("2022-01-05", 3.0, "UP", RUN)]
    out = jobs.two_year_trends(bars(spark, rows), universe(spark), RUN).first()
    assert out.coef == pytest.approx(1.0) and out.r_squared == pytest.approx(1.0)
    assert out.num_records_dist == 3


def test_window_sums_equal_sums_over_each_window():
    r = np.random.default_rng(4)
    day = np.sort(r.integers(100, 300, 250)).astype(np.int32)
    close = np.where(day < 180, 7.1, r.normal(50, 20, 250))
    sums = tr.window_sums(day, close, 60)
    for i, last in enumerate(np.unique(day)):
        inside = (day >= last - 60) & (day <= last)
        x, y = np.arange(inside.sum()), close[inside]
        got = {name: values[i] for name, values in sums.items()}
        want = [last, len(x), x.var() * len(x), ((x - x.mean()) * (y - y.mean())).sum(), y.var() * len(x), y.min(), day[inside][0],
                y[day[inside] == day[inside][0]].max(), y[day[inside] == last].max(), len(set(day[inside]))]
        assert np.allclose(list(got.values()), want, atol=1e-7)
        assert last >= 180 or got["_syy"] == 0  # flat, without any rounding
