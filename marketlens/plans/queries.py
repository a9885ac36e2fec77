"""One function per named query: ``query(spark, folder) -> DataFrame``.

``folder`` holds the landed tables (``price_bars.parquet``, ``listings.parquet``, ...). Each
function builds the inputs it needs from them with the library's own operators, runs the
job with its documented defaults and returns the result lazily. Jobs whose definition
includes writes (snapshots, run appends, stage tables, exports) make them in a fresh store
under the session's shared checkpoint folder and return the table as read back.
"""

from __future__ import annotations

import datetime as dt
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.grades import SELL_GRADES, TEST_GRADES
from marketlens.operators import (events, forecast, monthly_rise, quality, ratings,
                                  screens, series, smoothing, spells, stats)
from marketlens.operators.ranking import distributed_rank
from marketlens.plans import jobs, portfolio, trend_backtest
from marketlens.sources import feeds, loads, schemas
from marketlens.sources.store import session_store
from marketlens.sources.tables import Landed, export_json, read_json
from marketlens.streaming import consensus as consensus_stream

UTC = dt.timezone.utc
RUN_TS = dt.datetime(2022, 7, 1, 1, 30, tzinfo=UTC)
BENCHMARK = "RCZH"
BUSIEST_FIRM = "Halvorsen Lane Securities"
SHORT_LIST_START = dt.date(2020, 1, 1)
INDEX_START = dt.date(2021, 1, 1)
FORECAST_TRAIN_BEFORE = dt.date(2022, 1, 1)
REPORT_YEAR = 2021


# ---------------------------------------------------------------- shared inputs

def landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(spark, folder)


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The price history as the nightly loader builds it from every landed run."""
    return loads.load_history(landed(spark, folder).price_bars)


def universe(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.build_universe(landed(spark, folder).listings)


def universe_one(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.one_per_symbol(universe(spark, folder))


def rating_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.ingest_ratings(landed(spark, folder).rating_events)


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored back-test outcomes every accuracy report reads."""
    store = session_store(spark, "backtest")
    return jobs.backtest_job(rating_snapshot(spark, folder), history(spark, folder), store)


def consensus(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.monthly_consensus(rating_snapshot(spark, folder))


def results_history(spark: SparkSession, folder: str, min_rows: int = jobs.MIN_ROWS) -> DataFrame:
    """Model runs a refit after every load run produces (the streamed results history), as a stored
    table: what reads it more than once doesn't fit the runs again."""
    bars = landed(spark, folder).price_bars
    return jobs.save_model_runs(session_store(spark, "results_history"), loads.load_history(bars), jobs.model_runs(bars),
                                universe_one(spark, folder), min_rows=min_rows)


def latest_trends(spark: SparkSession, folder: str, min_rows: int = jobs.MIN_ROWS) -> DataFrame:
    """Trend fits of the default trailing window, without writing a model run."""
    clean, _ = jobs.clean_price_window(history(spark, folder), universe_one(spark, folder),
                                       min_rows=min_rows)
    return jobs.trend_run(clean, RUN_TS)


def report(spark: SparkSession, folder: str) -> DataFrame:
    return screens.trend_report(screens.latest_run(results_history(spark, folder)))


def portfolio_trends(spark: SparkSession, folder: str) -> DataFrame:
    h = history(spark, folder)
    return screens.series_trends(h, universe_one(spark, folder), SHORT_LIST_START, jobs.greatest_date(h))


# ---------------------------------------------------------------- loads and feeds

def build_universe(spark: SparkSession, folder: str) -> DataFrame:
    store = session_store(spark, "universe")
    return jobs.build_universe_job(landed(spark, folder).listings, store, store.path("export/universe_csv"))


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """The bars that the nightly loads lost or left outdated; the repaired history is written as a table."""
    store = session_store(spark, "repair_history")
    store.replace_months(history(spark, folder), jobs.MONTHLY_HISTORY)
    return jobs.repair_history(store, landed(spark, folder).price_bars)


def ingest_universe_prices(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.ingest_universe_prices(landed(spark, folder).price_bars, universe(spark, folder))


def adjust_bars(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.adjust_bars(landed(spark, folder).price_bars)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.replay_loads(landed(spark, folder).price_bars, session_store(spark, "load_history"))


def load_history_per_stock(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.replay_loads_per_stock(landed(spark, folder).price_bars,
                                       session_store(spark, "load_history_per_stock"))


def _latest_run_stamp(bars: DataFrame) -> dt.datetime:
    return bars.agg(F.max("refresh_date")).first()[0]


def append_new_bars(spark: SparkSession, folder: str) -> DataFrame:
    bars = landed(spark, folder).price_bars
    run = _latest_run_stamp(bars)
    store = session_store(spark, "append_new_bars")
    earlier = bars.where(F.col("refresh_date") < F.lit(run))
    jobs.append_history(store, loads.load_history(earlier), "earlier")
    return jobs.load_run(store, bars, run)


def load_status(spark: SparkSession, folder: str) -> DataFrame:
    bars = landed(spark, folder).price_bars
    earlier = loads.load_history(bars.where(F.col("refresh_date") < F.lit(RUN_TS)))
    return loads.load_status(earlier, RUN_TS)


def load_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    bars = landed(spark, folder).price_bars
    run = _latest_run_stamp(bars)
    earlier = loads.load_history(bars.where(F.col("refresh_date") < F.lit(run)))
    return loads.load_duplicates(earlier, bars.where(F.col("refresh_date") == F.lit(run)))


def ingest_attributes(spark: SparkSession, folder: str) -> DataFrame:
    store = session_store(spark, "attributes")
    return store.replace_snapshot(feeds.ingest_attributes(landed(spark, folder).info_payloads), "attributes")


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    store = session_store(spark, "ratings")
    return store.replace_snapshot(rating_snapshot(spark, folder), "ratings")


def ingest_holders(spark: SparkSession, folder: str) -> DataFrame:
    store = session_store(spark, "holders")
    return store.replace_snapshot(feeds.ingest_holders(landed(spark, folder).holder_positions), "holders")


# ---------------------------------------------------------------- trend model

def completeness_gate(spark: SparkSession, folder: str) -> DataFrame:
    _, gate = jobs.clean_price_window(history(spark, folder), universe_one(spark, folder))
    return gate


def clean_price_window(spark: SparkSession, folder: str) -> DataFrame:
    clean, _ = jobs.clean_price_window(history(spark, folder), universe_one(spark, folder))
    return session_store(spark, "clean_window").save_stage(clean, "clean_window")


def trend_model(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.trend_model_job(history(spark, folder), universe_one(spark, folder),
                                session_store(spark, "trend_model"), RUN_TS)


def trend_model_scaled_gate(spark: SparkSession, folder: str, share: float = 0.9, as_of: dt.date | None = None,
                            days: int = jobs.TREND_DAYS, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The nightly trend run with a gate that fits the data's size: the window's last date must have more
    bars than ``share`` times the median of its dates. The window ends at ``as_of``, by default at the
    history's greatest date."""
    h = history(spark, folder)
    bars = dict(h.groupBy("date").count().collect())  # one row for each trading date
    as_of = as_of or max(bars, default=None)
    usual = median([n for date, n in bars.items() if 0 <= (as_of - date).days <= days] or [0])
    return jobs.trend_model_job(h, universe_one(spark, folder), session_store(spark, "trend_model_scaled_gate"),
                                run_ts, as_of, days, min_rows=share * usual)


def backtest_trend_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, how the strong rising trends did in the month after they were picked."""
    store = session_store(spark, "backtest_trend_picks")
    loaded = store.save_stage(history(spark, folder), "history")
    closes = series.adjusted_closes(landed(spark, folder).price_bars)
    return trend_backtest.backtest_trend_picks(loaded, closes, universe_one(spark, folder))


def trend_spells(spark: SparkSession, folder: str) -> DataFrame:
    """The spells in which each stock's 60-day trend stayed strong and rising."""
    return spells.trend_spells(series.adjusted_closes(landed(spark, folder).price_bars))


def trend_two_year(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.two_year_trends(history(spark, folder), universe_one(spark, folder), RUN_TS)


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = landed(spark, folder)
    bars = t.price_bars
    run = _latest_run_stamp(bars)
    store = session_store(spark, "nightly_refresh")
    jobs.append_history(store, loads.load_history(bars.where(F.col("refresh_date") < F.lit(run))), "earlier")
    return jobs.nightly_refresh(store, bars, run, universe_one(spark, folder), t.info_payloads,
                                t.rating_events, t.holder_positions)


def results_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    return results_history(spark, folder).groupBy("model_date").agg(F.count(F.lit(1)).alias("stocks"))


# ---------------------------------------------------------------- dashboard and screens

def trend_report(spark: SparkSession, folder: str) -> DataFrame:
    return report(spark, folder)


def threshold_screen(spark: SparkSession, folder: str) -> DataFrame:
    return screens.threshold_screen(report(spark, folder))


def highlight_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return screens.highlight(report(spark, folder), pick=BENCHMARK)


def export_trend_records(spark: SparkSession, folder: str) -> DataFrame:
    path = session_store(spark, "export_trend_records").path("trend_records_json")
    export_json(report(spark, folder), path)
    return read_json(spark, path, schemas.TREND_REPORT)


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    h = history(spark, folder)
    as_of = jobs.greatest_date(h)
    if as_of is None:
        return series.price_series(h.where(F.lit(False)), dt.date(1970, 1, 1))
    return series.price_series(h, as_of, 360)


def dashboard_price_lines(spark: SparkSession, folder: str, stocks: list[str] | None = None, page: int | None = None) -> DataFrame:
    """Price lines over 60 and 360 days of the picked stocks, by default all of the ranked screen."""
    return screens.price_lines(history(spark, folder), screens.screen_pages(trend_model_scaled_gate(spark, folder)), stocks, page)


def strong_trends(spark: SparkSession, folder: str) -> DataFrame:
    return screens.strong_trends(results_history(spark, folder))


def top_weighted_trends(spark: SparkSession, folder: str) -> DataFrame:
    return screens.top_weighted_trends(latest_trends(spark, folder))


def top_r2_trends(spark: SparkSession, folder: str) -> DataFrame:
    return screens.top_r2_trends(latest_trends(spark, folder))


def top_industry_mix(spark: SparkSession, folder: str) -> DataFrame:
    return screens.mix(screens.top_weighted_trends(latest_trends(spark, folder), k=20, min_r2=0.8), "industry")


def short_list_whole(spark: SparkSession, folder: str) -> DataFrame:
    return screens.short_list(portfolio_trends(spark, folder), "whole")


def short_list_fractional(spark: SparkSession, folder: str) -> DataFrame:
    return screens.short_list(portfolio_trends(spark, folder), "fractional")


def top_sector_mix(spark: SparkSession, folder: str) -> DataFrame:
    whole = short_list_whole(spark, folder)
    return screens.mix(whole.where(F.col("rank") <= 25), "sector")


# ---------------------------------------------------------------- audits and coverage

def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_summary(history(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(landed(spark, folder).price_bars)


def null_rows_by_stock(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_rows_by_stock(landed(spark, folder).price_bars)


def negative_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_profile(landed(spark, folder).price_bars)


def negative_rows_by_stock(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_rows_by_stock(landed(spark, folder).price_bars)


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.series_coverage(history(spark, folder))


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_coverage(history(spark, folder))


def listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.listing_counts(universe(spark, folder))


def series_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.equal_width_histogram(series_coverage(spark, folder), "rows", 30)


def describe_series_length(spark: SparkSession, folder: str) -> DataFrame:
    return stats.describe(series_coverage(spark, folder), "rows")


def universe_coverage(spark: SparkSession, folder: str, since: dt.date | None = None) -> DataFrame:
    """Which listed stocks trade, which stopped, and which have no bars or no listing."""
    return quality.universe_coverage(universe(spark, folder), history(spark, folder), since)


def sample_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sample_symbols(universe(spark, folder), 25, 42)


def listing_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(landed(spark, folder).listings)


# ---------------------------------------------------------------- ratings

def grade_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.grade_counts(rating_snapshot(spark, folder))


def rating_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_coverage(rating_snapshot(spark, folder))


def monthly_firm_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.monthly_firm_counts(rating_snapshot(spark, folder))


def monthly_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return consensus(spark, folder)


def overlay_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.overlay_consensus(history(spark, folder), consensus(spark, folder), 3)


def unmatched_consensus_dates(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.unmatched_consensus_dates(consensus(spark, folder), history(spark, folder))


def snap_ratings_to_trading_day(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.snap_to_trading_day(rating_snapshot(spark, folder), history(spark, folder))


def buy_month_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.ratings_in_months(rating_snapshot(spark, folder), consensus(spark, folder), "Buy")


def rating_windows(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_windows(rating_snapshot(spark, folder), history(spark, folder), 1)


def backtest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes(spark, folder)


def grade_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.grade_accuracy(outcomes(spark, folder), min_n=100)


def firm_grade_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.grade_accuracy(outcomes(spark, folder), min_n=None, firm=BUSIEST_FIRM)


def firm_buy_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.firm_buy_accuracy(outcomes(spark, folder), 100)


def firm_sell_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.firm_sell_accuracy(outcomes(spark, folder), 30, 20)


def exchange_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.exchange_accuracy(outcomes(spark, folder), 200)


def most_rated_buy(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.most_rated(outcomes(spark, folder), REPORT_YEAR, ["Buy"], 25, "buy")


def most_rated_sell(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.most_rated(outcomes(spark, folder), REPORT_YEAR, SELL_GRADES, 20, "sell")


def monthly_buy_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.monthly_accuracy(outcomes(spark, folder), "Buy", rise=True)


def monthly_sell_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.monthly_accuracy(outcomes(spark, folder), "Sell", rise=False)


def describe_growth_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    out = stats.describe(outcomes(spark, folder), "growth_rate", ["to_grade"])
    return out.where(F.col("count") > 100)


def _test_values(spark: SparkSession, folder: str, firm: str | None = None) -> DataFrame:
    o = outcomes(spark, folder)
    if firm is not None:
        o = o.where(F.col("firm") == firm)
    return o.where(F.col("to_grade").isin(TEST_GRADES) & F.col("growth_rate").isNotNull())


def growth_density_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    return stats.density_histogram(_test_values(spark, folder), "growth_rate", "to_grade", 0.02, 5.0)


def box_stats_growth(spark: SparkSession, folder: str) -> DataFrame:
    return stats.box_stats(_test_values(spark, folder), "growth_rate", "to_grade")


def anova_grades(spark: SparkSession, folder: str) -> DataFrame:
    return stats.anova(_test_values(spark, folder), "growth_rate", "to_grade")


def anova_one_firm(spark: SparkSession, folder: str) -> DataFrame:
    return stats.anova(_test_values(spark, folder, BUSIEST_FIRM), "growth_rate", "to_grade")


def tukey_grades(spark: SparkSession, folder: str) -> DataFrame:
    return stats.tukey_hsd(_test_values(spark, folder), "growth_rate", "to_grade", 0.05)


def tukey_one_firm(spark: SparkSession, folder: str) -> DataFrame:
    return stats.tukey_hsd(_test_values(spark, folder, BUSIEST_FIRM), "growth_rate", "to_grade", 0.05)


# ---------------------------------------------------------------- series

def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return series.moving_average(history(spark, folder), 30)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return series.daily_returns(history(spark, folder))


def recent_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return series.recent_momentum(series.daily_returns(history(spark, folder)), 30)


def last_bars(spark: SparkSession, folder: str) -> DataFrame:
    return series.last_bars(history(spark, folder), 10)


def first_last_bars(spark: SparkSession, folder: str) -> DataFrame:
    return series.first_last_bars(history(spark, folder))


def _ranked_growth(df: DataFrame) -> DataFrame:
    out = distributed_rank(df, F.col("growth_rate").desc_nulls_last(), F.col("stock").asc())
    return out.select("stock", "start_date", "start_price", "end_date", "end_price", "growth_rate",
                      "pos_growth", "rank")


def period_growth(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked_growth(series.period_growth(history(spark, folder)))


def consensus_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the monthly consensus on a stock came true within one, two and three months."""
    closes = series.adjusted_closes(landed(spark, folder).price_bars)
    growth = session_store(spark, "consensus_accuracy").save_stage(
        events.consensus_growth(consensus(spark, folder), closes), "growth")
    return events.consensus_accuracy(growth)


def stream_consensus_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The days on which a stock's standing consensus turned, from the landed ratings read as a stream."""
    store = session_store(spark, "stream_consensus_changes")
    source = f"{folder.rstrip('/')}/rating_events.parquet*"  # as a pattern, it may also be a single file
    consensus_stream.stream_consensus_changes(spark, source, store, store.path("checkpoint")).awaitTermination()
    return consensus_stream.current_changes(store)


def rating_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """How prices moved around rating actions, day by day and net of the benchmark."""
    closes = series.adjusted_closes(landed(spark, folder).price_bars)
    paths = session_store(spark, "rating_reactions").save_stage(
        events.reaction_paths(rating_snapshot(spark, folder), closes, BENCHMARK), "paths")
    return events.rating_reactions(paths)


def index_member_growth(spark: SparkSession, folder: str) -> DataFrame:
    members = landed(spark, folder).index_members.select(F.col("symbol").alias("stock")).distinct()
    h = history(spark, folder).join(members, "stock", "left_semi")
    return _ranked_growth(series.period_growth(h, start=INDEX_START))


def price_long_format(spark: SparkSession, folder: str) -> DataFrame:
    return series.to_long(moving_average(spark, folder))


def smooth_prices(spark: SparkSession, folder: str) -> DataFrame:
    daily = series.daily_closes(history(spark, folder)).where(F.col("close").isNotNull())
    return smoothing.smooth_by_day(daily, "stock", "date", "close", 0.2).select("stock", "date", "close", "smooth")


def smooth_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    o = outcomes(spark, folder)
    buy = ratings.monthly_accuracy(o, "Buy", rise=True).withColumn("grade", F.lit("Buy"))
    sell = ratings.monthly_accuracy(o, "Sell", rise=False).withColumn("grade", F.lit("Sell"))
    parts = [smoothing.smooth_by_day(buy, "grade", "month", "hit_rate", 0.2),
             smoothing.smooth_by_day(sell, "grade", "month", "hit_rate", 0.3)]
    return parts[0].unionByName(parts[1]).select("grade", "month", "hit_rate", "smooth")


def future_dates(spark: SparkSession, folder: str) -> DataFrame:
    return series.future_dates(history(spark, folder), 60, "D")


def forecast_additive(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast(history(spark, folder), periods=60, freq="D", mode="additive")


def forecast_multiplicative(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast(history(spark, folder), periods=90, freq="B", mode="multiplicative",
                             train_before=FORECAST_TRAIN_BEFORE)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The 60-day forecasts at several past cutoffs beside the closes that followed."""
    closes = series.adjusted_closes(landed(spark, folder).price_bars)
    first, last = closes.agg(F.min("date"), F.max("date")).first()
    return forecast.forecast_backtest(closes, forecast.backtest_cutoffs(first, last) if first else [])


def forecast_components(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_components(forecast_additive(spark, folder))


def predict_monthly_rise(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock's chance to rise next month, by what all stocks did up to then."""
    closes = series.adjusted_closes(landed(spark, folder).price_bars)
    rows = monthly_rise.stock_months(closes, consensus(spark, folder))
    return monthly_rise.predict_monthly_rise(session_store(spark, "predict_monthly_rise").save_stage(rows, "stock_months"))


def simulate_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """The value, day by day, of portfolios that trade the two short lists every month."""
    store = session_store(spark, "simulate_portfolio")
    closes = store.save_stage(series.adjusted_closes(landed(spark, folder).price_bars), "closes")
    return portfolio.simulate_portfolio(history(spark, folder), closes, BENCHMARK, SHORT_LIST_START)


# ---------------------------------------------------------------- flagship

def rising_trends(spark: SparkSession, folder: str, min_rows: int = 0, k: int = 15) -> DataFrame:
    """Which stocks rose most steadily over the last 60 days? Top trends by R^2 x slope.

    ``min_rows`` lowers the completeness gate for small extracts of the data.
    """
    return screens.top_weighted_trends(latest_trends(spark, folder, min_rows=min_rows), k=k)
