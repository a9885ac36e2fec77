"""End-to-end jobs: nightly load, trailing-window trend run, model-run replay, back-test.

Each job is one lazy plan per output plus the writes its contract needs. Jobs take a
``TableStore`` for everything they persist and never read the clock: run stamps and as-of
dates are arguments.

Tables kept in a store:

- ``price_history``: the loaded bars, partitioned by load; a retried load replaces its
  own partition, so it adds nothing and repairs a half-written one.
- ``price_history_runs``: the last date that each load run added, so that the next load doesn't
  read the history to find where it ends.
- ``price_history_by_month``: the history that repairs keep complete, partitioned by month.
- ``trend_results``: fitted trends, one partition per model run.
- ``universe``, ``attributes``, ``ratings``, ``holders``, ``outcomes``: replaced snapshots.
- ``stage/...``: hand-over tables between steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import ratings as rt
from marketlens.operators import trends as tr
from marketlens.sources import feeds, loads, schemas
from marketlens.sources.store import TableStore
from marketlens.sources.tables import export_csv

HISTORY_TABLE = "price_history"
RUNS_TABLE = "price_history_runs"
MONTHLY_HISTORY = "price_history_by_month"
RESULTS_TABLE = "trend_results"
TREND_DAYS = 60
MIN_ROWS = 5000


def greatest_date(df: DataFrame, column: str = "date") -> dt.date | None:
    """The greatest date of a table as a driver-side literal (one value), so later filters on
    it are pushed into the scan."""
    return df.agg(F.max(column)).first()[0]


# ---------------------------------------------------------------- loads

def build_universe_job(listings: DataFrame, store: TableStore, csv_path: str | None = None) -> DataFrame:
    """Cleans the listing files into the universe, replaces the universe table, exports CSV."""
    universe = store.replace_snapshot(feeds.build_universe(listings), "universe")
    if csv_path is not None:
        export_csv(universe, csv_path)
    return universe


def append_history(store: TableStore, bars: DataFrame, part: str) -> None:
    """Adds the kept bars of one load to the history, and the last date of each of its runs to the table
    of runs; ``part`` names the load. A load stopped in between is completed by its retry."""
    run_dates(store)
    store.append_part(bars, HISTORY_TABLE, part)
    _note_runs(store, store.read_part(HISTORY_TABLE, part, schemas.HISTORY), part)


def _note_runs(store: TableStore, rows: DataFrame, part: str) -> None:
    store.append_part(rows.groupBy("refresh_date").agg(F.max("date").alias("date")), RUNS_TABLE, part)


def run_dates(store: TableStore) -> DataFrame:
    """(refresh_date, date): the last date that each load run added, once for each of its parts. For a
    history that is older than this table, it is made from the history first."""
    if store.read(RUNS_TABLE, schemas.RUN_DATES).isEmpty():
        _note_runs(store, read_history(store), "before")
    return store.read(RUNS_TABLE, schemas.RUN_DATES)


def replay_loads(bars: DataFrame, store: TableStore) -> DataFrame:
    """Stages every landed run, then appends each run's kept rows (global high-water mark)
    to the history table; replaying again changes nothing."""
    staged = store.save_stage(bars, "incoming")
    append_history(store, loads.load_history(staged), "replay")
    return read_history(store)


def replay_loads_per_stock(bars: DataFrame, store: TableStore) -> DataFrame:
    """Like ``replay_loads`` with the per-stock rule (a missed stock is filled in later)."""
    append_history(store, loads.load_history_per_stock(bars), "replay")
    return read_history(store)


def read_history(store: TableStore) -> DataFrame:
    return store.read(HISTORY_TABLE, schemas.HISTORY)


def load_run(store: TableStore, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One nightly incremental load of the run stamped ``run_ts``.

    Stages the run, takes the history's greatest date from the table of earlier runs, and appends
    the bars dated after it. Loading the same run again replaces its own rows.
    """
    ts = F.lit(run_ts).cast("timestamp")
    staged = store.save_stage(batch.where(F.col("refresh_date") == ts).select(*schemas.HISTORY_COLUMNS),
                              "incoming_run")
    earlier = run_dates(store).where(F.col("refresh_date") < ts)
    kept = loads.append_new_bars(earlier, staged)
    append_history(store, kept, f"run-{run_ts:%Y%m%d%H%M%S%f}")
    return read_history(store).where(F.col("refresh_date") == ts)


def repair_history(store: TableStore, bars: DataFrame) -> DataFrame:
    """Repairs the monthly history from all landed ``bars``; returns the bars that it put in.

    Only months that hold a repaired bar are written anew. What goes into them is staged first, so a
    repair that is stopped can be run again, and one more repair finds nothing to do.
    """
    history = store.read(MONTHLY_HISTORY, schemas.HISTORY)
    repairs = store.save_stage(loads.find_repairs(history, bars), "repairs")
    month = F.trunc("date", "month")
    changed = history.join(F.broadcast(repairs.select(month.alias("month")).distinct()), month == F.col("month"), "left_semi")
    store.replace_months(store.save_stage(loads.repaired_history(changed, repairs), "repaired_months"), MONTHLY_HISTORY)
    return repairs


# ---------------------------------------------------------------- trend run

def _window(history: DataFrame, as_of: dt.date | None, days: int) -> DataFrame:
    """The trailing window ending at ``as_of`` (default: the history's greatest date)."""
    as_of = as_of or greatest_date(history)
    if as_of is None:
        return history.where(F.lit(False))
    return tr.trailing_window(history, as_of, days)


def clean_price_window(history: DataFrame, universe_one: DataFrame, as_of: dt.date | None = None,
                       days: int = TREND_DAYS, min_rows: int = MIN_ROWS) -> tuple[DataFrame, DataFrame]:
    """The trailing window, gated on completeness and cleaned; also the one-row gate.

    The gate counts rows on the window's last date before any cleaning. A failed gate makes
    the cleaned window empty, so nothing downstream can refit stale data under a new date.
    """
    window = _window(history, as_of, days)
    gate = tr.completeness_gate(window, min_rows)
    passed = F.coalesce(gate.select("passed").scalar(), F.lit(False))
    cleaned = tr.clean_window(window.where(passed), universe_one)
    return cleaned.select(*tr.CLEAN_COLUMNS), gate


def trend_run(clean: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One trend per stock of a cleaned window, stamped with the run time."""
    return tr.fit_trends(clean, "date_order", run_ts)


def append_trend_run(store: TableStore, trends: DataFrame) -> DataFrame:
    """Appends a model run to the results history (a retried run replaces its own rows)."""
    store.append_run(trends, RESULTS_TABLE, "model_date")
    return store.read(RESULTS_TABLE, schemas.TREND_RESULTS)


def trend_model_job(history: DataFrame, universe_one: DataFrame, store: TableStore,
                    run_ts: dt.datetime, as_of: dt.date | None = None, days: int = TREND_DAYS,
                    min_rows: float = MIN_ROWS) -> DataFrame:
    """Gate, clean (saved as a stage table), fit and append one model run; returns the run."""
    clean, _ = clean_price_window(history, universe_one, as_of, days, min_rows)
    staged = store.save_stage(clean, "clean_window")
    trends = trend_run(staged, run_ts)
    results = append_trend_run(store, trends)
    return results.where(F.col("model_date") == F.lit(run_ts).cast("timestamp"))


def two_year_trends(history: DataFrame, universe_one: DataFrame, run_ts: dt.datetime,
                    as_of: dt.date | None = None, days: int = 730) -> DataFrame:
    """Research variant: no gate, no day numbers from row order; x is the dense rank of date."""
    window = _window(history, as_of, days)
    cleaned = tr.clean_window(window, universe_one, number=False)
    cleaned = tr.day_order(cleaned, method="dense", name="_x")
    return tr.fit_trends(cleaned, "_x", run_ts)


def model_runs(bars: DataFrame, start_mark: dt.date | None = None) -> DataFrame:
    """Per load run: its stamp as model_date and the history's greatest date after it."""
    return loads.run_marks(bars, start_mark).select(F.col("refresh_date").alias("model_date"), "as_of")


def passed_runs(history: DataFrame, runs: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The (model_date, as_of) pairs whose window is complete: more than ``min_rows`` bars on its last date."""
    per_day = history.groupBy("date").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > min_rows)
    return runs.select("model_date", "as_of").join(per_day, F.col("as_of") == F.col("date"), "left_semi")


def _window_by_window(history: DataFrame, dates: DataFrame, universe_one: DataFrame, days: int) -> DataFrame:
    """``trend_sums`` of each window ending on one of ``dates``, each cleaned by itself."""
    window_days = dates.select("as_of", F.explode(F.sequence(F.date_sub("as_of", days), F.col("as_of"))).alias("date"))
    cleaned = tr.clean_window(history.join(F.broadcast(window_days), "date"), universe_one, by=["as_of"])
    return tr.trend_sums(cleaned, "date_order", by=["as_of"])


def _fits_of_runs(sums: DataFrame, runs: DataFrame) -> DataFrame:
    """The fits of each as-of date, once for every run that ended at it."""
    fits = tr.finish_trends(sums, F.lit(None).cast("timestamp"), by=["as_of"]).drop("model_date")
    return fits.join(F.broadcast(runs), "as_of").select(*schemas.TREND_COLUMNS)


def fit_model_runs(history: DataFrame, runs: DataFrame, universe_one: DataFrame,
                   days: int = TREND_DAYS, min_rows: int = MIN_ROWS) -> DataFrame:
    """Trend runs for many (model_date, as_of) pairs over one history, in one plan.

    The history must hold every load run up to the latest model_date. After run b the
    history's greatest date is its as-of date, and because later runs only add later dates,
    b's trailing window equals the history's rows in that date range. So each distinct as-of
    date is gated and fitted once, and the fits are attached to every run that ended at it.

    The fits come from windows sliding along each stock's rows (``sliding_trend_sums``), so
    every bar is shuffled once however many windows hold it. An as-of date on which no stock
    keeps a cleaned row (every row on it incomplete or in a negative series) has its greatest
    cleaned date earlier; such dates, rare and few, are cleaned and fitted window by window.
    """
    runs = passed_runs(history, runs, min_rows)
    dates = runs.select("as_of").distinct()
    rest = dates.join(tr.cleaned_dates(history, days), "as_of", "left_anti")
    sums = tr.sliding_trend_sums(history, dates, universe_one, days)
    return _fits_of_runs(sums.unionByName(_window_by_window(history, rest, universe_one, days)), runs)


def save_model_runs(store: TableStore, history: DataFrame, runs: DataFrame, universe_one: DataFrame,
                    days: int = TREND_DAYS, min_rows: int = MIN_ROWS) -> DataFrame:
    """Writes the rows of ``fit_model_runs`` to the results history and returns it.

    Which dates the sliding windows leave out is read from the fits they gave, which takes no second
    pass over the bars.
    """
    runs = store.save_stage(passed_runs(history, runs, min_rows), "passed_runs")
    dates = runs.select("as_of").distinct()
    store.append_part(_fits_of_runs(tr.sliding_trend_sums(history, dates, universe_one, days), runs), RESULTS_TABLE, "sliding")
    fitted = store.read_part(RESULTS_TABLE, "sliding", schemas.TREND_RESULTS).select(F.col("end_date").alias("as_of")).distinct()
    rest = dates.join(fitted, "as_of", "left_anti")
    store.append_part(_fits_of_runs(_window_by_window(history, rest, universe_one, days), runs), RESULTS_TABLE, "rest")
    return store.read(RESULTS_TABLE, schemas.TREND_RESULTS)


def replay_trend_runs(bars: DataFrame, universe_one: DataFrame, days: int = TREND_DAYS,
                      min_rows: int = MIN_ROWS) -> DataFrame:
    """The results history a refit after every load run would produce."""
    return fit_model_runs(loads.load_history(bars), model_runs(bars), universe_one, days, min_rows)


# ---------------------------------------------------------------- nightly refresh

def refresh_side_feeds(store: TableStore, payloads: DataFrame, rating_events: DataFrame,
                       holder_positions: DataFrame) -> None:
    """Replaces the attributes, ratings and holders snapshots."""
    store.replace_snapshot(feeds.ingest_attributes(payloads), "attributes")
    store.replace_snapshot(feeds.ingest_ratings(rating_events), "ratings")
    store.replace_snapshot(feeds.ingest_holders(holder_positions), "holders")


def nightly_refresh(store: TableStore, batch: DataFrame, run_ts: dt.datetime, universe_one: DataFrame,
                    payloads: DataFrame, rating_events: DataFrame, holder_positions: DataFrame,
                    days: int = TREND_DAYS, min_rows: int = MIN_ROWS) -> DataFrame:
    """The scheduled job for one run: status, load, side feeds, gate, clean, fit, append.

    The load's status is checked first and kept in the table ``load_status``. The load keeps bars dated
    after the history's last date, on whatever weekday the run falls, so an up-to-date history stays
    as it is. Returns the model run's rows (none when the gate fails). Rerunning for the same run stamp
    rewrites identical partitions and snapshots, so it returns the same rows and adds nothing.
    """
    ts = F.lit(run_ts).cast("timestamp")
    store.replace_snapshot(loads.load_status(run_dates(store).where(F.col("refresh_date") < ts), run_ts), "load_status")
    load_run(store, batch, run_ts)
    refresh_side_feeds(store, payloads, rating_events, holder_positions)
    as_of = greatest_date(run_dates(store).where(F.col("refresh_date") <= ts))
    history = read_history(store).where(F.col("refresh_date") <= ts)
    return trend_model_job(history, universe_one, store, run_ts, as_of, days, min_rows)


# ---------------------------------------------------------------- back-test

def backtest_job(snapshot: DataFrame, history: DataFrame, store: TableStore, months: int = 1) -> DataFrame:
    """Pairs ratings with their one-month windows, summarises each, replaces ``outcomes``.

    The stored outcomes are what every accuracy report reads.
    """
    windows = rt.rating_windows(snapshot, history, months)
    return store.replace_snapshot(rt.rating_outcomes(windows), "outcomes")
