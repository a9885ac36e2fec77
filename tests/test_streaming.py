import os
import time

from market_rows import bars, ts
from pyspark.sql import functions as F

from marketlens.plans import jobs
from marketlens.sources import loads, schemas
from marketlens.sources.store import session_store
from marketlens.streaming import nightly

RUNS = [ts(2022, 1, 4, 1, 30), ts(2022, 1, 5, 1, 30), ts(2022, 1, 6, 1, 30), ts(2022, 1, 7, 1, 30)]
LISTING_DDL = ("symbol string, name string, last_sale string, net_change double, pct_change string, "
               "market_cap double, country string, ipo_year int, volume bigint, sector string, "
               "industry string, exchange string")


def landed(spark):
    r1, r2, r3, r4 = RUNS
    return bars(spark, [
        ("2022-01-01", 10.0, "A", r1), ("2022-01-03", 11.0, "A", r1), ("2022-01-03", 20.0, "B", r1),
        ("2022-01-03", 20.0, "B", r1, "NYSE"),
        ("2022-01-04", 12.0, "A", r2), ("2022-01-04", 12.0, "A", r2),
        ("2022-01-04", 21.0, "B", r3), ("2022-01-03", 11.5, "A", r3),
        ("2022-01-05", 13.0, "A", r4), ("2022-01-05", 22.0, "B", r4), ("2022-01-04", 21.0, "B", r4),
    ])


def land(spark, df, landing, runs):
    """Lands each run as its own Parquet file, oldest run with the oldest modification time."""
    base = time.time() - 3600
    for run in runs:
        i = RUNS.index(run)
        target = os.path.join(landing, f"run={i}")
        df.where(F.col("refresh_date") == F.lit(run)).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            if name.endswith(".parquet"):
                os.utime(os.path.join(target, name), (base + i, base + i))


def key(r):
    return (r.date, r.stock, r.se, r.close, r.refresh_date)


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_stream_equals_batch_replay_after_restart(spark):
    df = landed(spark)
    store = session_store(spark, "test-stream")
    landing = local(store.path("landing"))
    checkpoint = store.path("checkpoint")
    land(spark, df, landing, RUNS[:2])
    nightly.stream_bars(spark, landing, store, checkpoint, files_per_batch=1).awaitTermination()
    assert jobs.read_history(store).count() == 6
    land(spark, df, landing, RUNS[2:])
    nightly.stream_bars(spark, landing, store, checkpoint, files_per_batch=1).awaitTermination()
    got = sorted(map(key, jobs.read_history(store).collect()))
    want = sorted(map(key, loads.load_history(df).collect()))
    assert got == want


def test_replayed_batch_adds_nothing(spark):
    df = landed(spark)
    store = session_store(spark, "test-stream-replay")
    landing = local(store.path("landing"))
    land(spark, df, landing, RUNS)
    nightly.stream_bars(spark, landing, store, store.path("checkpoint"), files_per_batch=2).awaitTermination()
    before = jobs.read_history(store).count()
    # A replay of the last batch after a lost commit: the same runs arrive again.
    batch = df.where(F.col("refresh_date") >= F.lit(RUNS[2]))
    nightly.load_batch(store, batch, 1)
    assert jobs.read_history(store).count() == before == loads.load_history(df).count()


def test_stream_trends_matches_replay(spark):
    df = landed(spark)
    rows = [("A", "A Corp", "$1", 0.0, "0%", 2e9, "US", 2000, 1, "Tech", "Software", "NASDAQ"),
            ("B", "B Corp", "$1", 0.0, "0%", 2e9, "US", 2000, 1, "Tech", None, "NYSE")]
    from marketlens.sources import feeds
    universe_one = feeds.one_per_symbol(feeds.build_universe(spark.createDataFrame(rows, LISTING_DDL)))
    store = session_store(spark, "test-stream-trends")
    landing = local(store.path("landing"))
    checkpoint = store.path("checkpoint")
    land(spark, df, landing, RUNS[:3])
    nightly.stream_trends(spark, landing, store, checkpoint, universe_one, files_per_batch=1,
                          min_rows=1).awaitTermination()
    land(spark, df, landing, RUNS[3:])
    nightly.stream_trends(spark, landing, store, checkpoint, universe_one, files_per_batch=1,
                          min_rows=1).awaitTermination()
    got = nightly.results(store).collect()
    want = jobs.replay_trend_runs(df, universe_one, min_rows=1).collect()

    def fit(r):
        return (r.model_date, r.stock, r.end_date, round(r.coef, 9) if r.coef is not None else None)
    assert sorted(map(fit, got)) == sorted(map(fit, want))
    # Run 3 ends on 01-04 with 2 bars; the gate needs more than 1, so every run passes here.
    assert {r.model_date for r in got} == {r.replace(tzinfo=None) for r in RUNS}
    assert store.read(jobs.RESULTS_TABLE, schemas.TREND_RESULTS).count() == len(got)


def test_run_in_several_files_is_loaded_whole(spark):
    df = landed(spark)
    store = session_store(spark, "test-stream-parts")
    landing = local(store.path("landing"))
    for i, rows in enumerate(df.where(F.col("refresh_date") == F.lit(RUNS[0])).collect()):
        spark.createDataFrame([rows], df.schema).coalesce(1).write.parquet(f"{landing}/first-{i}")
    nightly.stream_bars(spark, landing, store, store.path("checkpoint"), files_per_batch=1).awaitTermination()
    assert jobs.read_history(store).count() == 4
    df.where(F.col("refresh_date") == F.lit(RUNS[1])).repartition(2).write.parquet(f"{landing}/second")
    nightly.stream_bars(spark, landing, store, store.path("checkpoint"), files_per_batch=1).awaitTermination()
    got = sorted(map(key, jobs.read_history(store).collect()))
    want = loads.load_history(df.where(F.col("refresh_date") <= F.lit(RUNS[1])))
    assert got == sorted(map(key, want.collect()))
