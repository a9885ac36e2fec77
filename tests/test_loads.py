import itertools

from market_rows import bars, d, ts
from pyspark.sql import functions as F

from marketlens.plans import jobs
from marketlens.sources import loads
from marketlens.sources.store import session_store

R1, R2, R3, R4 = ts(2022, 1, 4, 1, 30), ts(2022, 1, 5, 1, 30), ts(2022, 1, 6, 1, 30), ts(2022, 1, 7, 1, 30)


def landed(spark):
    return bars(spark, [
        # backfill run: two stocks, a dual listing for B
        ("2022-01-01", 10.0, "A", R1), ("2022-01-03", 11.0, "A", R1),
        ("2022-01-03", 20.0, "B", R1), ("2022-01-03", 20.0, "B", R1, "NYSE"),
        # run 2: new day for A only (B is missed)
        ("2022-01-04", 12.0, "A", R2), ("2022-01-04", 12.0, "A", R2),
        # run 3: late bar of B for 01-04 and a re-delivered A bar; nothing new
        ("2022-01-04", 21.0, "B", R3), ("2022-01-03", 11.5, "A", R3),
        # run 4: both stocks on 01-05
        ("2022-01-05", 13.0, "A", R4), ("2022-01-05", 22.0, "B", R4), ("2022-01-04", 21.0, "B", R4),
    ])


def brute_force_history(rows):
    """Applies runs one after another with the global mark, as the nightly loader does."""
    kept, mark = [], None
    for run, group in itertools.groupby(sorted(rows, key=lambda r: r.refresh_date), key=lambda r: r.refresh_date):
        group = list(group)
        new = [r for r in group if mark is None or r.date > mark]
        kept += new
        if new:
            latest = max(r.date for r in new)
            mark = latest if mark is None else max(mark, latest)
    return kept


def key(r):
    return (r.date, r.stock, r.se, r.close, r.refresh_date)


def test_load_history_equals_sequential_rule(spark):
    df = landed(spark)
    got = sorted(map(key, loads.load_history(df).collect()))
    want = sorted(map(key, brute_force_history(df.collect())))
    assert got == want
    assert len(got) == 8  # both listings of B kept, A's repeat kept, late rows dropped


def test_load_history_per_stock_fills_missed_stock(spark):
    out = loads.load_history_per_stock(landed(spark)).collect()
    b_0104 = [r for r in out if r.stock == "B" and r.date == d("2022-01-04")]
    assert len(b_0104) == 1 and b_0104[0].refresh_date.day == 6
    a_0103 = [r for r in out if r.stock == "A" and r.date == d("2022-01-03")]
    assert [r.close for r in a_0103] == [11.0]
    hist = set(map(key, loads.load_history(landed(spark)).collect()))
    assert hist <= set(map(key, out))


def test_append_new_bars_and_rerun_adds_nothing(spark):
    df = landed(spark)
    store = session_store(spark, "test-append")
    jobs.append_history(store, loads.load_history(df.where(F.col("refresh_date") < F.lit(R4))), "earlier")
    first = jobs.load_run(store, df, R4).count()
    again = jobs.load_run(store, df, R4).count()
    assert first == again == 3 - 1  # the B 01-04 row of run 4 is at the mark
    total = jobs.read_history(store).count()
    assert total == loads.load_history(df).count()


def test_a_load_takes_the_last_date_from_the_table_of_runs(spark, monkeypatch):
    df = landed(spark)
    store = session_store(spark, "test-run-dates")
    store.append_part(loads.load_history(df.where(F.col("refresh_date") < F.lit(R3))), jobs.HISTORY_TABLE, "older")
    for run in (R3, R4):  # the history is older than its table of runs
        jobs.load_run(store, df, run)
    want = loads.load_history(df)
    assert sorted(map(key, jobs.read_history(store).collect())) == sorted(map(key, want.collect()))
    ends = want.groupBy("refresh_date").agg(F.max("date"))
    assert sorted(jobs.run_dates(store).collect()) == sorted(ends.collect())
    monkeypatch.setattr(jobs, "read_history", None)  # not needed any more
    assert jobs.greatest_date(jobs.run_dates(store)) == d("2022-01-05")


def test_empty_history_accepts_whole_run(spark):
    df = landed(spark)
    empty = loads.load_history(df.where(F.lit(False)))
    assert loads.append_new_bars(empty, df.where(F.col("refresh_date") == F.lit(R3))).count() == 2


def test_load_status(spark):
    df = bars(spark, [("2022-03-03", 1.0, "A", ts(2022, 3, 4, 1, 30))])
    row = loads.load_status(df, ts(2022, 3, 5, 1, 30)).first()
    assert str(row.ny_date) == "2022-03-04" and row.status == "load"
    assert loads.load_status(df, ts(2022, 3, 4, 1, 30)).first().status == "up_to_date"
    assert loads.load_status(df, ts(2022, 3, 6, 1, 30)).first().status == "skip"
    empty = df.where(F.lit(False))
    assert loads.load_status(empty, ts(2022, 3, 6, 1, 30)).first().status == "load"


def test_load_duplicates(spark):
    df = landed(spark)
    hist = loads.load_history(df.where(F.col("refresh_date") < F.lit(R4)))
    out = {(r.stock, str(r.date)): r.copies for r in
           loads.load_duplicates(hist, df.where(F.col("refresh_date") == F.lit(R4))).collect()}
    assert out == {("B", "2022-01-03"): 2, ("A", "2022-01-04"): 2}


def test_files_landed_later_are_seen_in_the_same_session(spark, tmp_path):
    folder = f"{tmp_path}/bars"
    df = landed(spark)
    df.where(F.col("refresh_date") <= F.lit(R2)).write.parquet(folder)
    assert loads.load_history(spark.read.parquet(folder)).count() == 6
    df.where(F.col("refresh_date") > F.lit(R2)).write.mode("append").parquet(folder)
    assert loads.load_history(spark.read.parquet(folder)).count() == loads.load_history(df).count()


def test_runs_a_microsecond_apart_and_a_half_written_run(spark):
    store = session_store(spark, "test-runs")
    one, two = R1.replace(microsecond=1), R1.replace(microsecond=2)
    rows = bars(spark, [("2022-01-03", 1.0, "A", one), ("2022-01-03", 2.0, "B", one), ("2022-01-04", 3.0, "A", two)])
    jobs.load_run(store, rows.where("stock = 'A'"), one)  # cut short
    jobs.load_run(store, rows, one)
    jobs.load_run(store, rows, two)
    assert sorted(r.close for r in jobs.read_history(store).collect()) == [1.0, 2.0, 3.0]


def test_weekend_refresh_loads_and_reruns_alike(spark, monkeypatch):
    sunday = ts(2022, 1, 9, 12)
    monkeypatch.setattr(jobs, "refresh_side_feeds", lambda *a: None)
    store = session_store(spark, "test-weekend")
    rows = bars(spark, [(f"2022-01-0{day}", float(day), "A", sunday) for day in range(3, 8)])
    universe = spark.createDataFrame([("A", "A Corp", "US", 2000, "Tech", "Chips")],
                                     "symbol string, name string, country string, ipo_year int, sector string, industry string")
    runs = [[tuple(r) for r in jobs.nightly_refresh(store, rows, sunday, universe, None, None, None, min_rows=0).collect()]
            for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 1
    assert jobs.read_history(store).count() == 5 and jobs.greatest_date(jobs.read_history(store)) == d("2022-01-07")


def test_replay_does_not_shuffle_the_bars(spark, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        loads.load_history(bars(spark, [("2022-01-03", 5.0, "ONE", ts(2022, 1, 4))])).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in capsys.readouterr().out
