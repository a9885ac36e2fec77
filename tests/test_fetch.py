import datetime as dt

from marketlens.sources.fetch import call_with_retries, fetch_bars
from marketlens.sources.schemas import HISTORY_COLUMNS
from marketlens.sources.store import TableStore

DAYS = [dt.date(2022, 1, day) for day in (3, 4, 5)]


def make_feed():
    """A made-up feed: A answers at the second call, DOWN never does, NEW has no bars."""
    calls = []

    def fetch(symbol, se, start, price):
        calls.append(symbol)
        if symbol == "DOWN" or symbol == "A" and calls.count("A") < 2:
            raise TimeoutError("no answer")
        return [] if symbol == "NEW" else [(day, price, price, price, price, 7) for day in DAYS if start is None or day >= start]

    return fetch


def test_each_symbol_reports_what_it_gave(spark, tmp_path):
    symbols = spark.createDataFrame([("A", "NYSE", 1.5), ("A", "NYSE", 1.5), ("B", "NASDAQ", 2.5), ("DOWN", "NYSE", 0.0), ("NEW", "NYSE", 0.0)],
                                    "symbol string, se string, price double")
    run = dt.datetime(2022, 1, 6, 1, 30)
    bars, report = fetch_bars(symbols, make_feed(), TableStore(spark, str(tmp_path)), run, start=DAYS[1], pause=0)
    assert sorted(tuple(r)[:-1] for r in report.collect()) == [
        ("A", "NYSE", "loaded", 2, 2, DAYS[1], DAYS[2]), ("B", "NASDAQ", "loaded", 1, 2, DAYS[1], DAYS[2]),
        ("DOWN", "NYSE", "failed", 3, 0, None, None), ("NEW", "NYSE", "empty", 1, 0, None, None)]
    assert report.where("symbol = 'DOWN'").first().error == "TimeoutError: no answer"
    assert bars.columns == HISTORY_COLUMNS
    assert sorted((r.stock, r.se, r.date, r.close, r.refresh_date) for r in bars.collect()) == [
        (s, se, day, price, run) for s, se, price in (("A", "NYSE", 1.5), ("B", "NASDAQ", 2.5)) for day in DAYS[1:]]


def test_calls_stop_after_the_last_attempt():
    calls = []
    answer = call_with_retries(lambda: calls.append(1) or 1 / 0, 4, 0)
    assert (len(calls), answer.attempts, answer.failed, answer.bars) == (4, 4, True, [])


def test_few_symbols_are_held_at_a_time(spark, tmp_path):
    def fetch(symbol, se, start, landed=None):
        """A made-up feed that gives the worker's memory in MB as the volume."""
        with open("/proc/self/statm") as f:
            return [(DAYS[0], 1.0, 1.0, 1.0, 1.0, int(f.read().split()[1]) * 4096 // 1_000_000)]

    symbols = spark.range(1000).selectExpr("cast(id as string) as symbol", "'NYSE' as se")
    series = "transform(sequence(1, 1000), i -> struct(date_add(date'2020-01-01', i) as date, id + i * 0.5D as open, i * 1.5D as close)) as landed"
    long = spark.range(1000).selectExpr("cast(id as string) as symbol", "'NYSE' as se", series)
    used = [fetch_bars(s, fetch, TableStore(spark, str(tmp_path / name)), dt.datetime(2022, 1, 6), pause=0, parallel_calls=1)[0]
            .selectExpr("max(volume)").first()[0] for name, s in (("short", symbols), ("long", long))]
    assert used[1] - used[0] < 200
