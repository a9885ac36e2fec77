"""Daily bars pulled symbol by symbol through a function that the caller supplies.

The symbols are dealt out to tasks, which call the function for one after the other, with a pause
between calls and a limit on failed ones. What every symbol gave is written once; the bars and the report
are both read from that table, so no symbol is fetched twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.schemas import HISTORY_COLUMNS
from marketlens.sources.store import TableStore
from marketlens.workers import share_package

#: Gets a symbol, its exchange and the first date wanted or None, and returns rows of (date, open, high,
#: low, close, volume), or raises an error.
Fetch = Callable[..., Iterable[tuple]]

BAR_FIELDS = ["date", "open", "high", "low", "close", "volume"]
ANSWER = ("attempts int, failed boolean, error string, "
          "bars array<struct<date: date, open: double, high: double, low: double, close: double, volume: bigint>>")


class Answer(NamedTuple):
    attempts: int
    failed: bool
    error: str | None
    bars: list[dict]


def call_with_retries(fetch: Callable[[], Iterable[tuple]], max_attempts: int, pause: float) -> Answer:
    """Calls ``fetch`` until it succeeds or has failed ``max_attempts`` times, ``pause`` seconds apart."""
    error = None
    for attempt in range(1, max_attempts + 1):
        try:
            return Answer(attempt, False, None, [dict(zip(BAR_FIELDS, bar, strict=True)) for bar in fetch()])
        except Exception as failure:  # any error of the caller's function is one failed call
            error = f"{type(failure).__name__}: {failure}"
            time.sleep(pause)
    return Answer(max_attempts, True, error, [])


def fetch_bars(symbols: DataFrame, fetch: Fetch, store: TableStore, run_ts: dt.datetime, start: dt.date | None = None,
               max_attempts: int = 3, pause: float = 0.01, parallel_calls: int = 16) -> tuple[DataFrame, DataFrame]:
    """Bars of each distinct (symbol, se) of ``symbols``, and a report with one row for each.

    ``fetch(symbol, se, start)`` runs in ``parallel_calls`` tasks at most; further columns of ``symbols``
    are passed to it by name. The bars have the history's columns and are all stamped ``run_ts``. The
    report has attempts (calls made), status ('loaded', 'empty' or 'failed'), bars, first_date, last_date
    and the last error. A symbol that fails changes no other row. Both tables are kept in ``store``.
    """
    share_package(symbols.sparkSession)
    more = [c for c in symbols.columns if c not in ("symbol", "se")]

    def run(symbol: str, se: str, *extra) -> Answer:
        answer = call_with_retries(lambda: fetch(symbol, se, start, **dict(zip(more, extra))), max_attempts, pause)
        time.sleep(pause)
        return answer

    # Without Arrow, rows go to Python a hundred at a time, however long the series of each are.
    call = F.udf(run, ANSWER, useArrow=False).asNondeterministic()
    asked = symbols.dropDuplicates(["symbol", "se"]).repartition(parallel_calls, "symbol", "se")
    fetched = store.save_stage(asked.select("symbol", "se", call("symbol", "se", *more).alias("answer"))
                               .select("symbol", "se", "answer.*"), "fetched")
    rows = fetched.select("symbol", "se", F.inline("bars"))
    bars = store.replace_snapshot(
        rows.withColumnRenamed("symbol", "stock").withColumn("refresh_date", F.lit(run_ts).cast("timestamp")).select(*HISTORY_COLUMNS),
        "fetched_bars")
    status = F.when(F.col("failed"), "failed").when(F.size("bars") == 0, "empty").otherwise("loaded")
    report = fetched.select("symbol", "se", status.alias("status"), "attempts", F.size("bars").cast("long").alias("bars"),
                            F.array_min("bars.date").alias("first_date"), F.array_max("bars.date").alias("last_date"), "error")
    return bars, report
