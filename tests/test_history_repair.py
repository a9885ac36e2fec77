import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import jobs, queries
from marketlens.sources import loads, schemas
from marketlens.sources.store import TableStore

NAN = float("nan")
DAY, NEXT_MONTH = dt.date(2021, 3, 30), dt.date(2021, 4, 1)


def bar(stock, run, close, date=DAY, open_=1.0, volume=10, se="NYSE"):
    return date, open_, 2.0, 0.5, close, None, volume, se, stock, dt.datetime(2021, 4, run, 1, 30)


def test_late_and_revised_bars_are_found(spark):
    bars = spark.createDataFrame([
        bar("KEPT", 1, 5.0), bar("KEPT", 1, 5.0), bar("KEPT", 3, 5.0),
        bar("LATE", 3, 7.0), bar("LATE", 2, 6.0),
        bar("NEWER", 1, 5.0), bar("NEWER", 2, 5.0, volume=11),
        bar("PRICED", 1, 5.0), bar("PRICED", 4, NAN),
        bar("HOLES", 1, None, open_=NAN), bar("HOLES", 2, NAN, open_=None),
    ], schemas.PRICE_BARS)
    history = bars.where("refresh_date < '2021-04-02'").select(*schemas.HISTORY_COLUMNS)
    found = {r.stock: (r.status, r.close, r.volume, r.refresh_date.day) for r in loads.find_repairs(history, bars).collect()}
    assert found == {"LATE": ("missing", 7.0, 10, 3), "NEWER": ("revised", 5.0, 11, 2)}
    again = loads.repaired_history(history, loads.find_repairs(history, bars))
    assert loads.find_repairs(again, bars).isEmpty()
    assert again.where("stock = 'KEPT'").count() == 2  # unlisted bars keep their repeats


def test_repair_rewrites_only_the_months_that_changed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    bars = spark.createDataFrame([bar("A", 1, 5.0), bar("A", 1, 6.0, NEXT_MONTH), bar("A", 2, 6.5, NEXT_MONTH)], schemas.PRICE_BARS)
    first = bars.where("refresh_date < '2021-04-02'").select(*schemas.HISTORY_COLUMNS)
    store.replace_months(first, jobs.MONTHLY_HISTORY)
    march = tmp_path / jobs.MONTHLY_HISTORY / "bar_month=2021-03"
    before = sorted(p.name for p in march.iterdir())
    assert [(r.date, r.close) for r in jobs.repair_history(store, bars).collect()] == [(NEXT_MONTH, 6.5)]
    assert sorted(p.name for p in march.iterdir()) == before
    stored = store.read(jobs.MONTHLY_HISTORY, schemas.HISTORY)
    assert sorted(r.close for r in stored.collect()) == [5.0, 6.5]
    files = sorted(str(p) for p in (tmp_path / jobs.MONTHLY_HISTORY).rglob("*.parquet"))
    assert jobs.repair_history(store, bars).isEmpty()
    assert sorted(str(p) for p in (tmp_path / jobs.MONTHLY_HISTORY).rglob("*.parquet")) == files


@pytest.mark.parametrize("extract", ["sf0.001"])
def test_repaired_extract_has_the_best_row_of_every_bar(spark, data_dir, extract):
    folder = os.path.join(data_dir, extract)
    bars, key = queries.landed(spark, folder).price_bars, ["stock", "se", "date"]
    history = queries.history(spark, folder).toPandas()
    rows = bars.toPandas()
    rows["priced"] = rows["close"].notna()
    order = ["priced", "refresh_date", "volume", "close", "open", "high", "low"]
    best = rows.sort_values(order, na_position="first").groupby(key).tail(1).set_index(key)
    values = ["open", "high", "low", "close", "volume"]
    held = {}
    for r in history[[*key, *values]].fillna(-1).itertuples(index=False):
        held.setdefault(tuple(r[:3]), set()).add(tuple(r[3:]))
    wanted = {k: "revised" if k in held else "missing" for k, r in zip(best.index, best[values].fillna(-1).itertuples(index=False))
              if tuple(r) not in held.get(k, ())}
    found = queries.repair_history(spark, folder)
    assert {(r.stock, r.se, r.date): r.status for r in found.collect()} == wanted and wanted
    assert found.groupBy(*key).count().where(F.col("count") > 1).isEmpty()
