import os

from market_rows import bars, d, ts

from marketlens.operators import quality, screens
from marketlens.plans import jobs, queries
from marketlens.sources.schemas import HISTORY_COLUMNS
from marketlens.sources.store import session_store

RUN = ts(2022, 1, 20, 1)


def test_coverage_matches_listings_and_bars_by_exact_text(spark):
    universe = spark.createDataFrame([("A",), ("A",), ("OLD",), ("NONE",)], "symbol string")
    history = bars(spark, [("2022-01-19", 1.0, "A", RUN), ("2022-01-19", 1.0, "A", RUN), ("2022-01-11", 1.0, "OLD", RUN),
                           ("2022-01-12", 1.0, "a", RUN), ("2022-01-20", float("nan"), "BROKEN", RUN)]).select(*HISTORY_COLUMNS)
    found = {r.stock: tuple(r)[1:] for r in quality.universe_coverage(universe, history).collect()}
    day = d("2022-01-19")
    assert found == {"A": (True, "active", 2, day, day), "OLD": (True, "inactive", 1, d("2022-01-11"), d("2022-01-11")),
                     "NONE": (True, "no bars", 0, None, None), "a": (False, "active", 1, d("2022-01-12"), d("2022-01-12")),
                     "BROKEN": (False, "no bars", 0, None, None)}
    later = quality.universe_coverage(universe, history, since=d("2022-01-20"))
    assert {r.status for r in later.collect()} == {"inactive", "no bars"}


def test_lines_of_a_page_and_of_picked_stocks(spark):
    history = bars(spark, [("2022-01-19", 1.5, "A", RUN), ("2021-11-01", 2.5, "A", RUN), ("2020-11-01", 9.0, "A", RUN),
                           ("2022-01-19", float("nan"), "B", RUN), ("2022-01-19", 4.0, "C", RUN)]).select(*HISTORY_COLUMNS)
    pages = spark.createDataFrame([(1, 1, "A"), (2, 11, "B")], "page long, position long, stock string")

    def lines(**picks):
        return sorted((r.page or 0, r.stock, r.days, str(r.date), r.close or 0, r.close_rounded or 0)
                      for r in screens.price_lines(history, pages, **picks).collect())

    a = [(1, "A", 60, "2022-01-19", 1.5, 2.0), (1, "A", 360, "2021-11-01", 2.5, 2.0), (1, "A", 360, "2022-01-19", 1.5, 2.0)]
    b, c = ([(page, s, days, "2022-01-19", x, x) for days in (60, 360)] for page, s, x in ((2, "B", 0), (0, "C", 4.0)))
    assert lines() == a + b and lines(page=2) == b and lines(page=3) == []
    assert lines(stocks=["C", "C", "A", "Z"]) == c + a and lines(stocks=["C", "B"], page=2) == b


def test_screen_pages_follow_the_displayed_values_and_the_exact_order(spark, data_dir):
    run = queries.trend_model_scaled_gate(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    shown = run[(run.r_squared.round(2) >= 0.8) & (run.coef.round(2) >= 0) & (run.growth_rate.round(2) >= 0)]
    wanted = shown.sort_values(["wt_coef", "stock"], ascending=[False, True])["stock"].tolist()
    pages = screens.screen_pages(spark.createDataFrame(run), page_rows=3).orderBy("position").collect()
    assert [r.stock for r in pages] == wanted and len(wanted) > 3
    assert [(r.page, r.position) for r in pages] == [(k // 3 + 1, k + 1) for k in range(len(wanted))]


def test_refresh_keeps_the_status_of_its_load(spark, monkeypatch):
    monkeypatch.setattr(jobs, "refresh_side_feeds", lambda *a: None)
    store = session_store(spark, "test-status")
    universe = spark.createDataFrame([("A", "A Corp", "US", 2000, "Tech", "Chips")],
                                     "symbol string, name string, country string, ipo_year int, sector string, industry string")
    for run, day, last in ((ts(2022, 1, 5, 1, 30), "2022-01-04", None), (ts(2022, 1, 6, 1, 30), "2022-01-05", d("2022-01-04"))):
        jobs.nightly_refresh(store, bars(spark, [(day, 1.0, "A", run)]), run, universe, None, None, None)
        status = spark.read.parquet(store.path("load_status")).collect()
        assert [(r.status, r.last_bar_date) for r in status] == [("load", last)]
