import datetime as dt

import pytest
from market_rows import bars, d, ts
from pyspark.sql import functions as F

from marketlens.operators import screens, trends
from marketlens.operators.ranking import top_k
from marketlens.operators.series import price_series
from marketlens.sources import schemas
from marketlens.sources.tables import export_json, read_json

OLD, NEW = ts(2022, 1, 1), ts(2022, 1, 2)


def fits(spark):
    """Trend results with a tie, a fit of 0.796 and a missing industry."""
    row = lambda run, stock, industry, r2, coef: (
        run, stock, "N" * 60, industry, d("2021-11-01"), d("2022-01-01"), r2, coef, 0.001, r2 * coef, 10.0, 12.5, 0.25, 40)
    rows = [row(OLD, "OLD", "Chips", 0.99, 9.0), row(NEW, "A", "Chips", 0.9, 1.0), row(NEW, "B", "Chips", 0.9, 1.0),
            row(NEW, "C", None, 0.796, 2.0), row(NEW, "D", "Banks", 0.79, 3.0), row(NEW, "E", "Banks", 0.95, -1.0)]
    names = ["model_date", "stock", "name", "industry", "start_date", "end_date", "r_squared", "coef", "p_value", "wt_coef",
             "start_price", "end_price", "growth_rate", "num_records_dist"]
    types = {f.name: f.dataType.simpleString() for f in schemas.TREND_RESULTS.fields}
    return spark.createDataFrame(rows, ", ".join(f"{n} {types[n]}" for n in names)).select(*types)


def test_report_rounds_before_it_compares(spark, tmp_path):
    report = screens.trend_report(screens.latest_run(fits(spark)))
    rows = {r.stock: r for r in report.collect()}
    assert set(rows) == set("ABCDE") and len(rows["A"].name) == 50
    assert rows["C"].r_squared == 0.8 and rows["C"].industry not in (None, "")
    assert {r.stock for r in screens.threshold_screen(report, 0.8).collect()} == set("ABC")
    labels = {r.stock: (r.label, r.size) for r in screens.highlight(report, pick="D").collect()}
    assert labels == {"A": ("selected", 10), "B": ("selected", 10), "C": ("selected", 10), "D": ("picked", 20), "E": ("other", 10)}
    export_json(report, f"{tmp_path}/report")
    assert sorted(read_json(spark, f"{tmp_path}/report", schemas.TREND_REPORT).collect()) == sorted(report.select(
        *schemas.TREND_REPORT.fieldNames()).collect())


def test_top_lists_break_ties_by_stock(spark):
    latest = screens.latest_run(fits(spark))
    assert [r.stock for r in screens.top_weighted_trends(latest, 3).orderBy("rank").collect()] == ["D", "C", "A"]
    assert [r.stock for r in screens.top_r2_trends(latest, 3).orderBy("rank").collect()] == ["A", "B", "C"]
    assert [(r.rank, r.stock) for r in screens.strong_trends(fits(spark)).orderBy("rank").collect()] == [
        (1, "A"), (2, "B"), (3, "OLD")]
    assert {(r.industry, r.stocks) for r in screens.mix(latest, "industry").collect()} == {("Chips", 2), ("Banks", 2)}
    page = top_k(latest, 2, F.col("stock"), offset=2).collect()
    assert [(r["rank"], r.stock) for r in page] == [(3, "C"), (4, "D")]


def test_short_lists(spark):
    day = lambda k: (dt.date(2021, 1, 1) + dt.timedelta(days=k)).isoformat()
    rows = [(day(k), base + step * k, stock, NEW) for stock, base, step in
            [("LOW", 10.0, 0.5), ("HIGH", 300.0, 1.0), ("FALL", 150.0, -0.5), ("FLAT", 20.0, 0.001)] for k in range(120)]
    company = spark.createDataFrame([("LOW", "Low", "Tech", "Chips")], "symbol string, name string, sector string, industry string")
    found = screens.series_trends(bars(spark, rows), company, d("2021-01-01"), d("2021-12-31"))
    whole = screens.short_list(found, "whole").collect()
    assert [(r.stock, r.name, round(r.coef, 9), r.num_records) for r in whole] == [("LOW", "Low", 0.5, 120)]
    closes = [10.0 + 0.5 * k for k in range(89, 120)]
    assert whole[0].momentum == pytest.approx(sum(b / a - 1 for a, b in zip(closes, closes[1:])) / 30)
    assert [r.stock for r in screens.short_list(found, "fractional").collect()] == ["HIGH"]


def test_perfect_lines_have_full_fit(spark):
    rows = [(f"2022-01-{k + 1:02}", 0.1 + 0.7 * k * n, f"S{n}", NEW) for n in range(3, 11) for k in range(n)]
    numbered = trends.day_order(bars(spark, rows)).withColumns({"name": F.lit("n"), "industry": F.lit("i")})
    for r in trends.fit_trends(numbered, "date_order", NEW).collect():
        assert r.r_squared == pytest.approx(1, abs=1e-12) and r.r_squared <= 1
        assert r.p_value is not None and r.p_value < 1e-6


def test_chosen_stocks_and_active_since(spark):
    history = bars(spark, [("2022-01-01", 1.5, "A", NEW), ("2022-02-01", 2.5, "B", NEW), ("2022-03-01", 3.5, "C", NEW)])
    picked = price_series(history, d("2022-03-01"), 60, ["A", "B"]).collect()
    assert [(r.stock, r.close_rounded) for r in picked] == [("A", 2.0), ("B", 2.0)]
    assert {r.stock for r in trends.keep_active(history, since=d("2022-02-01")).collect()} == {"B", "C"}
