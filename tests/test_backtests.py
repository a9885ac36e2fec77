import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast, series
from marketlens.plans import queries, trend_backtest


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_cutoffs_leave_a_year_before_and_the_horizon_after():
    first = dt.date(2020, 1, 1)
    assert forecast.backtest_cutoffs(first, first + dt.timedelta(days=365 + 60 + 180)) == [
        first + dt.timedelta(days=545), first + dt.timedelta(days=365)]
    assert forecast.backtest_cutoffs(first, first + dt.timedelta(days=424)) == []


def test_forecasts_see_nothing_after_their_cutoff(spark, folder):
    closes = series.adjusted_closes(queries.landed(spark, folder).price_bars)
    cutoff = dt.date(2021, 9, 1)
    columns = ["stock", "ds", "naive", "yhat", "yhat_lower", "yhat_upper"]
    changed = closes.withColumn("close", F.when(F.col("date") > F.lit(cutoff), F.col("close") * 3 + 1).otherwise(F.col("close")))
    one, other = (forecast.forecast_backtest(c, [cutoff]).select(columns).toPandas().sort_values(["stock", "ds"]) for c in (closes, changed))
    assert len(one) and (one.to_numpy() == other.to_numpy()).all()
    assert one.ds.min() > cutoff and one.ds.max() <= cutoff + dt.timedelta(days=60)
    assert ((one.yhat_lower <= one.yhat) & (one.yhat <= one.yhat_upper)).all()


def test_forecasts_hold_most_closes_of_an_extract(spark, data_dir):
    rows = queries.forecast_backtest(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    inside = ((rows.yhat_lower <= rows.close) & (rows.close <= rows.yhat_upper)).mean()
    error, naive = (np.median(np.abs(rows[c] - rows.close) / rows.close) for c in ("yhat", "naive"))
    assert rows.cutoff.nunique() > 3 and not rows.isna().any().any()
    assert 0.7 <= inside <= 0.9 and error <= 1.1 * naive


def test_growth_is_taken_from_the_last_close_up_to_the_pick(spark):
    """Made-up closes: A has one after the last trading date of January, B none in February, C none before."""
    day = lambda month, d: dt.date(2021, month, d)
    ends = spark.createDataFrame([(day(1, 1), day(1, 28)), (day(2, 1), day(2, 26))], "month date, as_of date")
    closes = spark.createDataFrame([("A", day(1, 20), 10.0), ("A", day(1, 30), 20.0), ("A", day(2, 3), 12.0), ("A", day(3, 5), 18.0),
                                    ("B", day(1, 20), 10.0), ("B", day(3, 1), 5.0), ("C", day(2, 28), 1.0)], "stock string, date date, close double")
    fits = ends.crossJoin(spark.createDataFrame([("A",), ("B",), ("C",)], "stock string"))
    found = {(r.stock, r.month.month): r.outcome for r in trend_backtest.next_month_growth(fits, closes, ends).collect()}
    assert found == {("A", 1): pytest.approx(0.2), ("A", 2): pytest.approx(0.5), ("B", 1): None, ("B", 2): pytest.approx(-0.5),
                     ("C", 1): None, ("C", 2): None}


def test_picks_equal_a_trend_run_of_each_month_and_ignore_later_prices(spark, folder):
    found = queries.backtest_trend_picks(spark, folder).orderBy("month").collect()
    assert len(found) > 20 and any(r.picks for r in found)
    for r in (found[3], found[-1]):
        run = queries.trend_model_scaled_gate(spark, folder, as_of=r.as_of)
        picks = run.where("r_squared >= 0.8 and coef > 0").count()
        assert (r.fitted, r.picks) == (run.count(), picks)
    cut = found[10].as_of
    history, closes = queries.history(spark, folder), series.adjusted_closes(queries.landed(spark, folder).price_bars)
    later = F.col("date") > F.lit(cut)
    changed = history.withColumn("close", F.when(later, 1 / F.col("close")).otherwise(F.col("close")))
    again = trend_backtest.backtest_trend_picks(changed, closes, queries.universe_one(spark, folder)).where(F.col("as_of") <= F.lit(cut))
    assert sorted(again.select("month", "fitted", "picks").collect()) == [(r.month, r.fitted, r.picks) for r in found[:11]]
