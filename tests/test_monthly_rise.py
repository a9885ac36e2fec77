import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import monthly_rise, series
from marketlens.plans import queries

NO_RATINGS = "stock string, month date, grade_average double"


def test_steady_risers_rank_before_steady_fallers(spark):
    """Made-up prices of 12 stocks: the even ones rise every month, the odd ones fall. S11 lacks a month."""
    rows = [(f"S{i:02}", dt.date(2020 + n // 12, n % 12 + 1, day), 100.0 * (0.98 if i % 2 else 1.02) ** (n + day / 30))
            for i in range(12) for n in range(24) for day in (3, 17, 28) if (i, n) != (11, 20)]
    closes = spark.createDataFrame(rows, "stock string, date date, close double")
    found = monthly_rise.predict_monthly_rise(monthly_rise.stock_months(closes, spark.createDataFrame([], NO_RATINGS)).cache()).toPandas()
    assert found.month.min() == dt.date(2021, 1, 1) and len(found) == 12 * 12 - 1
    for month, part in found.groupby("month"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        assert set(part.stock[part["rank"] <= 6]) == {f"S{i:02}" for i in range(0, 12, 2)}
        assert part.p_rise.between(0, 1).all()
    rose = {(r.stock, r.month.month): r.rose for r in found.itertuples()}
    assert rose["S00", 3] is True and rose["S01", 3] is False and rose["S11", 8] is None and rose["S00", 12] is None
    assert monthly_rise.predict_monthly_rise(monthly_rise.stock_months(closes.limit(0), spark.createDataFrame([], NO_RATINGS))).count() == 0


def test_later_prices_and_ratings_change_no_chance(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    closes, ratings = series.adjusted_closes(queries.landed(spark, folder).price_bars), queries.consensus(spark, folder)
    cut = F.lit(dt.date(2021, 9, 1))
    changed = closes.withColumn("close", F.when(F.col("date") >= cut, 1 / F.col("close")).otherwise(F.col("close")))
    fewer = ratings.where(F.col("month") < cut)
    one, other = (monthly_rise.predict_monthly_rise(monthly_rise.stock_months(c, r).repartition(n, "month").cache())
                  .where(F.col("month") < cut).select("stock", "month", "p_rise", "rank").orderBy("month", "stock").collect()
                  for c, r, n in ((closes, ratings, 3), (changed, fewer, 7)))
    assert one == other and len(one) > 30


def test_chances_are_no_worse_than_the_share_of_rises(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = monthly_rise.stock_months(series.adjusted_closes(queries.landed(spark, folder).price_bars), queries.consensus(spark, folder)).cache()
    past, found = rows.toPandas(), monthly_rise.predict_monthly_rise(rows).toPandas().dropna(subset=["rose"])
    share = found.month.map({m: past[past.month < m].rose.dropna().astype(float).mean() for m in found.month.unique()})
    rose = found.rose.astype(bool)
    loss, usual = (-np.log(np.where(rose, p, 1 - p)).mean() for p in (found.p_rise, share))
    assert loss < usual == pytest.approx(np.log(2), rel=0.02)
