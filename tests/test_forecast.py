import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.forecast import forecast
from marketlens.operators.series import daily_closes
from marketlens.sources import loads
from marketlens.sources.tables import read_landed

CUT = dt.date(2022, 4, 1)


@pytest.mark.parametrize("mode", ["additive", "multiplicative"])
def test_later_closes_fall_into_the_interval(spark, data_dir, mode):
    history = loads.load_history(read_landed(spark, os.path.join(data_dir, "sf0.01"), "price_bars"))
    known = daily_closes(history).select("stock", F.col("date").alias("ds"), F.col("close").alias("actual"))
    last = known.where((F.col("ds") < F.lit(CUT)) & F.col("actual").isNotNull()).groupBy("stock").agg(
        F.max_by("actual", "ds").alias("last"))
    rows = (forecast(history, 90, "D", mode, train_before=CUT).where("is_future")
            .join(known, ["stock", "ds"]).join(last, "stock").where("actual != 0").toPandas().dropna(subset=["actual", "yhat"]))
    inside = ((rows.actual >= rows.yhat_lower) & (rows.actual <= rows.yhat_upper)).mean()
    assert 0.7 <= inside <= 0.9
    error = np.median(np.abs(rows.yhat / rows.actual - 1))
    assert error <= 1.02 * np.median(np.abs(rows["last"] / rows.actual - 1))
