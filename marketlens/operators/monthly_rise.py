"""The chance that a stock's price rises next month, learned from the past months of all stocks.

Each month has its own model, fitted to the outcomes known at its end. The models are linear in a few
bounded features, so all that they need from the data is one row of sums for each month; those are added
up along the calendar. Features are whole thousandths, which makes the sums exact: they don't depend on
how the rows are spread, and no later price or rating can change an earlier chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1000
FEATURES = ["level", "growth_1", "growth_3", "growth_12", "trend", "rises", "consensus"]


def _bounded(value: Column) -> Column:
    """``value`` cut to -1..1, in whole thousandths; 0 if it is missing."""
    cut = F.greatest(F.least(F.nanvl(value, F.lit(0.0)), F.lit(1.0)), F.lit(-1.0))
    return F.coalesce(F.round(cut * SCALE).cast("long"), F.lit(0))


def stock_months(closes: DataFrame, consensus: DataFrame) -> DataFrame:
    """(stock, month, rose, features): one row for each stock and calendar month with a close.

    rose tells whether the last close of the next calendar month is above this month's; null without one.
    The features are the growth over one, three and twelve months, how steadily the closes rose or fell
    within the month, the balance of rising and falling months in the last year, and the month's mean grade.
    """
    month, day = F.trunc("date", "month").alias("month"), F.unix_date("date")
    trend = F.try_divide(F.covar_pop("close", day), F.stddev_pop("close") * F.stddev_pop(day))
    rows = closes.groupBy("stock", month).agg(F.max_by("close", "date").alias("last"), trend.alias("trend"))
    rows = rows.join(consensus.select("stock", "month", "grade_average"), ["stock", "month"], "left")
    rows = rows.withColumn("number", F.year("month") * 12 + F.month("month"))
    order = Window.partitionBy("stock").orderBy("number")

    def growth(months: int) -> Column:
        return F.log(F.col("last") / F.first("last").over(order.rangeBetween(-months, 0)))

    rows = rows.withColumns({f"growth_{n}": growth(n) for n in (1, 3, 12)})
    follows = F.lead("number").over(order) == F.col("number") + 1
    rows = rows.withColumns({"rose": F.when(follows, F.lead("last").over(order) > F.col("last")),
                             "rises": F.avg(F.signum("growth_1")).over(order.rangeBetween(-11, 0))})
    features = {"level": F.lit(SCALE).cast("long"), "growth_1": _bounded(F.col("growth_1") * 4), "growth_3": _bounded(F.col("growth_3") * 2),
                "growth_12": _bounded(F.col("growth_12")), "trend": _bounded(F.col("trend")), "rises": _bounded(F.col("rises")),
                "consensus": _bounded(F.col("grade_average") / 3)}
    return rows.withColumns(features).select("stock", "month", "rose", *FEATURES)


def monthly_models(rows: DataFrame, prior_months: float) -> list[tuple]:
    """(month, weight of each feature) from the 13th calendar month on.

    The weights but the first are held back as by ``prior_months`` more months without any effect, since
    stocks move together and a month tells less than its number of rows suggests."""
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    known = F.col("rose").isNotNull()
    sums = [F.sum(F.when(known, F.col(FEATURES[i]) * F.col(FEATURES[j]))) for i, j in pairs]
    hits = [F.sum(F.when(F.col("rose"), F.col(f))) for f in FEATURES]
    months = sorted(rows.groupBy("month").agg(*sums, *hits).collect())  # one row for each calendar month
    square, target, models = np.zeros((size, size)), np.zeros(size), []
    for k, (month, *found) in enumerate(months):
        if (month.year - months[0][0].year) * 12 + month.month - months[0][0].month >= 12:
            hold = np.full(size, prior_months * square[0, 0] / max(k - 1, 1))
            hold[0] = 0
            weights = np.linalg.lstsq(square + np.diag(hold), target * SCALE, rcond=None)[0]
            models.append((month, [float(w) for w in weights]))
        for (i, j), value in zip(pairs, found):  # known once the next month has ended
            square[i, j] += value or 0
            square[j, i] = square[i, j]
        target += [value or 0 for value in found[len(pairs):]]
    return models


def predict_monthly_rise(rows: DataFrame, prior_months: float = 12.0) -> DataFrame:
    """(stock, month, p_rise, rank, rose) of ``stock_months`` from the 13th calendar month on; the rank is by
    p_rise within the month, then by stock. ``rows`` is read twice and should be a written table."""
    models = rows.sparkSession.createDataFrame(monthly_models(rows, prior_months), "month date, weights array<double>")
    chance = sum((F.col(f) * F.col("weights")[i] for i, f in enumerate(FEATURES[1:], 1)), F.col("level") * F.col("weights")[0])
    chance = F.greatest(F.least(chance / SCALE, F.lit(0.98)), F.lit(0.02))
    best = Window.partitionBy("month").orderBy(F.desc("p_rise"), "stock")
    return (rows.join(F.broadcast(models), "month").withColumn("p_rise", chance)
            .withColumn("rank", F.row_number().over(best).cast("long")).select("stock", "month", "p_rise", "rank", "rose"))
