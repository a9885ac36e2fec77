import math
import time

import numpy as np
import pytest

from marketlens.functions import columns as C
from marketlens.functions.grades import GRADE_SCORES, grade_category, grade_score


def test_round_even_and_parsing(spark):
    df = spark.createDataFrame([(1.015, "$12.50", "-1.234%"), (2.675, "abc", None), (2.5, "$0.0412", "3%")],
                               "x double, money string, pct string")
    out = df.select(C.round_even("x", 2).alias("r2"), C.round_even("x", 0).alias("r0"),
                    C.parse_money("money").alias("m"), C.parse_percent("pct").alias("p")).collect()
    assert [r.r2 for r in out] == [1.01, 2.68, 2.5]
    assert [r.r0 for r in out] == [1.0, 3.0, 2.0]
    assert [r.m for r in out] == [12.5, None, 0.0412]
    assert [r.p for r in out] == [-1.234, None, 3.0]


def test_growth_and_finite(spark):
    df = spark.createDataFrame([(10.0, 12.0), (0.0, 5.0), (-2.0, 1.0), (None, 1.0), (float("nan"), 1.0)],
                               "s double, e double")
    out = df.select(C.growth("s", "e").alias("g"), C.growth("s", "e", positive_base=True).alias("gp")).collect()
    assert out[0].g == pytest.approx(0.2)
    assert out[1].g is None and out[3].g is None and out[4].g is None
    assert out[2].g == pytest.approx(-1.5) and out[2].gp is None


def test_grade_scores_are_exact(spark):
    assert len(GRADE_SCORES) == 27
    labels = ["Buy", "BUY", "Buy ", "Equal-weight", "Strong Sell", "", None, "Sell", "Top Pick"]
    df = spark.createDataFrame([(x,) for x in labels], "g string")
    out = [r.s for r in df.select(grade_score("g").alias("s")).collect()]
    assert out == [2, None, None, 0, None, None, None, -3, 3]
    cats = spark.createDataFrame([(1.0,), (0.99,), (-0.5,), (None,)], "a double")
    assert [r.c for r in cats.select(grade_category("a").alias("c")).collect()] == ["Buy", "Neutral", "Sell", "Neutral"]


def test_market_date_and_weekday(spark):
    from market_rows import ts
    df = spark.createDataFrame([(ts(2022, 3, 5, 1, 30),)], "t timestamp")
    row = df.select(C.market_date("t").alias("ny"), C.is_weekday(C.market_date("t")).alias("wd")).first()
    assert str(row.ny) == "2022-03-04" and row.wd is True


def test_price_at_first_and_last(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 1, 7.0), ("a", 1, None), ("a", 3, None), ("a", 3, 2.0)],
                               "k string, d int, v double")
    row = df.groupBy("k").agg(C.price_at_first("v", "d").alias("f"), C.price_at_last("v", "d").alias("l"),
                              C.first_valid_at("v", "d").alias("fv")).first()
    assert (row.f, row.l, row.fv) == (7.0, 2.0, 7.0)
    only_null = spark.createDataFrame([("a", 1, None), ("a", 2, 3.0)], "k string, d int, v double")
    row = only_null.groupBy("k").agg(C.price_at_first("v", "d").alias("f"),
                                     C.first_valid_at("v", "d").alias("fv")).first()
    assert row.f is None and row.fv == 3.0
