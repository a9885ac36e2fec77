import numpy as np
import pytest

from marketlens.operators import stats


def test_describe_example(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 10.0]], "v double")
    row = stats.describe(df, "v").first()
    assert (row["count"], row["min"], row["max"]) == (4, 1.0, 10.0)
    assert row["mean"] == pytest.approx(4.25) and row["std"] == pytest.approx(4.031129, abs=1e-6)
    assert (row["q25"], row["q50"], row["q75"]) == pytest.approx((1.75, 3.0, 5.5))


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    hot = rng.normal(size=3000)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in rng.normal(size=7)]
    rows += [("one", 5.0), (None, 1.0), (None, 3.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    out = {r.g: r for r in stats.exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["a", "b", "c"], ["g"]).collect()}
    for g, vals in [("hot", hot), ("cold", np.array([r[1] for r in rows if r[0] == "cold"])),
                    ("one", np.array([5.0])), (None, np.array([1.0, 3.0]))]:
        want = np.quantile(vals, [0.1, 0.5, 0.9])
        assert (out[g].a, out[g].b, out[g].c) == pytest.approx(tuple(want), abs=1e-12)


def test_anova_example(spark):
    rows = [("Buy", 0.1), ("Buy", 0.2), ("Buy", 0.3), ("Hold", 0.0), ("Hold", 0.1), ("Hold", 0.2),
            ("Sell", -0.3), ("Sell", -0.2), ("Sell", -0.1)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.source: r for r in stats.anova(df, "v", "g").collect()}
    between, resid = out["g"], out["residual"]
    assert (between.df, resid.df) == (2, 6)
    assert between.sum_sq == pytest.approx(0.26) and resid.sum_sq == pytest.approx(0.06)
    assert between.f == pytest.approx(13.0) and between.p == pytest.approx(0.006592, abs=1e-6)
    assert resid.f is None and resid.p is None


def test_tukey_example(spark):
    rows = [("Buy", 0.1), ("Buy", 0.2), ("Buy", 0.3), ("Hold", 0.0), ("Hold", 0.1), ("Hold", 0.2),
            ("Sell", -0.3), ("Sell", -0.2), ("Sell", -0.1)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {(r.group1, r.group2): r for r in stats.tukey_hsd(df, "v", "g").collect()}
    assert set(out) == {("Buy", "Hold"), ("Buy", "Sell"), ("Hold", "Sell")}
    assert out[("Buy", "Hold")].meandiff == pytest.approx(-0.1)
    assert out[("Buy", "Hold")].reject is False
    assert out[("Buy", "Sell")].reject is True and out[("Hold", "Sell")].reject is True
    se = np.sqrt(0.01 / 2 * (2 / 3))
    assert out[("Buy", "Sell")].upper == pytest.approx(-0.4 + 4.339195 * se, abs=1e-5)


def test_box_stats(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("Buy", v) for v in vals] + [("Buy", None)], "g string, v double")
    r = stats.box_stats(df, "v", "g").first()
    assert (r.n, r.q1, r.median, r.q3) == (5, 2.0, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 4.0, 1)


def test_histograms(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 30]], "v double")
    h = stats.equal_width_histogram(df, "v", 30).orderBy("bin").collect()
    assert len(h) == 30 and sum(r.stocks for r in h) == 5
    assert h[0].stocks == 1 and h[2].stocks == 1 and h[29].stocks == 1
    same = stats.equal_width_histogram(spark.createDataFrame([(7.0,), (7.0,)], "v double"), "v", 30)
    same = same.orderBy("bin").collect()
    assert same[0].lower == 6.5 and same[-1].upper == pytest.approx(7.5) and sum(r.stocks for r in same) == 2
    g = spark.createDataFrame([("Buy", 0.06), ("Buy", 0.059), ("Buy", -0.01), ("Buy", 6.0)], "g string, v double")
    dens = {r.bin: r for r in stats.density_histogram(g, "v", "g", 0.02, 5.0).collect()}
    assert set(dens) == {3, 2, -1}
    assert sum(r.density for r in dens.values()) == pytest.approx(1 / 0.02)


def test_distributed_rank_equals_ordered_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from marketlens.operators.ranking import distributed_rank
    rng = np.random.default_rng(3)
    rows = [(str(rng.integers(0, 4)), float(rng.integers(0, 50)), f"k{i}") for i in range(2000)]
    rows += [(None, 1.0, "n1"), (None, 0.5, "n2")]
    df = spark.createDataFrame(rows, "g string, v double, k string").repartition(9)
    got = {r.k: r["rank"] for r in distributed_rank(df, F.col("v").desc(), "k").collect()}
    want = {r.k: r["rank"] for r in df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("v").desc(), "k"))).collect()}
    assert got == want
    got = {r.k: r["rank"] for r in distributed_rank(df, "v", "k", by=["g"]).collect()}
    want = {r.k: r["rank"] for r in df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("g").orderBy("v", "k"))).collect()}
    assert got == want
