"""Distribution summaries and hypothesis tests over a value column, optionally per group.

Exact quantiles (linear interpolation at position p(n - 1), 0-based) need order statistics.
Collecting a group's values into one buffer (``percentile``) does not scale when one group
holds a third of the rows, so ``exact_quantiles`` ranks values with a distributed sort
instead: a global ``orderBy(group, value)`` range-partitions the data (a hot group spans many
partitions), each row gets its partition id and a monotonically increasing id, and a small
table of per-(partition, group) counts turns those into ranks within the group. The sorted
frame is checkpointed to the shared checkpoint folder so both uses see identical ids. Only
the rows at the needed ranks are joined back.

The ANOVA and Tukey-Kramer tests need only count, mean and variance per group; the F tail
runs as a pandas UDF on one row and the studentised range on the (at most six) group pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.distributions import f_upper_tail_udf, ptukey, qtukey
from marketlens.operators.joins import join_small
from marketlens.operators.ranking import distributed_rank
from marketlens.workers import share_package


def _on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column | None:
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else None


def group_ranks(values: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Ranks 0..n-1 of ``_v`` within each group by a distributed sort; also the group sizes."""
    ranked = distributed_rank(values, "_v", by=by, name="_rank1")
    ranked = ranked.withColumn("_rank", F.col("_rank1") - 1).drop("_rank1")
    sizes = ranked.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("_n"))
    return ranked.select(*by, "_v", "_rank"), sizes


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of the non-null values of ``value`` per group (one column per prob)."""
    values = df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    ranked, sizes = group_ranks(values, by)
    targets = sizes.select(*by, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_q"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)])).alias("_t"))
    pos = F.col("_t._p") * (F.col("_n") - 1)
    targets = targets.select(*by, F.col("_t._q").alias("_q"), F.floor(pos).alias("_lo"),
                             F.ceil(pos).alias("_hi"), (pos - F.floor(pos)).alias("_frac"))
    needed = targets.select(*by, "_q", "_frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("_role"), F.col("_lo").alias("_rank")),
        F.struct(F.lit("hi").alias("_role"), F.col("_hi").alias("_rank")))).alias("_r"))
    needed = needed.select(*by, "_q", "_frac", "_r._role", "_r._rank")
    picked = join_small(ranked, needed, [*by, "_rank"])
    per_q = picked.groupBy(*by, "_q").agg(
        F.max(F.when(F.col("_role") == "lo", F.col("_v"))).alias("_lo_v"),
        F.max(F.when(F.col("_role") == "hi", F.col("_v"))).alias("_hi_v"),
        F.max("_frac").alias("_frac"))
    per_q = per_q.withColumn("_val", F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac"))
    return per_q.groupBy(*by).agg(*[F.max(F.when(F.col("_q") == i, F.col("_val"))).alias(n)
                                    for i, n in enumerate(names)])


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of the non-null values."""
    vals = df.where(F.col(value).isNotNull())
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"))
    q = exact_quantiles(vals, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by)
    if by:
        out = stats.join(q, _on(stats, q, by), "left")
        out = out.select(*[stats[k] for k in by], "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    else:
        # One summary row: the quartiles come in as scalar subqueries, not as a join.
        out = stats.select("count", "mean", "std", "min",
                           *[q.select(c).scalar().alias(c) for c in ("q25", "q50", "q75")], "max")
    return out.withColumns({c: F.col(c).cast("double") for c in ("min", "q25", "q50", "q75", "max")})


def _bin_of(v: Column, origin: Column, width: Column) -> Column:
    """floor((v - origin) / width), corrected so origin + k*width <= v < origin + (k+1)*width."""
    k = F.floor((v - origin) / width)
    k = F.when(origin + k * width > v, k - 1).otherwise(k)
    return F.when(origin + (k + 1) * width <= v, k + 1).otherwise(k)


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """``bins`` equal bins between the least and greatest value; empty bins included.

    Equal extremes widen to lo - 0.5 and hi + 0.5. Bin b covers [lower, upper); the last bin
    also holds the greatest value.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    span = vals.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    span = span.select(F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                       F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    lo = span.select("_lo").scalar()
    width = span.select(((F.col("_hi") - F.col("_lo")) / bins).alias("_w")).scalar()
    b = F.least(F.greatest(_bin_of(F.col("_v"), lo, width) + 1, F.lit(1)), F.lit(bins)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("stocks"))
    all_bins = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_hi")
    w = (F.col("_hi") - F.col("_lo")) / bins
    all_bins = all_bins.select(F.col("bin").cast("int").alias("bin"),
                               (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
                               (F.col("_lo") + F.col("bin") * w).alias("upper"))
    out = all_bins.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce("stocks", F.lit(0)).cast("bigint").alias("stocks"))


def density_histogram(df: DataFrame, value: str, group: str, width: float = 0.02,
                      cap: float | None = 5.0) -> DataFrame:
    """Per group: counts and density in bins [k*width, (k+1)*width) of values <= cap.

    density = count / (n * width), so a group's densities sum to 1 / width.
    """
    vals = df.where(F.col(value).isNotNull())
    if cap is not None:
        vals = vals.where(F.col(value) <= cap)
    k = _bin_of(F.col(value), F.lit(0.0), F.lit(width)).cast("bigint")
    counts = vals.groupBy(group, k.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    n = F.sum("count").over(Window.partitionBy(group))
    return counts.select(group, "bin", (F.col("bin") * F.lit(width)).alias("lower"), "count",
                         (F.col("count") / (n * F.lit(width))).alias("density"))


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box, outlier count."""
    vals = df.select(group, value).where(F.col(value).isNotNull())
    q = exact_quantiles(vals, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], [group])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = join_small(vals, q, [group])
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    out = joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.max("q1").alias("q1"), F.max("median").alias("median"),
        F.max("q3").alias("q3"), F.max("iqr").alias("iqr"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("outliers"))
    return out.select(group, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per group with values: n, mean and the within-group sum of squares (n - 1) s^2."""
    vals = df.where(F.col(value).isNotNull())
    g = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
                                F.var_samp(value).alias("_var"))
    return g.withColumn("ss", F.coalesce(F.col("_var") * (F.col("n") - 1), F.lit(0.0))).drop("_var")


def anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way analysis of variance: a between-groups row (named after the group column) and
    a residual row with df, sum_sq, mean_sq, F and its upper-tail p."""
    share_package(df.sparkSession)
    g = group_moments(df, value, group)
    # One row per group: the fixed grade list bounds this window's input.
    everything = Window.partitionBy()
    g = g.withColumn("_grand", F.sum(F.col("n") * F.col("mean")).over(everything) / F.sum("n").over(everything))
    tot = g.agg(F.sum("n").cast("bigint").alias("N"), F.count(F.lit(1)).cast("bigint").alias("k"),
                F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ssb"),
                F.sum("ss").alias("ssw"))
    d1, d2 = F.col("k") - 1, F.col("N") - F.col("k")
    tot = tot.withColumns({"d1": d1, "d2": d2})
    f = F.when((F.col("ssw") > 0) & (F.col("d1") > 0) & (F.col("d2") > 0),
               (F.col("ssb") / F.col("d1")) / (F.col("ssw") / F.col("d2")))
    tot = tot.withColumn("f", f).withColumn(
        "p", F.when(F.col("f").isNotNull(), f_upper_tail_udf(F.col("f"), F.col("d1").cast("double"),
                                                             F.col("d2").cast("double"))))
    between = tot.select(F.lit(group).alias("source"), F.col("d1").cast("bigint").alias("df"),
                         F.col("ssb").alias("sum_sq"),
                         F.when(F.col("d1") > 0, F.col("ssb") / F.col("d1")).alias("mean_sq"), "f", "p")
    residual = tot.select(F.lit("residual").alias("source"), F.col("d2").cast("bigint").alias("df"),
                          F.col("ssw").alias("sum_sq"),
                          F.when(F.col("d2") > 0, F.col("ssw") / F.col("d2")).alias("mean_sq"),
                          F.lit(None).cast("double").alias("f"), F.lit(None).cast("double").alias("p"))
    return between.unionByName(residual).where(F.col("df").isNotNull())


TUKEY_SCHEMA = ("group1 string, group2 string, meandiff double, p_adj double, lower double, "
                "upper double, reject boolean")


def _tukey_pairs(alpha: float):
    def run(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values("grp").reset_index(drop=True)
        k, total = len(g), float(g["n"].sum())
        dof = total - k
        rows = []
        if k >= 2 and dof >= 1:
            mse = float(g["ss"].sum()) / dof
            q_crit = qtukey(1.0 - alpha, k, dof)
            for i in range(k):
                for j in range(i + 1, k):
                    a, b = g.iloc[i], g.iloc[j]
                    diff = float(b["mean"] - a["mean"])
                    se = math.sqrt(mse / 2.0 * (1.0 / a["n"] + 1.0 / b["n"]))
                    if se > 0:
                        p = min(1.0, max(0.0, 1.0 - ptukey(abs(diff) / se, k, dof)))
                        lo, hi = diff - q_crit * se, diff + q_crit * se
                    else:
                        p, lo, hi = np.nan, np.nan, np.nan
                    rows.append((a["grp"], b["grp"], diff, p, lo, hi, bool(p < alpha) if p == p else None))
        return pd.DataFrame(rows, columns=["group1", "group2", "meandiff", "p_adj", "lower", "upper", "reject"])
    return run


def tukey_hsd(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparison of every pair of groups (in string order of the group names).

    The group moments are a handful of rows (one per grade of a fixed list); the pairwise
    studentised-range tails are computed on them in one pandas call.
    """
    share_package(df.sparkSession)
    g = group_moments(df, value, group).select(F.col(group).alias("grp"), "n", "mean", "ss")
    return g.groupBy().applyInPandas(_tukey_pairs(alpha), TUKEY_SCHEMA)
