"""Ordered numbering of result tables and top-k lists.

``rank_rows`` numbers small result tables (one row per stock, firm or grade) with one
ordered window. Top-k lists sort with ``orderBy().limit(k)``, which Spark plans as a
distributed top-k (``TakeOrderedAndProject``), and only the k survivors are numbered.
``distributed_rank`` numbers tables that grow with the data without a single-partition
step: a global ``orderBy`` range-partitions the rows, each row takes its partition id and a
monotonically increasing id, the sorted frame is checkpointed so both uses see the same
ids, and a small table of per-partition counts turns ids into ranks. Every ordering ends
with a key column so ties cannot make the output depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import join_small
from marketlens.sources.store import checkpoint_root


def rank_rows(df: DataFrame, *order: Column | str, name: str = "rank") -> DataFrame:
    """Numbers rows 1.. in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k(df: DataFrame, k: int, *order: Column | str, name: str = "rank", offset: int = 0) -> DataFrame:
    """The k rows after the first ``offset`` in the given order, with their ranks from 1."""
    ranked = rank_rows(df.orderBy(*order).limit(offset + k), *order, name=name)
    return ranked.where(F.col(name) > offset) if offset else ranked


def distributed_rank(df: DataFrame, *order: Column | str, by: Sequence[str] = (),
                     name: str = "rank") -> DataFrame:
    """Numbers rows 1.. in the given order (within each ``by`` group) with a distributed sort."""
    checkpoint_root(df.sparkSession)
    s = df.orderBy(*by, *order).withColumns({"_pid": F.spark_partition_id(),
                                             "_mid": F.monotonically_increasing_id()})
    s = s.checkpoint(eager=True)
    keys = ["_pid", *by]
    parts = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    ranked = join_small(s, parts.select(*keys, "_first", "_before"), keys)
    rank = (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("bigint")
    return ranked.withColumn(name, rank).drop("_pid", "_mid", "_first", "_before")
