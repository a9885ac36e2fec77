"""Join helpers: lookups of company data and joins with small per-group tables.

No side is hinted or cached. Spark broadcasts one that is small by its statistics or, once it has
run, by its measured size; beyond the session's threshold the join stays a shuffle, which adaptive
execution can split where a key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_company(df: DataFrame, universe_one: DataFrame, columns: list[str],
                 key: str = "stock") -> DataFrame:
    """Left lookup of company columns from a one-row-per-symbol universe; misses give NULL.

    NULL keys never match (SQL semantics), and the universe must hold one row per symbol so
    the lookup cannot multiply rows.
    """
    lookup = universe_one.select(F.col("symbol").alias("_symbol"), *columns)
    joined = df.join(lookup, df[key] == lookup["_symbol"], "left")
    return joined.drop("_symbol")


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe equi-join of a big frame with a small per-group table."""
    renamed = small.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [big[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys])
    return big.join(renamed, cond).drop(*[f"_k_{k}" for k in keys])
