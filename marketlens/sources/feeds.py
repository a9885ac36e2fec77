"""Feed ingestion: listings into the ticker universe, landed bars, payloads and pulls.

The feeds are landed as tables (one row per listing, bar, payload or pulled row); these
functions turn them into the snapshot tables the jobs read. Values are never trimmed or
case-folded: tickers, firms and grade labels compare exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions.columns import nan_to_null, parse_money, parse_percent
from marketlens.sources.schemas import HISTORY_COLUMNS, LISTINGS
from marketlens.sources.tables import read_csv

MIN_MARKET_CAP = 1_000_000.0

# Company fields taken from an info payload: (payload key, output column, type).
ATTRIBUTE_FIELDS = [
    ("exchange", "exchange", "string"),
    ("shortName", "short_name", "string"),
    ("longName", "long_name", "string"),
    ("currentPrice", "current_price", "double"),
    ("targetLowPrice", "target_low_price", "double"),
    ("targetMeanPrice", "target_mean_price", "double"),
    ("targetMedianPrice", "target_median_price", "double"),
    ("targetHighPrice", "target_high_price", "double"),
    ("recommendationKey", "recommendation", "string"),
]


def build_universe(listings: DataFrame, min_cap: float = MIN_MARKET_CAP) -> DataFrame:
    """Cleans both exchange listing files into the ticker universe.

    Keeps rows with market_cap >= min_cap (NULL and NaN fail), parses '$12.50' and '-1.234%'
    into doubles (percent not divided by 100), and tags the exchange as ``se``. A symbol listed
    on both exchanges stays twice.
    """
    cap = nan_to_null("market_cap")
    return (listings.where(cap >= F.lit(min_cap))
            .select("symbol", "name",
                    parse_money("last_sale").alias("last_sale"),
                    parse_percent("pct_change").alias("change"),
                    "market_cap", "country", "ipo_year", "sector", "industry",
                    F.col("exchange").alias("se")))


def read_listings(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """The listings of the exchanges' screener files: ``files`` maps each exchange to its CSV path."""
    columns = StructType([f for f in LISTINGS.fields if f.name != "exchange"])
    parts = [read_csv(spark, path, columns).withColumn("exchange", F.lit(exchange)) for exchange, path in files.items()]
    return reduce(DataFrame.unionByName, parts)


def one_per_symbol(universe: DataFrame) -> DataFrame:
    """One universe row per symbol: the greatest market_cap, then se ascending.

    Lookups by symbol must not multiply rows, so every company-data join goes through this.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("market_cap").desc_nulls_last(), F.col("se").asc())
    return universe.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def ingest_universe_prices(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Landed bars of universe symbols on their listed exchange, nine history columns.

    A semi join: several universe rows for the same (symbol, se) do not multiply bars.
    """
    keys = universe.select(F.col("symbol").alias("stock"), "se").distinct()
    return bars.join(keys, ["stock", "se"], "left_semi").select(*HISTORY_COLUMNS)


def adjust_bars(bars: DataFrame) -> DataFrame:
    """Puts bars on the dividend-adjusted basis: OHLC times adj_close / close.

    Rows without an adjusted close are already adjusted and keep their prices. NaN counts as
    NULL everywhere, also in the result; a
    NULL, NaN or zero close gives NULL prices. ``close`` becomes ``adj_close`` exactly.
    """
    adj = nan_to_null("adj_close")
    close = nan_to_null("close")
    factor = F.when(close != 0, F.try_divide(adj, close))
    raw = adj.isNotNull()
    out = {c: F.when(raw, nan_to_null(c) * factor).otherwise(nan_to_null(c)) for c in ("open", "high", "low")}
    out["close"] = F.when(raw, F.when(factor.isNotNull(), adj)).otherwise(close)
    return bars.withColumns(out).select(*HISTORY_COLUMNS)


def latest_pull(df: DataFrame, key: str = "stock", stamp: str = "refresh_date") -> DataFrame:
    """Rows of each key's latest pull (greatest stamp); repeats inside that pull stay.

    The per-key maximum is a partial aggregate, so a hot key is combined map-side; the
    result (one row per key) is joined back behind a size check.
    """
    latest = df.groupBy(key).agg(F.max(stamp).alias(stamp))
    return df.join(latest, [key, stamp], "left_semi").select(*df.columns)


def ingest_ratings(rating_events: DataFrame) -> DataFrame:
    """The rating snapshot: each stock's latest pull, values unchanged."""
    cols = ["date", "firm", "to_grade", "from_grade", "action", "stock", "refresh_date"]
    return latest_pull(rating_events).select(*cols)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Removes columns that are NULL in every row (one aggregate of non-null counts)."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*keep)


def ingest_holders(holder_positions: DataFrame) -> DataFrame:
    """The holders snapshot: each stock's latest pull, columns empty in every row dropped."""
    return drop_empty_columns(latest_pull(holder_positions))


def ingest_attributes(payloads: DataFrame) -> DataFrame:
    """Nine company fields from each stock's latest info payload.

    A payload that is NULL, not a JSON object, or misses any of the nine keys drops the
    stock; a key present with a JSON null gives NULL. Strings are taken as decoded.
    """
    latest = payloads.groupBy("stock").agg(
        F.max_by("payload", "fetched_at").alias("payload"), F.max("fetched_at").alias("date_utc"))
    wanted = F.array(*[F.lit(k) for k, _, _ in ATTRIBUTE_FIELDS])
    keys = F.json_object_keys("payload")
    has_all = keys.isNotNull() & (F.size(F.array_except(wanted, keys)) == 0)
    schema = ", ".join(f"`{k}` {t}" for k, _, t in ATTRIBUTE_FIELDS)
    parsed = F.from_json("payload", schema)
    return (latest.where(has_all)
            .select("stock", *[parsed[k].alias(out) for k, out, _ in ATTRIBUTE_FIELDS], "date_utc"))
