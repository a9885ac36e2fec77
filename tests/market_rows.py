"""Rows of price bars for tests."""

import datetime as dt

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def d(text):
    return dt.date.fromisoformat(text)


BAR_DDL = ("date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, "
           "volume BIGINT, se STRING, stock STRING, refresh_date TIMESTAMP")


def bars(spark, rows):
    """Price bars from (date, close, stock, refresh_date[, se]) tuples; other prices = close."""
    full = []
    for r in rows:
        date, close, stock, run = r[:4]
        se = r[4] if len(r) > 4 else "NASDAQ"
        full.append((d(date), close, close, close, close, None, 100, se, stock, run))
    return spark.createDataFrame(full, BAR_DDL)
