"""Declared schemas of the landed tables and of the tables this library writes.

Names are lower snake case. Trading days are ``DATE``; load stamps and rating times are UTC
instants (``TIMESTAMP`` with the session time zone set to UTC).
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES = {"DATE": DateType(), "DOUBLE": DoubleType(), "BIGINT": LongType(), "INT": IntegerType(),
          "STRING": StringType(), "TIMESTAMP": TimestampType(), "BOOLEAN": BooleanType()}


def _columns(spec: str) -> StructType:
    """A schema from 'name TYPE, name TYPE, ...' with the simple types used here."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind.upper()], True))
    return StructType(fields)


PRICE_BARS = _columns(
    "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, "
    "volume BIGINT, se STRING, stock STRING, refresh_date TIMESTAMP"
)

# The nine columns the price history keeps (the adjusted close is not carried).
HISTORY = _columns(
    "date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "se STRING, stock STRING, refresh_date TIMESTAMP"
)
HISTORY_COLUMNS = HISTORY.fieldNames()

# The last date that each load run added to the history.
RUN_DATES = _columns("refresh_date TIMESTAMP, date DATE")

LISTINGS = _columns(
    "symbol STRING, name STRING, last_sale STRING, net_change DOUBLE, pct_change STRING, "
    "market_cap DOUBLE, country STRING, ipo_year INT, volume BIGINT, sector STRING, "
    "industry STRING, exchange STRING"
)

UNIVERSE = _columns(
    "symbol STRING, name STRING, last_sale DOUBLE, change DOUBLE, market_cap DOUBLE, "
    "country STRING, ipo_year INT, sector STRING, industry STRING, se STRING"
)

RATING_EVENTS = _columns(
    "date TIMESTAMP, firm STRING, to_grade STRING, from_grade STRING, action STRING, "
    "stock STRING, refresh_date TIMESTAMP"
)

HOLDER_POSITIONS = _columns(
    "holder STRING, shares BIGINT, date_reported DATE, perc_out DOUBLE, value BIGINT, "
    "pct_change DOUBLE, stock STRING, refresh_date TIMESTAMP"
)

INFO_PAYLOADS = _columns("stock STRING, fetched_at TIMESTAMP, payload STRING")

INDEX_MEMBERS = _columns("symbol STRING")

ATTRIBUTES = _columns(
    "stock STRING, exchange STRING, short_name STRING, long_name STRING, current_price DOUBLE, "
    "target_low_price DOUBLE, target_mean_price DOUBLE, target_median_price DOUBLE, "
    "target_high_price DOUBLE, recommendation STRING, date_utc TIMESTAMP"
)

TREND_RESULTS = _columns(
    "model_date TIMESTAMP, stock STRING, name STRING, industry STRING, r_squared DOUBLE, "
    "coef DOUBLE, p_value DOUBLE, wt_coef DOUBLE, start_date DATE, end_date DATE, "
    "start_price DOUBLE, end_price DOUBLE, num_records_dist BIGINT, growth_rate DOUBLE"
)
TREND_COLUMNS = TREND_RESULTS.fieldNames()

TREND_REPORT = _columns(
    "model_date TIMESTAMP, stock STRING, name STRING, industry STRING, r_squared DOUBLE, "
    "coef DOUBLE, p_value DOUBLE, start_price DOUBLE, end_price DOUBLE, growth_rate DOUBLE, "
    "wt_coef DOUBLE"
)

OUTCOMES = _columns(
    "se STRING, stock STRING, recom_date TIMESTAMP, recom_end_date DATE, firm STRING, "
    "to_grade STRING, period_start DATE, period_end DATE, start_price DOUBLE, "
    "end_price DOUBLE, growth_rate DOUBLE, pos_growth INT"
)

# What the consensus stream keeps: each firm's last rating of a stock on a day, and the days on which
# the consensus turned, as the numbered batch left them.
STANDING_RATINGS = _columns("stock STRING, firm STRING, day DATE, date TIMESTAMP, score INT")
CONSENSUS_CHANGES = _columns(
    "stock STRING, day DATE, grade_cat STRING, previous_cat STRING, grade_average DOUBLE, "
    "firms BIGINT, batch BIGINT"
)

LANDED = {
    "price_bars": PRICE_BARS,
    "listings": LISTINGS,
    "rating_events": RATING_EVENTS,
    "holder_positions": HOLDER_POSITIONS,
    "info_payloads": INFO_PAYLOADS,
    "index_members": INDEX_MEMBERS,
}
