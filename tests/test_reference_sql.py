"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import collections
import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from marketlens.plans import queries
from marketlens.plans.reference_sql import ORACLE_SQL

TABLES = ["price_bars", "listings", "rating_events", "holder_positions", "info_payloads", "index_members"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 7) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def extract(request, data_dir):
    # "odd" is a small copy of the tables with nulls, repeated rows and repeated keys.
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, extract, name):
    folder, con = extract
    df = getattr(queries, name)(spark, folder)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    rel = con.sql(ORACLE_SQL[name])
    names = [c for c in rel.columns]
    assert sorted(names) == sorted(df.columns), name
    order = [names.index(c) for c in df.columns]
    want = [tuple(_norm(r[i]) for i in order) for r in rel.fetchall()]
    assert len(got) == len(want)
    assert collections.Counter(got) == collections.Counter(want)
