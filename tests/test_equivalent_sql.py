"""Every job with a DuckDB restatement returns the same rows as that SQL."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from tidemart import jobs
from tidemart.plans.equivalent_sql import BY_QUERY
from tidemart.sources.schemas import FEEDS


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for table in ("raw_exchange_rates", *(feed.table for feed in FEEDS.values())):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_sql(spark, source, name):
    folder, con = source
    res = con.execute(BY_QUERY[name])
    cols = [c[0] for c in res.description]
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    df = getattr(jobs, name)(spark, folder)
    df = df.drop(*[c for c in df.columns if c.endswith("load_timestamp")])
    assert df.columns == cols
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    assert got == want
