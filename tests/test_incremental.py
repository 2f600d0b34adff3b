"""Incremental upkeep gives the same tables as a full rebuild, whatever the loads and wherever a run stops."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from tidemart.operators.currency import exchange_rates
from tidemart.plans import incremental
from tidemart.plans.gold import build_gold
from tidemart.plans.silver import build_silver
from tidemart.sources.raw import read_raw_tables
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore


def content(df):
    df = df.drop(*(c for c in df.columns if c.endswith("load_timestamp")))
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)


def check(raw, spark, silver, gold):
    full_silver = build_silver(raw)
    full_gold = build_gold(full_silver, exchange_rates(spark))
    for name, table in silver.items():
        assert content(table) == content(full_silver[name]), name
    for name, table in gold.items():
        assert content(table) == content(full_gold[name]), name


def stored(store):
    silver = {n: incremental.silver_table(store, n) for n in incremental.SILVER_ORDER}
    return silver | {n: incremental.gold_table(store, n) for n in incremental.GOLD_KEYS}


def test_loads_of_a_shop_in_runs(spark, data_root):
    raw = read_raw_tables(spark, os.path.join(data_root, "sf0.001"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-incremental-"))
    first = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
    incremental.incremental_gold_refresh(raw, exchange_rates(spark), store, first)
    # A run that stopped after the silver tables leaves gold behind; the next one catches up.
    second = datetime.datetime(2024, 9, 1, tzinfo=datetime.timezone.utc)
    incremental.incremental_silver_refresh(raw, store, second)
    for until in (second, None):
        gold = incremental.incremental_gold_refresh(raw, exchange_rates(spark), store, until)
        loaded = {n: raw[n].where(F.lit(True) if until is None else F.col("ingestion_ts") <= F.lit(until)) for n in FEEDS}
        check(loaded, spark, {n: incremental.silver_table(store, n).current() for n in incremental.SILVER_ORDER}, gold)
    versions = {n: t.version() for n, t in stored(store).items()}
    incremental.incremental_gold_refresh(raw, exchange_rates(spark), store)
    assert {n: t.version() for n, t in stored(store).items()} == versions


def test_changes_of_parents_reach_facts(spark):
    # A made-up shop: the customer arrives late, then the product's price and the line's order change.
    loads = {
        "customers": [(2, "CU1", "Ann", "Lee", None, None, "us", "2024-01-01 00:00:00", "true")],
        "products": [(1, "PR1", "Cup", "mugs", "5.00", "USD", "true", "2024-01-01 00:00:00"), (3, "PR1", "Cup", "cups", "6.00", "USD", "true", "2024-01-01 00:00:00")],
        "orders": [(1, "OR1", "CU1", "2024-02-03 10:00:00", "SHIPPED", "9.00", "EUR"), (1, "OR2", "CU1", "2024-03-03 10:00:00", "SHIPPED", "1.00", "USD"), (4, "OR1", "CU9", "2024-02-03 10:00:00", "SHIPPED", "9.00", "EUR")],
        "order_items": [(1, "OI1", "OR1", "PR1", "2", "4.50"), (3, "OI1", "OR2", "PR1", "2", "4.50")],
        "payments": [(1, "PY1", "OR1", "2024-02-03 11:00:00", "card", "9.00", "EUR", "SUCCESS")],
        "shipments": [],
    }
    day = lambda n: datetime.datetime(2024, 5, n, tzinfo=datetime.timezone.utc)
    raw = {n: spark.createDataFrame([(*r[1:], day(r[0])) for r in rows], FEEDS[n].raw_schema) for n, rows in loads.items()}
    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-parents-"))
    incremental.incremental_gold_refresh(raw, exchange_rates(spark), store, day(1))
    for n in (3, 4):
        gold = incremental.incremental_gold_refresh(raw, exchange_rates(spark), store, day(n))
        loaded = {name: rows.where(F.col("ingestion_ts") <= F.lit(day(n))) for name, rows in raw.items()}
        check(loaded, spark, {name: incremental.silver_table(store, name).current() for name in loads}, gold)
