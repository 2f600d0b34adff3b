"""Large silver tables, clustered by order: the same rows as small ones, and facts built without a shuffle."""

import tempfile

import pytest

from tidemart.plans import gold, pipeline
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore

STAMP = "2024-01-0{} 00:00:00"
# A made-up shop.  Some keys come again, with another parent or none, and some parents are missing.
SHOP = {
    "customers": [(f"C{i}", "A", "B", f"{i}@x.org", "1", "us", STAMP.format(1), "true") for i in range(6)],
    "products": [(f"P{i}", "Cup", "mugs", f"{i}.50", "USD", "true", STAMP.format(1)) for i in range(5)],
    "orders": [(f"O{i}", None if i % 7 == 3 else f"C{i % 9}", STAMP.format(1 + i % 5), "COMPLETED", "9.00", "EUR") for i in range(40)]
    + [("O1", "C2", STAMP.format(9), "CANCELLED", "8.00", "USD"), (None, "C1", STAMP.format(1), "PENDING", "1", "USD")],
    "order_items": [(f"I{i}", None if i % 11 == 5 else f"O{i % 45}", f"P{i % 6}", "2", "3.00") for i in range(120)]
    + [("I1", "O7", "P1", "4", "2.00"), ("I2", None, "P2", "1", "1.00"), ("O3", None, "P1", "1", "1.00")],
    "payments": [(f"Y{i}", f"O{i % 50}", STAMP.format(2), "card", "9.00", "EUR", "SUCCESS") for i in range(60)]
    + [("Y4", "O8", STAMP.format(3), "cash", "1.00", "USD", "FAILED"), ("O5", None, STAMP.format(3), "card", "1", "USD", "FAILED")],
    "shipments": [(f"S{i}", f"O{i}", STAMP.format(3), STAMP.format(6), "fast", "DELIVERED") for i in range(45)]
    + [("S4", None, STAMP.format(4), None, "fast", "PENDING"), ("S9", "O9", STAMP.format(4), None, "slow", "IN_TRANSIT")],
}


def _built(spark, name):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-clustered-"), f"tidemart_{name}_test")
    raw = {}
    for feed, rows in SHOP.items():
        schema = FEEDS[feed].raw_schema
        typed = spark.createDataFrame([(*row, None) for row in rows], schema)
        raw[feed] = store.replace("bronze", FEEDS[feed].table, typed)
    pipeline.full_refresh(spark, raw, store)
    return store


def _content(store):
    tables = [("silver", n) for n in pipeline.SILVER_OUTPUTS] + [("gold", n) for n in gold.GOLD_BUILDERS]
    frames = {t: store.read(*t) for t in tables}
    kept = {t: f.select(*(c for c in f.columns if not c.endswith("load_timestamp"))) for t, f in frames.items()}
    return {t: (f.columns, sorted(map(repr, f.collect()))) for t, f in kept.items()}


@pytest.fixture(scope="module")
def plain(spark):
    return _content(_built(spark, "plain"))


@pytest.mark.parametrize("few", [True, False])
def test_clustered_tables_hold_the_same_rows(spark, plain, monkeypatch, few):
    monkeypatch.setattr(pipeline, "CLUSTERED_ORDERS", 0)
    if not few:
        monkeypatch.setattr(pipeline, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(pipeline, "BROADCAST_CODES", 0)
    store = _built(spark, f"clustered_{few}".lower())
    assert _content(store) == plain


def test_facts_are_built_where_clustered_rows_are(spark, monkeypatch):
    monkeypatch.setattr(pipeline, "CLUSTERED_ORDERS", 0)
    silver = pipeline.read_silver(_built(spark, "in_place"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("fact_orders", "fact_order_items", "fact_payments", "fact_shipments"):
            plan = gold.GOLD_BUILDERS[name](silver, silver["exchange_rates"], None)._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "hashpartitioning" not in plan, name
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
