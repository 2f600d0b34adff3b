"""Erased customers are gone from every file, and differences between versions are complete; all rows are made up."""

import datetime
import glob
import tempfile

import pyarrow.parquet as pq
import pytest

from tidemart.plans import pipeline
from tidemart.plans.erasure import erase_customers
from tidemart.plans.history import customer_history_scd2
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore


def shop(spark, store):
    day = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)
    rows = {
        "customers": [("CU1", "Zoe", "Quill", "zoe@x.org", "555", "us", "2024-01-01 00:00:00", "false", day), ("CU1", "Zoe", "Quill", "old@x.org", "555", "us", "2023-01-01 00:00:00", "false", day),
                      ("CU2", "Abe", "Stone", "abe@x.org", "777", "de", "2024-01-01 00:00:00", "true", day), (None, "Nil", "Nil", None, None, None, None, None, day)],
        "orders": [("OR1", "CU1", "2024-02-03 10:00:00", "SHIPPED", "9.00", "EUR", day)],
    }
    raw = {n: store.replace("bronze", f.table, spark.createDataFrame(rows.get(n, []), f.raw_schema)) for n, f in FEEDS.items()}
    pipeline.full_refresh(spark, raw, store)
    store.replace("gold", "customer_history", customer_history_scd2(raw["customers"]))
    return raw


def values(root):
    found = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        for column in pq.read_table(path).columns:
            found |= {v for v in column.to_pylist() if isinstance(v, str)}
    return " ".join(found).lower()


def test_no_file_keeps_an_erased_value(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-erasure-"), "tidemart_erasure_test")
    shop(spark, store)
    pipeline.full_refresh(spark, {n: store.read("bronze", f.table) for n, f in FEEDS.items()}, store)
    assert "zoe" in values(store.root)
    asked = spark.createDataFrame([("CU1",), ("CU1",), (None,), ("CU7",)], "customer_id string")
    counts = sorted(map(tuple, erase_customers(store, asked).collect()))
    assert counts == [("customer_history", 1, counts[0][2]), ("customers", 1, 1), ("dim_customer", 1, 1), ("raw_customers", 1, 2)]
    for word in ("zoe", "quill", "old@x.org", "555"):
        assert word not in values(store.root)
    assert "abe" in values(store.root) and "nil" in values(store.root)
    assert sorted(map(tuple, erase_customers(store).collect())) == counts
    # A later refresh and a later load of the same customer.
    pipeline.full_refresh(spark, {n: store.read("bronze", f.table) for n, f in FEEDS.items()}, store)
    assert "zoe" not in values(store.root) and store.read("gold", "fact_orders").count() == 1
    store.append("bronze", "raw_customers", spark.createDataFrame([("CU1", "Zoe") + (None,) * 7], FEEDS["customers"].raw_schema))
    erase_customers(store)
    assert "zoe" not in values(store.root)


def test_versions_of_other_runs_are_named_and_kept(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-erasure-"), "tidemart_erasure_other")
    shop(spark, store)
    with pytest.raises(RuntimeError, match="raw_customers"):
        erase_customers(TableStore(spark, store.root, store.database), spark.createDataFrame([("CU1",)], "customer_id string"))
    assert store.read("silver", "customers").where("customer_id = 'CU1' AND email IS NOT NULL").isEmpty()
    assert len(store.versions("bronze", "raw_customers")) == 2
