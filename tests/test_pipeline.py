"""The stored refresh: idempotent reruns, single-layer rebuilds and views over current gold."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemart import jobs
from tidemart.plans import pipeline
from tidemart.plans.marts import MARTS
from tidemart.sources.raw import read_raw_tables
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore, full_address


def _content(df):
    cols = [c for c in df.columns if not c.endswith("load_timestamp")]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_full_refresh_is_idempotent_and_views_follow_gold(spark, data_root):
    raw_dir = os.path.join(data_root, "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-pipeline-"), "tidemart_pipeline_test")
    raw = read_raw_tables(spark, raw_dir)

    other = spark.newSession()
    first = {(r.layer, r.table_name): r.row_count for r in pipeline.full_refresh(spark, raw, store).collect()}
    assert len(first) == 7 + 7 + 7
    lazy = {name: jobs.silver_frames(spark, raw_dir)[name].count() for name in ("customers", "orders", "order_items")}
    assert all(first[("silver", k)] == v for k, v in lazy.items())
    orders_once = _content(store.read("gold", "fact_orders"))
    daily_once = _content(other.table(f"{store.database}.daily_revenue"))

    for name in MARTS:
        assert other.table(f"{store.database}.{name}").count() == first[("mart", name)]

    second = {(r.layer, r.table_name): r.row_count for r in pipeline.full_refresh(spark, raw, store).collect()}
    assert second == first
    assert _content(store.read("gold", "fact_orders")) == orders_once

    # A gold-only rebuild from a silver table with one order removed shows through the published view.
    silver_orders = store.read("silver", "orders")
    victim = silver_orders.where(F.col("order_date_key").isNotNull() & ~F.col("is_customer_orphaned")).orderBy("order_id").first()
    trimmed = silver_orders.where(F.col("order_id") != victim.order_id).checkpoint()
    store.replace("silver", "orders", trimmed)
    rebuilt = {(r.layer, r.table_name): r.row_count for r in pipeline.full_refresh(spark, None, store, layers=("gold",)).collect()}
    assert rebuilt[("gold", "fact_orders")] == first[("gold", "fact_orders")] - 1
    day = [r for r in daily_once if r[0] == victim.order_date_key][0]
    now = [r for r in _content(other.table(f"{store.database}.daily_revenue")) if r[0] == victim.order_date_key]
    assert (now[0][6] if now else 0) == day[6] - 1


def test_ensure_raw_tables_creates_only_missing_tables(spark):
    from tidemart.sources.csv_ingest import ensure_raw_tables

    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-raw-"), "tidemart_raw_test")
    assert sorted(ensure_raw_tables(spark, store)) == sorted(FEEDS)
    orders = FEEDS["orders"]
    assert store.read("bronze", orders.table).schema == orders.raw_schema
    # Made-up order row, loaded before the second call.
    row = spark.createDataFrame([("OR1", "CU1", "2024-01-01 00:00:00", "PENDING", "1.00", "USD", None)], orders.raw_schema)
    store.append("bronze", orders.table, row)
    assert ensure_raw_tables(spark, store) == []
    assert store.read("bronze", orders.table).count() == 1


def test_a_new_column_reaches_every_session(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-store-"), "tidemart_store_test")
    store.replace("gold", "t", spark.range(2))
    other = spark.newSession()
    assert other.table("tidemart_store_test.gold_t").columns == ["id"]
    store.replace("gold", "t", spark.range(3).withColumn("added", F.lit("x")))
    assert other.table("tidemart_store_test.gold_t").columns == store.read("gold", "t").columns == ["id", "added"]
    store.append("gold", "t", spark.range(1).withColumn("added", F.lit("y")))
    assert other.table("tidemart_store_test.gold_t").count() == 4
    assert store.drop_old_versions("gold", "t") == []
    assert len(store.versions("gold", "t")) == 1
    store.replace("gold", "t", spark.range(1))
    assert len(TableStore(spark, store.root, store.database).drop_old_versions("gold", "t")) == 1


def test_sources_have_one_address_from_every_directory(spark, monkeypatch, tmp_path):
    folder = str(tmp_path / "raw")
    monkeypatch.chdir(tmp_path)
    assert full_address(spark, folder) == full_address(spark, "raw") == full_address(spark, f"file://{folder}")
    remote = "viewfs://store/raw"
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.store.link./raw", f"file://{folder}")
    assert full_address(spark, remote) == remote


def test_warehouse_from_csv_files(spark, tmp_path):
    # A made-up shop with one order, whose files are loaded twice.
    files = {
        "customers": "CU1,Ann,Lee,a@x.org,1,us,2024-01-01 00:00:00,true",
        "products": "PR1,Cup,mugs,5.00,USD,true,2024-01-01 00:00:00",
        "orders": "OR1,CU1,2024-02-03 10:00:00,COMPLETED,10.00,USD",
        "order_items": "OI1,OR1,PR1,2,5.00",
        "payments": "PY1,OR1,2024-02-03 11:00:00,card,10.00,USD,SUCCESS",
        "shipments": "SH1,OR1,2024-02-04 00:00:00,2024-02-06 00:00:00,fast,DELIVERED",
    }
    for name, row in files.items():
        (tmp_path / f"export_{name}.csv").write_text(",".join(FEEDS[name].columns) + f"\n{row}\n")
    store = TableStore(spark, tempfile.mkdtemp(prefix="tidemart-csv-"), "tidemart_csv_test")
    for _ in range(2):
        built = {(r.layer, r.table_name): r.row_count for r in pipeline.build_from_csv(spark, str(tmp_path), store).collect()}
        assert len(built) == 6 + 7 + 7 + 7
        assert set(built.values()) == {1, 8} and built[("silver", "exchange_rates")] == 8
    row = spark.newSession().table("tidemart_csv_test.category_performance").first()
    assert (row.product_category, row.total_orders, row.total_revenue_usd) == ("mugs", 1, 10)
    (tmp_path / "more_orders.csv").write_text("order_id\nOR2\n")
    with pytest.raises(Exception):
        pipeline.build_from_csv(spark, str(tmp_path), store)
    assert store.read("silver", "orders").count() == 1
