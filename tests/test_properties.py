"""Properties of the silver and gold plans: order independence, unique keys, plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from tidemart import jobs
from tidemart.operators.currency import exchange_rates
from tidemart.plans import gold
from tidemart.plans.silver import build_silver
from tidemart.sources.raw import read_raw_tables

KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id",
        "order_items": "order_item_id", "payments": "payment_id", "shipments": "shipment_id"}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _content(df):
    cols = [c for c in df.columns if not c.endswith("load_timestamp")]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_silver_does_not_depend_on_row_order_or_partitioning(spark, odd):
    raw = read_raw_tables(spark, odd)
    shuffled = {name: raw[name].orderBy(F.rand(11)).repartition(5) for name in KEYS}
    a, b = build_silver(raw), build_silver(shuffled)
    for name in KEYS:
        assert _content(a[name]) == _content(b[name]), name


def test_silver_keys_unique_and_flags_never_null(spark, odd):
    silver = jobs.silver_frames(spark, odd)
    for name, key in KEYS.items():
        df = silver[name]
        assert df.where(F.col(key).isNull()).count() == 0
        assert df.groupBy(key).count().where("count > 1").count() == 0
        flags = [c for c, t in df.dtypes if c.startswith("is_") and t == "boolean" and c != "is_active"]
        assert flags
        assert df.where(" OR ".join(f"{c} IS NULL" for c in flags)).count() == 0, name


def test_daily_revenue_sums_to_monthly(spark, odd):
    m = jobs.mart_frames(spark, odd)
    daily = m["daily_revenue"].groupBy("year", "month").agg(F.sum("total_orders").alias("o"), F.sum("total_revenue_usd").alias("r"))
    monthly = m["monthly_revenue"].select("year", "month", F.col("total_orders").alias("o"), F.col("total_revenue_usd").alias("r"))
    assert _content(daily) == _content(monthly)


def test_product_revenue_sums_to_category(spark, odd):
    m = jobs.mart_frames(spark, odd)
    by_cat = m["product_performance"].groupBy("category").agg(F.sum("total_revenue_usd").alias("r"))
    cats = m["category_performance"].select(F.col("product_category").alias("category"), F.col("total_revenue_usd").alias("r"))
    assert _content(by_cat) == _content(cats)


def test_core_plans_stay_in_the_jvm_and_broadcast_rates(spark, odd):
    silver = jobs.silver_frames(spark, odd)
    fact = gold.fact_order_items(silver["order_items"], silver["orders"], silver["products"], exchange_rates(spark))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    text = silver["orders"]._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text
