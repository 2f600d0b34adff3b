"""The line fact stored by month follows made-up lines that change, move and disappear."""

import datetime
import os
from decimal import Decimal

from tidemart import jobs
from tidemart.plans.incremental import write_fact_by_month
from tidemart.sources.store import TableStore


def test_changed_and_emptied_months(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "months")

    def write(*lines):
        rows = [(f"i{n}", day, Decimal(usd), None) for n, (day, usd) in enumerate(lines)]
        fact = spark.createDataFrame(rows, "order_item_id string, order_date_key date, revenue_usd decimal(27,6), gold_load_timestamp timestamp")
        return {r.order_month and r.order_month.month: (r.row_count, r.revenue_usd) for r in write_fact_by_month(fact, store).collect()}

    day = lambda month: datetime.date(2024, month, 9)
    assert write((day(1), 5), (day(1), 6), (day(2), 7), (None, 8)) == {1: (2, 11), 2: (1, 7), None: (1, 8)}
    assert write((day(1), 5), (day(1), 6), (day(3), 7)) == {1: (2, 11), 3: (1, 7)}
    assert write((day(2), 1), (None, 2)) == {2: (1, 1), None: (1, 2)}


def test_order_lines_meet_their_products_without_being_shuffled(spark, data_root):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        fact = jobs.gold_frames(spark, os.path.join(data_root, "odd"))["fact_order_items"]
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    joins = [line for line in plan.splitlines() if "Join" in line and "product_id" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
