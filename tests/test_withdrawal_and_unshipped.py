"""Withdrawn loads leave no trace, and alerts on unshipped orders go once they no longer hold; all rows are made up."""

import datetime
import tempfile

import pytest
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore
from tidemart.streaming.jobs import stream_unshipped_orders

FIRST, SECOND = (datetime.datetime(2024, 5, day, 23, 30, tzinfo=datetime.timezone.utc) for day in (1, 2))


def test_alerts_on_unshipped_orders_are_withdrawn(spark):
    folder = tempfile.mkdtemp(prefix="tidemart-unshipped-")
    store = TableStore(spark, f"{folder}/store", "tidemart_unshipped_test")

    def alerts(**loads):
        for name in ("orders", "payments", "shipments"):
            spark.createDataFrame(loads.get(name, []), FEEDS[name].raw_schema).write.mode("append").parquet(f"{folder}/{name}")
        streams = {n: spark.readStream.schema(FEEDS[n].raw_schema).parquet(f"{folder}/{n}") for n in ("orders", "payments", "shipments")}
        return sorted((r.order_id, r.order_status, r.days_waiting) for r in stream_unshipped_orders(streams, store, f"{folder}/checkpoint").collect())

    assert alerts() == []
    order = lambda key, status, at=FIRST: (key, "CU1", "2024-04-01 10:00:00", status, "9.00", "EUR", at)
    paid = lambda key, order_id, time, status="success": (key, order_id, time, "CARD", "9.00", "EUR", status, FIRST)
    first = alerts(
        orders=[order("OR1", "paid"), order("OR1", "paid"), order("OR2", None), order("OR3", "cancelled"), order("OR4", "paid"), order("OR5", "paid"), order(None, "paid")],
        payments=[paid("P1", "OR1", "2024-04-21 10:00:00"), paid("P2", "OR1", "2024-04-20 10:00:00", "failed"), paid("P3", "OR2", "2024-04-26 23:29:59"),
                  paid("P4", "OR3", "2024-04-20 10:00:00"), paid("P5", "OR4", "2024-04-26 23:30:00"), paid("P6", None, "2024-04-01 10:00:00")],
    )
    assert first == [("OR1", "PAID", 10), ("OR2", None, 5)]
    later = alerts(orders=[order("OR2", "returned", SECOND)], shipments=[("S1", "OR1", "2024-05-02 08:00:00", None, "DHL", "IN_TRANSIT", SECOND)])
    assert later == [("OR4", "PAID", 6)]
