"""Streams over made-up loads: stopped between commits, given a new checkpoint, and fed loads out of order."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from tidemart.functions.measures import ratio_percent
from tidemart.functions.parsing import parse_money, parse_quantity, parse_timestamp
from tidemart.operators.components import connected_components
from tidemart.operators.state import VersionedState
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore
from tidemart.streaming import jobs

LOAD = datetime.datetime(2024, 3, 1)


def order(key, day, total, load):
    values = {"order_id": key, "order_date": f"2024-01-{day:02d} 10:00:00", "total_amount": total, "currency": "USD", "order_status": "COMPLETED"}
    return {**values, "ingestion_ts": LOAD + datetime.timedelta(days=load)}


@pytest.fixture()
def feed(spark, tmp_path):
    schema = FEEDS["orders"].raw_schema

    def land(*rows):
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "orders"))

    def stream():
        return spark.readStream.schema(schema).parquet(str(tmp_path / "orders"))

    return land, stream, TableStore(spark, str(tmp_path / "store"), "restarts"), str(tmp_path / "checkpoint")


def days(table):
    return {r[0].day: (r.orders, r.order_total_usd) for r in table.collect()}


def test_daily_totals_survive_a_stop_between_commits(feed, monkeypatch):
    land, stream, store, checkpoint = feed
    land(order("A", 1, "10.00", 0), order("B", 1, "5.00", 0))
    jobs.stream_daily_order_totals(stream(), store, checkpoint)
    land(order("A", 2, "10.00", 1))
    commit = VersionedState.commit

    def stop(self, *args, **kwargs):
        if self.root.endswith("daily_order_totals"):
            raise RuntimeError("stopped")
        return commit(self, *args, **kwargs)

    monkeypatch.setattr(VersionedState, "commit", stop)
    with pytest.raises(Exception):
        jobs.stream_daily_order_totals(stream(), store, checkpoint)
    monkeypatch.setattr(VersionedState, "commit", commit)
    expected = {1: (1, Decimal(5)), 2: (1, Decimal(10))}
    assert days(jobs.stream_daily_order_totals(stream(), store, checkpoint)) == expected
    land(order("C", 3, "7.00", 1))
    assert days(jobs.stream_daily_order_totals(stream(), store, checkpoint + "-new")) == {**expected, 3: (1, Decimal(7))}


def test_windows_and_monitor_take_late_and_repeated_rows(feed):
    land, stream, store, checkpoint = feed
    for load in (9, 0, 5):
        land(order("A", 20, "10.00", load), order("B", 1 + load, "1.00", load))
        windows = jobs.stream_order_event_windows(stream(), store, checkpoint + "-windows")
        monitor = jobs.stream_ingest_monitor({"orders": stream()}, store, checkpoint + "-monitor")
    assert {r.window_start.day: r.orders for r in windows.collect()} == {20: 1, 10: 1}
    assert sorted((r.load_hour.day, r.rows_loaded) for r in monitor.collect()) == [(1, 2), (6, 2), (10, 2)]


def test_parsers_refuse_a_trailing_line_break(spark):
    row = spark.createDataFrame([("12.50\n", "3\n", "2024-01-01 10:00:00\n")], "a string, b string, c string")
    assert tuple(row.select(parse_money("a"), parse_quantity("b"), parse_timestamp("c")).first()) == (None, None, None)


def test_ratio_is_rounded_once(spark):
    rows = [("12.344999", "100", "12.34"), ("123449.998", "1000000", "12.34"), ("-1", "3", "-33.33"), ("1", "0", None), ("1000000000.5", "2000000001", "50.00")]
    for part, whole, expected in rows:
        table = spark.createDataFrame([(Decimal(part), Decimal(whole))], "a decimal(38,9), b decimal(38,9)")
        assert table.select(ratio_percent(table.a, table.b)).first()[0] == (None if expected is None else Decimal(expected))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(links, "a", "b").collect()
    assert len(found) == 1000 and {r.component for r in found} == {0}
