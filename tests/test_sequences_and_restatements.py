"""Purchase sequences against an enumeration of all of them, and restated revenue against reports made from cut-off tables."""

import datetime
import itertools
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemart.operators.currency import exchange_rates
from tidemart.plans import gold, marts, restatements, sequences
from tidemart.plans.silver import build_silver
from tidemart.sources.raw import read_raw_tables

LINES = "customer_id string, order_date timestamp_ntz, product_category string"


def follows(orders, sequence):
    at = datetime.datetime.min
    for category in sequence:
        at = min((time for time, bought in orders if bought == category and time > at), default=None)
        if at is None:
            return False
    return True


def test_purchase_sequences_equal_an_enumeration(spark):
    rng = random.Random(5)
    # Few days and hours, so that many orders share a day or a time.
    lines = [(f"c{rng.randrange(9)}", datetime.datetime(2024, 1, rng.randrange(1, 4), rng.randrange(4)), rng.choice("abc")) for _ in range(60)]
    buyers = {}
    for customer, time, category in lines:
        buyers.setdefault(customer, []).append((time, category))
    want = {}
    for length in range(2, 8):
        counts = {s: sum(follows(orders, s) for orders in buyers.values()) for s in itertools.product("abc", repeat=length)}
        want |= {s: n for s, n in counts.items() if 10 * n >= 6 * len(buyers)}
    odd = [(None, lines[0][1], "a"), ("c99", None, "a"), *lines[:9]]
    found = sequences.purchase_sequences(spark.createDataFrame(lines + odd, LINES), 0.6).collect()
    assert want and max(map(len, want)) < 7
    assert {tuple(r.categories): r.customers for r in found} == want and len(found) == len(want)
    assert all(r.support == r.customers / len(buyers) for r in found)


def test_purchase_sequences_without_lines(spark):
    assert sequences.purchase_sequences(spark.createDataFrame([], LINES)).collect() == []


def test_packs_hold_whole_customers_and_only_numbers_are_exchanged_for_their_sequences():
    day = datetime.datetime(2024, 1, 1)
    lines = [{"customer_id": f"c{c}", "category": "ab"[n % 2], "order_date": day + datetime.timedelta(n)} for c in range(5) for n in range(c + 1)]
    batches = [pa.RecordBatch.from_pylist(lines[i : i + 2]) for i in range(0, len(lines), 2)]
    packed = [row for batch in sequences.packs(iter(batches), 4) for row in batch.to_pylist()]
    assert len(packed) > 1 and sum(p["buyers"] for p in packed) == 5
    found = [dict((tuple(s), n) for s, n in sequences._customers_of(p, [{"categories": ["a"], "more": ["a", "b"]}])) for p in packed]
    assert {s: sum(f.get(s, 0) for f in found) for s in [("a", "a"), ("a", "b")]} == {("a", "a"): 3, ("a", "b"): 4}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_restated_revenue_equals_reports_made_then(spark, data_root, folder):
    raw, rates = read_raw_tables(spark, os.path.join(data_root, folder)), exchange_rates(spark)
    found = {}
    for r in restatements.revenue_restatements(raw, rates).withColumn("day", F.unix_seconds("reported_at")).collect():
        found.setdefault(r.day, {})[r.order_month] = (r.total_orders, r.total_revenue_usd, r.revenue_change_usd)
    days = sorted(found)
    for day in sorted({days[0], *days[len(days) // 2 : len(days) // 2 + 2], days[-1]}):
        cut = {n: raw[n].where(F.unix_micros("ingestion_ts") < day * 1_000_000) for n in ("customers", "products", "orders", "order_items", "payments", "shipments")}
        report = marts.build_mart("monthly_revenue", gold.build_gold(build_silver(cut), rates)).collect()
        want = {datetime.date(r.year, r.month, 1): (r.total_orders, r.total_revenue_usd) for r in report}
        assert {month: row[:2] for month, row in found[day].items()} == want
        last = days[days.index(day) - 1] if day != days[0] else None
        before = found.get(last, {})
        for month, (_, total, change) in found[day].items():
            assert change == (total or 0) - (before.get(month, (0, 0))[1] or 0)


def test_restatements_without_rows(spark, data_root):
    raw = {n: t.limit(0) for n, t in ((n, read_raw_tables(spark, os.path.join(data_root, "odd"))[n]) for n in ("customers", "orders", "order_items"))}
    assert restatements.revenue_restatements(raw, exchange_rates(spark)).collect() == []
