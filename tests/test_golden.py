"""A hand-worked shop: every silver, gold and mart rule checked on a few rows.

The rows are made up for the test; expected values were worked out by hand.
"""

import datetime
from decimal import Decimal

import pytest

from tidemart.operators.currency import exchange_rates
from tidemart.plans import gold, marts, quality
from tidemart.plans.silver import build_silver
from tidemart.sources.schemas import FEEDS

LOAD = datetime.datetime(2024, 3, 1, 2, 0, tzinfo=datetime.timezone.utc)

ROWS = {
    "customers": [
        ("C1", "Ann", "Lee", " Ann@Example.com ", "555-1", " us", "2024-01-01 00:00:00", "True"),
        ("C1", "Old", "Lee", "old@example.com", "555-0", "us", "2023-01-01 00:00:00", "False"),
        ("C2", None, "Kim", None, None, "de", "2024-01-02 00:00:00", "yes"),
        (None, "No", "Key", "no@example.com", "555-9", "us", "2024-01-03 00:00:00", "True"),
    ],
    "products": [
        ("P1", " Lamp ", "Home", "100.00", "USD", "True", "2024-01-01 00:00:00"),
        ("P2", "Mug", " ", "20.00", " eur", "maybe", "2024-01-01 00:00:00"),
        ("P3", "Pen", "Home", "-5.00", "USD", "False", "2024-01-01 00:00:00"),
    ],
    "orders": [
        ("O1", "C1", "2024-01-31 23:00:00", " completed", "200.00", "USD"),
        ("O2", "C1", "2024-02-03 10:00:00", "COMPLETED", "40.00", "EUR"),
        ("O3", "C9", "2024-02-01 09:00:00", "PENDING", "4.00", "USD"),
        ("O4", "C2", "2024-02-03 12:00:00", "CANCELLED", "-1.00", "CHF"),
    ],
    "order_items": [
        ("I1", "O1", "P1", "2", "90.00"),
        ("I2", "O1", "P2", "1", "20.00"),
        ("I3", "O2", "P2", "2", "15.00"),
        ("I4", "O2", "P1", "0", "100.00"),
        ("I5", "O3", "P3", "1", "4.00"),
        ("I6", "O2", "P9", "1", "10.00"),
        ("I7", "O9", "P1", "1", "-1.00"),
    ],
    "payments": [
        ("Y1", "O1", "2024-01-31 23:05:00", "card", "200.00", "USD", "failed"),
        ("Y2", "O1", "2024-01-31 23:10:00", "wallet", "150.00", "USD", "success"),
        ("Y3", "O1", "2024-01-31 23:15:00", "card", "50.00", "USD", "success"),
        ("Y4", "O2", "2024-02-03 10:05:00", "card", "40.00", "EUR", "success"),
        ("Y5", "O9", "2024-02-03 11:00:00", "card", "-3.00", "USD", "pending"),
    ],
    "shipments": [
        ("S1", "O1", "2024-02-01 23:00:00", "2024-02-02 01:00:00", "air", "delivered"),
        ("S2", "O2", "2024-02-04 08:00:00", None, "air", "DELIVERED"),
        ("S3", "O3", "2024-02-02 08:00:00", "2024-02-01 08:00:00", "road", "in_transit"),
        ("S4", "O9", "2024-02-05 08:00:00", "2024-02-03 08:00:00", "road", "DELIVERED"),
    ],
}


@pytest.fixture(scope="module")
def layers(spark):
    raw = {
        name: spark.createDataFrame([r + (LOAD,) for r in rows], FEEDS[name].raw_schema)
        for name, rows in ROWS.items()
    }
    silver = {k: v.cache() for k, v in build_silver(raw, LOAD).items()}
    g = {k: v.cache() for k, v in gold.build_gold(silver, exchange_rates(spark), LOAD).items()}
    return silver, g, marts.build_marts(g)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_silver_rules(layers):
    silver, _, _ = layers
    c = _by(silver["customers"], "customer_id")
    assert set(c) == {"C1", "C2"}
    assert (c["C1"].full_name, c["C1"].email, c["C1"].country, c["C1"].is_active) == ("Ann Lee", "ann@example.com", "US", True)
    assert c["C2"].full_name is None and c["C2"].is_active is None
    assert c["C2"].is_email_missing and c["C2"].is_phone_missing
    p = _by(silver["products"], "product_id")
    assert (p["P2"].category, p["P2"].currency, p["P2"].is_active, p["P2"].is_category_missing) == ("UNCATEGORIZED", "EUR", True, True)
    assert p["P3"].price is None and p["P3"].is_price_invalid
    s = _by(silver["shipments"], "shipment_id")
    assert [s[k].delivery_days for k in ("S1", "S2", "S3", "S4")] == [1, None, None, -2]
    assert s["S3"].delivery_date is None and s["S3"].is_delivery_date_illogical
    assert s["S3"].is_delivery_before_shipment and not s["S3"].is_delivery_date_missing


def test_fact_orders(layers):
    _, g, _ = layers
    f = _by(g["fact_orders"], "order_id")
    assert set(f) == {"O1", "O2", "O4"}
    o1, o2, o4 = f["O1"], f["O2"], f["O4"]
    assert (o1.order_item_count, o1.total_quantity, o1.order_revenue_usd) == (2, 3, Decimal("200.000000"))
    assert (o1.list_price_total_usd, o1.total_discount_usd, o1.payment_amount_usd) == (
        Decimal("221.700000"), Decimal("20.000000"), Decimal("400.000000"))
    assert (o1.payment_method, o1.is_paid, o1.is_delivered, o1.is_fulfilled) == ("WALLET", 1, 1, 1)
    assert (o2.order_item_count, o2.total_quantity, o2.order_revenue_usd) == (3, 3, Decimal("43.400000"))
    assert (o2.list_price_total_usd, o2.total_discount_usd, o2.payment_method) == (Decimal("43.400000"), Decimal("10.850000"), "CARD")
    assert (o2.is_paid, o2.is_delivered, o2.is_fulfilled) == (1, 0, 1)
    assert (o4.order_item_count, o4.total_quantity, o4.order_revenue_usd, o4.payment_amount_usd) == (0, None, None, Decimal("0E-6"))
    assert (o4.shipment_status, o4.is_paid) == ("NOT_SHIPPED", 0)


def test_line_payment_and_shipment_facts(layers):
    _, g, _ = layers
    items = _by(g["fact_order_items"], "order_item_id")
    assert set(items) == {"I1", "I2", "I3", "I5"}
    got = {k: (float(v.revenue_usd), None if v.total_discount_usd is None else float(v.total_discount_usd), float(v.discount_percentage))
           for k, v in items.items()}
    assert got == {"I1": (180.0, 20.0, 10.0), "I2": (21.7, 0.0, 0.0), "I3": (32.55, 10.85, 25.0), "I5": (4.0, None, 0.0)}
    pay = _by(g["fact_payments"], "payment_id")
    assert {k: float(v.payment_difference_usd) for k, v in pay.items()} == {"Y1": 0.0, "Y2": -50.0, "Y3": -150.0, "Y4": 0.0}
    ship = _by(g["fact_shipments"], "shipment_id")
    assert {k: (v.days_to_ship, v.days_to_deliver) for k, v in ship.items()} == {"S1": (1, 2), "S2": (1, None), "S3": (1, None)}
    dd = g["dim_date"].collect()
    assert len(dd) == 4 and {r.week for r in dd} == {5} and [r.is_weekend for r in sorted(dd, key=lambda r: r.date_key)] == [False, False, False, True]


def test_marts(layers):
    _, _, m = layers
    daily = _by(m["daily_revenue"], "date_key")
    jan31, feb3 = daily[datetime.date(2024, 1, 31)], daily[datetime.date(2024, 2, 3)]
    assert (jan31.total_orders, float(jan31.total_revenue_usd), jan31.avg_order_value_usd) == (1, 200.0, 200.0)
    assert (feb3.total_orders, float(feb3.total_revenue_usd), feb3.avg_order_value_usd) == (2, 43.4, 43.4)
    monthly = {r.month: r for r in m["monthly_revenue"].collect()}
    assert [float(monthly[1].avg_discount_percentage), float(monthly[1].payment_success_rate), float(monthly[1].delivery_rate)] == [9.02, 100.0, 100.0]
    assert [float(monthly[2].avg_discount_percentage), float(monthly[2].payment_success_rate), float(monthly[2].delivery_rate)] == [25.0, 50.0, 0.0]
    clv = _by(m["customer_lifetime_value"], "customer_id")
    assert (clv["C1"].total_orders, float(clv["C1"].lifetime_revenue_usd), clv["C1"].customer_lifetime_days) == (2, 243.4, 3)
    assert (clv["C2"].total_orders, clv["C2"].lifetime_revenue_usd, clv["C2"].customer_lifetime_days) == (1, None, 0)
    prod = _by(m["product_performance"], "product_id")
    assert {k: (v.total_quantity_sold, float(v.total_revenue_usd), v.avg_discount_percentage) for k, v in prod.items()} == {
        "P1": (2, 180.0, 10.0), "P2": (3, 54.25, 12.5), "P3": (1, 4.0, 0.0)}
    cat = _by(m["category_performance"], "product_category")
    assert {k: (float(v.total_revenue_usd), v.avg_discount_percentage, v.unique_customers) for k, v in cat.items()} == {
        "Home": (184.0, 5.0, 2), "UNCATEGORIZED": (54.25, 12.5, 1)}
    ship = {(r.carrier, r.shipment_status): (r.total_shipments, r.delivered_shipments, float(r.delivery_rate)) for r in m["shipment_performance"].collect()}
    assert ship == {("AIR", "DELIVERED"): (2, 1, 50.0), ("ROAD", "IN_TRANSIT"): (1, 0, 0.0)}


def test_quality_report(layers):
    silver, _, _ = layers
    fig = quality.quality_figures(silver).first()
    assert (fig.total_records, fig.total_orphaned, fig.integrity_status, fig.total_issues) == (25, 5, "FAIL", 9)
    assert (fig.quality_score, fig.missing_delivery_dates, fig.payment_success_rate, fig.avg_delivery_days) == (64.0, 1, 80.0, -0.5)
