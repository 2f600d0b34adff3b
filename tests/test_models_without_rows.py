"""Models and segments of tables without rows, and segments of made-up customers."""

import datetime
from decimal import Decimal

from tidemart.plans import customers, models


def lifetime_values(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, total_orders long, lifetime_revenue_usd decimal(38,6), last_order_date timestamp_ntz")


def test_models_without_rows(spark):
    payments = spark.createDataFrame([], "payment_method string, original_currency string, payment_amount_usd decimal(16,6), payment_status string")
    shipments = spark.createDataFrame([], "carrier string, shipment_date timestamp_ntz, delivery_days int")
    assert models.payment_failure_model(payments).isEmpty()
    assert models.delivery_days_model(shipments).isEmpty()
    assert customers.rfm_kmeans_segments(lifetime_values(spark, [])).isEmpty()


def test_the_first_segment_is_the_most_valuable(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    rows = [(f"few{i}", 1, Decimal(10 + i), day(2)) for i in range(6)] + [(f"many{i}", 50, Decimal(9000 + i), day(28)) for i in range(3)]
    found = {r.customer_id: r.segment for r in customers.rfm_kmeans_segments(lifetime_values(spark, rows), k=2).collect()}
    assert len(found) == 9
    assert all(segment == (0 if name.startswith("many") else 1) for name, segment in found.items())
