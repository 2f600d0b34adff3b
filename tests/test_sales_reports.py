"""Reports on made-up order lines, worked out by hand."""

import datetime
from decimal import Decimal

from tidemart.plans import reports


def test_products_bought_together(spark):
    lines = [("o1", "a"), ("o1", "a"), ("o1", "b"), ("o2", "b"), ("o2", "a"), ("o3", "b"), ("o3", "c"), ("o4", "c")]
    found = reports.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 2, 2, 3, 2 * 4 / 6), ("b", "c", 1, 3, 2, 4 / 6)]


def test_sales_by_price_period(spark):
    day = lambda n: datetime.datetime(2024, 1, n)
    history = spark.createDataFrame(
        [("a", 1, Decimal(10), "USD", day(5), day(10)), ("a", 2, Decimal(20), "USD", day(10), None), ("b", 1, None, "USD", day(1), None)],
        "product_id string, period int, price decimal(10,2), currency string, valid_from timestamp, valid_to timestamp",
    )
    lines = spark.createDataFrame(
        [("a", day(1), 2, Decimal(9), Decimal(18)), ("a", day(10), 1, Decimal(25), None), ("a", None, 5, Decimal(1), Decimal(5))],
        "product_id string, order_date timestamp_ntz, quantity int, actual_price_original decimal(10,2), revenue_usd decimal(27,6)",
    )
    rows = {(r.product_id, r.period): r for r in reports.sales_by_price_period(history, lines).collect()}
    figures = lambda *key: tuple(rows[key][c] for c in ("order_lines", "units_sold", "revenue_usd", "discount_percentage"))
    assert figures("a", 1) == (1, 2, Decimal(18), 10.0)
    assert figures("a", 2) == (1, 1, None, -25.0)
    assert figures("b", 1) == (0, 0, None, None)
