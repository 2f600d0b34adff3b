"""Gold layer: a US-dollar star schema over the silver tables.

Dimensions are type 1 (current values only).  Facts keep the original amounts and
add USD amounts at fixed exchange rates.  Child tables are aggregated to one row
per order before they meet the order table, so every join into ``fact_orders`` is
one-to-one on ``order_id`` and reuses the same hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import day_abbrev, day_of_week_sunday0, elapsed_days, month_abbrev
from tidemart.operators.calendar import date_spine
from tidemart.operators.currency import with_rate
from tidemart.operators.relations import quality_gate

WEEKEND_DAYS = (0, 6)


def _gold_ts(load_ts):
    return F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last order date, with attributes."""
    d = F.col("date_key")
    return date_spine(orders.select("order_date_key"), "order_date_key").select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_abbrev(d).alias("month_name"),
        F.weekofyear(d).alias("week"),
        day_of_week_sunday0(d).alias("day_of_week"),
        day_abbrev(d).alias("day_name"),
        F.dayofmonth(d).alias("day"),
        day_of_week_sunday0(d).isin(*WEEKEND_DAYS).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
    )


def dim_customer(customers: DataFrame, load_ts=None) -> DataFrame:
    """Customer dimension: the current clean row of every customer."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "phone",
        "country",
        "is_active",
        "customer_created_at",
        _gold_ts(load_ts).alias("gold_load_timestamp"),
    )


def dim_product(products: DataFrame, load_ts=None) -> DataFrame:
    """Product dimension: the current clean row of every product, price in its own currency."""
    return products.where(F.col("product_id").isNotNull()).select(
        "product_id",
        "product_name",
        "category",
        "price",
        "currency",
        "is_active",
        "product_created_at",
        _gold_ts(load_ts).alias("gold_load_timestamp"),
    )


def item_summary(items: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Per order: line count, quantity, line total and list and discount totals in USD.

    Every clean line counts, flagged ones too.  List and discount amounts use the
    price and rate of the line's product (NULL for an unknown product).  Lines are
    pre-aggregated per order on the map side before the shuffle.
    """
    priced = items.select("order_id", "product_id", "quantity", "unit_price", "line_total").join(
        products.select("product_id", "price", "currency"), "product_id", "left"
    )
    priced = with_rate(priced, rates, "currency", "_rp")
    q = F.col("quantity")
    return priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_item_count"),
        F.sum(q).cast("bigint").alias("total_quantity"),
        F.sum("line_total").alias("_line_total"),
        F.sum(F.col("price") * q * F.col("_rp")).alias("_list_usd"),
        F.sum((F.col("price") - F.col("unit_price")) * q * F.col("_rp")).alias("_discount_usd"),
    )


def payment_summary(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Per order, over payments whose order exists: USD total of every attempt and success markers.

    The method is the alphabetically greatest among successful payments.
    """
    ok = F.col("is_payment_successful")
    p = with_rate(
        payments.where(~F.col("is_order_orphaned")).select(
            "order_id", "amount", "currency", "payment_method", "is_payment_successful"
        ),
        rates,
        "currency",
        "_ry",
    )
    return p.groupBy("order_id").agg(
        F.sum(F.col("amount") * F.col("_ry")).alias("_paid_usd"),
        F.max(F.when(ok, F.col("payment_method"))).alias("payment_method"),
        F.max(ok.cast("int")).alias("_any_success"),
    )


def latest_shipment(shipments: DataFrame) -> DataFrame:
    """Per order, the shipment with the latest shipment_date (ties: greatest shipment_id)."""
    w = Window.partitionBy("order_id").orderBy(
        F.col("shipment_date").desc_nulls_last(), F.col("shipment_id").desc_nulls_last()
    )
    return (
        shipments.where(F.col("order_id").isNotNull())
        .select("order_id", "shipment_id", "shipment_status", "shipment_date", "delivery_date", "delivery_days")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "shipment_id")
    )


def fact_orders(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """One row per order with a known customer: USD totals, payment and shipment state."""
    base = with_rate(
        orders.where(~F.col("is_customer_orphaned")).select(
            "order_id",
            "customer_id",
            "order_date",
            "order_date_key",
            "order_status",
            F.col("currency").alias("original_currency"),
            F.col("order_total").alias("order_total_original"),
        ),
        rates,
        "original_currency",
        "_ro",
    )
    j = (
        base.join(item_summary(items, products, rates), "order_id", "left")
        .join(payment_summary(payments, rates), "order_id", "left")
        .join(latest_shipment(shipments), "order_id", "left")
    )
    ro = F.col("_ro")
    paid = F.coalesce(F.col("_any_success"), F.lit(0)) == 1
    ship_status = F.coalesce(F.col("shipment_status"), F.lit("NOT_SHIPPED"))
    delivered = (ship_status == "DELIVERED") & F.col("delivery_date").isNotNull()
    fulfilled = F.coalesce(F.col("order_status") == "COMPLETED", F.lit(False)) & paid & (ship_status == "DELIVERED")
    return j.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_date_key",
        "order_status",
        "original_currency",
        "order_total_original",
        (F.col("order_total_original") * ro).cast("decimal(16,6)").alias("order_total_usd"),
        F.coalesce(F.col("order_item_count"), F.lit(0)).cast("bigint").alias("order_item_count"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        (F.col("_line_total") * ro).cast("decimal(38,6)").alias("order_revenue_usd"),
        F.col("_list_usd").cast("decimal(38,6)").alias("list_price_total_usd"),
        F.col("_discount_usd").cast("decimal(38,6)").alias("total_discount_usd"),
        F.coalesce(F.col("_paid_usd"), F.lit(0)).cast("decimal(38,6)").alias("payment_amount_usd"),
        F.when(paid, F.lit("SUCCESS")).alias("payment_status"),
        "payment_method",
        paid.cast("int").alias("is_paid"),
        ship_status.alias("shipment_status"),
        "shipment_date",
        "delivery_date",
        "delivery_days",
        delivered.cast("int").alias("is_delivered"),
        fulfilled.cast("int").alias("is_fulfilled"),
    )


def fact_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, rates: DataFrame, load_ts=None
) -> DataFrame:
    """Valid lines of known orders and products, priced in USD at the product's rate."""
    valid = quality_gate(
        items, ["is_order_orphaned", "is_product_orphaned", "is_quantity_invalid", "is_price_invalid"]
    ).select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total")
    o = orders.select("order_id", "customer_id", "order_date", "order_date_key", "order_status")
    p = products.select(
        "product_id",
        F.col("category").alias("product_category"),
        F.col("currency").alias("original_currency"),
        "price",
    )
    j = with_rate(valid.join(o, "order_id", "inner").join(p, "product_id", "inner"), rates, "original_currency", "_rp")
    rp, price, unit, q = F.col("_rp"), F.col("price"), F.col("unit_price"), F.col("quantity")
    per_unit = (price - unit) * rp
    pct = F.when(price > 0, F.round((price - unit) * F.lit(100) / price, 2)).otherwise(F.lit(0))
    return j.select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "order_date_key",
        "product_category",
        "original_currency",
        "quantity",
        price.alias("list_price_original"),
        (price * rp).cast("decimal(16,6)").alias("list_price_usd"),
        unit.alias("actual_price_original"),
        (unit * rp).cast("decimal(16,6)").alias("actual_price_usd"),
        (F.col("line_total") * rp).cast("decimal(27,6)").alias("revenue_usd"),
        (price * q * rp).cast("decimal(27,6)").alias("list_total_usd"),
        per_unit.cast("decimal(17,6)").alias("discount_per_unit_usd"),
        (per_unit * q).cast("decimal(28,6)").alias("total_discount_usd"),
        pct.try_cast("decimal(10,2)").alias("discount_percentage"),
        "order_status",
        _gold_ts(load_ts).alias("gold_load_timestamp"),
    )


def fact_payments(payments: DataFrame, orders: DataFrame, rates: DataFrame, load_ts=None) -> DataFrame:
    """Valid payments of known orders, of any status, with the gap to the whole order total."""
    p = with_rate(
        quality_gate(payments, ["is_order_orphaned", "is_amount_invalid"]),
        rates,
        "currency",
        "_ry",
    )
    o = with_rate(
        orders.select("order_id", F.col("customer_id").alias("_customer_id"), "order_total", F.col("currency").alias("_oc")),
        rates,
        "_oc",
        "_ro",
    )
    j = p.join(o, "order_id", "inner")
    paid_usd = (F.col("amount") * F.col("_ry")).cast("decimal(16,6)")
    total_usd = (F.col("order_total") * F.col("_ro")).cast("decimal(16,6)")
    return j.select(
        "payment_id",
        "order_id",
        F.col("_customer_id").alias("customer_id"),
        "payment_date",
        F.to_date("payment_date").alias("payment_date_key"),
        "payment_method",
        "payment_status",
        "is_payment_successful",
        F.col("currency").alias("original_currency"),
        F.col("amount").alias("payment_amount_original"),
        paid_usd.alias("payment_amount_usd"),
        F.col("order_total").alias("order_total_original"),
        total_usd.alias("order_total_usd"),
        (paid_usd - total_usd).cast("decimal(17,6)").alias("payment_difference_usd"),
        _gold_ts(load_ts).alias("gold_load_timestamp"),
    )


def fact_shipments(shipments: DataFrame, orders: DataFrame, rates: DataFrame, load_ts=None) -> DataFrame:
    """Shipments of known orders with date keys, timings in days and the order total in USD."""
    s = quality_gate(shipments, ["is_order_orphaned"])
    o = with_rate(
        orders.select(
            "order_id",
            F.col("customer_id").alias("_customer_id"),
            F.col("order_date").alias("_order_date"),
            "order_total",
            F.col("currency").alias("_oc"),
        ),
        rates,
        "_oc",
        "_ro",
    )
    j = s.join(o, "order_id", "inner")
    return j.select(
        "shipment_id",
        "order_id",
        F.col("_customer_id").alias("customer_id"),
        "shipment_date",
        F.to_date("shipment_date").alias("shipment_date_key"),
        "delivery_date",
        F.to_date("delivery_date").alias("delivery_date_key"),
        "carrier",
        "shipment_status",
        "delivery_days",
        "is_delivered",
        F.col("_order_date").alias("order_date"),
        elapsed_days("_order_date", "shipment_date").alias("days_to_ship"),
        elapsed_days("_order_date", "delivery_date").alias("days_to_deliver"),
        F.col("_oc").alias("original_currency"),
        F.col("order_total").alias("order_total_original"),
        (F.col("order_total") * F.col("_ro")).cast("decimal(16,6)").alias("order_total_usd"),
        _gold_ts(load_ts).alias("gold_load_timestamp"),
    )


GOLD_BUILDERS = {
    "dim_date": lambda s, rates, ts: dim_date(s["orders"]),
    "dim_customer": lambda s, rates, ts: dim_customer(s["customers"], ts),
    "dim_product": lambda s, rates, ts: dim_product(s["products"], ts),
    "fact_orders": lambda s, rates, ts: fact_orders(
        s["orders"], s["order_items"], s["products"], s["payments"], s["shipments"], rates
    ),
    "fact_order_items": lambda s, rates, ts: fact_order_items(s["order_items"], s["orders"], s["products"], rates, ts),
    "fact_payments": lambda s, rates, ts: fact_payments(s["payments"], s["orders"], rates, ts),
    "fact_shipments": lambda s, rates, ts: fact_shipments(s["shipments"], s["orders"], rates, ts),
}


def build_gold(silver: dict[str, DataFrame], rates: DataFrame, load_ts=None) -> dict[str, DataFrame]:
    """The seven gold tables from the silver tables (lazy plans)."""
    s = silver
    return {
        "dim_date": dim_date(s["orders"]),
        "dim_customer": dim_customer(s["customers"], load_ts),
        "dim_product": dim_product(s["products"], load_ts),
        "fact_orders": fact_orders(s["orders"], s["order_items"], s["products"], s["payments"], s["shipments"], rates),
        "fact_order_items": fact_order_items(s["order_items"], s["orders"], s["products"], rates, load_ts),
        "fact_payments": fact_payments(s["payments"], s["orders"], rates, load_ts),
        "fact_shipments": fact_shipments(s["shipments"], s["orders"], rates, load_ts),
    }
