"""Analyst reports built on the marts, gold facts and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.dates import utc_wall_clock
from tidemart.functions.measures import count_true, percent
from tidemart.operators.currency import with_rate


def top_customers(clv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime revenue (NULL revenue ranks last)."""
    return (
        clv.select("customer_id", "full_name", "lifetime_revenue_usd", "total_orders", "avg_order_value_usd")
        .orderBy(F.col("lifetime_revenue_usd").desc_nulls_last(), F.col("customer_id"))
        .limit(k)
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Monthly revenue, orders, customers and discount share, newest month first."""
    return monthly.orderBy(F.col("year").desc(), F.col("month").desc()).select(
        "year", "month_name", "total_revenue_usd", "total_orders", "unique_customers", "avg_discount_percentage"
    )


def product_discounting(performance: DataFrame, rates: DataFrame, min_quantity: int = 10) -> DataFrame:
    """Products that sold more than ``min_quantity`` units, with the list price in USD."""
    p = with_rate(performance.where(F.col("total_quantity_sold") > min_quantity), rates, "currency", "_rate")
    return p.select(
        "product_name",
        "category",
        (F.col("list_price") * F.col("_rate")).cast("decimal(16,6)").alias("list_price_usd"),
        "total_revenue_usd",
        "total_quantity_sold",
        "avg_discount_percentage",
        "unique_customers",
    ).orderBy(F.col("total_revenue_usd").desc_nulls_last())


def orders_by_currency(fact_orders: DataFrame) -> DataFrame:
    """Number of fact orders per original currency code."""
    return fact_orders.groupBy("original_currency").agg(F.count(F.lit(1)).alias("order_count"))


def multi_payment_orders(payments: DataFrame) -> DataFrame:
    """Orders with more than one silver payment, most payments first."""
    return (
        payments.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payment_count"))
        .where(F.col("payment_count") > 1)
        .orderBy(F.col("payment_count").desc(), F.col("order_id"))
    )


def shipment_date_audit(shipments: DataFrame) -> DataFrame:
    """Silver shipments and illogical delivery dates per normalised status."""
    return shipments.groupBy("shipment_status").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        count_true("is_delivery_date_illogical").alias("illogical_dates"),
    )


def payment_method_success_rate(fact_payments: DataFrame) -> DataFrame:
    """Success rate per payment method across every status and currency."""
    g = fact_payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_true("is_payment_successful").alias("successful_payments"),
        F.sum("payment_amount_usd").cast("decimal(38,6)").alias("total_amount_usd"),
    )
    return g.select(
        "payment_method",
        "total_transactions",
        "successful_payments",
        percent(F.col("successful_payments"), F.col("total_transactions")).cast("decimal(10,2)").alias("success_rate"),
        "total_amount_usd",
    )


def payment_reconciliation(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Each order's total against its successful payments in USD: matched, under- or overpaid."""
    paid = (
        fact_payments.where(F.col("is_payment_successful"))
        .groupBy("order_id")
        .agg(F.sum("payment_amount_usd").alias("_paid"))
    )
    j = fact_orders.select("order_id", "customer_id", "order_total_usd").join(paid, "order_id", "left")
    paid_usd = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(38,6)")
    diff = (paid_usd - F.col("order_total_usd")).cast("decimal(38,6)")
    return j.select("order_id", "customer_id", "order_total_usd", paid_usd.alias("paid_usd"), diff.alias("difference_usd")).withColumn(
        "status",
        F.when(F.col("difference_usd").isNull(), F.lit("UNKNOWN"))
        .when(F.col("difference_usd") == 0, F.lit("MATCHED"))
        .when(F.col("difference_usd") < 0, F.lit("UNDERPAID"))
        .otherwise(F.lit("OVERPAID")),
    )


def payment_attempt_sequences(payments: DataFrame) -> DataFrame:
    """Per order with a dated successful payment: what happened before the first success.

    Over the order's silver payments (exact order_id, orphans included): the first
    attempt and first success times, attempts and failed attempts dated before the
    first success, minutes from first attempt to first success, and the method of
    the first success (ties on time go to the smallest payment_id).  Two aggregates
    keyed by order_id, joined on the same key.
    """
    dated = payments.where(F.col("order_id").isNotNull() & F.col("payment_date").isNotNull())
    success = (
        dated.where(F.col("is_payment_successful"))
        .groupBy("order_id")
        .agg(
            F.min("payment_date").alias("first_success_at"),
            F.min_by("payment_method", F.struct("payment_date", "payment_id")).alias("success_method"),
        )
    )
    before = F.col("payment_date") < F.col("first_success_at")
    return (
        dated.join(success, "order_id")
        .groupBy("order_id", "first_success_at", "success_method")
        .agg(
            F.min("payment_date").alias("first_attempt_at"),
            F.count_if(before).alias("attempts_before_success"),
            F.count_if(before & F.coalesce(F.col("payment_status") == "FAILED", F.lit(False))).alias("failed_before_success"),
        )
        .select(
            "order_id",
            "first_attempt_at",
            "first_success_at",
            "attempts_before_success",
            "failed_before_success",
            F.timestamp_diff("MINUTE", F.col("first_attempt_at"), F.col("first_success_at")).cast("bigint").alias(
                "minutes_to_success"
            ),
            "success_method",
        )
    )


def products_bought_together(fact_order_items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance would have it (lift).

    A product counts once per order. Pairs are made within an order only, so the work
    follows the sizes of orders and not how often a product sells.
    """
    bought = fact_order_items.select("order_id", "product_id").distinct()
    orders = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    total = bought.agg(F.count_distinct("order_id").alias("_total"))
    other = bought.withColumnRenamed("product_id", "product_b")
    together = (
        bought.withColumnRenamed("product_id", "product_a").join(other, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    a, b = orders.toDF("product_a", "orders_a"), orders.toDF("product_b", "orders_b")
    lift = F.col("orders_together").cast("double") * F.col("_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def sales_by_price_period(price_history: DataFrame, fact_order_items: DataFrame) -> DataFrame:
    """Lines, units, revenue and discount of each product in each period of its list price.

    A line belongs to the period in force when it was ordered, or to the first one if it
    was ordered before; lines without an order time are left out, periods without lines stay.
    """
    periods = price_history.select(
        "product_id", "period", "price", utc_wall_clock("valid_from").alias("_from"), utc_wall_clock("valid_to").alias("_to")
    )
    lines = fact_order_items.where(F.col("order_date").isNotNull()).select(
        "product_id", "order_date", "quantity", "actual_price_original", "revenue_usd"
    )
    within = ((F.col("period") == 1) | (F.col("_from") <= F.col("order_date"))) & (F.col("_to").isNull() | (F.col("order_date") < F.col("_to")))
    listed = F.sum(F.col("price") * F.col("quantity")).cast("double")
    saved = F.sum((F.col("price") - F.col("actual_price_original")) * F.col("quantity")).cast("double")
    sold = lines.join(periods, "product_id").where(within).groupBy("product_id", "period").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("revenue_usd").cast("decimal(38,6)").alias("revenue_usd"),
        (saved * 100 / F.nullif(listed, F.lit(0.0))).alias("discount_percentage"),
    )
    return price_history.join(sold, ["product_id", "period"], "left").select(
        "product_id", "period", "price", "currency", "valid_from", "valid_to",
        F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        "revenue_usd", "discount_percentage",
    )
