"""Reporting marts over the gold star schema.

Every mart aggregates its fact first and joins the (small) dimension afterwards,
so the join sees one row per group instead of one per fact row.  Sums stay in
exact decimals; means are exact sums divided by counts.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import week_start
from tidemart.functions.measures import percent

MONEY_SUM = "decimal(38,6)"


def _order_measures() -> list[Column]:
    """Partial sums over fact_orders rows shared by the revenue marts."""
    rev = F.col("order_revenue_usd")
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(rev).alias("_rev_sum"),
        F.count(rev).alias("_rev_n"),
        F.sum("total_quantity").cast("bigint").alias("total_items_sold"),
        F.sum("total_discount_usd").alias("total_discounts_usd"),
        F.sum("is_paid").cast("bigint").alias("paid_orders"),
        F.sum("is_delivered").cast("bigint").alias("delivered_orders"),
        F.sum("is_fulfilled").cast("bigint").alias("fulfilled_orders"),
    ]


def _finish_order_measures() -> list[Column]:
    return [
        "total_orders",
        F.col("_rev_sum").cast(MONEY_SUM).alias("total_revenue_usd"),
        (F.col("_rev_sum").cast("double") / F.nullif(F.col("_rev_n"), F.lit(0))).alias("avg_order_value_usd"),
        "total_items_sold",
        F.col("total_discounts_usd").cast(MONEY_SUM).alias("total_discounts_usd"),
        "paid_orders",
        "delivered_orders",
        "fulfilled_orders",
    ]


def _percent_sql(part: str, whole: str) -> str:
    """round(100 * part / whole, 2) with halves away from zero; NULL if whole is 0."""
    return f"CAST(round(CAST({part} AS decimal(20,0)) * 100 / nullif(CAST({whole} AS decimal(20,0)), 0), 2) AS decimal(10,2))"


def _ratio_percent_sql(part: str, whole: str) -> str:
    """The same for two sums of money, rounded once: wide decimals lose places when divided."""
    p, w = f"CAST({part} AS decimal(28,6))", f"nullif(abs(CAST({whole} AS decimal(28,6))), 0)"
    units = f"CAST((abs({p}) * 20000 + {w}) div ({w} * 2) AS decimal(19,0))"
    return f"CAST(round(CASE WHEN ({part} < 0) <> ({whole} < 0) THEN -{units} ELSE {units} END / 100, 2) AS decimal(10,2))"


def _mean_sql(column: str) -> str:
    """Mean of the non-NULL values: an exact sum divided by their number."""
    return f"CAST(sum({column}) AS double) / nullif(count({column}), 0)"


_ORDER_SUMS = f"""count(*) AS total_orders,
    CAST(sum(order_revenue_usd) AS {MONEY_SUM}) AS total_revenue_usd,
    {_mean_sql("order_revenue_usd")} AS avg_order_value_usd,
    sum(total_quantity) AS total_items_sold,
    CAST(sum(total_discount_usd) AS {MONEY_SUM}) AS total_discounts_usd"""

_LINE_SUMS = f"""count(DISTINCT order_id) AS orders,
    sum(quantity) AS units,
    CAST(sum(revenue_usd) AS {MONEY_SUM}) AS total_revenue_usd,
    CAST(sum(total_discount_usd) AS {MONEY_SUM}) AS discounts_usd,
    {_mean_sql("discount_percentage")} AS avg_discount_percentage,
    count(DISTINCT customer_id) AS unique_customers"""

# The seven reports as queries over gold tables, whose names stand in braces.  The same text
# defines the reports' views in the catalog and runs over DataFrames.  Facts are summed before
# they meet a dimension, and each has one row per key, so counting rows counts orders.

DAILY_REVENUE = f"""
SELECT date_key, year, month, month_name, day, day_name, total_orders, total_revenue_usd, avg_order_value_usd,
  total_items_sold, total_discounts_usd, paid_orders, delivered_orders, fulfilled_orders
FROM (
  SELECT order_date_key, {_ORDER_SUMS},
    sum(is_paid) AS paid_orders, sum(is_delivered) AS delivered_orders, sum(is_fulfilled) AS fulfilled_orders
  FROM {{fact_orders}} WHERE order_date_key IS NOT NULL GROUP BY order_date_key)
JOIN {{dim_date}} ON date_key = order_date_key
ORDER BY date_key DESC"""

MONTHLY_REVENUE = f"""
SELECT year, month, month_name, total_orders, total_revenue_usd, avg_order_value_usd, total_items_sold, total_discounts_usd,
  {_ratio_percent_sql("discounts", "listed")} AS avg_discount_percentage,
  unique_customers,
  {_percent_sql("paid", "total_orders")} AS payment_success_rate,
  {_percent_sql("delivered", "total_orders")} AS delivery_rate,
  avg_delivery_days
FROM (
  SELECT year, month, month_name, {_ORDER_SUMS},
    sum(total_discount_usd) AS discounts, sum(list_price_total_usd) AS listed,
    count(DISTINCT customer_id) AS unique_customers,
    sum(is_paid) AS paid, sum(is_delivered) AS delivered, {_mean_sql("delivery_days")} AS avg_delivery_days
  FROM {{fact_orders}} JOIN {{dim_date}} ON date_key = order_date_key
  GROUP BY year, month, month_name)
ORDER BY year DESC, month DESC"""

CUSTOMER_LIFETIME_VALUE = f"""
SELECT c.customer_id, full_name, email, country, is_active, total_orders, total_revenue_usd AS lifetime_revenue_usd,
  avg_order_value_usd, total_items_sold AS total_items_purchased, total_discounts_usd AS total_discounts_received_usd,
  first_order_date, last_order_date,
  datediff(to_date(last_order_date), to_date(first_order_date)) AS customer_lifetime_days,
  {_percent_sql("paid", "total_orders")} AS payment_success_rate
FROM {{dim_customer}} c
JOIN (
  SELECT customer_id, {_ORDER_SUMS},
    min(order_date) AS first_order_date, max(order_date) AS last_order_date, sum(is_paid) AS paid
  FROM {{fact_orders}} GROUP BY customer_id) o ON o.customer_id = c.customer_id
ORDER BY lifetime_revenue_usd DESC NULLS LAST, c.customer_id"""

PRODUCT_PERFORMANCE = f"""
SELECT p.product_id, product_name, category, price AS list_price, currency, is_active, orders AS times_ordered,
  units AS total_quantity_sold, total_revenue_usd, avg_selling_price_usd, discounts_usd AS total_discounts_given_usd,
  avg_discount_percentage, unique_customers
FROM {{dim_product}} p
JOIN (
  SELECT product_id, {_LINE_SUMS}, {_mean_sql("actual_price_usd")} AS avg_selling_price_usd
  FROM {{fact_order_items}} GROUP BY product_id) i ON i.product_id = p.product_id
ORDER BY total_revenue_usd DESC NULLS LAST, p.product_id"""

CATEGORY_PERFORMANCE = f"""
SELECT product_category, orders AS total_orders, units AS total_quantity_sold, total_revenue_usd, avg_line_value_usd,
  discounts_usd AS total_discounts_usd, avg_discount_percentage, unique_customers, unique_products
FROM (
  SELECT product_category, {_LINE_SUMS}, {_mean_sql("revenue_usd")} AS avg_line_value_usd,
    count(DISTINCT product_id) AS unique_products
  FROM {{fact_order_items}} GROUP BY product_category)
ORDER BY total_revenue_usd DESC NULLS LAST, product_category"""

PAYMENT_ANALYSIS = f"""
SELECT *, {_percent_sql("successful_payments", "total_transactions")} AS success_rate
FROM (
  SELECT payment_method, payment_status, original_currency, count(*) AS total_transactions,
    CAST(sum(payment_amount_usd) AS {MONEY_SUM}) AS total_amount_usd,
    {_mean_sql("payment_amount_usd")} AS avg_transaction_amount_usd,
    count_if(is_payment_successful) AS successful_payments
  FROM {{fact_payments}} GROUP BY payment_method, payment_status, original_currency)
ORDER BY total_amount_usd DESC NULLS LAST"""

SHIPMENT_PERFORMANCE = f"""
SELECT carrier, shipment_status, total_shipments, delivered_shipments,
  {_percent_sql("delivered_shipments", "total_shipments")} AS delivery_rate,
  avg_delivery_days, min_delivery_days, max_delivery_days, avg_days_to_ship, avg_days_to_deliver
FROM (
  SELECT carrier, shipment_status, count(*) AS total_shipments, count_if(is_delivered) AS delivered_shipments,
    {_mean_sql("delivery_days")} AS avg_delivery_days,
    min(delivery_days) AS min_delivery_days, max(delivery_days) AS max_delivery_days,
    {_mean_sql("days_to_ship")} AS avg_days_to_ship, {_mean_sql("days_to_deliver")} AS avg_days_to_deliver
  FROM {{fact_shipments}} GROUP BY carrier, shipment_status)
ORDER BY total_shipments DESC"""

MARTS = {
    "daily_revenue": DAILY_REVENUE,
    "monthly_revenue": MONTHLY_REVENUE,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "product_performance": PRODUCT_PERFORMANCE,
    "category_performance": CATEGORY_PERFORMANCE,
    "payment_analysis": PAYMENT_ANALYSIS,
    "shipment_performance": SHIPMENT_PERFORMANCE,
}


def gold_tables_of(name: str) -> list[str]:
    """The gold tables that a report reads."""
    return sorted({table for _, table, _, _ in string.Formatter().parse(MARTS[name]) if table})


def build_mart(name: str, gold: Mapping[str, DataFrame]) -> DataFrame:
    """One of the seven reports over the gold tables."""
    tables = {table: gold[table] for table in gold_tables_of(name)}
    return next(iter(tables.values())).sparkSession.sql(MARTS[name], **tables)


def weekly_revenue(fact_orders: DataFrame) -> DataFrame:
    """The daily revenue measures per calendar week, keyed by the week's Monday."""
    g = (
        fact_orders.where(F.col("order_date_key").isNotNull())
        .groupBy(week_start("order_date_key").alias("week_start"))
        .agg(*_order_measures())
    )
    return g.select("week_start", *_finish_order_measures()).orderBy(F.col("week_start").desc())


def on_time_delivery(fact_shipments: DataFrame, sla_days: int = 5) -> DataFrame:
    """Per carrier, the share of deliveries made within ``sla_days`` days."""
    d = fact_shipments.where(F.col("delivery_days").isNotNull() & (F.col("delivery_days") >= 0))
    g = d.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delivery_days") <= F.lit(sla_days)).alias("on_time"),
    )
    return g.select(
        "carrier",
        "deliveries",
        "on_time",
        percent(F.col("on_time"), F.col("deliveries")).cast("decimal(10,2)").alias("on_time_rate"),
    )


def build_marts(gold: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven reports over the gold tables (lazy plans)."""
    return {name: build_mart(name, gold) for name in MARTS}


def customer_cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first dated order, and how many order again.

    One row per cohort month and months since it (0 = the cohort month itself):
    cohort_customers, active_customers (customers of the cohort with an order in that
    month) and retention_rate = round(100 x active / cohort, 2).  Orders are first
    reduced to distinct (customer, month) pairs, so a customer with many orders in a
    month counts once and no customer's orders are gathered in one task.
    """
    months = (
        fact_orders.where(F.col("order_date_key").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("order_date_key", "month").alias("order_month"))
        .distinct()
    )
    first = months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    active = (
        months.join(first, "customer_id")
        .groupBy("cohort_month", F.months_between("order_month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        percent(F.col("active_customers"), F.col("cohort_customers")).cast("decimal(10,2)").alias("retention_rate"),
    )


GROUPINGS = ("country", "product_category", "order_month")


def revenue_by_any_grouping(fact_order_items: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, orders, units and customers for every subset of country, category and month, with all subtotals.

    Lines are reduced to orders and then to customers before they are repeated for the eight
    subsets.  An order belongs to one customer and month but to several categories: where the
    category isn't grouped by, only the order's first one counts it.
    """
    lines = fact_order_items.withColumn("order_month", F.trunc("order_date_key", "month"))
    orders = lines.groupBy("order_id", "customer_id", "order_month", "product_category").agg(
        F.sum("quantity").alias("units"), F.sum("revenue_usd").alias("revenue")
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category")) == 1
    customers = orders.withColumn("first", first).groupBy("customer_id", "order_month", "product_category").agg(
        F.count(F.lit(1)).alias("in_category"), F.count_if("first").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    ).join(dim_customer.select("customer_id", "country"), "customer_id", "left")
    subsets = [[c for c, used in zip(GROUPINGS, bits) if used] for bits in itertools.product((0, 1), repeat=3)]
    level = [F.grouping(c).alias(f"_all_{c}") for c in GROUPINGS]
    once = customers.groupingSets([[*(F.col(c) for c in names), F.col("customer_id")] for names in subsets], *GROUPINGS, "customer_id").agg(
        *level, F.sum("in_category").alias("in_category"), F.sum("orders").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    named = F.concat_ws(",", *(F.when(F.col(f"_all_{c}") == 0, F.lit(c)) for c in GROUPINGS))
    return once.groupBy(named.alias("grouped_by"), *GROUPINGS).agg(
        F.sum(F.when(F.col("_all_product_category") == 0, F.col("in_category")).otherwise(F.col("orders"))).alias("total_orders"),
        F.sum("units").alias("total_quantity_sold"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue_usd"),
        F.count("customer_id").alias("unique_customers"),
    )
