"""USD amounts at the rates that held on each order's date.

The fixed rates of the gold tables restate history whenever they change.  Here every
amount is converted at the latest rate dated on or before its order, so a new rate only
touches orders from its date on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RATE_TYPE = "decimal(12,6)"
USD_TYPE = "decimal(38,8)"
#: Sums in their own currency, narrow enough to keep all places when multiplied by a rate.
SUM_TYPE = "decimal(24,2)"

_RATE = r"^[0-9]{1,6}(\.[0-9]{1,6})?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean_rates(raw: DataFrame) -> DataFrame:
    """(currency, rate_date, usd_rate): one readable rate above 0 for each currency and date, the one loaded last."""
    rates = raw.select(
        F.upper(F.trim("currency")).alias("currency"),
        F.when(F.col("rate_date").rlike(_DATE), F.col("rate_date").try_cast("date")).alias("rate_date"),
        F.when(F.col("usd_rate").rlike(_RATE), F.col("usd_rate").try_cast(RATE_TYPE)).alias("usd_rate"),
        "ingestion_ts",
    ).where("currency != '' AND rate_date IS NOT NULL AND usd_rate > 0")
    return rates.groupBy("currency", "rate_date").agg(F.max_by("usd_rate", F.struct("ingestion_ts", "usd_rate")).alias("usd_rate"))


def daily_rates(rates: DataFrame, dates: DataFrame, date_col: str) -> DataFrame:
    """(currency, day, usd_rate, rate_date): the rate in force on every day from the first to the last of ``dates``.

    That turns a search for the latest rate into a join on equal keys.  It has one row per
    currency and day, however many amounts are converted.
    """
    span = dates.agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    held = rates.withColumn("_next", following).crossJoin(F.broadcast(span)).select(
        "currency", "usd_rate", "rate_date",
        F.greatest("rate_date", "_first").alias("_from"), F.least(F.date_sub("_next", 1), "_last").alias("_to"),
    )
    days = F.sequence("_from", "_to", F.expr("interval 1 day"))
    return held.where("_from <= _to").select("currency", F.explode(days).alias("day"), "usd_rate", "rate_date")


def _at_rate(df: DataFrame, daily: DataFrame, currency: str, day: str) -> DataFrame:
    """Adds ``usd_rate`` and ``rate_date`` of the currency on the day; a US dollar is always worth one."""
    rates = daily.select(F.col("currency").alias("_currency"), F.col("day").alias("_day"), "usd_rate", "rate_date").where("_currency != 'USD'")
    joined = df.join(rates, (F.col(currency) == F.col("_currency")) & (F.col(day) == F.col("_day")), "left")
    return joined.withColumn("usd_rate", F.when(F.col(currency) == "USD", F.lit(1).cast(RATE_TYPE)).otherwise(F.col("usd_rate"))).drop("_currency", "_day")


def orders_at_dated_rates(
    orders: DataFrame, items: DataFrame, products: DataFrame, payments: DataFrame, rates: DataFrame
) -> DataFrame:
    """One row per order with a known customer: its rate and its total, revenue, list price, discount and payments in USD.

    Lines and payments are first summed per order and currency, so few rows look up a rate.
    """
    daily = daily_rates(rates, orders, "order_date_key").checkpoint()
    known = orders.where(~F.col("is_customer_orphaned")).select("order_id", "order_date_key", F.col("currency").alias("original_currency"), "order_total")
    quantity, price = F.col("quantity"), F.col("price")
    total = lambda amount: F.sum(amount).cast(SUM_TYPE)
    none = F.lit(None).cast(SUM_TYPE)
    lines = items.join(products.select("product_id", "price", "currency"), "product_id", "left").groupBy("order_id", "currency").agg(
        total(price * quantity).alias("listed"), total((price - F.col("unit_price")) * quantity).alias("discount")
    )
    paid = payments.where(~F.col("is_order_orphaned")).groupBy("order_id", "currency").agg(total("amount").alias("paid"))
    foreign = lines.withColumn("paid", none).unionByName(paid.withColumns({"listed": none, "discount": none}))
    in_usd = lambda amount: F.sum(F.col(amount) * F.col("usd_rate")).cast(USD_TYPE)
    converted = _at_rate(foreign.join(known.select("order_id", "order_date_key"), "order_id"), daily, "currency", "order_date_key")
    summed = converted.groupBy("order_id").agg(*(in_usd(c).alias(c) for c in ("listed", "discount", "paid")))
    revenue = items.groupBy("order_id").agg(total("line_total").alias("revenue"))
    out = _at_rate(known, daily, "original_currency", "order_date_key").join(summed, "order_id", "left").join(revenue, "order_id", "left")
    own = lambda amount: (F.col(amount).cast(SUM_TYPE) * F.col("usd_rate")).cast(USD_TYPE)
    zero: Column = F.lit(0).cast(USD_TYPE)
    return out.select(
        "order_id", "order_date_key", "original_currency", "usd_rate", "rate_date",
        own("order_total").alias("order_total_usd"), own("revenue").alias("order_revenue_usd"),
        F.col("listed").alias("list_price_total_usd"), F.col("discount").alias("total_discount_usd"),
        F.coalesce("paid", zero).alias("payment_amount_usd"),
    )
