"""Silver layer: one clean row per key for each feed, with quality flags.

Each cleaner drops NULL keys, keeps the latest version of every key, parses and
normalises the business columns and adds flags.  Flags read the raw values, so a
bad value is both nulled in its column and visible in its flag.  Orphan flags are
computed against the parent's keys: the cleaned parent table, or any frame with
the same key column (such as the raw parent feed, whose non-NULL keys are exactly
the cleaned parent's keys).  What is known about a feed spares its cleaner work: the keys
that repeat (``repeated``), as ``keep_latest`` describes, and, by foreign key, the few values
that have no parent (``missing``), with which rows are flagged where they are.  ``carry``
names further raw columns to keep.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.parsing import (
    is_invalid,
    line_total,
    mask_by_status,
    null_below,
    parse_flag,
    parse_money,
    parse_quantity,
    parse_timestamp,
    status_flag,
)
from tidemart.functions.text import code, default_if_blank, full_name, is_missing, lower_trim
from tidemart.functions.dates import elapsed_days
from tidemart.operators.dedup import drop_null_key, keep_latest
from tidemart.operators.relations import flag_missing, flag_orphans
from tidemart.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, SHIPMENTS

# Shipment statuses under which a delivery date cannot be true yet.
OPEN_SHIPMENT_STATUSES = ("IN_TRANSIT", "CANCELLED", "PENDING")


def _audit(df: DataFrame, source_table: str, load_ts) -> DataFrame:
    ts = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    return df.withColumns({"silver_load_timestamp": ts, "source_table": F.lit(source_table)})


def _flag_orphans(child: DataFrame, parent: DataFrame, key: str, flag: str, own_key: str, missing: Mapping[str, DataFrame]) -> DataFrame:
    if key in missing:
        return flag_missing(child, missing[key], key, flag)
    return flag_orphans(child, parent, key, key, flag, salt_by=own_key)


def _latest_by_business_time(raw: DataFrame, key: str, time_col: str, repeated: DataFrame | None = None) -> DataFrame:
    """Drop NULL keys, then keep the row with the latest parsed business time per key.

    Unreadable or NULL times rank lowest; ties go to the latest load, then to a
    fixed choice among the remaining columns.
    """
    parsed = drop_null_key(raw, key).withColumn("_t", parse_timestamp(time_col))
    latest = keep_latest(parsed, key, [F.col("_t").desc_nulls_last(), F.col("ingestion_ts").desc_nulls_last()], repeated)
    return latest.drop("_t")


def clean_customers(raw: DataFrame, load_ts=None, repeated: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Silver customers: one row per customer_id."""
    c = _latest_by_business_time(raw, "customer_id", "created_at", repeated)
    out = c.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        lower_trim("email").alias("email"),
        F.trim("phone").alias("phone"),
        code("country").alias("country"),
        parse_timestamp("created_at").alias("customer_created_at"),
        parse_flag("is_active", None).alias("is_active"),
        is_missing("email").alias("is_email_missing"),
        is_missing("phone").alias("is_phone_missing"),
        *carry,
    )
    return _audit(out, CUSTOMERS.source_table, load_ts)


def clean_products(raw: DataFrame, load_ts=None, repeated: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Silver products: one row per product_id; unknown activity text means active."""
    p = _latest_by_business_time(raw, "product_id", "created_at", repeated).withColumn("_price", parse_money("price"))
    out = p.select(
        "product_id",
        F.trim("product_name").alias("product_name"),
        default_if_blank("category", "UNCATEGORIZED").alias("category"),
        null_below(F.col("_price")).alias("price"),
        code("currency").alias("currency"),
        parse_flag("is_active", True).alias("is_active"),
        parse_timestamp("created_at").alias("product_created_at"),
        is_invalid(F.col("_price")).alias("is_price_invalid"),
        is_missing("category").alias("is_category_missing"),
        *carry,
    )
    return _audit(out, PRODUCTS.source_table, load_ts)


def clean_orders(
    raw: DataFrame, customers: DataFrame, load_ts=None,
    repeated: DataFrame | None = None, missing: Mapping[str, DataFrame] = MappingProxyType({}), carry: Sequence[str] = (),
) -> DataFrame:
    """Silver orders: one row per order_id, flagged against clean customers."""
    o = _latest_by_business_time(raw, "order_id", "order_date", repeated).withColumn("_total", parse_money("total_amount"))
    o = o.select(
        "order_id",
        "customer_id",
        parse_timestamp("order_date").alias("order_date"),
        code("order_status").alias("order_status"),
        null_below(F.col("_total")).alias("order_total"),
        code("currency").alias("currency"),
        F.to_date(parse_timestamp("order_date")).alias("order_date_key"),
        F.col("customer_id").isNull().alias("is_customer_missing"),
        is_invalid(F.col("_total")).alias("is_amount_invalid"),
        *carry,
    )
    o = _flag_orphans(o, customers, "customer_id", "is_customer_orphaned", "order_id", missing)
    return _audit(o, ORDERS.source_table, load_ts)


def clean_order_items(
    raw: DataFrame, orders: DataFrame, products: DataFrame, load_ts=None,
    repeated: DataFrame | None = None, missing: Mapping[str, DataFrame] = MappingProxyType({}), carry: Sequence[str] = (),
) -> DataFrame:
    """Silver order lines: one row per order_item_id (latest load wins)."""
    i = keep_latest(drop_null_key(raw, "order_item_id"), "order_item_id", [F.col("ingestion_ts").desc_nulls_last()], repeated)
    i = i.withColumn("_qty", parse_quantity("quantity")).withColumn("_price", parse_money("unit_price"))
    i = i.select(
        "order_item_id",
        "order_id",
        "product_id",
        null_below(F.col("_qty"), 0, inclusive=False).alias("quantity"),
        null_below(F.col("_price")).alias("unit_price"),
        line_total(F.col("_qty"), F.col("_price")).alias("line_total"),
        is_invalid(F.col("_qty"), 0, inclusive=False).alias("is_quantity_invalid"),
        is_invalid(F.col("_price")).alias("is_price_invalid"),
        *carry,
    )
    i = _flag_orphans(i, orders, "order_id", "is_order_orphaned", "order_item_id", missing)
    i = _flag_orphans(i, products, "product_id", "is_product_orphaned", "order_item_id", missing)
    return _audit(i, ORDER_ITEMS.source_table, load_ts)


def clean_payments(
    raw: DataFrame, orders: DataFrame, load_ts=None,
    repeated: DataFrame | None = None, missing: Mapping[str, DataFrame] = MappingProxyType({}), carry: Sequence[str] = (),
) -> DataFrame:
    """Silver payments: one row per payment_id, flagged against clean orders."""
    p = _latest_by_business_time(raw, "payment_id", "payment_date", repeated).withColumn("_amount", parse_money("amount"))
    p = p.select(
        "payment_id",
        "order_id",
        parse_timestamp("payment_date").alias("payment_date"),
        code("payment_method").alias("payment_method"),
        null_below(F.col("_amount")).alias("amount"),
        code("currency").alias("currency"),
        code("payment_status").alias("payment_status"),
        status_flag(code("payment_status"), ("SUCCESS",)).alias("is_payment_successful"),
        is_invalid(F.col("_amount")).alias("is_amount_invalid"),
        *carry,
    )
    p = _flag_orphans(p, orders, "order_id", "is_order_orphaned", "payment_id", missing)
    return _audit(p, PAYMENTS.source_table, load_ts)


def clean_shipments(
    raw: DataFrame, orders: DataFrame, load_ts=None,
    repeated: DataFrame | None = None, missing: Mapping[str, DataFrame] = MappingProxyType({}), carry: Sequence[str] = (),
) -> DataFrame:
    """Silver shipments: delivery date made consistent with the status, plus date-logic flags."""
    s = _latest_by_business_time(raw, "shipment_id", "shipment_date", repeated)
    s = s.select(
        "shipment_id",
        "order_id",
        parse_timestamp("shipment_date").alias("_ship"),
        parse_timestamp("delivery_date").alias("_deliv"),
        code("carrier").alias("carrier"),
        code("shipment_status").alias("shipment_status"),
        *carry,
    )
    status = F.col("shipment_status")
    is_open = status_flag(status, OPEN_SHIPMENT_STATUSES)
    is_delivered_status = status_flag(status, ("DELIVERED",))
    deliv = F.col("_deliv")
    ship = F.col("_ship")
    s = s.select(
        "shipment_id",
        "order_id",
        ship.alias("shipment_date"),
        mask_by_status(deliv, status, OPEN_SHIPMENT_STATUSES).alias("delivery_date"),
        "carrier",
        "shipment_status",
        F.when(is_delivered_status, elapsed_days(ship, deliv)).alias("delivery_days"),
        (is_delivered_status & deliv.isNotNull()).alias("is_delivered"),
        deliv.isNull().alias("is_delivery_date_missing"),
        (is_open & deliv.isNotNull()).alias("is_delivery_date_illogical"),
        F.coalesce(deliv < ship, F.lit(False)).alias("is_delivery_before_shipment"),
        *carry,
    )
    s = _flag_orphans(s, orders, "order_id", "is_order_orphaned", "shipment_id", missing)
    return _audit(s, SHIPMENTS.source_table, load_ts)


SILVER_BUILDERS = {
    "customers": lambda raw, ts, **known: clean_customers(raw["customers"], ts, **known),
    "products": lambda raw, ts, **known: clean_products(raw["products"], ts, **known),
    "orders": lambda raw, ts, **known: clean_orders(raw["orders"], raw["customers"], ts, **known),
    "order_items": lambda raw, ts, **known: clean_order_items(raw["order_items"], raw["orders"], raw["products"], ts, **known),
    "payments": lambda raw, ts, **known: clean_payments(raw["payments"], raw["orders"], ts, **known),
    "shipments": lambda raw, ts, **known: clean_shipments(raw["shipments"], raw["orders"], ts, **known),
}


def build_silver(raw: dict[str, DataFrame], load_ts=None) -> dict[str, DataFrame]:
    """All six silver tables from the raw feeds (lazy plans).

    A clean parent holds exactly one row for every non-NULL raw key, so the orphan
    flags are computed against the distinct raw keys: an aggregate with partial
    aggregation instead of the parent's deduplication window, and children do not
    wait for their parents' cleansing.
    """
    return {
        "customers": clean_customers(raw["customers"], load_ts),
        "products": clean_products(raw["products"], load_ts),
        "orders": clean_orders(raw["orders"], raw["customers"], load_ts),
        "order_items": clean_order_items(raw["order_items"], raw["orders"], raw["products"], load_ts),
        "payments": clean_payments(raw["payments"], raw["orders"], load_ts),
        "shipments": clean_shipments(raw["shipments"], raw["orders"], load_ts),
    }
