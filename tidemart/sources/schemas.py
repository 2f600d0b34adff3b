"""Layouts of the six raw feeds as they arrive from the shop's exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """One raw feed: its file name stem, raw table, business columns and key."""

    name: str
    columns: tuple[str, ...]
    business_time: str | None
    source_table: str

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def file_schema(self) -> T.StructType:
        """All business columns as nullable text, bound by position."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(
            list(self.file_schema.fields)
            + [T.StructField("ingestion_ts", T.TimestampType(), True)]
        )


# Column order of each export file, key first; the load adds ingestion_ts.
CUSTOMERS = Feed(
    "customers",
    ("customer_id", "first_name", "last_name", "email", "phone", "country", "created_at", "is_active"),
    "created_at",
    "BRONZE.CUSTOMERS",
)
PRODUCTS = Feed(
    "products",
    ("product_id", "product_name", "category", "price", "currency", "is_active", "created_at"),
    "created_at",
    "BRONZE.PRODUCTS",
)
ORDERS = Feed(
    "orders",
    ("order_id", "customer_id", "order_date", "order_status", "total_amount", "currency"),
    "order_date",
    "BRONZE.ORDERS",
)
ORDER_ITEMS = Feed(
    "order_items",
    ("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    None,
    "BRONZE.ORDER_ITEMS",
)
PAYMENTS = Feed(
    "payments",
    ("payment_id", "order_id", "payment_date", "payment_method", "amount", "currency", "payment_status"),
    "payment_date",
    "BRONZE.PAYMENTS",
)
SHIPMENTS = Feed(
    "shipments",
    ("shipment_id", "order_id", "shipment_date", "delivery_date", "carrier", "shipment_status"),
    "shipment_date",
    "BRONZE.SHIPMENTS",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, SHIPMENTS)}
