"""Type 2 histories built from the raw loads: one row per version with validity intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.parsing import null_below, parse_flag, parse_money
from tidemart.functions.text import code, full_name, lower_trim


def change_versions(df: DataFrame, key: str, tracked: list[str], number_col: str) -> DataFrame:
    """Collapse a key's loads into versions: a version starts where the tracked values change.

    One row per (key, ingestion_ts) is kept, chosen by a fixed order of the tracked
    values.  A load whose values equal the previous load's (NULL equal to NULL)
    continues the open version; a change closes it.  Windows are partitioned by the
    key, so each task holds one key's loads, never a whole feed.
    """
    per_load = (
        df.withColumn(
            "_pick",
            F.row_number().over(
                Window.partitionBy(key, "ingestion_ts").orderBy(*[F.col(c).desc_nulls_last() for c in tracked])
            ),
        )
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )
    by_time = Window.partitionBy(key).orderBy("ingestion_ts")
    same: Column | None = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_time))
        same = eq if same is None else same & eq
    starts = (
        per_load.withColumn("_first", F.row_number().over(by_time) == 1)
        .withColumn("_same", same)
        .where(F.col("_first") | ~F.col("_same"))
        .drop("_first", "_same")
    )
    return starts.select(
        key,
        F.row_number().over(by_time).cast("int").alias(number_col),
        *tracked,
        F.col("ingestion_ts").alias("valid_from"),
        F.lead("ingestion_ts").over(by_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


CUSTOMER_TRACKED = ["full_name", "email", "phone", "country", "is_active"]


def customer_history_scd2(raw_customers: DataFrame) -> DataFrame:
    """Versions of each customer's name, email, phone, country and activity over the loads."""
    t = raw_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "ingestion_ts",
        full_name("first_name", "last_name").alias("full_name"),
        lower_trim("email").alias("email"),
        F.trim("phone").alias("phone"),
        code("country").alias("country"),
        parse_flag("is_active", None).alias("is_active"),
    )
    return change_versions(t, "customer_id", CUSTOMER_TRACKED, "version")


def product_price_history(raw_products: DataFrame) -> DataFrame:
    """Periods of each product's list price and currency over the loads."""
    t = raw_products.where(F.col("product_id").isNotNull()).select(
        "product_id",
        "ingestion_ts",
        null_below(parse_money("price")).alias("price"),
        code("currency").alias("currency"),
    )
    return change_versions(t, "product_id", ["price", "currency"], "period")


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Each change of an order's normalised status across its loads, with the load time.

    Loads are taken in ingestion_ts order with one row standing for each load (as
    in the histories); a transition is a load whose status differs from the
    previous load's (NULL equal to NULL).  The first load of an order is not a
    transition.  Returns order_id, from_status, to_status, changed_at.
    """
    t = raw_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "ingestion_ts", code("order_status").alias("order_status")
    )
    versions = change_versions(t, "order_id", ["order_status"], "_version")
    by_version = Window.partitionBy("order_id").orderBy("_version")
    return (
        versions.withColumn("from_status", F.lag("order_status").over(by_version))
        .where(F.col("_version") > 1)
        .select(
            "order_id",
            "from_status",
            F.col("order_status").alias("to_status"),
            F.col("valid_from").alias("changed_at"),
        )
    )
