"""Approximate reports for dashboards over large volumes, each with a stated error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# log2 of the HLL sketch's register count: 2^14 registers give a relative standard
# error near 0.8%, so a 5% bound holds at about six standard errors.  Small days
# stay in the sketch's exact list and set modes.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_daily_unique_customers(fact_orders: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Orders and estimated distinct customers per order day, from mergeable HLL sketches.

    Each task builds one sketch per day and the sketches are merged after the
    shuffle, so memory per day is fixed (2^lg_k registers) whatever the volume.
    """
    return (
        fact_orders.where(F.col("order_date_key").isNotNull())
        .groupBy("order_date_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("approx_customers"),
        )
    )


def approx_delivery_percentiles(fact_shipments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Deliveries and approximate median and 90th-percentile delivery days per carrier."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (
        fact_shipments.where(F.col("delivery_days").isNotNull())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
        .select(
            "carrier",
            "deliveries",
            F.col("_q")[0].cast("int").alias("p50_delivery_days"),
            F.col("_q")[1].cast("int").alias("p90_delivery_days"),
        )
    )


def approx_heavy_products(
    fact_order_items: DataFrame, min_share: float = 0.01, exclude_below: float = 0.005, capacity: int = 10_000
) -> DataFrame:
    """Products on at least ``min_share`` of the lines, with estimated line counts.

    One frequent-items sketch of ``capacity`` counters is filled per task and merged.  Its
    error is a few times n/capacity, so every product at ``min_share`` or above clears the
    reporting cut halfway between the two shares and none below ``exclude_below`` reaches it.
    """
    cut = (min_share + exclude_below) / 2
    most = int(1 / exclude_below)  # no more products can have that share
    found = fact_order_items.agg(F.expr(f"approx_top_k(product_id, {most}, {capacity})").alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select(F.inline("top"), "n").where(F.col("count") >= F.col("n") * F.lit(cut)).select(
        F.col("item").alias("product_id"), F.col("count").cast("double").alias("est_lines")
    )


def revenue_from_sample(sampled_lines: DataFrame, fraction: float) -> DataFrame:
    """Category revenue scaled up from fact lines kept with probability ``fraction``."""
    return sampled_lines.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        (F.sum("revenue_usd").cast("double") / F.lit(fraction)).alias("est_revenue_usd"),
    )


def sampled_revenue_estimate(fact_order_items: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """USD revenue per category estimated from a Bernoulli sample of lines (each kept independently)."""
    return revenue_from_sample(fact_order_items.sample(withReplacement=False, fraction=fraction, seed=seed), fraction)
