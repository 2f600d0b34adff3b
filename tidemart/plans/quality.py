"""Silver data-quality report: row counts, orphans, issue counts, score and business metrics.

Each figure is a Spark aggregate returning a small DataFrame.  Every table is
scanned once per report with all of its counters in one ``agg``; the one-row
results are then combined with cross joins of single rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.measures import count_true, percent

SILVER_TABLES = ("customers", "products", "orders", "order_items", "payments", "shipments")
GOLD_TABLES = (
    "dim_date",
    "dim_customer",
    "dim_product",
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_shipments",
)
COUNTED_MARTS = ("daily_revenue", "customer_lifetime_value", "product_performance")
ORPHANS = ("orphaned_orders", "orphaned_items", "orphaned_payments", "orphaned_shipments")
SCORED_ISSUES = ("missing_emails", "invalid_prices", "invalid_quantities", "illogical_delivery_dates", *ORPHANS)


def table_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table with its row count (0 for an empty table)."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(silver: dict[str, DataFrame], gold: dict[str, DataFrame], marts: dict[str, DataFrame]) -> DataFrame:
    """Rows in the six silver tables, seven gold tables and three key marts."""
    frames = []
    for layer, tables, names in (
        ("silver", silver, SILVER_TABLES),
        ("gold", gold, GOLD_TABLES),
        ("mart", marts, COUNTED_MARTS),
    ):
        for name in names:
            frames.append(
                tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                    F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _counters() -> dict[str, dict[str, Column]]:
    """What is counted in each silver table, in one pass."""
    return {
        "customers": {"missing_emails": count_true("is_email_missing")},
        "products": {"invalid_prices": count_true("is_price_invalid")},
        "orders": {"orphaned_orders": count_true("is_customer_orphaned")},
        "order_items": {
            "invalid_quantities": count_true("is_quantity_invalid"),
            "orphaned_items": F.count_if(F.col("is_order_orphaned") | F.col("is_product_orphaned")),
        },
        "payments": {
            "orphaned_payments": count_true("is_order_orphaned"),
            "failed_payments": F.count_if(F.coalesce(F.col("payment_status") == "FAILED", F.lit(False))),
        },
        "shipments": {
            "missing_delivery_dates": count_true("is_delivery_date_missing"),
            "illogical_delivery_dates": count_true("is_delivery_date_illogical"),
            "orphaned_shipments": count_true("is_order_orphaned"),
            "delivery_days_total": F.sum("delivery_days"),
            "timed_deliveries": F.count("delivery_days"),
        },
    }


def _figures(silver: dict[str, DataFrame], names: tuple[str, ...] = SILVER_TABLES) -> DataFrame:
    """One row with every counter of the named tables and their numbers of rows (``rows_<table>``)."""
    rows = (
        silver[name].agg(F.count(F.lit(1)).alias(f"rows_{name}"), *(c.cast("bigint").alias(n) for n, c in _counters()[name].items()))
        for name in names
    )
    return functools.reduce(DataFrame.crossJoin, rows)


def _sum(columns: Iterable[str]) -> Column:
    return functools.reduce(Column.__add__, map(F.col, columns))


def _one_place(part: Column, whole: Column) -> Column:
    """part / whole to one decimal place; NULL if ``whole`` is 0."""
    exact = "decimal(20,0)"
    return F.round(part.cast(exact) / F.nullif(whole.cast(exact), F.lit(0)), 1).cast("double")


def _percentage(part: Column, whole: Column) -> Column:
    """100 x part / whole to one decimal place; 0 if ``whole`` is 0."""
    return F.coalesce(percent(part, whole, 1).cast("double"), F.lit(0.0))


def _verdict() -> Column:
    return F.when(_sum(ORPHANS) == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _score() -> list[Column]:
    records = _sum(f"rows_{name}" for name in SILVER_TABLES)
    issues = _sum(SCORED_ISSUES)
    return [records.alias("total_records"), issues.alias("total_issues"), _percentage(records - issues, records).alias("quality_score")]


def _business() -> list[Column]:
    return [
        _percentage(F.col("rows_payments") - F.col("failed_payments"), F.col("rows_payments")).alias("payment_success_rate"),
        _one_place(F.col("delivery_days_total"), F.col("timed_deliveries")).alias("avg_delivery_days"),
    ]


def integrity_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Orphaned rows per child table and a PASS/FAIL verdict (reported, not raised)."""
    return _figures(silver, ("orders", "order_items", "payments", "shipments")).select(
        *ORPHANS, _sum(ORPHANS).alias("total_orphaned"), _verdict().alias("status")
    )


def issue_counts(silver: dict[str, DataFrame]) -> DataFrame:
    """Counts of flagged issues in the silver tables."""
    return _figures(silver, ("customers", "products", "order_items", "shipments")).select(
        "missing_emails", "invalid_prices", "invalid_quantities", "missing_delivery_dates", "illogical_delivery_dates"
    )


def quality_score(silver: dict[str, DataFrame]) -> DataFrame:
    """100 x (records - issues) / records to one decimal place (0 with no records).

    Issues are counted, not rows, so one row can count several times and the score
    can go negative.  Missing delivery dates are not scored.
    """
    return _figures(silver).select(*_score())


def business_metrics(silver: dict[str, DataFrame]) -> DataFrame:
    """Payment success (payments not FAILED) and mean delivery days, to one decimal place."""
    return _figures(silver, ("payments", "shipments")).select(*_business())


def quality_figures(silver: dict[str, DataFrame]) -> DataFrame:
    """Every silver quality figure in one row (score, integrity, missing dates, business metrics)."""
    return _figures(silver).select(
        *_score(), _sum(ORPHANS).alias("total_orphaned"), _verdict().alias("integrity_status"), "missing_delivery_dates", *_business()
    )


def append_quality_metrics(silver: dict[str, DataFrame], store, run_ts=None) -> DataFrame:
    """Append one row of this run's quality figures to the stored metrics table and return it.

    Earlier rows stay unchanged, so the table holds one row per run.
    """
    import datetime

    ts = run_ts or datetime.datetime.now(datetime.timezone.utc)
    row = quality_figures(silver).select(
        F.lit(ts).cast("timestamp").alias("run_ts"),
        "total_records",
        "total_issues",
        "quality_score",
        "total_orphaned",
        "integrity_status",
        "missing_delivery_dates",
        "payment_success_rate",
        "avg_delivery_days",
    )
    stored = store.append("audit", "quality_metrics", row)
    return stored.where(F.col("run_ts") == F.lit(ts).cast("timestamp"))
