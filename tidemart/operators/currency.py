"""US-dollar conversion through a fixed table of exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE_TYPE = "decimal(5,4)"

# USD value of one unit of each currency, fixed for all dates.
USD_RATES: tuple[tuple[str, str], ...] = (
    ("USD", "1.0000"),
    ("EUR", "1.0850"),
    ("GBP", "1.2700"),
    ("CAD", "0.7400"),
    ("AUD", "0.6600"),
    ("JPY", "0.0068"),
    ("CNY", "0.1390"),
    ("INR", "0.0120"),
)

RATES_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType(), False),
        T.StructField("usd_conversion_rate", T.DecimalType(5, 4), False),
    ]
)


def exchange_rates(spark: SparkSession, rates: tuple[tuple[str, str], ...] = USD_RATES) -> DataFrame:
    """The silver exchange-rate table: one row per currency code with its USD rate."""
    from decimal import Decimal

    return spark.createDataFrame([(c, Decimal(r)) for c, r in rates], RATES_SCHEMA)


def rate_lookup(rates: DataFrame, currency_col: str, rate_col: str) -> DataFrame:
    """Rates renamed for a join on ``currency_col``, marked for broadcast.

    The rate table holds one row per currency code, a few dozen at most, so it is
    always broadcast and the fact side is never shuffled for the lookup.
    """
    return F.broadcast(
        rates.select(
            F.upper(F.trim(F.col("currency"))).alias(currency_col),
            F.col("usd_conversion_rate").cast(RATE_TYPE).alias(rate_col),
        )
    )


def with_rate(df: DataFrame, rates: DataFrame, currency: str | Column, rate_col: str) -> DataFrame:
    """Add ``rate_col``: the USD rate of the normalised ``currency`` (NULL when unknown)."""
    key = f"_{rate_col}_ccy"
    ccy = F.col(currency) if isinstance(currency, str) else currency
    return (
        df.withColumn(key, F.upper(F.trim(ccy)))
        .join(rate_lookup(rates, key, rate_col), key, "left")
        .drop(key)
    )
