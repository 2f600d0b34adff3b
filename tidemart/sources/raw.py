"""Reading the raw (bronze) tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators.relations import catalogue
from tidemart.sources.schemas import FEEDS


def read_raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read one raw feed stored as ``raw_<feed>.parquet`` under ``data_dir``.

    The feed's layout is known, so it is given to the reader instead of being
    inferred from file footers.
    """
    return spark.read.schema(FEEDS[feed].raw_schema).parquet(os.path.join(data_dir, FEEDS[feed].table + ".parquet"))


def read_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dated exchange rates, which aren't one of the shop's own feeds."""
    layout = "currency string, rate_date string, usd_rate string, ingestion_ts timestamp"
    return spark.read.schema(layout).parquet(os.path.join(data_dir, "raw_exchange_rates.parquet"))


class LazyTables(dict):
    """A mapping that builds each table the first time it is asked for."""

    def __init__(self, build):
        super().__init__()
        self._build = build

    def __missing__(self, name: str) -> DataFrame:
        value = self._build(name)
        self[name] = value
        return value


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six raw feeds, keyed by feed name (customers, products, ...), read on first use."""
    def build(name: str) -> DataFrame:
        if name not in FEEDS:
            raise KeyError(name)
        table = read_raw(spark, data_dir, name)
        return catalogue(table) if name == "products" else table

    return LazyTables(build)
