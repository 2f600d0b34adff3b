"""A SparkSession configured for the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "tidemart", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with adaptive execution and a UTC session clock.

    Adaptive query execution coalesces small shuffle partitions, turns joins whose
    measured side is small into broadcast joins and splits skewed partitions, which
    the orphan and fact joins rely on when one key holds a large share of rows.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()
