"""Exact global ranks without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_strictly_worse(df: DataFrame, value_col: str, out_col: str, worse: str) -> DataFrame:
    """Add ``out_col``: how many rows have a strictly worse ``value_col`` ("lower" or "higher").

    Rows are first reduced to one row per distinct value with its count, so a value
    shared by many rows is one row.  The distinct values are range-partitioned and
    checkpointed, each range partition's total is turned into an offset over the
    (few) partitions, and a window inside each partition adds the counts before
    each value.  The result is joined back to the rows on the value.  ``n``, the
    number of ranked rows, is added as well.
    """
    if worse not in ("lower", "higher"):
        raise ValueError("worse must be 'lower' or 'higher'")
    v = F.col(value_col)
    order = v.asc() if worse == "lower" else v.desc()
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = counts.repartitionByRange(order).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_part").agg(F.sum("_cnt").alias("_ptotal"))
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_ptotal").over(before_part), F.lit(0)).alias("_offset"),
        F.sum("_ptotal").over(Window.partitionBy()).alias("_n"),
    )
    before_value = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below = (
        ranged.withColumn("_within", F.coalesce(F.sum("_cnt").over(before_value), F.lit(0)))
        # one row per partition of the range split: its size is bounded by the partition count
        .join(F.broadcast(offsets), "_part")
        .select(value_col, (F.col("_offset") + F.col("_within")).alias(out_col), F.col("_n").alias(f"{out_col}_n"))
    )
    return df.join(below, df[value_col].eqNullSafe(below[value_col])).drop(below[value_col])
