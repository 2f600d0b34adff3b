"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every linked node with the smallest node that it can reach.

    Each round links a node's larger neighbours to its smallest one, then its smaller
    ones too, which shortens paths by a large factor: a chain of n nodes takes about
    log n rounds. A node with very many links costs one row per link, never a pair of
    neighbours. Links with a null end are ignored, and nodes without links are left out.
    """
    ends = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    now = ends.where(links[left].isNotNull() & links[right].isNotNull() & (F.col("high") != F.col("low"))).distinct().checkpoint()
    before = None
    while before != (state := now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()):
        before = state
        both = now.unionAll(now.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = both.join(smallest, "node").where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
        root = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(root, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        now = small.unionAll(root.toDF("high", "low")).distinct().checkpoint()
    return now.toDF("node", "component")
