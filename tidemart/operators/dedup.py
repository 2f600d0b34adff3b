"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Codes of the keys that more than one row has; a few others may share a code with them."""
    return df.where(F.col(key).isNotNull()).groupBy(F.xxhash64(key).alias("_code")).count().where("count > 1").select("_code")


def keep_latest(df: DataFrame, key: str, order_by: Sequence[Column], repeated: DataFrame | None = None) -> DataFrame:
    """One row per ``key``: the first row under ``order_by`` (give descending orders).

    The remaining columns are appended to the order, descending with NULLs last,
    so the survivor is the same under any partitioning or row order.  Spark turns
    ``row_number() == 1`` into a ``WindowGroupLimit`` on both sides of the shuffle,
    so repeated keys are thinned before they are exchanged: a key re-sent millions
    of times sends at most one row per map task to its reducer.

    If the ``repeated_keys`` are few and given, only their rows are shuffled.
    """
    if repeated is not None:
        coded, codes = F.xxhash64(key) == F.col("_code"), F.broadcast(repeated)
        return df.join(codes, coded, "left_anti").unionByName(keep_latest(df.join(codes, coded, "left_semi"), key, order_by))
    tie_break = [F.col(c).desc_nulls_last() for c in df.columns if c != key]
    w = Window.partitionBy(key).orderBy(*order_by, *tie_break)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def drop_null_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not NULL; blank keys are kept, keys are compared as exact text."""
    return df.where(F.col(key).isNotNull())
