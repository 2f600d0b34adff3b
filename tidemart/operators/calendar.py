"""Calendar generation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_spine(df: DataFrame, date_col: str, out_col: str = "date_key") -> DataFrame:
    """Every calendar day from the smallest to the largest ``date_col``, inclusive.

    NULL dates are ignored; an input without dates gives no rows.  The span is
    reduced to one (min, max) row by a global aggregate with partial aggregation
    in every task, then expanded with ``sequence``.  The output is one row per day
    of the span, independent of the data volume.
    """
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("interval 1 day"))).alias(out_col)
    )
