"""Aggregate expressions with exact decimal rounding.

Percentages are computed in decimal arithmetic and rounded half away from zero, so
a value such as 12.345 always reports as 12.35 no matter how many rows fed it.
Means are a double division of an exact sum by a count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.columns import col_of


def count_true(c: Column | str) -> Column:
    """Rows where the boolean is true (NULL and false do not count)."""
    return F.count_if(F.coalesce(col_of(c), F.lit(False)))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """round(100 * part / whole, places) with halves away from zero; NULL if whole is 0."""
    num = part.cast("decimal(20,0)") * F.lit(100)
    den = F.nullif(whole.cast("decimal(20,0)"), F.lit(0))
    return F.round(num / den, places)


def ratio_percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """round(100 * numerator / denominator, places) for decimal sums; NULL on 0 or NULL.

    Division of wide decimals keeps only six places, so the quotient is made whole with
    its last wanted place as unit and rounded once, halves away from zero.
    """
    scaled = F.abs(numerator.cast("decimal(28,6)")) * F.lit(2 * 10 ** (places + 2))
    den = F.nullif(F.abs(denominator.cast("decimal(28,6)")), F.lit(0).cast("decimal(28,6)"))
    units = F.call_function("div", scaled + den, den * F.lit(2)).cast("decimal(19,0)")
    signed = F.when((numerator < 0) != (denominator < 0), -units).otherwise(units)
    return F.round(signed / F.lit(10**places), places)


def mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double: exact sum divided by count."""
    c = col_of(c)
    return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))
