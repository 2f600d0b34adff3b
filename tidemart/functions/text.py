"""Text standardisation rules shared by every feed.

Spark's ``trim`` removes ASCII spaces only, which is what the feeds need: codes are
padded with spaces, never with tabs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.columns import col_of


def code(c: Column | str) -> Column:
    """Normalise a code such as a status or currency: trimmed and upper-cased."""
    return F.upper(F.trim(col_of(c)))


def lower_trim(c: Column | str) -> Column:
    """Trimmed and lower-cased, e.g. an email address (Unicode-aware)."""
    return F.lower(F.trim(col_of(c)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space and trimmed; NULL if either part is NULL."""
    return F.trim(F.concat(col_of(first), F.lit(" "), col_of(last)))


def default_if_blank(c: Column | str, default: str) -> Column:
    """Trimmed text, or ``default`` when the value is NULL or empty after trimming."""
    return F.coalesce(F.nullif(F.trim(col_of(c)), F.lit("")), F.lit(default))


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or only spaces; never NULL."""
    return F.coalesce(F.trim(col_of(c)) == F.lit(""), F.lit(True))
