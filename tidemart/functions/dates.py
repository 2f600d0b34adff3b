"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.columns import col_of

MICROS_PER_DAY = 86_400_000_000


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed; 23:00 to 01:00 is 1)."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start)))


def utc_date(instant: Column | str) -> Column:
    """Calendar date in UTC of a timestamp (instant) column, whatever the session zone."""
    days = F.floor(F.unix_micros(col_of(instant)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant as a timestamp_ntz holding its UTC wall-clock time."""
    return F.convert_timezone(None, F.lit("UTC"), col_of(instant))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date, so weeks spanning New Year stay whole."""
    return F.date_trunc("week", col_of(d)).cast("date")


def day_of_week_sunday0(d: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(col_of(d)) - 1


def month_abbrev(d: Column | str) -> Column:
    """Three-letter English month name ('Jan')."""
    return F.date_format(col_of(d), "MMM")


def day_abbrev(d: Column | str) -> Column:
    """Three-letter English day name ('Mon')."""
    return F.date_format(col_of(d), "EEE")
