"""Parsing of raw text into typed values.

Raw feeds carry every value as text.  Each parser accepts exactly one textual form
and yields NULL for anything else, so a malformed value is flagged downstream
instead of failing the whole job.  The checks are regular expressions followed by
``try_cast``; both run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.columns import col_of

# Money: optional minus, digits, optionally a point with one or two digits.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Quantity: a whole number, optionally written with a zero fraction such as "2.0".
QUANTITY_PATTERN = r"^-?[0-9]+(\.0+)?\z"
# Business times: 'yyyy-MM-dd HH:mm:ss' and nothing else.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MONEY_TYPE = "decimal(10,2)"


def parse_money(c: Column | str) -> Column:
    """Money text as decimal(10,2); NULL for other text such as 'N/A', '12,99', '$19.99'."""
    c = col_of(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(MONEY_TYPE)).otherwise(
        F.lit(None).cast(MONEY_TYPE)
    )


def parse_quantity(c: Column | str) -> Column:
    """Whole-number text ('3', '-1', '2.0') as int; NULL for anything else."""
    c = col_of(c)
    whole = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(QUANTITY_PATTERN), whole.try_cast("int")).otherwise(
        F.lit(None).cast("int")
    )


def parse_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as timestamp_ntz; NULL when unreadable or not a real time.

    Casting to timestamp_ntz does not depend on the session time zone, so a wall-clock
    time that falls into a daylight-saving gap keeps its value.
    """
    c = col_of(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def parse_flag(c: Column | str, default: bool | None) -> Column:
    """'TRUE' / 'FALSE' in any case, untrimmed; anything else gives ``default``.

    A cast to boolean would also accept 'yes' and '1', which the feeds do not mean
    as flags.
    """
    up = F.upper(col_of(c))
    return (
        F.when(up == "TRUE", F.lit(True))
        .when(up == "FALSE", F.lit(False))
        .otherwise(F.lit(default).cast("boolean"))
    )


def null_below(c: Column, minimum: int = 0, inclusive: bool = True) -> Column:
    """The value when it is at least ``minimum`` (or above it if not inclusive), else NULL."""
    ok = c >= minimum if inclusive else c > minimum
    return F.when(ok, c)


def is_invalid(c: Column, minimum: int = 0, inclusive: bool = True) -> Column:
    """True when the value is NULL or out of range; never NULL."""
    ok = c >= minimum if inclusive else c > minimum
    return F.coalesce(~ok, F.lit(True))


def line_total(quantity: Column, price: Column, type_name: str = "decimal(21,2)") -> Column:
    """quantity x price when the quantity is above 0 and the price at least 0, else NULL."""
    return F.when((quantity > 0) & (price >= 0), quantity * price).cast(type_name)


def status_flag(status: Column, values: tuple[str, ...]) -> Column:
    """True when a normalised status is one of ``values``; NULL gives false."""
    return F.coalesce(status.isin(*values), F.lit(False))


def mask_by_status(value: Column, status: Column, values: tuple[str, ...]) -> Column:
    """The value, or NULL when the status is one of ``values``."""
    return F.when(~status_flag(status, values), value)
