"""Joins between child and parent tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table of up to so many rows, a few hundred megabytes, is sent to every task.
BROADCAST_ROWS = 3_000_000


def broadcast_few(stored: DataFrame) -> DataFrame:
    """Stored rows, marked so that what they are joined with isn't shuffled if they are few."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def catalogue(products: DataFrame) -> DataFrame:
    """A stored table of products, which order lines meet without being shuffled if it is small."""
    return broadcast_few(products)


def flag_orphans(
    child: DataFrame,
    parent: DataFrame,
    foreign_key: str,
    parent_key: str,
    flag: str,
    salt_by: str | None = None,
) -> DataFrame:
    """Keep every child row and add ``flag``: true when ``foreign_key`` names no parent.

    Keys are compared as exact text; a NULL foreign key is always an orphan.  The
    parent side is reduced to its distinct keys.  Rows with a NULL foreign key are dealt
    out by ``salt_by`` (the child's own key) so that, at scale, a feed where many rows
    lack the reference does not send them all to one task.
    """
    marker = f"_{flag}_parent"
    parents = parent.select(F.col(parent_key).alias(marker)).where(F.col(marker).isNotNull()).distinct()
    reference = F.col(foreign_key) if salt_by is None else F.coalesce(foreign_key, salt_by)
    joined = child.join(parents, (reference == F.col(marker)) & F.col(foreign_key).isNotNull(), "left")
    return joined.withColumn(flag, F.col(marker).isNull()).drop(marker)


def missing_parents(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` in ``child`` that ``parent`` lacks, NULL aside."""
    return child.select(key).where(F.col(key).isNotNull()).distinct().join(parent.select(key), key, "left_anti")


def flag_missing(child: DataFrame, missing: DataFrame, key: str, flag: str) -> DataFrame:
    """As ``flag_orphans``, from the ``missing_parents``: they are sent to the child rows, which stay in place."""
    marker = f"_{flag}_missing"
    joined = child.join(F.broadcast(missing.select(F.col(key).alias(marker))), F.col(key) == F.col(marker), "left")
    return joined.withColumn(flag, F.col(key).isNull() | F.col(marker).isNotNull()).drop(marker)


def quality_gate(df: DataFrame, flags: list[str]) -> DataFrame:
    """Rows whose named boolean flags are all false."""
    ok = None
    for f in flags:
        ok = ~F.col(f) if ok is None else ok & ~F.col(f)
    return df.where(ok)
