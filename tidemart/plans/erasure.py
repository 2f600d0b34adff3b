"""Erasing customers' personal data from the warehouse.

Requests are kept in a table of their own, which holds ids only.  Erasing applies all of
them again, so it also reaches rows that were loaded later, and a run that was stopped is
finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.sources.store import TableStore

PERSONAL_COLUMNS = ("first_name", "last_name", "full_name", "email", "phone")
#: Stored tables with personal data, the raw one first, so that later refreshes find nothing to bring back.
PERSONAL_TABLES = (("bronze", "raw_customers"), ("silver", "customers"), ("gold", "dim_customer"), ("gold", "customer_history"))


def _without_values(table: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table without personal values in rows of the given customers, and the columns that say which rows those are."""
    marked = table.join(ids.withColumn("_asked", F.lit(True)), "customer_id", "left")
    asked = F.coalesce("_asked", F.lit(False))
    kept = [F.when(~asked, F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in table.columns]
    held = F.coalesce(*(F.col(c).cast("string") for c in PERSONAL_COLUMNS if c in table.columns)).isNotNull()
    return marked.select(*kept), marked.where(asked).select("customer_id", held.alias("held"))


def erase_customers(store: TableStore, requests: DataFrame | None = None) -> DataFrame:
    """Null the names, addresses and phone numbers of all customers who have asked for it, in every table of the store.

    ``requests`` adds ids to those already stored.  A table is written again only if it still
    holds a value to erase.  Older versions are deleted if this store object wrote them; if
    others remain, everything else is finished first, and then an error names their folders,
    which have to be deleted by whoever keeps them.  Returns, per table, the customers and rows
    that are without personal data now.  Rows without an id belong to nobody and stay.
    """
    if requests is not None:
        known = store.read("audit", "erasure_requests") if store.exists("audit", "erasure_requests") else requests.limit(0)
        asked = known.select("customer_id").union(requests.select("customer_id")).where("customer_id IS NOT NULL").distinct()
        store.replace("audit", "erasure_requests", asked)
    ids = store.read("audit", "erasure_requests")
    counts, left = [], []
    for layer, name in PERSONAL_TABLES:
        if not store.exists(layer, name):
            continue
        erased, rows = _without_values(store.read(layer, name), ids)
        customers, number, held = rows.agg(F.count_distinct("customer_id"), F.count(F.lit(1)), F.count_if("held")).first()
        if held:
            store.replace(layer, name, erased)
        left += store.drop_old_versions(layer, name)
        counts.append((name, customers, number))
    if left:
        raise RuntimeError(f"older versions may still hold erased values; delete {', '.join(left)}")
    return store.spark.createDataFrame(counts, "table_name string, customers_erased long, rows_erased long")
