"""Incremental maintenance of silver and gold tables, and the partitioned line fact.

Each run reads only raw loads after the stored high-water ingestion_ts (a filter that
reaches the Parquet scan) and keeps, per key, the winning raw row.  What then differs from
the last run decides which keys of the silver tables are cleaned again, and what differs
there decides which gold rows are built again: a late customer clears an order's orphan
flag, a new product price reaches every line sold of it.

Every table remembers which versions of its inputs it was built from.  A run that stops
between two tables leaves the later ones behind, and the next run carries on from there.
"""

from __future__ import annotations

import contextlib
import datetime
import functools
import json
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.dates import utc_date
from tidemart.functions.parsing import parse_timestamp
from tidemart.operators.dedup import keep_latest, repeated_keys
from tidemart.operators.parted import PartedTable
from tidemart.operators.relations import BROADCAST_ROWS, broadcast_few, missing_parents
from tidemart.plans import gold as gold_plan
from tidemart.plans import silver as silver_plan
from tidemart.plans.pipeline import BROADCAST_CODES
from tidemart.plans.quality import GOLD_TABLES
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import COMPRESSION, TableStore, set_aside

#: Silver tables in refresh order, parents before children: (foreign key, parent, orphan flag).
PARENTS: dict[str, list[tuple[str, str, str]]] = {
    "customers": [],
    "products": [],
    "orders": [("customer_id", "customers", "is_customer_orphaned")],
    "order_items": [("order_id", "orders", "is_order_orphaned"), ("product_id", "products", "is_product_orphaned")],
    "payments": [("order_id", "orders", "is_order_orphaned")],
    "shipments": [("order_id", "orders", "is_order_orphaned")],
}
SILVER_ORDER = tuple(PARENTS)


def winner_order(feed_name: str) -> list[Column]:
    """The order that picks a key's surviving raw row, as in the silver cleansing."""
    feed = FEEDS[feed_name]
    order = []
    if feed.business_time is not None:
        order.append(parse_timestamp(feed.business_time).desc_nulls_last())
    order.append(F.col("ingestion_ts").desc_nulls_last())
    return order


def _table(store: TableStore, layer: str, name: str, key: str) -> PartedTable:
    return PartedTable(store.spark, os.path.join(store.root, "parted", layer, name), key)


def raw_state(store: TableStore, feed_name: str) -> PartedTable:
    """The winning raw row of every key, by month of loading."""
    return _table(store, "raw", feed_name, FEEDS[feed_name].key)


def silver_table(store: TableStore, name: str) -> PartedTable:
    """A silver table that is kept up to date key by key, by month of loading."""
    return _table(store, "silver", name, FEEDS[name].key)


def gold_table(store: TableStore, name: str) -> PartedTable:
    """A gold table that is kept up to date key by key, facts by month of their date."""
    return _table(store, "gold", name, GOLD_KEYS[name])


def _month() -> Column:
    """The month in which a raw row was loaded."""
    return F.date_format(utc_date("ingestion_ts"), "yyyy-MM")


def merge_new_loads(store: TableStore, raw: DataFrame, feed_name: str, until=None) -> None:
    """Merge raw loads after the state's high-water mark (up to ``until``) into its state.

    A run that finds no new load writes nothing, except the first, which leaves an empty state.
    """
    feed, state = FEEDS[feed_name], raw_state(store, feed_name)
    new, mark = raw.where(F.col(feed.key).isNotNull()), state.source()
    loaded = F.unix_micros("ingestion_ts")
    if mark is not None:
        new = new.where(F.col("ingestion_ts") > F.timestamp_micros(F.lit(int(mark))))
    if until is not None:
        new = new.where(F.col("ingestion_ts") <= F.lit(until))
    high = new.agg(F.max(loaded)).first()[0]
    if high is None and mark is not None:
        return
    contenders = new.withColumn("_stored", F.lit(0))
    if mark is not None:
        contenders = contenders.unionByName(state.current().withColumn("_stored", F.lit(1)))
    with set_aside(repeated_keys(contenders, feed.key), state.root) as repeated:
        few = repeated if repeated.count() <= BROADCAST_CODES else None
        changed = keep_latest(contenders, feed.key, winner_order(feed_name), few).where("_stored = 0")
        state.update(changed, None, _month(), str(high or 0), few)


def _versions(tables: dict[str, PartedTable]) -> str:
    return json.dumps({name: table.version() for name, table in tables.items()}, sort_keys=True)


def _seen(table: PartedTable) -> dict[str, int]:
    """The versions of its inputs that the table was last built from."""
    return json.loads(table.source() or "{}")


def _either(frames: list[DataFrame], key: str) -> DataFrame:
    """All keys in any of the frames."""
    return functools.reduce(DataFrame.unionAll, [f.toDF(key) for f in frames]).where(F.col(key).isNotNull()).distinct()


def refresh_silver_table(store: TableStore, name: str, load_ts: datetime.datetime) -> None:
    """Clean the keys whose raw row changed, and orphans whose parent has arrived since."""
    key, silver = FEEDS[name].key, silver_table(store, name)
    states = {n: raw_state(store, n) for n in (name, *(parent for _, parent, _ in PARENTS[name]))}
    seen = _seen(silver)
    if _versions(states) == silver.source():
        return
    raw = {n: state.current() for n, state in states.items()}
    rows, missing = raw[name], {}
    with contextlib.ExitStack() as aside:
        if seen:  # the first time, every key is new
            arrived = {n: F.coalesce(F.col("ingestion_ts") > F.timestamp_micros(F.lit(int(state.source(seen[n])))), F.lit(False)) for n, state in states.items()}
            rows = raw[name].where(arrived[name])
            found = [
                silver.current().where(orphaned).join(raw[parent].where(arrived[parent]).select(reference), reference, "left_semi").select(key)
                for reference, parent, orphaned in PARENTS[name]
            ]
            if found:
                keys = aside.enter_context(set_aside(_either(found, key), silver.root))
                rows = rows.unionByName(raw[name].where(~arrived[name]).join(broadcast_few(keys), key, "left_semi"))
        for reference, parent, _ in PARENTS[name]:
            without = aside.enter_context(set_aside(missing_parents(rows, raw[parent], reference), silver.root))
            if without.count() <= BROADCAST_ROWS:
                missing[reference] = without
        known = {"missing": missing} if PARENTS[name] else {}
        none_repeated = store.spark.range(0).select(F.col("id").alias("_code")).where(F.lit(False))
        clean = silver_plan.SILVER_BUILDERS[name](raw | {name: rows.withColumn("_month", _month())}, load_ts, repeated=none_repeated, carry=["_month"], **known)
        in_place = len(missing) == len(PARENTS[name])
        silver.update(clean, None, F.col("_month"), _versions(states), gathered=in_place)


def incremental_silver_refresh(raw: dict[str, DataFrame], store: TableStore, until=None, tables: tuple[str, ...] = SILVER_ORDER) -> dict[str, DataFrame]:
    """Bring the silver tables up to date with the raw loads up to ``until``; returns them.

    Repeating a run, or running again after a stop, gives the same tables.
    """
    now = datetime.datetime.now(datetime.timezone.utc)
    for name in tables:
        merge_new_loads(store, raw[name], name, until)
    for name in tables:
        refresh_silver_table(store, name, now)
    return {name: silver_table(store, name).current() for name in tables}


GOLD_KEYS = {
    "dim_date": "date_key",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "fact_orders": "order_id",
    "fact_order_items": "order_item_id",
    "fact_payments": "payment_id",
    "fact_shipments": "shipment_id",
}
#: The date by whose month a fact's rows are stored; dimensions are one part.
_DATES = {"fact_orders": "order_date_key", "fact_order_items": "order_date_key", "fact_payments": "payment_date_key", "fact_shipments": "shipment_date_key"}
#: The silver tables that each gold table is built from, its own first.
_INPUTS = {
    "dim_customer": ("customers",),
    "dim_product": ("products",),
    "fact_orders": ("orders", "order_items", "products", "payments", "shipments"),
    "fact_order_items": ("order_items", "orders", "products"),
    "fact_payments": ("payments", "orders"),
    "fact_shipments": ("shipments", "orders"),
}


def _values(changes: DataFrame, column: str) -> DataFrame:
    """The column's values in changed rows, before and after."""
    return changes.select(F.explode(F.array(f"before.{column}", f"after.{column}")))


def _affected(name: str, silver: dict[str, DataFrame], changes: dict[str, DataFrame]) -> DataFrame:
    """Keys of the gold rows that the changes reach."""
    key, own = GOLD_KEYS[name], _INPUTS[name][0]
    found = [changes[own].select(FEEDS[own].key)]
    if name == "fact_orders":
        found += [_values(changes[child], "order_id") for child in ("order_items", "payments", "shipments")]
        found.append(silver["order_items"].join(changes["products"], "product_id", "left_semi").select("order_id"))
    else:
        found += [silver[own].join(changes[parent], FEEDS[parent].key, "left_semi").select(key) for parent in _INPUTS[name][1:]]
    return _either(found, key)


def refresh_gold_table(store: TableStore, name: str, rates: DataFrame, load_ts: datetime.datetime) -> None:
    """Build the gold rows again that changed silver rows reach; rows that no longer qualify go."""
    key, gold = GOLD_KEYS[name], gold_table(store, name)
    inputs = {n: silver_table(store, n) for n in _INPUTS[name]}
    if _versions(inputs) == gold.source():
        return
    seen, silver, keys = _seen(gold), {n: table.current() for n, table in inputs.items()}, None
    month = F.coalesce(F.date_format(_DATES[name], "yyyy-MM"), F.lit("undated")) if name in _DATES else F.lit("all")
    with contextlib.ExitStack() as aside:
        if seen:  # the first time, every row is built
            affected = _affected(name, silver, {n: table.changes(seen[n]) for n, table in inputs.items()})
            keys = aside.enter_context(set_aside(affected, gold.root))
            silver = {n: rows.join(keys, key, "left_semi") if key in rows.columns else rows for n, rows in silver.items()}
        gold.update(gold_plan.GOLD_BUILDERS[name](silver, rates, load_ts), keys, month, _versions(inputs))


def refresh_calendar(store: TableStore) -> None:
    """Write the calendar again if the span of order dates has moved."""
    gold, orders = gold_table(store, "dim_date"), silver_table(store, "orders")
    span = orders.current().agg(F.min("order_date_key").cast("string"), F.max("order_date_key").cast("string")).first()
    source = json.dumps(list(span))
    if source != gold.source():
        days = gold_plan.dim_date(orders.current())
        keys = days.select("date_key")
        gold.update(days, keys if gold.source() is None else _either([keys, gold.current().select("date_key")], "date_key"), F.lit("all"), source)


def incremental_gold_refresh(raw: dict[str, DataFrame], rates: DataFrame, store: TableStore, until=None) -> dict[str, DataFrame]:
    """Bring silver and then gold up to date with the raw loads up to ``until``; returns the gold tables.

    Every table then equals one built from all those loads, apart from load times.  Without
    new loads nothing is written.
    """
    incremental_silver_refresh(raw, store, until)
    now = datetime.datetime.now(datetime.timezone.utc)
    refresh_calendar(store)
    for name in _INPUTS:
        refresh_gold_table(store, name, rates, now)
    return {name: gold_table(store, name).current() for name in GOLD_TABLES}


def orders_merge(raw: dict[str, DataFrame], store: TableStore, until=None) -> DataFrame:
    """Upsert new raw order loads into the silver orders; returns them.

    Orphan flags are taken against the customers loaded by then.
    """
    return incremental_silver_refresh(raw, store, until, ("customers", "orders"))["orders"]


def changed_partitions(new: DataFrame, stored: DataFrame | None, part_col: str) -> list:
    """Partition values whose rows differ between ``new`` and ``stored`` (by a row fingerprint).

    The fingerprint is the row count and the sum of a 64-bit hash of every row per
    partition value, one small row per partition, so only that summary reaches the
    driver.
    """
    def summary(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns]
        return df.groupBy(part_col).agg(
            F.count(F.lit(1)).alias("_n"), F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).alias("_h")
        )

    s_new = summary(new)
    if stored is None:
        return [r[0] for r in s_new.select(part_col).collect()]
    s_old = summary(stored.select(*new.columns))
    diff = s_new.join(s_old, s_new[part_col].eqNullSafe(s_old[part_col]), "full_outer").where(
        ~(s_new["_n"].eqNullSafe(s_old["_n"]) & s_new["_h"].eqNullSafe(s_old["_h"]))
    )
    return [r[0] for r in diff.select(F.coalesce(s_new[part_col], s_old[part_col])).collect()]


#: A month's lines are dealt to so many tasks, each of which writes a file.
FILES_PER_MONTH = 8


def write_fact_by_month(fact_order_items: DataFrame, store: TableStore) -> DataFrame:
    """Store the line fact partitioned by order month, rewriting only months that changed.

    Months are compared by fingerprint; changed months are written with dynamic
    partition overwrite, which leaves every other month's files untouched.  The fact
    is read several times for that, so it is computed once and set aside.
    Returns rows and USD revenue per stored month.
    """
    dated = fact_order_items.drop("gold_load_timestamp").withColumn("order_month", F.trunc("order_date_key", "month"))
    with set_aside(dated, store.root) as fact:
        return _write_changed_months(fact, store)


def _write_changed_months(fact: DataFrame, store: TableStore) -> DataFrame:
    path = store.path("gold", "fact_order_items_by_month")
    exists = store.folder_exists("gold", "fact_order_items_by_month")
    stored = store.spark.read.schema(fact.schema).parquet(path) if exists else None
    months = changed_partitions(fact, stored, "order_month")
    if months:
        has_null = any(m is None for m in months)
        named = [m for m in months if m is not None]
        cond = F.col("order_month").isin(named) if named else F.lit(False)
        if has_null:
            cond = cond | F.col("order_month").isNull()
        (
            fact.where(cond)
            .repartition("order_month", F.pmod(F.xxhash64("order_item_id"), F.lit(FILES_PER_MONTH)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy("order_month")
            .parquet(path)
        )
        # A month without rows writes nothing above, so its old files are overwritten by an empty one.
        left = {r.order_month for r in fact.where(cond).select("order_month").distinct().collect()}
        for month in set(months) - left:
            folder = os.path.join(path, f"order_month={month or '__HIVE_DEFAULT_PARTITION__'}")
            fact.drop("order_month").limit(0).write.mode("overwrite").parquet(folder)
    result = store.spark.read.schema(fact.schema).parquet(path)
    return result.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("revenue_usd").cast("decimal(38,6)").alias("revenue_usd")
    )
