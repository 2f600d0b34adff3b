"""The warehouse refresh: raw feeds to silver, gold and marts.

Each stage writes its tables in dependency order and reads them back before the
next table uses them, so every stored table is computed once, children see the
parents written in the same run, and a lost executor only recomputes work since
the last written table.  Every table is fully replaced, which makes a rerun after
a failure give the same contents as one clean run.
"""

from __future__ import annotations

import datetime
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.currency import exchange_rates
from tidemart.operators.dedup import repeated_keys
from tidemart.operators.relations import BROADCAST_ROWS, catalogue, missing_parents
from tidemart.plans import gold as gold_plan
from tidemart.plans import marts as mart_plan
from tidemart.plans import quality as quality_plan
from tidemart.plans import silver as silver_plan
from tidemart.sources.csv_ingest import bronze_load, reset_raw_tables
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore, set_aside

# Up to so many codes of repeated keys, some 300 megabytes, are sent to every task.
BROADCAST_CODES = 10_000_000
# From so many raw orders on, silver tables are clustered by order; smaller ones are shuffled faster than clustered.
CLUSTERED_ORDERS = 500_000

SILVER_OUTPUTS = ("customers", "products", "orders", "order_items", "payments", "shipments", "exchange_rates")


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def _counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    return quality_plan.table_counts(tables, name_col)


def read_silver(store: TableStore) -> dict[str, DataFrame]:
    silver = {name: store.read("silver", name) for name in SILVER_OUTPUTS}
    return silver | {"products": catalogue(silver["products"])}


def _store_orders(raw: DataFrame, customers: DataFrame, store: TableStore, ts, cluster_by: str | None) -> DataFrame:
    """Replace the silver orders; clustered ones stay where their cleansing has dealt them unless many customers are missing."""
    if cluster_by is None:
        return store.replace("silver", "orders", silver_plan.clean_orders(raw, customers, ts))
    with set_aside(missing_parents(raw, customers, "customer_id"), store.root) as missing:
        if missing.count() <= BROADCAST_ROWS:
            orders = silver_plan.clean_orders(raw, customers, ts, missing={"customer_id": missing})
        else:
            orders = silver_plan.clean_orders(raw, customers, ts).repartition(cluster_by)
        return store.replace("silver", "orders", orders, cluster_by)


def _store_child(name: str, raw: DataFrame, clean: Callable[..., DataFrame], store: TableStore, cluster_by: str | None) -> DataFrame:
    """Replace a silver table whose rows belong to orders; of large ones, only rows with repeated keys are shuffled to clean them."""
    if cluster_by is None:
        return store.replace("silver", name, clean())
    with set_aside(repeated_keys(raw, FEEDS[name].key), store.root) as repeated:
        few = repeated.count() <= BROADCAST_CODES
        return store.replace("silver", name, clean(repeated if few else None), cluster_by)


def silver_refresh(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, load_ts=None) -> DataFrame:
    """Replace the seven silver tables, parents first, then store the silver quality report.

    Returns one row per silver table with its row count.
    """
    ts = load_ts or _now()
    out: dict[str, DataFrame] = {}
    out["customers"] = store.replace("silver", "customers", silver_plan.clean_customers(raw["customers"], ts))
    out["products"] = catalogue(store.replace("silver", "products", silver_plan.clean_products(raw["products"], ts)))
    by = "order_id" if raw["orders"].count() >= CLUSTERED_ORDERS else None
    out["orders"] = _store_orders(raw["orders"], out["customers"], store, ts, by)
    children = {
        "order_items": functools.partial(silver_plan.clean_order_items, raw["order_items"], out["orders"], out["products"], ts),
        "payments": functools.partial(silver_plan.clean_payments, raw["payments"], out["orders"], ts),
        "shipments": functools.partial(silver_plan.clean_shipments, raw["shipments"], out["orders"], ts),
    }
    for name, clean in children.items():
        out[name] = _store_child(name, raw[name], clean, store, by)
    out["exchange_rates"] = store.replace("silver", "exchange_rates", exchange_rates(spark))
    report = quality_plan.quality_figures(out).withColumn("run_ts", F.lit(ts).cast("timestamp"))
    store.replace("audit", "silver_quality_report", report)
    return _counts(out)


def gold_refresh(store: TableStore, load_ts=None) -> DataFrame:
    """Replace the seven gold tables from the stored silver tables; one row count per table."""
    ts = load_ts or _now()
    silver = read_silver(store)
    built = gold_plan.build_gold(silver, silver["exchange_rates"], ts)
    out = {name: store.replace("gold", name, built[name]) for name in quality_plan.GOLD_TABLES}
    return _counts(out)


def publish_mart(store: TableStore, name: str) -> DataFrame:
    """Define a report as a catalog view over the stored gold tables.

    It is computed when read, in whichever session, from what gold holds then.
    """
    tables = mart_plan.gold_tables_of(name)
    for table in tables:
        store.read("gold", table)
    query = mart_plan.MARTS[name].format(**{table: store.table_name("gold", table) for table in tables})
    return store.spark.table(store.define_view(name, query))


def mart_publish(store: TableStore) -> DataFrame:
    """Publish the mart views and count the rows each returns now."""
    return _counts({name: publish_mart(store, name) for name in mart_plan.MARTS}, "view_name")


LAYERS = ("silver", "gold", "mart")


def full_refresh(
    spark: SparkSession,
    raw: dict[str, DataFrame] | None,
    store: TableStore,
    layers: tuple[str, ...] = LAYERS,
) -> DataFrame:
    """Run silver, gold and mart in order; a failing stage raises and later stages do not run.

    ``layers`` rebuilds a subset, each from the stored layer below it.
    """
    results = []
    if "silver" in layers:
        if raw is None:
            raise ValueError("a silver rebuild needs the raw tables")
        results.append(silver_refresh(spark, raw, store).withColumn("layer", F.lit("silver")))
    if "gold" in layers:
        results.append(gold_refresh(store).withColumn("layer", F.lit("gold")))
    if "mart" in layers:
        results.append(mart_publish(store).withColumnRenamed("view_name", "table_name").withColumn("layer", F.lit("mart")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("layer", "table_name", "row_count")


def build_from_csv(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """The whole warehouse from one folder of CSV files: raw, silver and gold tables and the report views.

    The raw tables are created anew and each file is loaded once, so building again from the
    same folder leaves the same contents.  Any failure stops the run before the next layer.
    Returns one row per table and view with its rows.
    """
    reset_raw_tables(spark, store)
    bronze_load(spark, folder, store)
    raw = {name: store.read("bronze", feed.table) for name, feed in FEEDS.items()}
    loaded = _counts({FEEDS[name].table: rows for name, rows in raw.items()}).select(F.lit("bronze").alias("layer"), "table_name", "row_count")
    return loaded.unionByName(full_refresh(spark, raw, store))
