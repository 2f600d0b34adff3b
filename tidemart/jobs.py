"""Runnable jobs: each takes a SparkSession and the folder of raw feed tables.

A job reads the six ``raw_<feed>.parquet`` tables of ``data_dir``, builds the
layers it needs as one lazy plan and returns its result as a DataFrame.  Jobs whose
purpose is to store a table write it to the warehouse store in the shared folder
and return the stored table; marts are published as views computed on read.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.currency import exchange_rates
from tidemart.plans import audits, customers, dated_rates, estimates, history, incremental, models, pipeline
from tidemart.plans import gold as gold_plan
from tidemart.plans import marts as mart_plan
from tidemart.plans import quality as quality_plan
from tidemart.plans import reports, restatements, sequences, timelines
from tidemart.plans.silver import SILVER_BUILDERS
from tidemart.sources.raw import LazyTables, read_raw_rates, read_raw_tables
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore


def silver_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Silver tables over the raw feeds of ``data_dir``, each planned when first used."""
    raw = read_raw_tables(spark, data_dir)
    return LazyTables(lambda name: SILVER_BUILDERS[name](raw, None))


def gold_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Gold tables planned on first use over lazily planned silver tables."""
    silver = silver_frames(spark, data_dir)
    rates = exchange_rates(spark)
    return LazyTables(lambda name: gold_plan.GOLD_BUILDERS[name](silver, rates, None))


def _store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore.for_source(spark, data_dir)


def stored_gold(spark: SparkSession, data_dir: str) -> TableStore:
    """The source's warehouse, refreshed if raw rows have arrived since its gold tables were built.

    Raw tables only grow, so their row counts and last load times tell whether they changed.
    """
    raw, store = read_raw_tables(spark, data_dir), _store(spark, data_dir)
    seen = functools.reduce(DataFrame.unionAll, (
        raw[name].agg(F.lit(name).alias("feed"), F.count(F.lit(1)).alias("row_count"), F.max("ingestion_ts").alias("last_load")) for name in FEEDS
    )).collect()
    if not store.exists("audit", "gold_source") or set(seen) != set(store.read("audit", "gold_source").collect()):
        pipeline.full_refresh(spark, raw, store)
        store.replace("audit", "gold_source", spark.createDataFrame(seen, "feed string, row_count long, last_load timestamp"))
    return store


def mart_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The report views over the stored gold tables."""
    store = stored_gold(spark, data_dir)
    return LazyTables(lambda name: pipeline.publish_mart(store, name))


def _silver_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _store(spark, data_dir).replace("silver", name, silver_frames(spark, data_dir)[name])

    job.__name__ = f"clean_{name}"
    job.__doc__ = f"Clean the raw {name} feed and store it as the silver {name} table."
    return job


clean_customers = _silver_job("customers")
clean_products = _silver_job("products")
clean_orders = _silver_job("orders")
clean_order_items = _silver_job("order_items")
clean_payments = _silver_job("payments")
clean_shipments = _silver_job("shipments")


def _gold_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _store(spark, data_dir).replace("gold", name, gold_frames(spark, data_dir)[name])

    job.__name__ = name
    job.__doc__ = f"Build the gold {name} table from the raw feeds and store it."
    return job


dim_date = _gold_job("dim_date")
dim_customer = _gold_job("dim_customer")
dim_product = _gold_job("dim_product")
fact_orders = _gold_job("fact_orders")
fact_order_items = _gold_job("fact_order_items")
fact_payments = _gold_job("fact_payments")
fact_shipments = _gold_job("fact_shipments")


def _mart_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return mart_frames(spark, data_dir)[name]

    job.__name__ = name
    job.__doc__ = f"Publish the {name} reporting view over the gold tables."
    return job


daily_revenue = _mart_job("daily_revenue")
monthly_revenue = _mart_job("monthly_revenue")
customer_lifetime_value = _mart_job("customer_lifetime_value")
product_performance = _mart_job("product_performance")
category_performance = _mart_job("category_performance")
payment_analysis = _mart_job("payment_analysis")
shipment_performance = _mart_job("shipment_performance")


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue measures per Monday-based week."""
    return mart_plan.weekly_revenue(gold_frames(spark, data_dir)["fact_orders"])


def on_time_delivery(spark: SparkSession, data_dir: str, sla_days: int = 5) -> DataFrame:
    """Per carrier, the share of deliveries within ``sla_days`` days."""
    return mart_plan.on_time_delivery(gold_frames(spark, data_dir)["fact_shipments"], sla_days)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the silver and gold tables and three marts."""
    silver = silver_frames(spark, data_dir)
    rates = exchange_rates(spark)
    gold = LazyTables(lambda name: gold_plan.GOLD_BUILDERS[name](silver, rates, None))
    marts = LazyTables(lambda name: mart_plan.build_mart(name, gold))
    return quality_plan.row_counts(silver, gold, marts)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned silver rows per child table with a PASS/FAIL verdict."""
    return quality_plan.integrity_report(silver_frames(spark, data_dir))


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged data-quality issues in the silver tables."""
    return quality_plan.issue_counts(silver_frames(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver quality score over the six silver tables."""
    return quality_plan.quality_score(silver_frames(spark, data_dir))


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver payment success rate and mean delivery days."""
    return quality_plan.business_metrics(silver_frames(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customers with the highest lifetime revenue."""
    return reports.top_customers(mart_frames(spark, data_dir)["customer_lifetime_value"])


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue trend, newest first."""
    return reports.monthly_trend(mart_frames(spark, data_dir)["monthly_revenue"])


def product_discounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products selling more than ten units, with list price in USD."""
    return reports.product_discounting(mart_frames(spark, data_dir)["product_performance"], exchange_rates(spark))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders, with their lift."""
    return reports.products_bought_together(gold_frames(spark, data_dir)["fact_order_items"])


def sales_by_price_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each product in each period of its list price."""
    prices = history.product_price_history(read_raw_tables(spark, data_dir)["products"])
    return reports.sales_by_price_period(prices, gold_frames(spark, data_dir)["fact_order_items"])


def orders_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact orders per original currency."""
    return reports.orders_by_currency(gold_frames(spark, data_dir)["fact_orders"])


def multi_payment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with several silver payments."""
    return reports.multi_payment_orders(silver_frames(spark, data_dir)["payments"])


def shipment_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver shipments and illogical delivery dates per status."""
    return reports.shipment_date_audit(silver_frames(spark, data_dir)["shipments"])


def payment_method_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment success rate per method."""
    return reports.payment_method_success_rate(gold_frames(spark, data_dir)["fact_payments"])


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals against successful payments."""
    g = gold_frames(spark, data_dir)
    return reports.payment_reconciliation(g["fact_orders"], g["fact_payments"])


# --- audits -----------------------------------------------------------------

def key_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL keys, repeated keys, exact copies and reloaded content per raw feed."""
    return audits.key_duplicate_audit(read_raw_tables(spark, data_dir))


def repeated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads that brought content an earlier load already had, per feed and load time."""
    return audits.repeated_load_audit(read_raw_tables(spark, data_dir))


def orphan_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing parent keys behind orphaned silver rows."""
    return audits.orphan_parent_keys(silver_frames(spark, data_dir))


def unknown_currency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver amounts in currencies without a USD rate."""
    return audits.unknown_currency_audit(silver_frames(spark, data_dir), exchange_rates(spark))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed and days between business date and load date."""
    return audits.late_arrival_report(read_raw_tables(spark, data_dir))


def shipment_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with more than one clean shipment."""
    return audits.shipment_repeat_audit(silver_frames(spark, data_dir)["shipments"])


def gold_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows the gold facts leave out, with reasons; stored as the quarantine table."""
    return _store(spark, data_dir).replace("audit", "gold_rejects", audits.gold_rejects(silver_frames(spark, data_dir)))


def customer_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails shared by several customer ids."""
    return audits.customer_email_duplicates(silver_frames(spark, data_dir)["customers"])


# --- histories --------------------------------------------------------------

def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of customer profiles, stored as a history table."""
    raw = read_raw_tables(spark, data_dir)["customers"]
    return _store(spark, data_dir).replace("gold", "customer_history", history.customer_history_scd2(raw))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and currency periods of each product, stored as a history table."""
    raw = read_raw_tables(spark, data_dir)["products"]
    return _store(spark, data_dir).replace("gold", "product_price_history", history.product_price_history(raw))


def quality_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this run's silver quality figures to the metrics table; return the appended row."""
    return quality_plan.append_quality_metrics(silver_frames(spark, data_dir), _store(spark, data_dir))


# --- refresh pipeline -------------------------------------------------------

def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the seven silver tables; row count per table."""
    return pipeline.silver_refresh(spark, read_raw_tables(spark, data_dir), _store(spark, data_dir))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold tables from silver tables built from the raw feeds; row count per table."""
    store = _store(spark, data_dir)
    pipeline.silver_refresh(spark, read_raw_tables(spark, data_dir), store)
    return pipeline.gold_refresh(store)


def mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven mart views over freshly built gold tables; rows per view."""
    store = _store(spark, data_dir)
    pipeline.silver_refresh(spark, read_raw_tables(spark, data_dir), store)
    pipeline.gold_refresh(store)
    return pipeline.mart_publish(store)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feeds to silver, gold and marts in one run; rows per output."""
    return pipeline.full_refresh(spark, read_raw_tables(spark, data_dir), _store(spark, data_dir))


# --- estimates --------------------------------------------------------------

def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per order day."""
    return estimates.approx_daily_unique_customers(gold_frames(spark, data_dir)["fact_orders"])


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile delivery days per carrier."""
    return estimates.approx_delivery_percentiles(gold_frames(spark, data_dir)["fact_shipments"])


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on a large share of valid order lines."""
    return estimates.approx_heavy_products(gold_frames(spark, data_dir)["fact_order_items"])


def sampled_revenue_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Category revenue estimated from a 1% sample of order lines.

    Each valid clean line becomes exactly one fact line, so the clean lines are
    sampled before the fact's joins: the same independent per-line sample, with the
    joins and currency lookups done for the kept lines only.
    """
    silver = silver_frames(spark, data_dir)
    kept = silver["order_items"].sample(withReplacement=False, fraction=fraction)
    fact = gold_plan.fact_order_items(kept, silver["orders"], silver["products"], exchange_rates(spark))
    return estimates.revenue_from_sample(fact, fraction)


# --- customer analytics and models -------------------------------------------

def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return customers.rfm_scores(mart_frames(spark, data_dir)["customer_lifetime_value"])


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means customer segments on recency, frequency and monetary value."""
    return customers.rfm_kmeans_segments(mart_frames(spark, data_dir)["customer_lifetime_value"])


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by shared emails and phones."""
    return customers.customer_identity_clusters(silver_frames(spark, data_dir)["customers"])


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of payment failure; the fitted model is stored with the warehouse."""
    path = _store(spark, data_dir).path("models", "payment_failure")
    return models.payment_failure_model(gold_frames(spark, data_dir)["fact_payments"], path)


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of delivery days; the fitted model is stored with the warehouse."""
    path = _store(spark, data_dir).path("models", "delivery_days")
    return models.delivery_days_model(gold_frames(spark, data_dir)["fact_shipments"], path)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per category forecast for the next four weeks."""
    return models.category_demand_forecast(gold_frames(spark, data_dir)["fact_order_items"])


# --- incremental maintenance --------------------------------------------------

def _load_cutoffs(spark: SparkSession, raw: DataFrame, runs: int) -> list:
    """Load times splitting the feed's loads into ``runs`` consecutive runs (a few values)."""
    probs = [i / runs for i in range(1, runs)]
    return [*(raw.agg(F.percentile_approx("ingestion_ts", probs, 10000)).first()[0] or []), None]


def incremental_orders_merge(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Merge raw order loads into stored silver orders in several incremental runs."""
    raw = read_raw_tables(spark, data_dir)
    store = TableStore.for_source(spark, data_dir, "incremental_orders")
    for until in _load_cutoffs(spark, raw["orders"], runs):
        orders = incremental.orders_merge(raw, store, until)
    return orders.drop("silver_load_timestamp")


def incremental_silver_refresh(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Refresh the six silver tables from new loads only, over several runs; row counts per table."""
    raw = read_raw_tables(spark, data_dir)
    store = TableStore.for_source(spark, data_dir, "incremental_silver")
    for until in _load_cutoffs(spark, raw["orders"], runs):
        tables = incremental.incremental_silver_refresh(raw, store, until)
    return quality_plan.table_counts(tables)


def incremental_gold_refresh(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Refresh the seven gold tables from new loads only, over several runs; row counts per table."""
    raw = read_raw_tables(spark, data_dir)
    store = TableStore.for_source(spark, data_dir, "incremental_gold")
    for until in _load_cutoffs(spark, raw["orders"], runs):
        tables = incremental.incremental_gold_refresh(raw, exchange_rates(spark), store, until)
    return quality_plan.table_counts(tables)


def fact_order_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the line fact partitioned by order month, rewriting changed months only."""
    fact = gold_frames(spark, data_dir)["fact_order_items"]
    return incremental.write_fact_by_month(fact, _store(spark, data_dir))


# --- further reports ----------------------------------------------------------

def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each order's status across its re-sends, with the load time of each."""
    return history.order_status_transitions(read_raw_tables(spark, data_dir)["orders"])


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customer cohorts and the share of each that orders again in later months."""
    return mart_plan.customer_cohort_retention(gold_frames(spark, data_dir)["fact_orders"])


def payment_attempt_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and failures before each order's first successful payment."""
    return reports.payment_attempt_sequences(silver_frames(spark, data_dir)["payments"])


def exchange_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's USD amounts at the rates valid on its date; the dated rates are stored as a silver table."""
    rates = _store(spark, data_dir).replace("silver", "exchange_rate_history", dated_rates.clean_rates(read_raw_rates(spark, data_dir)))
    s = silver_frames(spark, data_dir)
    return dated_rates.orders_at_dated_rates(s["orders"], s["order_items"], s["products"], s["payments"], rates)


def open_shipments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments under way per carrier and day."""
    return timelines.open_shipments_by_day(gold_frames(spark, data_dir)["fact_shipments"])


def revenue_by_any_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue for every combination of country, product category and month, with all subtotals."""
    g = gold_frames(spark, data_dir)
    return mart_plan.revenue_by_any_grouping(g["fact_order_items"], g["dim_customer"])


def customer_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's runs of orders without a pause of 30 days."""
    return timelines.customer_order_sessions(gold_frames(spark, data_dir)["fact_orders"])


def delivery_time_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each carrier's shipments that arrives within so many days, counting those still under way."""
    return timelines.delivery_time_curves(gold_frames(spark, data_dir)["fact_shipments"], read_raw_tables(spark, data_dir)["shipments"])


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories that at least a tenth of all customers buy one after another."""
    return sequences.purchase_sequences(gold_frames(spark, data_dir)["fact_order_items"])


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as reported at the start of every later month."""
    return restatements.revenue_restatements(read_raw_tables(spark, data_dir), exchange_rates(spark))


def raw_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The formats in which every raw column is written, and when each arrived."""
    raw = read_raw_tables(spark, data_dir)
    tables = {feed.table: raw[name] for name, feed in FEEDS.items()}
    return audits.raw_format_profile(tables | {"raw_exchange_rates": read_raw_rates(spark, data_dir)})
