"""Streaming maintenance of silver orders, daily and hourly totals, alerts and monitors."""

from __future__ import annotations

import datetime
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.dates import utc_wall_clock
from tidemart.functions.parsing import null_below, parse_money, parse_timestamp, status_flag
from tidemart.functions.text import code
from tidemart.operators.currency import exchange_rates, with_rate
from tidemart.operators.state import VersionedState, upsert_latest
from tidemart.plans import silver as silver_plan
from tidemart.plans.gold import latest_shipment
from tidemart.plans.incremental import winner_order
from tidemart.sources.csv_ingest import csv_reader_options, feed_glob, stamp_load
from tidemart.sources.schemas import FEEDS
from tidemart.sources.store import TableStore


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (a restartable batch of the stream)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _state(store: TableStore, name: str, schema: T.StructType) -> VersionedState:
    return VersionedState(store.spark, os.path.join(store.root, "stream_state", name), schema)


def _stream_id(batch: DataFrame) -> str:
    """Names the stream that a batch belongs to; it stays through restarts and changes with a new checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _already_done(state: VersionedState, batch: DataFrame, batch_id: int) -> bool:
    last = state.last_commit()
    return last is not None and last["stream"] == _stream_id(batch) and last["batch_id"] >= batch_id


def _merge_latest(state: VersionedState, feed_name: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of raw rows into the feed's latest-row state and advance the latest load time, over all rows seen."""
    key = FEEDS[feed_name].key
    last = state.last_commit()
    seen = [batch.agg(F.max("ingestion_ts")).first()[0], last and last["high_water"]]
    high = max((t for t in seen if t is not None), default=None)
    merged = upsert_latest(state.current(), batch.where(F.col(key).isNotNull()), key, winner_order(feed_name))
    state.commit(merged, high, batch_id, _stream_id(batch))


def _latest_rows_sink(state: VersionedState, feed_name: str):
    """foreachBatch function that keeps the feed's latest rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if not _already_done(state, batch, batch_id):
            _merge_latest(state, feed_name, batch, batch_id)

    return sink


def _keep_totals(
    stream: DataFrame, checkpoint: str, feed_name: str, latest: VersionedState, totals: VersionedState, period: Column,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Totals per period over the latest row of each key, kept current from a stream.

    A batch re-ranks only the keys it touches; the periods that those leave or enter are
    summed again from the latest rows, all others are carried over. The latest rows are
    committed before the totals, so a batch repeated after a stop in between compares
    with the version before its own. ``period`` gives the first column of ``totals``.
    """
    key, name = FEEDS[feed_name].key, totals.schema[0].name

    def sink(batch: DataFrame, batch_id: int) -> None:
        if _already_done(totals, batch, batch_id):
            return
        if not _already_done(latest, batch, batch_id):
            _merge_latest(latest, feed_name, batch, batch_id)
        before, after = latest.previous(), latest.current()
        keys = batch.where(F.col(key).isNotNull()).select(key).distinct()
        rows = before.join(keys, key, "left_semi").unionByName(after.join(keys, key, "left_semi"))
        touched = rows.select(period.alias(name)).where(F.col(name).isNotNull()).distinct()
        fresh = summarise(after.withColumn(name, period).join(touched, name, "left_semi"))
        kept = totals.current().join(touched, name, "left_anti")
        totals.commit(kept.unionByName(fresh), batch_id=batch_id, stream=_stream_id(batch))

    run_available(stream.writeStream.foreachBatch(sink), checkpoint)
    return totals.current()


def stream_orders_to_silver(
    stream: DataFrame, customers: DataFrame, store: TableStore, checkpoint: str
) -> DataFrame:
    """Keep the latest raw row per order from the stream; return the clean silver orders."""
    state = _state(store, "orders_latest", FEEDS["orders"].raw_schema)
    run_available(stream.writeStream.foreachBatch(_latest_rows_sink(state, "orders")), checkpoint)
    return silver_plan.clean_orders(state.current(), customers).drop("silver_load_timestamp")


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date_key", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("order_total_usd", T.DecimalType(38, 6)),
    ]
)


def _order_totals(period: str, rates: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Orders and USD totals per ``period`` over latest raw order rows, read with the silver order rules."""

    def summarise(orders: DataFrame) -> DataFrame:
        clean = orders.select(period, null_below(parse_money("total_amount")).alias("order_total"), "currency")
        return with_rate(clean, rates, "currency", "_rate").groupBy(period).agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("order_total") * F.col("_rate")).cast("decimal(38,6)").alias("order_total_usd"),
        )

    return summarise


def stream_daily_order_totals(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Per-day order counts and USD totals, each order on its latest version's day."""
    latest = _state(store, "daily_orders_latest", FEEDS["orders"].raw_schema)
    totals = _state(store, "daily_order_totals", DAILY_SCHEMA)
    day = F.to_date(parse_timestamp("order_date"))
    return _keep_totals(stream, checkpoint, "orders", latest, totals, day, _order_totals("order_date_key", exchange_rates(stream.sparkSession)))


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("payment_hour", T.TimestampNTZType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("successful", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


def stream_payment_outcomes_hourly(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Attempts, successes and failures per payment hour, each payment counted in its latest version."""
    latest = _state(store, "hourly_payments_latest", FEEDS["payments"].raw_schema)
    hourly = _state(store, "payment_outcomes_hourly", HOURLY_SCHEMA)
    hour = F.date_trunc("hour", parse_timestamp("payment_date")).cast("timestamp_ntz")

    def summarise(payments: DataFrame) -> DataFrame:
        status = F.upper(F.trim(F.col("payment_status")))
        return payments.groupBy("payment_hour").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.coalesce(status == "SUCCESS", F.lit(False))).alias("successful"),
            F.count_if(F.coalesce(status == "FAILED", F.lit(False))).alias("failed"),
        )

    return _keep_totals(stream, checkpoint, "payments", latest, hourly, hour, summarise)


OPEN_STATUSES = ("IN_TRANSIT", "PENDING")


def stream_shipment_overdue_alerts(
    stream: DataFrame, store: TableStore, checkpoint: str, overdue_days: int = 10
) -> DataFrame:
    """Shipments still open more than ``overdue_days`` after shipping, as of the latest load seen.

    The latest row per shipment is kept in state; a later delivered re-send replaces
    it and so withdraws the alert.
    """
    state = _state(store, "shipments_latest", FEEDS["shipments"].raw_schema)
    run_available(stream.writeStream.foreachBatch(_latest_rows_sink(state, "shipments")), checkpoint)
    last = state.last_commit()
    latest = state.current()
    if last is None or last["high_water"] is None:
        return latest.select(
            "shipment_id", "order_id", "carrier", parse_timestamp("shipment_date").alias("shipment_date"),
            F.lit(None).cast("int").alias("days_open"),
        ).limit(0)
    as_of = F.lit(last["high_water"]).cast("timestamp")
    as_of_utc = utc_wall_clock(as_of)
    shipped = parse_timestamp("shipment_date")
    status = F.upper(F.trim(F.col("shipment_status")))
    return latest.where(
        status.isin(*OPEN_STATUSES) & (shipped < as_of_utc - F.expr(f"INTERVAL {int(overdue_days)} DAYS"))
    ).select(
        "shipment_id",
        "order_id",
        F.upper(F.trim(F.col("carrier"))).alias("carrier"),
        shipped.alias("shipment_date"),
        F.datediff(F.to_date(as_of_utc), F.to_date(shipped)).alias("days_open"),
    )


NOT_TO_SHIP = ("CANCELLED", "RETURNED")


def stream_unshipped_orders(streams: dict[str, DataFrame], store: TableStore, checkpoint: str, wait_days: int = 5) -> DataFrame:
    """Orders paid more than ``wait_days`` days before the latest load seen that still have no shipment.

    ``streams`` holds raw orders, payments and shipments, which may arrive in any order.  The latest row of each key is
    kept in state, so a later shipment, cancellation or failed payment withdraws the alert.
    """
    latest, loads = {}, []
    for name in ("orders", "payments", "shipments"):
        state = _state(store, f"unshipped_{name}_latest", FEEDS[name].raw_schema)
        run_available(streams[name].writeStream.foreachBatch(_latest_rows_sink(state, name)), os.path.join(checkpoint, name))
        latest[name], last = state.current(), state.last_commit()
        loads += [last["high_water"]] if last and last["high_water"] else []
    now = utc_wall_clock(F.lit(max(loads, default=None)).cast("timestamp"))
    payments = silver_plan.clean_payments(latest["payments"], latest["orders"])
    paid = payments.where("is_payment_successful").groupBy("order_id").agg(F.min("payment_date").alias("paid_at"))
    shipments = latest_shipment(silver_plan.clean_shipments(latest["shipments"], latest["orders"])).select("order_id", "shipment_status")
    orders = latest["orders"].select("order_id", "customer_id", code("order_status").alias("order_status"))
    waiting = orders.where(~status_flag(F.col("order_status"), NOT_TO_SHIP)).join(
        paid.where(F.col("paid_at") < now - F.make_dt_interval(F.lit(wait_days))), "order_id"
    )
    unshipped = F.coalesce("shipment_status", F.lit("NOT_SHIPPED")) == "NOT_SHIPPED"
    return waiting.join(shipments, "order_id", "left").where(unshipped).select(
        "order_id", "customer_id", "order_status", "paid_at", F.datediff(F.to_date(now), F.to_date("paid_at")).alias("days_waiting")
    )


MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("load_hour", T.TimestampType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("null_keys", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)

LATE_AFTER = datetime.timedelta(hours=24)


def monitor_rows(feed_name: str, stream: DataFrame) -> DataFrame:
    """A feed stream reduced to the monitor's columns."""
    feed = FEEDS[feed_name]
    business = parse_timestamp(feed.business_time) if feed.business_time else F.lit(None).cast("timestamp_ntz")
    hours = int(LATE_AFTER.total_seconds() // 3600)
    late = F.coalesce(utc_wall_clock("ingestion_ts") > business + F.expr(f"INTERVAL {hours} HOURS"), F.lit(False))
    return stream.select(
        F.lit(feed.table).alias("feed"),
        "ingestion_ts",
        F.col(feed.key).isNull().alias("_null_key"),
        late.alias("_late"),
    )


def stream_ingest_monitor(streams: dict[str, DataFrame], store: TableStore, checkpoint: str) -> DataFrame:
    """Rows, NULL keys and late rows per feed and UTC load hour, kept current from the streams.

    Each micro-batch is counted by load hour and added to the hours stored so far, so a
    load counts however late or out of order it arrives.
    """
    keys = ["feed", "load_hour"]
    parts = []
    for name, s in streams.items():
        table = _state(store, f"ingest_monitor_{name}", MONITOR_SCHEMA)

        def sink(batch: DataFrame, batch_id: int, table=table) -> None:
            if _already_done(table, batch, batch_id):
                return
            counted = batch.groupBy("feed", F.timestamp_seconds(F.floor(F.unix_timestamp("ingestion_ts") / 3600) * 3600).alias("load_hour")).agg(
                F.count(F.lit(1)).alias("rows_loaded"),
                F.count_if(F.col("_null_key")).alias("null_keys"),
                F.count_if(F.col("_late")).alias("late_rows"),
            )
            both = table.current().unionByName(counted).groupBy(*keys)
            table.commit(both.agg(*(F.sum(c).alias(c) for c in ("rows_loaded", "null_keys", "late_rows"))), batch_id=batch_id, stream=_stream_id(batch))

        run_available(monitor_rows(name, s).writeStream.foreachBatch(sink), os.path.join(checkpoint, name))
        parts.append(table.current())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WINDOW_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampNTZType()), *DAILY_SCHEMA[1:]])


def stream_order_event_windows(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Orders and USD order totals per hour of order time, each order once, in its latest version, however late it comes."""
    latest = _state(store, "window_orders_latest", FEEDS["orders"].raw_schema)
    totals = _state(store, "order_event_windows", WINDOW_SCHEMA)
    hour = F.date_trunc("hour", parse_timestamp("order_date")).cast("timestamp_ntz")
    found = _keep_totals(stream, checkpoint, "orders", latest, totals, hour, _order_totals("window_start", exchange_rates(stream.sparkSession)))
    return found.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "orders", "order_total_usd")


def stream_csv_to_bronze(spark: SparkSession, folder: str, store: TableStore, checkpoint_root: str) -> DataFrame:
    """Ingest feed CSV files landing in ``folder`` into the raw tables, each file exactly once.

    One file stream per feed (routed by file name) tracks the files it has read in
    its checkpoint.  A batch's rows are written to the feed's table under the
    stream's and the batch's id, so a batch replayed after a restart overwrites its own rows instead
    of adding them again.  Returns files and rows ingested per feed.
    """
    for name, feed in FEEDS.items():
        stream = (
            spark.readStream.schema(feed.file_schema)
            .options(**csv_reader_options())
            .option("pathGlobFilter", feed_glob(feed))
            .option("maxFileAge", "36500d")  # a file counts however old its modification time is
            .csv(folder)
            .withColumn("_file", F.input_file_name())
        )
        table_path = store.path("bronze_stream", feed.table)
        log_path = store.path("bronze_stream", f"_ingest_log_{feed.name}")

        def sink(batch: DataFrame, batch_id: int, feed=feed, table_path=table_path, log_path=log_path) -> None:
            load_ts = datetime.datetime.now(datetime.timezone.utc)
            rows = stamp_load(batch, load_ts).withColumn("load_batch", F.lit(f"{_stream_id(batch)}-{batch_id}"))
            rows.drop("_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "load_batch"
            ).parquet(table_path)
            stats = rows.agg(F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows")).select(
                F.lit(feed.name).alias("feed"), F.lit(f"{_stream_id(batch)}-{batch_id}").alias("batch_id"), "files", "rows"
            )
            stats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path)

        run_available(stream.writeStream.foreachBatch(sink), os.path.join(checkpoint_root, feed.name))
    results = []
    for name in FEEDS:
        log_path = store.path("bronze_stream", f"_ingest_log_{name}")
        if store.folder_exists("bronze_stream", f"_ingest_log_{name}"):
            results.append(spark.read.parquet(log_path).groupBy("feed").agg(
                F.sum("files").cast("bigint").alias("files_ingested"), F.sum("rows").cast("bigint").alias("rows_appended")
            ))
        else:
            results.append(spark.createDataFrame([(name, 0, 0)], "feed string, files_ingested bigint, rows_appended bigint"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def raw_table_from_stream(store: TableStore, feed_name: str) -> DataFrame:
    """A raw table written by ``stream_csv_to_bronze``, in the raw layout."""
    feed = FEEDS[feed_name]
    df = store.spark.read.parquet(store.path("bronze_stream", feed.table))
    return df.select(*[F.col(f.name) for f in feed.raw_schema.fields])
