"""Reports that follow shipments and customers along time.

Each first reduces its fact to one row per group and day, so that windows over time run
over days, whose number the calendar bounds, and never over all rows of a busy carrier
or customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import utc_date

#: Statuses of shipments that may still arrive.
UNDER_WAY = ("IN_TRANSIT", "PENDING")


def open_shipments_by_day(fact_shipments: DataFrame) -> DataFrame:
    """Shipments that each carrier had under way at the end of every day, with those started and ended that day.

    A shipment adds one on the day it starts and takes one off on the day it is delivered;
    the running total of these changes is what is under way.  Shipments without a delivery
    date count as long as they may still arrive.
    """
    start, end = F.col("shipment_date_key"), F.col("delivery_date_key")
    counted = fact_shipments.where(start.isNotNull() & (F.col("shipment_status").isin(*UNDER_WAY) & end.isNull() | (end >= start)))
    events = F.array(
        F.struct(start.alias("date_key"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(end.alias("date_key"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )
    changes = counted.select("carrier", F.inline(events)).where("date_key IS NOT NULL").groupBy("carrier", "date_key").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended")
    )
    span = changes.agg(F.min("date_key").alias("first"), F.max("date_key").alias("last"))
    days = F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("date_key")
    idle = changes.select("carrier").distinct().crossJoin(F.broadcast(span)).select("carrier", days, F.lit(0).alias("started"), F.lit(0).alias("ended"))
    daily = changes.unionByName(idle).groupBy("carrier", "date_key").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("carrier").orderBy("date_key")
    return daily.withColumn("under_way", F.sum(F.col("started") - F.col("ended")).over(so_far))


def customer_order_sessions(fact_orders: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each customer's orders joined into sessions: runs without a pause of ``gap_days`` days or more.

    Orders of one day always belong together, so only each day's first and last order time
    are compared.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    days = fact_orders.where("order_date IS NOT NULL").groupBy("customer_id", "order_date_key").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("order_revenue_usd").alias("revenue")
    )
    in_time = Window.partitionBy("customer_id").orderBy("order_date_key")
    before = F.lag("last").over(in_time)
    paused = F.coalesce(F.col("first") >= before + F.make_dt_interval(F.lit(gap_days)), F.lit(True))
    numbered = days.withColumn("_new", paused.cast("int")).withColumn("session", F.sum("_new").over(in_time).cast("int"))
    return numbered.groupBy("customer_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("orders").alias("orders"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue_usd"),
    )


def delivery_time_curves(fact_shipments: DataFrame, raw_shipments: DataFrame) -> DataFrame:
    """Share of each carrier's shipments that arrives within so many days, by the Kaplan-Meier estimate.

    A shipment still under way tells that its delivery takes at least as long as it has been
    travelling by the last load.  It counts among those at risk until then, instead of being
    left out, which would make carriers look faster than they are.
    """
    now = raw_shipments.agg(utc_date(F.max("ingestion_ts")).alias("_now"))
    status = F.col("shipment_status")
    days = F.when(status == "DELIVERED", F.col("delivery_days")).when(status.isin(*UNDER_WAY), F.date_diff("_now", "shipment_date_key"))
    timed = fact_shipments.where("shipment_date IS NOT NULL").crossJoin(F.broadcast(now)).select("carrier", days.alias("days"), (status == "DELIVERED").alias("_arrived"))
    daily = timed.where("days >= 0").groupBy("carrier", "days").agg(F.count(F.lit(1)).alias("_all"), F.count_if("_arrived").alias("delivered"))
    longest_first = Window.partitionBy("carrier").orderBy(F.desc("days"))
    risks = daily.withColumn("at_risk", F.sum("_all").over(longest_first)).where("delivered > 0")
    left = F.product((F.col("at_risk") - F.col("delivered")) / F.col("at_risk")).over(Window.partitionBy("carrier").orderBy("days"))
    return risks.select("carrier", "days", "at_risk", "delivered", (1 - left).alias("share_delivered"))
