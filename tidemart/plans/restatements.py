"""How reported revenue changes after its first report, as late rows and corrections arrive.

Nothing is reported twice to find out: each order's state is followed from report to report,
and only its changes are summed.  Rows of one key are reduced to one per report before they are
put in order, so no task holds a key's whole history of loads.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.dates import utc_date
from tidemart.functions.parsing import line_total, parse_money, parse_quantity, parse_timestamp
from tidemart.operators.currency import with_rate
from tidemart.sources.schemas import FEEDS

MONEY = "decimal(38,6)"


def _first_report() -> Column:
    """The first day of the month after a row's load: the first report that knows the row."""
    return F.add_months(F.trunc(utc_date("ingestion_ts"), "month"), 1)


def _versions(raw: DataFrame, feed_name: str) -> DataFrame:
    """The row that reports see for each key, from ``report`` on and before ``until``, picked as in the cleansing."""
    feed = FEEDS[feed_name]
    time = [parse_timestamp(feed.business_time).alias("time")] if feed.business_time else []
    row = F.struct(*time, "ingestion_ts", *feed.columns[1:])
    per_report = raw.where(F.col(feed.key).isNotNull()).groupBy(feed.key, _first_report().alias("report")).agg(F.max(row).alias("row"))
    in_order = Window.partitionBy(feed.key).orderBy("report")
    return per_report.select(feed.key, "report", F.lead("report").over(in_order).alias("until"), F.max("row").over(in_order).alias("row")).select(
        feed.key, "report", "until", "row.*"
    )


def _order_states(raw: dict[str, DataFrame], rates: DataFrame) -> DataFrame:
    """(order_id, report, state): an order's month and rate from that report on; no month while it isn't reported."""
    orders = with_rate(_versions(raw["orders"], "orders"), rates, "currency", "rate")
    known = raw["customers"].where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min(_first_report()).alias("known"))
    month = F.trunc(F.to_date("time"), "month")

    def state(report: Column, reported_month: Column) -> Column:
        return F.struct(report.alias("report"), F.struct(reported_month.alias("month"), "rate").alias("state"))

    at_once = state(F.col("report"), F.when(F.col("known") <= F.col("report"), month))
    customer_came_later = (F.col("known") > F.col("report")) & (F.col("until").isNull() | (F.col("known") < F.col("until")))
    states = F.array_compact(F.array(at_once, F.when(customer_came_later, state(F.col("known"), month))))
    return orders.join(known, "customer_id", "left").select("order_id", F.inline(states))


def _line_changes(raw_items: DataFrame) -> DataFrame:
    """(order_id, report, amount, lines): what order lines add to their order from that report on, or take away."""
    total = line_total(parse_quantity("quantity"), parse_money("unit_price"))
    lines = _versions(raw_items, "order_items").withColumn("total", total).where("order_id IS NOT NULL AND total IS NOT NULL")
    added = F.struct("report", F.col("total").alias("amount"), F.lit(1).alias("lines"))
    removed = F.struct(F.col("until").alias("report"), (-F.col("total")).alias("amount"), F.lit(-1).alias("lines"))
    return lines.select("order_id", F.inline(F.array(added, removed))).where("report IS NOT NULL")


def revenue_restatements(raw: dict[str, DataFrame], rates: DataFrame) -> DataFrame:
    """Orders and revenue of each order month as reported at the start of every calendar month (UTC).

    A report knows the rows loaded before it.  An order counts once its date and its customer are known; a re-send can
    change its revenue or move it to another month in later reports only.  A month without orders in a report has no row.
    """
    states, lines = _order_states(raw, rates), _line_changes(raw["order_items"])
    changes = states.unionByName(lines, allowMissingColumns=True).groupBy("order_id", "report").agg(
        F.max("state").alias("state"), F.sum("amount").alias("amount"), F.sum("lines").alias("lines")
    )
    so_far = Window.partitionBy("order_id").orderBy("report")
    followed = changes.select("order_id", "report", F.last("state", ignorenulls=True).over(so_far).alias("state"),
                              F.sum("amount").over(so_far).alias("amount"), F.sum("lines").over(so_far).alias("lines"))
    revenue = F.when(F.col("lines") > 0, (F.col("amount") * F.col("state.rate")).cast(MONEY))
    now = followed.select("order_id", "report", F.struct(F.col("state.month").alias("month"), revenue.alias("revenue")).alias("now"))
    both = now.withColumn("before", F.lag("now").over(so_far)).where("NOT now <=> before")

    def counted(which: str, sign: int) -> Column:
        amount = F.col(f"{which}.revenue")
        return F.struct(F.col(f"{which}.month").alias("order_month"), F.lit(sign).alias("orders"),
                        (amount * sign).cast(MONEY).alias("revenue"), F.when(amount.isNotNull(), sign).otherwise(0).alias("priced"))

    moved = both.select("report", F.inline(F.array(counted("now", 1), counted("before", -1)))).where("order_month IS NOT NULL")
    sums = moved.groupBy("order_month", "report").agg(*(F.sum(c).alias(c) for c in ("orders", "revenue", "priced"))).checkpoint()

    loads = functools.reduce(DataFrame.unionAll, (raw[n].select(_first_report().alias("report")) for n in ("customers", "orders", "order_items")))
    reports = loads.agg(F.min("report").alias("first"), F.max("report").alias("last")).select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("report"))
    every = sums.select("order_month").distinct().crossJoin(F.broadcast(reports)).join(sums, ["order_month", "report"], "left")
    by_report = Window.partitionBy("order_month").orderBy("report")
    total = F.when(F.sum("priced").over(by_report) > 0, F.sum("revenue").over(by_report)).cast(MONEY)
    reported = every.select("order_month", "report", F.sum("orders").over(by_report).alias("total_orders"), total.alias("total_revenue_usd"))
    change = F.coalesce("total_revenue_usd", F.lit(0)) - F.coalesce(F.lag("total_revenue_usd").over(by_report), F.lit(0))
    return reported.withColumn("revenue_change_usd", change.cast(MONEY)).where("total_orders > 0").select(
        "order_month", F.timestamp_seconds(F.unix_date("report").cast("long") * 86400).alias("reported_at"),
        "total_orders", "total_revenue_usd", "revenue_change_usd",
    )
