"""Orders waiting for delivery, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeroom.functions.durations import day_number, minute_of_day
from storeroom.functions.status import CANCELED_LABEL
from storeroom.plans.marts import delivered


def _hour_number(moment: str) -> Column:
    """Whole hours since 1970, for a wall-clock timestamp."""
    return day_number(F.col(moment)) * 24 + F.floor(minute_of_day(F.col(moment)) / 60)


def order_spans(staged_orders: DataFrame, staged_deliveries: DataFrame) -> DataFrame:
    """``order_id`` with the time it opened and, unless it is still open, closed.

    An order opens when first placed and closes with its first successful
    delivery or when first loaded as canceled. Orders without a time, or closed
    no later than they opened, are left out.
    """
    canceled = F.when(F.col("order_status_normalized") == CANCELED_LABEL, F.col("loaded_at"))
    orders = staged_orders.where("order_id is not null").groupBy("order_id").agg(
        F.min("ordered_at").alias("opened_at"), F.min(canceled).alias("canceled_at"))
    deliveries = delivered(staged_deliveries).where("order_id is not null").groupBy("order_id").agg(F.min("delivered_at").alias("delivered_at"))
    spans = orders.join(deliveries, "order_id", "left").select("order_id", "opened_at", F.least("canceled_at", "delivered_at").alias("closed_at"))
    return spans.where("opened_at is not null and (closed_at is null or closed_at > opened_at)")


def open_orders_by_hour(staged_orders: DataFrame, staged_deliveries: DataFrame) -> DataFrame:
    """For every hour, orders opened and closed in it and those open at its end.

    Hours run without gaps from the first opening to the last event.
    """
    spans = order_spans(staged_orders, staged_deliveries)
    events = spans.select(F.inline(F.array(
        F.struct(_hour_number("opened_at").alias("number"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(_hour_number("closed_at").alias("number"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    ))).where("number is not null")
    counts = events.groupBy("number").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # A day's hours are numbered in one go, so no row grows with the time covered.
    days = counts.agg(F.min("number").alias("first"), F.max("number").alias("last")).where("first is not null").select(
        "first", "last", F.explode(F.sequence(F.floor(F.col("first") / 24), F.floor(F.col("last") / 24))).alias("day"))
    hours = days.select("first", "last", "day", F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias("number"))
    filled = hours.where("number between first and last").join(counts, "number", "left").select(
        "day", "number", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("opened", "closed")])
    # Running totals in two levels: within each day, and over one row per day.
    change = F.col("opened") - F.col("closed")
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = filled.groupBy("day").agg(F.sum(change).alias("change")).select(
        "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    within = F.sum(change).over(Window.partitionBy("day").orderBy("number"))
    running = filled.select("day", "number", "opened", "closed", within.alias("within")).join(carried, "day")
    start = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("number").cast("int"))
    return running.select(start.alias("hour"), "opened", "closed", (F.col("carried") + F.col("within")).alias("open_orders"))
