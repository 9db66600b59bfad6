"""Payments that name no order, assigned to unpaid orders by amount and time.

Of all fitting pairs the one with the shortest time between is assigned first, then
the next among what is left. For one amount, that is how brackets match: on the line
of time, a payment next to the order before it has no closer partner, nor has the order;
with such pairs gone, others become neighbours. So no pairs are tried out. Each order
opens a bracket, each payment closes one, and those on the same level belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeroom.functions.json_fields import json_text_fields
from storeroom.plans.history import PAID

# A payment belongs to an order placed at most this long before it.
DAYS_TO_PAY = 30
_WHOLE_NUMBER = "^[0-9]{1,12}$"


def free_payments(raw_payments: DataFrame) -> DataFrame:
    """``payment_id``, ``amount`` and ``paid_at`` of successful payments from which no order id can be read, each once."""
    record = json_text_fields("json_data", ("order_id", "status", "amount", "created"))
    read = raw_payments.select("id", record.alias("r")).select(F.col("id").alias("payment_id"), "r.*").distinct()
    whole = F.rlike("amount", F.lit(_WHOLE_NUMBER)) & F.rlike("created", F.lit(_WHOLE_NUMBER))
    known = read.where(F.col("order_id").isNull() & (F.col("status") == PAID) & whole)
    return known.select(
        "payment_id",
        (F.col("amount").cast("decimal(12,0)") / 100).cast("decimal(12,2)").alias("amount"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("created").cast("decimal(18,6)"))).alias("paid_at"),
    ).where("amount > 0")


def unpaid_orders(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """``order_id``, latest total (``amount``) and first ``ordered_at`` of orders without a successful payment."""
    orders = raw_orders.where("id is not null").groupBy(F.col("id").alias("order_id")).agg(
        F.max(F.struct("loaded_at", "total_amount"))["total_amount"].alias("amount"), F.min("created_at").alias("ordered_at"))
    record = json_text_fields("json_data", ("order_id", "status"))
    paid = raw_payments.select(record.alias("r")).select("r.*").where(F.col("order_id").isNotNull() & (F.col("status") == PAID))
    return orders.join(paid.select(F.col("order_id").alias("paid")), F.col("order_id").cast("string") == F.col("paid"), "left_anti")


def assign_payments(payments: DataFrame, orders: DataFrame, days: int = DAYS_TO_PAY) -> DataFrame:
    """One row per pair of a payment and the order it is assigned to; neither appears twice.

    ``payments`` are as :func:`free_payments` gives them and ``orders`` as :func:`unpaid_orders`
    does. At equal times the smaller order id, then the smaller payment id, comes first.
    """
    # Sorted by this, a payment comes after orders of the same moment, and the smallest of these is the nearest.
    def event(at: str, is_payment: bool, order_id, payment_id):
        return F.struct(F.col(at).alias("at"), F.lit(is_payment).alias("is_payment"), order_id.alias("minus_order"), payment_id.alias("payment_id"))

    none = F.lit(None)
    opened = orders.where("amount > 0 and ordered_at is not null").select(
        "amount", event("ordered_at", False, -F.col("order_id"), none.cast("string")).alias("event"))
    closed = payments.select("amount", event("paid_at", True, none.cast("long"), F.col("payment_id")).alias("event"))
    events = opened.union(closed).withColumn("day", F.to_date("event.at"))

    # The level is a running total, taken within each day and then over days, so that no task sorts all of a common amount.
    step = F.when(F.col("event.is_payment"), -1).otherwise(1)
    within = F.sum(step).over(Window.partitionBy("amount", "day").orderBy("event"))
    before = Window.partitionBy("amount").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("amount", "day").agg(F.sum(step).alias("change")).select(
        "amount", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    level = F.col("carried") + F.col("within") + F.col("event.is_payment").cast("int")
    levelled = events.withColumn("within", within).join(carried, ["amount", "day"]).select("amount", "day", "event", level.alias("level"))

    # What stands before an event on its level: on the same day, or else last on an earlier one.
    same_day = Window.partitionBy("amount", "level", "day").orderBy("event")
    last = levelled.groupBy("amount", "level", "day").agg(F.max("event").alias("last")).select(
        "amount", "level", "day", F.lag("last").over(Window.partitionBy("amount", "level").orderBy("day")).alias("earlier"))
    paired = levelled.withColumn("previous", F.lag("event").over(same_day)).join(last, ["amount", "level", "day"]).select(
        "amount", "event", F.coalesce("previous", "earlier").alias("order"))
    in_time = F.col("event.at") <= F.col("order.at") + F.make_dt_interval(days=F.lit(days))
    return paired.where(F.col("event.is_payment") & ~F.col("order.is_payment") & in_time).select(
        "event.payment_id", (-F.col("order.minus_order")).alias("order_id"), "amount",
        F.col("order.at").alias("ordered_at"), F.col("event.at").alias("paid_at"))
