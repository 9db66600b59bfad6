"""Reports over time: order versions, customer retention, payments against totals, surveys against orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeroom.functions.durations import minutes_between
from storeroom.functions.json_fields import json_text_fields
from storeroom.plans.marts import delivered

PAID = "succeeded"


def order_history(raw_orders: DataFrame) -> DataFrame:
    """Every distinct stored version of an order with the period in which it was current.

    A version holds from its ``loaded_at`` to the next later one of the same id;
    the latest has no end. Rows without an id are left out.
    """
    versions = raw_orders.where(F.col("id").isNotNull()).distinct()
    # The next load is sought within the day first, then among days, so no task sorts all versions of one id.
    times = versions.select("id", F.col("loaded_at").alias("__at"), F.to_date("loaded_at").alias("__day")).distinct()
    same_day = times.withColumn("__next", F.lead("__at").over(Window.partitionBy("id", "__day").orderBy("__at")))
    days = times.groupBy("id", "__day").agg(F.min("__at").alias("__first"))
    next_day = days.select("id", "__day", F.lead("__first").over(Window.partitionBy("id").orderBy("__day")).alias("__later"))
    ends = same_day.join(next_day, ["id", "__day"]).select(
        F.col("id").alias("__id"), "__at", F.coalesce("__next", "__later").alias("valid_to"))
    joined = versions.join(ends, (versions["id"] == ends["__id"]) & (versions["loaded_at"] == ends["__at"]), "left")
    return joined.select(*[versions[c] for c in versions.columns], versions["loaded_at"].alias("valid_from"), "valid_to")


def customer_retention(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Customers who order again, by month of their first order and months since then."""
    # One row per customer and month from here on, however many orders there are.
    active = raw_orders.where(F.col("created_at").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("created_at"), "month").alias("month")).distinct()
    active = active.join(raw_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    first = F.min("month").over(Window.partitionBy("customer_id"))

    def number(month: str) -> Column:
        return F.year(month) * 12 + F.month(month)

    counts = active.withColumn("cohort_month", first).groupBy(
        "cohort_month", (number("month") - number("cohort_month")).alias("months_since_first")).count()
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("count"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since_first", size.alias("cohort_size"), F.col("count").alias("active_customers"))


def reconcile_payments(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Each order's latest total against what its successful payments brought in.

    Payments count once however often they are stored. Those of any status
    count in ``n_payments``; amounts are cents of any currency.
    """
    # Of the rows loaded last, the largest total; null comes before any value.
    totals = raw_orders.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("order_id")).agg(
        F.max(F.struct("loaded_at", "total_amount"))["total_amount"].alias("total_amount"))
    record = json_text_fields("json_data", ("order_id", "amount", "status"))
    # Equal ids mean equal payments, so the few values read from each stand for the whole row.
    payments = raw_payments.select("id", record.alias("r")).select("id", "r.*").where(F.col("order_id").isNotNull()).distinct()
    cents = F.when(F.col("status") == PAID, F.col("amount").try_cast("decimal(20,0)"))
    paid = payments.groupBy(F.col("order_id").alias("__order")).agg(
        F.count(F.lit(1)).alias("n_payments"), (F.sum(cents) * F.lit(Decimal("0.01"))).cast("decimal(38,2)").alias("paid_amount"))
    joined = totals.join(paid, totals["order_id"].cast("string") == paid["__order"], "left")
    amount = F.coalesce("paid_amount", F.lit(0).cast("decimal(38,2)"))
    return joined.select("order_id", "total_amount", F.coalesce("n_payments", F.lit(0).cast("long")).alias("n_payments"),
                         amount.alias("paid_amount"), (F.col("total_amount") - amount).cast("decimal(38,2)").alias("balance"))


def survey_last_orders(
    raw_customers: DataFrame, staged_orders: DataFrame, staged_deliveries: DataFrame, staged_surveys: DataFrame
) -> DataFrame:
    """Each survey answer with the last order that its customer had placed before that day.

    ``delivery_time_from_order`` is the time to the order's first successful
    delivery. Answers that match no customer email are left out.
    """
    customers = raw_customers.select(F.col("id").alias("customer_id"), F.col("email").alias("customer_email"))
    answers = staged_surveys.select("customer_email", "satisfaction_score", "survey_date").join(customers, "customer_email")
    # Answers are dated by day, so the last order of each day is all that is needed of a customer's orders.
    placed = F.struct("ordered_at", "order_id")
    daily = staged_orders.where(F.col("order_id").isNotNull() & F.col("ordered_at").isNotNull()).groupBy(
        "customer_id", F.to_date("ordered_at").alias("day")).agg(F.max(placed).alias("last"))
    asked = answers.select("customer_id", "survey_date").distinct()
    latest = (asked.join(daily, (asked["customer_id"] == daily["customer_id"]) & (daily["day"] < asked["survey_date"]))
              .groupBy(asked["customer_id"], "survey_date").agg(F.max("last").alias("last"))
              .select("customer_id", "survey_date", "last.order_id", "last.ordered_at"))
    first_delivery = delivered(staged_deliveries).groupBy("order_id").agg(F.min("delivered_at").alias("delivered_at"))
    timed = latest.join(first_delivery, "order_id", "left").select(
        "customer_id", "survey_date", "order_id", "ordered_at",
        minutes_between(F.col("ordered_at"), F.col("delivered_at")).alias("delivery_time_from_order"))
    return answers.join(timed, ["customer_id", "survey_date"], "left").select(
        "customer_id", "satisfaction_score", "survey_date", "order_id", "ordered_at", "delivery_time_from_order")
