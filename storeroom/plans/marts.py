"""The orders mart and the customers mart.

Orders mart: every staged order row with the minutes from ordering, and from
courier pickup, to each successful delivery. An order delivered twice appears
twice; an order never delivered appears once with null durations.

Customers mart: every staged customer with each of their survey answers and
their order metrics from the orders mart, all-time and over trailing windows
ending at a reporting date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.cutoffs import TRAILING_DAYS, AsOf, lookback_cutoff
from storeroom.functions.durations import day_number, minute_of_day, minutes_between
from storeroom.operators.aggregates import customer_order_metrics
from storeroom.operators.joins import keep_all_left_join
from storeroom.sources.catalog import require_columns

DELIVERED = "delivered"

ORDERS_MART_COLUMNS = (
    "order_id",
    "customer_id",
    "ordered_at",
    "order_status",
    "total_amount",
    "delivery_time_from_order",
    "delivery_time_from_collection",
)

METRIC_COLUMNS = (
    "count_orders",
    "first_order_at",
    "most_recent_order_at",
    "average_delivery_time_from_collection",
    "average_delivery_time_from_order",
)


def delivered(staged_deliveries: DataFrame) -> DataFrame:
    """Staged deliveries whose status is exactly ``delivered``.

    The comparison is case- and space-sensitive and drops null, and it is
    pushed into the Parquet scan as a filter.
    """
    require_columns(staged_deliveries, ["delivery_status"], "delivered input")
    return staged_deliveries.where(staged_deliveries["delivery_status"] == F.lit(DELIVERED))


def orders_mart(staged_orders: DataFrame, staged_deliveries: DataFrame) -> DataFrame:
    """One row per staged order row and successful delivery match."""
    require_columns(
        staged_orders, ["order_id", "customer_id", "ordered_at", "order_status", "total_amount"], "orders_mart orders"
    )
    require_columns(staged_deliveries, ["order_id", "picked_up_at", "delivered_at"], "orders_mart deliveries")
    orders = staged_orders.select("order_id", "customer_id", "ordered_at", "order_status", "total_amount")
    done = delivered(staged_deliveries)
    # The pickup-to-delivery time depends on the delivery alone, so it is
    # computed before the join and only two values travel with each delivery.
    done = done.select(
        done["order_id"].alias("__delivery_order_id"),
        done["delivered_at"].alias("__delivered_at"),
        minutes_between(done["picked_up_at"], done["delivered_at"]).alias("delivery_time_from_collection"),
    )
    joined = keep_all_left_join(orders, done, "order_id", "__delivery_order_id")
    return joined.select(
        "order_id",
        "customer_id",
        "ordered_at",
        "order_status",
        "total_amount",
        minutes_between(F.col("ordered_at"), F.col("__delivered_at")).alias("delivery_time_from_order"),
        "delivery_time_from_collection",
    )


def customer_metrics(orders_mart_rows: DataFrame, days: Sequence[int] = TRAILING_DAYS, as_of: AsOf = None) -> DataFrame:
    """Order metrics per ``customer_id`` of the orders mart, nulls as one group."""
    return customer_order_metrics(orders_mart_rows, "customer_id", days=days, as_of=as_of)


def customer_metrics_from_orders(
    staged_orders: DataFrame,
    staged_deliveries: DataFrame,
    days: Sequence[int] = TRAILING_DAYS,
    as_of: AsOf = None,
) -> DataFrame:
    """The same metrics as :func:`customer_metrics`, without building the orders mart.

    Every metric is a sum over (order row, successful delivery) pairs, so it
    can be assembled from per-order sums: an order row stands for
    ``max(1, deliveries)`` mart rows, and minutes from ordering add up as the
    deliveries' minute numbers less the order's minute number times their
    count (summed as days and minutes of the day, so that even an order with
    hundreds of billions of deliveries stays within 64-bit sums).

    Deliveries are first reduced to one row per order id (with a map-side
    partial step, so an order holding a third of all deliveries costs nothing
    extra), and orders then join those unique rows: no fan-out is materialized
    and no join side can hold a hot key the join cannot split.
    """
    require_columns(staged_orders, ["order_id", "customer_id", "ordered_at"], "customer metrics orders")
    orders = staged_orders.select("order_id", "customer_id", "ordered_at", F.lit(1).cast("long").alias("copies"))
    return metrics_from_sums(customer_sums(orders, delivery_sums(staged_deliveries), days, as_of), days)


# What the deliveries of an order add up to, and what an order metric is made of.
# Sums of disjoint sets of rows add up to the sums of all.
DELIVERY_SUMS = ("deliveries", "collection_sum", "collection_n", "delivered_day_sum", "delivered_clock_sum", "delivered_n")
_DURATION_SUMS = ("collection_sum", "collection_n", "order_sum", "order_n")


def delivery_sums(staged_deliveries: DataFrame) -> DataFrame:
    """``order_id`` and ``DELIVERY_SUMS`` over its successful deliveries, one row per order that has any."""
    require_columns(staged_deliveries, ["order_id", "picked_up_at", "delivered_at"], "customer metrics deliveries")
    done = delivered(staged_deliveries)
    done = done.where(done["order_id"].isNotNull())
    sums = (
        F.count(F.lit(1)),
        F.sum(minutes_between(done["picked_up_at"], done["delivered_at"])),
        F.count(minutes_between(done["picked_up_at"], done["delivered_at"])),
        F.sum(day_number(done["delivered_at"])),
        F.sum(minute_of_day(done["delivered_at"])),
        F.count(done["delivered_at"]),
    )
    return done.groupBy("order_id").agg(*[column.alias(name) for column, name in zip(sums, DELIVERY_SUMS, strict=True)])


def sum_columns(days: Sequence[int] = TRAILING_DAYS) -> tuple[str, ...]:
    """The columns of :func:`customer_sums` that add up."""
    return ("count_orders", *_DURATION_SUMS, *[f"count_orders_last_{d}_days" for d in days])


def customer_sums(
    orders: DataFrame, per_order: DataFrame, days: Sequence[int] = TRAILING_DAYS, as_of: AsOf = None
) -> DataFrame:
    """Per ``customer_id``, what its order metrics are made of: sums, first and last order.

    ``orders`` has ``order_id``, ``customer_id``, ``ordered_at`` and how many such rows
    there are (``copies``); ``per_order`` is as :func:`delivery_sums` gives it.
    """
    per_order = per_order.select(
        per_order["order_id"].alias("__delivery_order_id"), *[per_order[c].alias(f"__{c}") for c in DELIVERY_SUMS])
    joined = orders.join(per_order, orders["order_id"] == per_order["__delivery_order_id"], "left")

    zero = F.lit(0).cast("long")
    rows = F.greatest(F.coalesce(joined["__deliveries"], zero), F.lit(1).cast("long"))
    has_time = joined["ordered_at"].isNotNull()
    delivered_n = F.coalesce(joined["__delivered_n"], zero)
    timed_n = F.when(has_time, delivered_n).otherwise(zero)
    # Sum of delivery minute numbers less the order's, per part: days and
    # minutes of the day are summed apart so no partial sum nears overflow.
    timed_sum = F.when(
        has_time,
        (F.coalesce(joined["__delivered_day_sum"], zero) - delivered_n * day_number(joined["ordered_at"]))
        * F.lit(1440)
        + (F.coalesce(joined["__delivered_clock_sum"], zero) - delivered_n * minute_of_day(joined["ordered_at"])),
    ).otherwise(zero)
    per_row = joined.select(
        "customer_id",
        "ordered_at",
        *[
            (joined["copies"] * value).alias(f"__{name}")
            for name, value in (
                ("rows", rows),
                ("collection_sum", F.coalesce(joined["__collection_sum"], zero)),
                ("collection_n", F.coalesce(joined["__collection_n"], zero)),
                ("order_sum", timed_sum),
                ("order_n", timed_n),
            )
        ],
    )
    return per_row.groupBy("customer_id").agg(
        F.sum("__rows").alias("count_orders"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("most_recent_order_at"),
        *[F.sum(f"__{name}").alias(name) for name in _DURATION_SUMS],
        *[
            F.sum(F.when(F.col("ordered_at") > lookback_cutoff(d, as_of), F.col("__rows")).otherwise(zero)).alias(
                f"count_orders_last_{d}_days"
            )
            for d in days
        ],
    )


def metrics_from_sums(sums: DataFrame, days: Sequence[int] = TRAILING_DAYS) -> DataFrame:
    """The order metrics of :func:`customer_metrics` from the sums of :func:`customer_sums`."""

    def mean(name: str, alias: str):
        return F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum").cast("double") / F.col(f"{name}_n")).alias(alias)

    return sums.select(
        "customer_id",
        "count_orders",
        "first_order_at",
        "most_recent_order_at",
        mean("collection", "average_delivery_time_from_collection"),
        mean("order", "average_delivery_time_from_order"),
        *[f"count_orders_last_{d}_days" for d in days],
    )


def customers_mart(
    staged_customers: DataFrame,
    orders_mart_rows: DataFrame,
    staged_surveys: DataFrame,
    days: Sequence[int] = TRAILING_DAYS,
    as_of: AsOf = None,
) -> DataFrame:
    """Customers with survey answers and order metrics as of ``as_of`` (today by default).

    Each customer yields one row per survey answer whose ``customer_email``
    equals its email exactly, or one row with null survey columns. Customers
    without orders get ``count_orders = 0`` and null for every other metric.
    """
    metrics = customer_metrics(orders_mart_rows, days=days, as_of=as_of)
    return customers_mart_from_metrics(staged_customers, metrics, staged_surveys, days=days)


def customers_mart_from_metrics(
    staged_customers: DataFrame,
    metrics: DataFrame,
    staged_surveys: DataFrame,
    days: Sequence[int] = TRAILING_DAYS,
) -> DataFrame:
    """The customers mart from per-customer metrics (one row per ``customer_id``)."""
    require_columns(staged_customers, ["customer_id", "email"], "customers_mart customers")
    require_columns(staged_surveys, ["customer_email", "satisfaction_score", "survey_date"], "customers_mart surveys")
    trailing = [f"count_orders_last_{d}_days" for d in days]
    require_columns(metrics, ["customer_id", *METRIC_COLUMNS, *trailing], "customers_mart metrics")

    metrics = metrics.select(
        metrics["customer_id"].alias("__metrics_customer_id"),
        *[metrics[c].alias(f"__m_{c}") for c in (*METRIC_COLUMNS, *trailing)],
    )
    answers = staged_surveys.select(
        staged_surveys["customer_email"].alias("__survey_email"),
        staged_surveys["satisfaction_score"].alias("__satisfaction_score"),
        staged_surveys["survey_date"].alias("__survey_date"),
    )
    customer_columns = list(staged_customers.columns)

    # Metrics attach first, while customers are unique; after the survey join a
    # customer with very many answers would bring all of them to one task.
    with_metrics = staged_customers.join(
        metrics, staged_customers["customer_id"] == metrics["__metrics_customer_id"], "left"
    )
    joined = keep_all_left_join(with_metrics, answers, "email", "__survey_email")
    return joined.select(
        *[joined[c] for c in customer_columns],
        joined["__satisfaction_score"].alias("satisfaction_score"),
        joined["__survey_date"].alias("survey_date"),
        F.coalesce(joined["__m_count_orders"], F.lit(0).cast("long")).alias("count_orders"),
        *[joined[f"__m_{c}"].alias(c) for c in METRIC_COLUMNS[1:]],
        *[joined[f"__m_{c}"].alias(c) for c in trailing],
    )
