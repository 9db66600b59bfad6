"""Per-customer order metrics.

All metrics come from one ``groupBy().agg()``, so Spark computes them in a
single hash aggregation with a map-side partial step: a customer holding a
large share of all orders is pre-aggregated inside every map task and never
concentrates raw rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.functions.cutoffs import TRAILING_DAYS, AsOf, lookback_cutoff
from storeroom.sources.catalog import require_columns


def order_count(alias: str = "count_orders") -> Column:
    """Rows, not distinct orders: fan-out and repeated orders count again."""
    return F.count(F.lit(1)).alias(alias)


def first_last_order(ts: str = "ordered_at") -> list[Column]:
    return [F.min(ts).alias("first_order_at"), F.max(ts).alias("most_recent_order_at")]


def average_delivery_times(
    columns: Sequence[tuple[str, str]] = (
        ("delivery_time_from_collection", "average_delivery_time_from_collection"),
        ("delivery_time_from_order", "average_delivery_time_from_order"),
    ),
) -> list[Column]:
    """Mean of each duration over non-null values; null when there are none."""
    return [F.avg(F.col(c).cast("double")).alias(alias) for c, alias in columns]


def trailing_order_counts(ts: str = "ordered_at", days: Sequence[int] = TRAILING_DAYS, as_of: AsOf = None) -> list[Column]:
    """Rows with ``ts`` strictly after midnight of ``as_of`` minus N days."""
    return [
        F.count_if(F.col(ts) > lookback_cutoff(d, as_of)).alias(f"count_orders_last_{d}_days")
        for d in days
    ]


def customer_order_metrics(
    orders: DataFrame,
    key: str = "customer_id",
    days: Sequence[int] = TRAILING_DAYS,
    as_of: AsOf = None,
) -> DataFrame:
    """One row per distinct ``key`` of an orders-mart-shaped DataFrame.

    Null keys form one group of their own, like any other value.
    """
    require_columns(
        orders,
        [key, "ordered_at", "delivery_time_from_collection", "delivery_time_from_order"],
        "customer_order_metrics input",
    )
    return orders.groupBy(key).agg(
        order_count(),
        *first_last_order(),
        *average_delivery_times(),
        *trailing_order_counts(days=days, as_of=as_of),
    )
