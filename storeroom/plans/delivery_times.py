"""Typical and worst delivery times for any range of days, from daily summaries.

A summary holds a quantile sketch (KLL) of the delivery minutes of one country's
orders of one day. Sketches merge without loss of accuracy, so a range of days is
answered from its summaries alone, and each order is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.cutoffs import TRAILING_DAYS, AsOf, as_of_date

SHARES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}
# Size of a sketch. The share of values up to a result is off by some 0.25% at most; fewer values than this are exact.
SKETCH_SIZE = 2000


def daily_summaries(raw_customers: DataFrame, orders_mart_rows: DataFrame) -> DataFrame:
    """``country``, ``day`` of ordering, ``count_deliveries`` and the sketch of their minutes (``minutes``).

    Every orders mart row with a delivery time counts, if its customer is known.
    """
    customers = raw_customers.select(F.col("id").alias("customer_id"), "country")
    timed = orders_mart_rows.where("delivery_time_from_order is not null").select("customer_id", "ordered_at", "delivery_time_from_order")
    return timed.join(customers, "customer_id").groupBy("country", F.to_date("ordered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("count_deliveries"),
        F.kll_sketch_agg_bigint("delivery_time_from_order", SKETCH_SIZE).alias("minutes"),
    )


def delivery_time_percentiles(summaries: DataFrame, days: Sequence[int] = TRAILING_DAYS, as_of: AsOf = None) -> DataFrame:
    """Per country, minutes within which 50, 90 and 95% of deliveries came, over the last ``days`` before ``as_of``.

    Orders of ``as_of`` itself are left out, and so are countries without any in the range.
    """
    ranges = summaries.withColumn("days", F.explode(F.lit([int(d) for d in days])))
    inside = ranges.where((F.col("day") < as_of_date(as_of)) & (F.col("day") >= F.date_sub(as_of_date(as_of), F.col("days"))))
    merged = inside.groupBy("country", "days").agg(
        F.sum("count_deliveries").alias("count_deliveries"), F.kll_merge_agg_bigint("minutes", SKETCH_SIZE).alias("minutes"))
    return merged.select("country", "days", "count_deliveries", *[
        F.kll_sketch_get_quantile_bigint("minutes", F.lit(share)).cast("double").alias(name) for name, share in SHARES.items()])
