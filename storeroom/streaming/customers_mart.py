"""The customers mart, kept current while orders and deliveries arrive.

Both raw tables are read as one stream. An order row counts differently once a
delivery of it arrives, and either may come first by months, so nothing can be
forgotten and no watermark applies. What has arrived is kept as tables: order
rows and delivery sums per order, both already counted together, and the sums
behind every customer's metrics.

A micro-batch only works on the orders it touches. Their contribution to the
customers' sums as of before the batch is taken off, their contribution with
the batch is added, and the mart is written anew from the customers' sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeroom.functions.cutoffs import TRAILING_DAYS, AsOf
from storeroom.plans import marts
from storeroom.plans.staging import stage_customers, stage_deliveries, stage_orders, stage_surveys
from storeroom.sources.catalog import SourceCatalog
from storeroom.streaming.appenders import StreamTarget, read_source_stream, require_output, trigger_options
from storeroom.sources.batch_tables import BatchTables

_ORDER_COLUMNS = ("order_id", "customer_id", "ordered_at")
_DELIVERY_COLUMNS = ("order_id", "delivery_status", "picked_up_at", "delivered_at")


def _tables(spark: SparkSession, target: StreamTarget) -> BatchTables:
    return BatchTables(spark, target.output_path, require_output(spark, target))


def _mart(sources: SourceCatalog, sums: DataFrame, days: Sequence[int]) -> DataFrame:
    customers = stage_customers(sources.read("ecomm", "customers"))
    surveys = stage_surveys(sources.read("sheets", "customer_survey_responses"))
    return marts.customers_mart_from_metrics(customers, marts.metrics_from_sums(sums, days), surveys, days)


def _added_up(sums: DataFrame, days: Sequence[int]) -> DataFrame:
    return sums.groupBy("customer_id").agg(
        F.min("first_order_at").alias("first_order_at"),
        F.max("most_recent_order_at").alias("most_recent_order_at"),
        *[F.sum(c).alias(c) for c in marts.sum_columns(days)],
    )


def _take_in(sources: SourceCatalog, target: StreamTarget, as_of: AsOf, days: Sequence[int]):
    def take_in(batch: DataFrame, number: int) -> None:
        tables = _tables(batch.sparkSession, target)
        if number in tables.finished:
            return
        orders = batch.where("is_order").groupBy(*_ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        new_orders = tables.write(orders, "orders")
        new_deliveries = tables.write(marts.delivery_sums(batch.where("not is_order")), "deliveries")
        touched = new_orders.select("order_id").union(new_deliveries.select("order_id")).distinct()
        old_orders = tables.all_parts("orders", new_orders).join(touched, "order_id", "left_semi")
        old_deliveries = tables.all_parts("deliveries", new_deliveries).join(touched, "order_id", "left_semi")

        def per_order(deliveries: DataFrame) -> DataFrame:
            return deliveries.groupBy("order_id").agg(*[F.sum(c).alias(c) for c in marts.DELIVERY_SUMS])

        before = marts.customer_sums(old_orders, per_order(old_deliveries), days, as_of)
        now = marts.customer_sums(old_orders.unionByName(new_orders), per_order(old_deliveries.unionByName(new_deliveries)), days, as_of)
        outdated = before.select(
            "customer_id", "first_order_at", "most_recent_order_at", *[(-F.col(c)).alias(c) for c in marts.sum_columns(days)])
        changes = now.unionByName(outdated)
        last = tables.last_part("sums")
        sums = tables.write(_added_up(changes.unionByName(last) if last else changes, days), "sums")
        tables.write(_mart(sources, sums, days), "mart")
        tables.finish(number)

    return take_in


def stream_customers_mart(
    sources: SourceCatalog,
    target: StreamTarget,
    as_of: AsOf,
    days: Sequence[int] = TRAILING_DAYS,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the customers mart for the fixed reporting date ``as_of``.

    Customers and survey answers are read whole with every batch.
    """
    require_output(sources.spark, target)
    orders = stage_orders(read_source_stream(sources, "ecomm", "orders", max_files_per_trigger)).select(*_ORDER_COLUMNS)
    deliveries = stage_deliveries(read_source_stream(sources, "ecomm", "deliveries", max_files_per_trigger)).select(*_DELIVERY_COLUMNS)
    arriving = orders.withColumn("is_order", F.lit(True)).unionByName(
        deliveries.withColumn("is_order", F.lit(False)), allowMissingColumns=True)
    return (
        arriving.writeStream.queryName("customers_mart_stream")
        .foreachBatch(_take_in(sources, target, as_of, days))
        .option("checkpointLocation", target.checkpoint_path)
        .trigger(**trigger_options(processing_time))
        .start()
    )


def read_customers_mart(sources: SourceCatalog, target: StreamTarget, as_of: AsOf, days: Sequence[int] = TRAILING_DAYS) -> DataFrame:
    """The mart as of the last finished batch; before the first, every customer without orders."""
    written = _tables(sources.spark, target).last_part("mart")
    if written:
        return written
    orders = stage_orders(sources.read("ecomm", "orders")).limit(0).select(*_ORDER_COLUMNS, F.lit(1).cast("long").alias("copies"))
    per_order = marts.delivery_sums(stage_deliveries(sources.read("ecomm", "deliveries")).limit(0))
    return _mart(sources, marts.customer_sums(orders, per_order, days, as_of), days)
