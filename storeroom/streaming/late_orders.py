"""Alerts for orders not delivered in time, from orders and deliveries as they arrive.

An alert is due when time passes, not when a row arrives, and rows may come in any
order: a timely delivery or a cancellation withdraws an alert, an earlier order row
moves it. So every micro-batch keeps a table of orders still to be watched, each
with the moment it is due, and the alerts of any moment are those that are due by
then. Orders settled for now leave the table; what was known of them is kept
apart, in case another row of theirs arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeroom.functions.status import CANCELED_LABEL
from storeroom.plans.marts import delivered
from storeroom.plans.staging import stage_deliveries, stage_orders
from storeroom.sources.batch_tables import BatchTables
from storeroom.sources.catalog import SourceCatalog
from storeroom.streaming.appenders import StreamTarget, read_source_stream, require_output, trigger_options

HOURS_TO_DELIVER = 168
_WATCHED_SCHEMA = "order_id long, ordered_at timestamp_ntz, due_at timestamp_ntz, delivered_at timestamp_ntz"


def _known(rows: DataFrame) -> DataFrame:
    """All that matters of each order, however many rows tell of it."""
    return rows.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), F.min("delivered_at").alias("delivered_at"), F.max("canceled").alias("canceled"))


def _to_watch(known: DataFrame, hours: int) -> DataFrame:
    """Orders neither canceled nor delivered in time."""
    timed = known.withColumn("due_at", F.col("ordered_at") + F.make_dt_interval(hours=F.lit(hours)))
    open_or_late = F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("due_at"))
    return timed.where(F.col("due_at").isNotNull() & ~F.coalesce("canceled", F.lit(False)) & open_or_late).select(
        "order_id", "ordered_at", "due_at", "delivered_at")


def stream_late_orders(
    sources: SourceCatalog,
    target: StreamTarget,
    hours: int = HOURS_TO_DELIVER,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that watches orders until they are delivered or canceled."""
    require_output(sources.spark, target)

    def take_in(batch: DataFrame, number: int) -> None:
        tables = BatchTables(batch.sparkSession, target.output_path, require_output(batch.sparkSession, target))
        if number in tables.finished:
            return
        new = tables.write(_known(batch), "known")
        earlier = tables.all_parts("known", new).join(new.select("order_id"), "order_id", "left_semi")
        watched = _to_watch(_known(earlier.unionByName(new)), hours)
        last = tables.last_part("watched")
        if last:
            watched = watched.unionByName(last.join(new.select("order_id"), "order_id", "left_anti"))
        tables.write(watched, "watched")
        tables.finish(number)

    orders = stage_orders(read_source_stream(sources, "ecomm", "orders", max_files_per_trigger)).select(
        "order_id", "ordered_at", (F.col("order_status_normalized") == CANCELED_LABEL).alias("canceled"))
    deliveries = delivered(stage_deliveries(read_source_stream(sources, "ecomm", "deliveries", max_files_per_trigger)))
    arriving = orders.unionByName(deliveries.select("order_id", "delivered_at"), allowMissingColumns=True)
    return (
        arriving.where("order_id is not null")
        .writeStream.queryName("late_orders_stream")
        .foreachBatch(take_in)
        .option("checkpointLocation", target.checkpoint_path)
        .trigger(**trigger_options(processing_time))
        .start()
    )


def late_orders(sources: SourceCatalog, target: StreamTarget, moment: str) -> DataFrame:
    """The alerts as of ``moment``, a wall-clock time, from all rows taken in so far.

    One row per order that was due by then and not delivered in time; a late delivery
    fills ``delivered_at``.
    """
    spark = sources.spark
    watched = BatchTables(spark, target.output_path, require_output(spark, target)).last_part("watched")
    if not watched:
        watched = spark.createDataFrame([], _WATCHED_SCHEMA)
    return watched.where(F.col("due_at") <= F.lit(moment).cast("timestamp_ntz"))
