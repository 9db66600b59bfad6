"""The raw-orders checks, kept current while order rows arrive.

``id unique`` needs, for every id ever seen, how many rows carried it - ids
repeated months apart still count. That count lives in Spark's state store:
a streaming ``groupBy(id).count()`` keeps one running count per id, updated
by each micro-batch in time proportional to the batch, and spread over the
shuffle partitions like any aggregation (a RocksDB state store keeps it off
the JVM heap at scale).

Each micro-batch emits the ids it touched with their new running counts. Only
the ones that matter for the checks - counts above one, and the null id - are
appended to a small failure log. Because counts only grow, "some logged count
above one" is exactly "the id is repeated", and the latest null count is the
largest logged one. Both readings are unchanged if a batch is replayed after a
crash, so the report is exact without any transactional sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeroom.operators.checks import NOT_NULL, UNIQUE, summary_to_rule_rows
from storeroom.plans.quality import SOURCE_RULES
from storeroom.sources.catalog import SourceCatalog
from storeroom.streaming.appenders import StreamTarget, read_source_stream, require_output, trigger_options

FAILURE_LOG_SCHEMA = "id bigint, n bigint, batch_id bigint"


def _append_failures(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.where(F.col("id").isNull() | (F.col("n") > 1))
            .select(F.col("id").cast("bigint"), F.col("n").cast("bigint"), F.lit(batch_id).cast("bigint").alias("batch_id"))
            .write.mode("append")
            .parquet(log_path)
        )

    return write


def stream_orders_source_checks(
    sources: SourceCatalog,
    target: StreamTarget,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that maintains the failure log behind the source checks."""
    require_output(sources.spark, target)
    orders = read_source_stream(sources, "ecomm", "orders", max_files_per_trigger)
    running = orders.select("id").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return (
        running.writeStream.queryName("orders_source_checks_stream")
        .outputMode("update")
        .foreachBatch(_append_failures(target.output_path))
        .option("checkpointLocation", target.checkpoint_path)
        .trigger(**trigger_options(processing_time))
        .start()
    )


def source_check_report(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The two check rows as of the last committed micro-batch."""
    if require_output(spark, target):
        log = spark.read.schema(FAILURE_LOG_SCHEMA).parquet(target.output_path)
    else:
        log = spark.createDataFrame([], FAILURE_LOG_SCHEMA)
    by_check = {rule.check_name: rule for rule in SOURCE_RULES}
    unique_rule, not_null_rule = by_check[UNIQUE], by_check[NOT_NULL]
    summary = log.agg(
        F.count_distinct(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("id"))).alias("__unique"),
        F.max(F.when(F.col("id").isNull(), F.col("n"))).alias("__not_null"),
    )
    return summary_to_rule_rows(summary, [(unique_rule, "__unique"), (not_null_rule, "__not_null")])
