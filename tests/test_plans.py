"""Physical plans: no Python in the data path, filters at the scan, no pair explosions."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from storeroom.operators.joins import keep_all_left_join
from storeroom.plans import jobs

BATCH_JOBS = [
    "read_orders_source", "stage_customers", "stage_orders", "stage_deliveries", "stage_surveys", "stage_payments",
    "orders_mart", "customers_mart", "customer_order_metrics", "delivered_deliveries", "order_status_mapping",
    "survey_date_parse_failures", "payments_missing_order_id", "payments_unmatched_orders", "undelivered_orders_by_status", "customers_without_email",
    "orders_unmatched_customers", "surveys_unmatched_customers", "orders_source_id_unique",
    "orders_source_id_not_null", "orders_mart_id_unique", "orders_mart_id_not_null",
    "orders_mart_collection_time_positive", "orders_mart_order_time_positive", "customers_mart_id_unique",
    "customers_mart_id_not_null", "customers_mart_collection_time_positive", "customers_mart_order_time_positive",
    "source_checks", "data_checks",
]


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def no_static_broadcast(spark):
    """Plan as for large tables, where no input fits under the broadcast limit."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plans {banned}"


def test_data_checks_scan_orders_three_times(spark, data_dir):
    plan = plan_of(jobs.data_checks(spark, data_dir), "simple")
    assert plan.count("orders_us.parquet") <= 3


def test_delivered_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.orders_mart(spark, data_dir))
    assert "EqualTo(status,delivered)" in plan


def test_customers_mart_reads_only_needed_order_columns(spark, data_dir):
    plan = plan_of(jobs.customers_mart(spark, data_dir))
    order_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "created_at" in line]
    assert order_scans
    for line in order_scans:
        assert "status" not in line and "total_amount" not in line and "currency" not in line


def test_orders_shuffled_once_for_the_mart(spark, data_dir, no_static_broadcast):
    df = jobs.orders_mart(spark, data_dir)
    df.collect()
    plan = plan_of(df, "simple")
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_hot_right_key_is_split(spark, no_static_broadcast):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.shuffle.partitions": "32",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        left = spark.range(0, 50000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("lv"))
        # a third of the right side carries one key
        right = spark.range(0, 300000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("rk"), F.col("id").alias("rv")
        )
        joined = keep_all_left_join(left, right, "k", "rk")
        plain = left.join(right, left["k"] == right["rk"], "left")
        assert joined.exceptAll(plain).count() == 0 and plain.exceptAll(joined).count() == 0
        joined.collect()
        assert "skew=true" in plan_of(joined, "simple").split("== Initial Plan ==")[0]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_mart_row_listings_keep_only_the_branches_that_can_fail(spark, data_dir, no_static_broadcast):
    # Non-positive durations exist only on order-delivery pairs: Catalyst
    # drops the parts of the join whose durations are null when planning.
    durations = plan_of(jobs.orders_mart_collection_time_positive(spark, data_dir))
    assert "Inner" in durations and "LeftOuter" not in durations and "Union" not in durations
    # Null ids exist only on order rows without an id: the keyed parts come
    # back empty and adaptive execution drops them while running.
    null_ids = jobs.orders_mart_id_not_null(spark, data_dir)
    null_ids.collect()
    final = plan_of(null_ids, "simple").split("== Initial Plan ==")[0]
    assert "Join" not in final
