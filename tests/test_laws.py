"""Properties that hold on any input: row counts kept, windows nested, parts adding up."""

import os

import pytest
from pyspark.sql import functions as F

from storeroom.plans import jobs

SCALES = ("sf0.01", "odd")


@pytest.fixture(params=SCALES)
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_staging_keeps_row_counts(spark, data_dir):
    for job, table in [
        (jobs.stage_customers, "customers"),
        (jobs.stage_orders, "orders_us"),
        (jobs.stage_deliveries, "deliveries"),
        (jobs.stage_surveys, "customer_survey_responses"),
        (jobs.stage_payments, "payments"),
    ]:
        assert job(spark, data_dir).count() == spark.read.parquet(f"{data_dir}/{table}.parquet").count()


def test_status_label_never_null(spark, data_dir):
    staged = jobs.stage_orders(spark, data_dir)
    assert staged.where(F.col("order_status_normalized").isNull()).count() == 0


def test_orders_mart_keeps_every_order_row(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/orders_us.parquet")
    mart = jobs.orders_mart(spark, data_dir)
    per_key = mart.groupBy("order_id", "customer_id", "ordered_at", "order_status", "total_amount").count()
    raw_keys = raw.groupBy(
        F.col("id").alias("order_id"), "customer_id", F.col("created_at").alias("ordered_at"),
        F.col("status").alias("order_status"), "total_amount",
    ).count()
    keys = raw_keys.columns[:-1]
    # subtract compares rows null-safely, so null ids and statuses count too
    assert raw_keys.select(keys).subtract(per_key.select(keys)).count() == 0
    assert mart.count() >= raw.count()


def test_customers_mart_keeps_every_customer(spark, data_dir):
    customers = spark.read.parquet(f"{data_dir}/customers.parquet")
    mart = jobs.customers_mart(spark, data_dir)
    assert mart.select("customer_id").distinct().count() == customers.count()


def test_trailing_counts_are_nested(spark, data_dir):
    metrics = jobs.customer_order_metrics(spark, data_dir)
    broken = metrics.where(
        ~(
            (F.col("count_orders") >= F.col("count_orders_last_360_days"))
            & (F.col("count_orders_last_360_days") >= F.col("count_orders_last_90_days"))
            & (F.col("count_orders_last_90_days") >= F.col("count_orders_last_30_days"))
            & (F.col("count_orders_last_30_days") >= 0)
        )
    )
    assert broken.count() == 0


def test_status_mapping_adds_up(spark, data_dir):
    mapping = jobs.order_status_mapping(spark, data_dir)
    total = mapping.agg(F.sum("n_rows")).first()[0]
    assert total == spark.read.parquet(f"{data_dir}/orders_us.parquet").count()


def test_unmatched_and_matched_orders_make_the_mart(spark, data_dir):
    mart = jobs.orders_mart(spark, data_dir)
    unmatched = jobs.orders_unmatched_customers(spark, data_dir)
    customers = spark.read.parquet(f"{data_dir}/customers.parquet")
    matched = mart.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    assert unmatched.count() + matched.count() == mart.count()


def test_report_rows_are_stored_rows(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/payments.parquet")
    listed = jobs.payments_missing_order_id(spark, data_dir)
    assert listed.columns == stored.columns
    assert listed.exceptAll(stored).count() == 0
