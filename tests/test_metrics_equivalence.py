"""Customer metrics from per-order sums equal metrics over the orders mart rows."""

import os

import pytest
from fixtures import AS_OF, frames
from support import rows_of

from storeroom.plans import marts, staging


def _both(orders, deliveries, as_of):
    staged_orders, staged_deliveries = staging.stage_orders(orders), staging.stage_deliveries(deliveries)
    by_rows = marts.customer_metrics(marts.orders_mart(staged_orders, staged_deliveries), as_of=as_of)
    by_sums = marts.customer_metrics_from_orders(staged_orders, staged_deliveries, as_of=as_of)
    return by_rows, by_sums


def test_hand_written_shop(spark):
    raw = frames(spark)
    by_rows, by_sums = _both(raw["orders"], raw["deliveries"], AS_OF)
    assert by_sums.columns == by_rows.columns
    assert by_sums.dtypes == by_rows.dtypes
    assert rows_of(by_sums) == rows_of(by_rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_stored_tables(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    orders = spark.read.parquet(f"{data_dir}/orders_us.parquet")
    deliveries = spark.read.parquet(f"{data_dir}/deliveries.parquet")
    by_rows, by_sums = _both(orders, deliveries, "2025-01-15")
    assert rows_of(by_sums) == rows_of(by_rows)


def test_repeated_orders_and_deliveries(spark):
    from support import ts

    # Repeated order rows, repeated delivery rows, null times and null keys.
    orders = spark.createDataFrame(
        [
            (1, 10, ts("2025-01-10 10:00:30"), "sent", None),
            (1, 10, ts("2025-01-10 10:00:30"), "sent", None),
            (2, 10, None, "ordered", None),
            (None, 10, ts("2025-01-01 00:00:00"), None, None),
            (3, None, ts("2024-12-20 23:59:59"), "delivered", None),
        ],
        "id bigint, customer_id bigint, created_at timestamp_ntz, status string, total_amount decimal(12,2)",
    )
    deliveries = spark.createDataFrame(
        [
            (7, 1, "delivered", ts("2025-01-10 09:00:00"), ts("2025-01-10 11:30:10")),
            (7, 1, "delivered", ts("2025-01-10 09:00:00"), ts("2025-01-10 11:30:10")),
            (8, 1, "delivered", None, ts("2025-01-09 08:00:00")),
            (9, 2, "delivered", ts("2025-01-11 09:00:00"), None),
            (10, 3, "delivered", ts("2024-12-21 00:00:00"), ts("2024-12-21 00:00:01")),
            (11, None, "delivered", ts("2024-12-21 00:00:00"), ts("2024-12-21 00:00:01")),
            (12, 3, "failed", ts("2024-12-21 00:00:00"), ts("2024-12-21 00:00:01")),
        ],
        "id bigint, order_id bigint, status string, picked_up_at timestamp_ntz, delivered_at timestamp_ntz",
    )
    by_rows, by_sums = _both(orders, deliveries, "2025-01-15")
    assert rows_of(by_sums) == rows_of(by_rows)


def _orders_mart_inputs(spark, data_root, scale):
    if scale == "fixture":
        raw = frames(spark)
        return staging.stage_orders(raw["orders"]), staging.stage_deliveries(raw["deliveries"])
    data_dir = os.path.join(data_root, scale)
    return (
        staging.stage_orders(spark.read.parquet(f"{data_dir}/orders_us.parquet")),
        staging.stage_deliveries(spark.read.parquet(f"{data_dir}/deliveries.parquet")),
    )


@pytest.mark.parametrize("scale", ["fixture", "sf0.001", "sf0.01", "odd"])
def test_repeated_mart_ids_without_the_mart(spark, data_root, scale):
    from storeroom.operators.checks import check_unique
    from storeroom.plans import quality

    orders, deliveries = _orders_mart_inputs(spark, data_root, scale)
    mart = marts.orders_mart(orders, deliveries)
    repeated = quality.orders_mart_repeated_ids(orders, deliveries)
    assert repeated.dtypes == check_unique(mart, "order_id").dtypes
    assert rows_of(repeated) == rows_of(check_unique(mart, "order_id"))


@pytest.mark.parametrize("scale", ["fixture", "sf0.001", "sf0.01", "odd"])
def test_orders_mart_rules_without_the_mart(spark, data_root, scale):
    from storeroom.operators.checks import rule_failures
    from storeroom.plans import quality

    orders, deliveries = _orders_mart_inputs(spark, data_root, scale)
    by_rows = rule_failures(marts.orders_mart(orders, deliveries), quality.ORDERS_MART_RULES)
    by_parts = quality.orders_mart_checks_from_staged(orders, deliveries)
    assert by_parts.dtypes == by_rows.dtypes
    assert rows_of(by_parts) == rows_of(by_rows)


@pytest.mark.parametrize("scale", ["fixture", "odd"])
def test_customers_mart_rules_without_the_mart(spark, data_root, scale):
    from support import REPORT_DATE

    from storeroom.plans import quality

    orders, deliveries = _orders_mart_inputs(spark, data_root, scale)
    raw = frames(spark) if scale == "fixture" else {
        name: spark.read.parquet(os.path.join(data_root, scale, f"{table}.parquet"))
        for name, table in (("customers", "customers"), ("surveys", "customer_survey_responses"))}
    customers, surveys = staging.stage_customers(raw["customers"]), staging.stage_surveys(raw["surveys"])
    metrics = marts.customer_metrics_from_orders(orders, deliveries, as_of=REPORT_DATE)
    by_rows = quality.customers_mart_checks(marts.customers_mart_from_metrics(customers, metrics, surveys))
    by_parts = quality.customers_mart_checks_from_metrics(customers, metrics, surveys)
    assert by_parts.dtypes == by_rows.dtypes
    assert rows_of(by_parts) == rows_of(by_rows)
