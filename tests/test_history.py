"""Reports over time and unmatched-row reports, against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from support import ts

from storeroom.plans import history, staging

ORDERS = "id long, customer_id long, created_at timestamp_ntz, status string, total_amount decimal(12,2), loaded_at timestamp_ntz"


@pytest.fixture(scope="module")
def orders(spark):
    jan, feb, may = ts("2024-01-31T10:00:00"), ts("2024-02-01T00:00:00"), ts("2024-05-02T08:30:00")
    return spark.createDataFrame([
        (1, 7, jan, "sent", Decimal("10.00"), jan),
        (1, 7, jan, "sent", Decimal("10.00"), jan),
        (1, 7, jan, "returned", Decimal("12.50"), ts("2024-01-31T10:00:01")),
        (1, 7, jan, "lost", None, may),
        (1, 7, jan, "lost", Decimal("9.00"), may),
        (2, 7, feb, "sent", None, feb),
        (3, 8, may, None, Decimal("5.00"), may),
        (4, 99, may, "sent", Decimal("5.00"), may),
        (5, 8, None, "sent", Decimal("5.00"), may),
        (None, 8, may, "sent", Decimal("5.00"), may),
    ], ORDERS)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(7, "a@example.com"), (8, None), (9, "c@example.com"), (10, "a@example.com")], "id long, email string")


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [(1, "delivered", ts("2024-02-01T10:00:00")), (1, "delivered", ts("2024-01-31T10:05:30")), (2, "failed", None),
            (3, "delivered ", ts("2024-05-03T00:00:00")), (None, "delivered", ts("2024-05-03T00:00:00"))]
    return staging.stage_deliveries(spark.createDataFrame(
        [(i, order, status, None, at) for i, (order, status, at) in enumerate(rows)],
        "id long, order_id long, status string, picked_up_at timestamp_ntz, delivered_at timestamp_ntz"))


@pytest.fixture(scope="module")
def payments(spark):
    # Payment records made up for the test.
    texts = ['{"order_id": 1, "amount": 1000, "status": "succeeded"}', '{"order_id": "1", "amount": null, "status": "succeeded"}',
             '{"order_id": 1, "amount": 333, "status": "failed"}', '{"order_id": 3, "amount": 501, "status": "succeeded"}',
             '{"order_id": 77, "amount": 5}', '{"order_id": "01"}', '{"order_id": 1', '{"order_id": null}', None]
    rows = [(f"p{i}", text) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "id string, json_data string")


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_order_versions_follow_each_other(orders):
    periods = found(history.order_history(orders).where("id <= 2").select("id", "status", "total_amount", "valid_from", "valid_to"))
    first, second, third = ts("2024-01-31T10:00:00"), ts("2024-01-31T10:00:01"), ts("2024-05-02T08:30:00")
    assert periods == sorted([
        (1, "sent", Decimal("10.00"), first, second), (1, "returned", Decimal("12.50"), second, third),
        (1, "lost", None, third, None), (1, "lost", Decimal("9.00"), third, None), (2, "sent", None, ts("2024-02-01T00:00:00"), None)], key=repr)
    assert history.order_history(orders).where("id is null").count() == 0


def test_retention_counts_customers_by_month(customers, orders):
    assert found(history.customer_retention(customers, orders)) == [
        (dt.date(2024, 1, 1), 0, 1, 1), (dt.date(2024, 1, 1), 1, 1, 1), (dt.date(2024, 5, 1), 0, 1, 1)]


def test_payments_settle_orders(orders, payments):
    zero = Decimal("0.00")
    assert found(history.reconcile_payments(orders, payments)) == [
        (1, Decimal("9.00"), 3, Decimal("10.00"), Decimal("-1.00")), (2, None, 0, zero, None),
        (3, Decimal("5.00"), 1, Decimal("5.01"), Decimal("-0.01")), (4, Decimal("5.00"), 0, zero, Decimal("5.00")),
        (5, Decimal("5.00"), 0, zero, Decimal("5.00"))]


def test_surveys_meet_the_order_before_them(spark, customers, orders, deliveries):
    surveys = staging.stage_surveys(spark.createDataFrame(
        [("a@example.com", 5, "2024-02-01"), ("a@example.com", 4, "2024-02-02"), ("a@example.com", 3, "n/a"), ("A@example.com", 2, "2024-02-02"),
         ("c@example.com", 1, "2024-02-02"), (None, 1, "2024-02-02")], "customer_email string, satisfaction_score int, survey_date string"))
    result = history.survey_last_orders(customers, staging.stage_orders(orders), deliveries, surveys)
    first, second = dt.date(2024, 2, 1), dt.date(2024, 2, 2)
    assert found(result) == sorted([
        (7, 5, first, 1, ts("2024-01-31T10:00:00"), 5), (7, 4, second, 2, ts("2024-02-01T00:00:00"), None), (7, 3, None, None, None, None),
        (10, 5, first, None, None, None), (10, 4, second, None, None, None), (10, 3, None, None, None, None), (9, 1, second, None, None, None)], key=repr)
