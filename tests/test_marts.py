"""Both marts and the declared checks on the hand-written shop."""

from collections import Counter

from fixtures import AS_OF, CUSTOMERS_MART, ORDERS_MART, RULE_FAILURES, frames

from storeroom.plans import marts, quality, staging


def _build(spark):
    raw = frames(spark)
    orders = staging.stage_orders(raw["orders"])
    deliveries = staging.stage_deliveries(raw["deliveries"])
    mart = marts.orders_mart(orders, deliveries)
    customers = marts.customers_mart(
        staging.stage_customers(raw["customers"]), mart, staging.stage_surveys(raw["surveys"]), as_of=AS_OF
    )
    return raw, mart, customers


def test_orders_mart(spark):
    _, mart, _ = _build(spark)
    assert mart.columns == list(marts.ORDERS_MART_COLUMNS)
    assert Counter(tuple(r) for r in mart.collect()) == Counter(ORDERS_MART)


def test_customers_mart(spark):
    _, _, customers = _build(spark)
    assert customers.columns == [
        "customer_id", "first_name", "last_name", "email", "satisfaction_score", "survey_date", "count_orders",
        "first_order_at", "most_recent_order_at", "average_delivery_time_from_collection",
        "average_delivery_time_from_order", "count_orders_last_30_days", "count_orders_last_90_days",
        "count_orders_last_360_days",
    ]
    got = Counter(
        tuple(v for k, v in r.asDict().items() if k not in ("first_name", "last_name", "email"))
        for r in customers.collect()
    )
    assert got == Counter(CUSTOMERS_MART)


def test_customers_mart_types(spark):
    _, _, customers = _build(spark)
    types = dict(customers.dtypes)
    assert types["count_orders"] == "bigint"
    assert types["average_delivery_time_from_order"] == "double"
    assert types["count_orders_last_360_days"] == "bigint"
    assert types["first_order_at"] == "timestamp_ntz"
    assert types["survey_date"] == "date"


def test_declared_rule_failures(spark):
    raw, mart, customers = _build(spark)
    report = quality.data_checks(raw["orders"], mart, customers)
    got = {(r.table_name, r.column_name, r.check_name): (r.failures, r.passed) for r in report.collect()}
    assert got == {k: (v, v == 0) for k, v in RULE_FAILURES.items()}


def test_customers_mart_keeps_every_customer_and_extra_columns(spark):
    raw = frames(spark)
    customers = raw["customers"].selectExpr("*", "'gold' AS tier")
    mart = marts.orders_mart(staging.stage_orders(raw["orders"]), staging.stage_deliveries(raw["deliveries"]))
    out = marts.customers_mart(
        staging.stage_customers(customers), mart, staging.stage_surveys(raw["surveys"]), as_of=AS_OF
    )
    assert out.columns[:5] == ["customer_id", "first_name", "last_name", "email", "tier"]
    assert {r.customer_id for r in out.select("customer_id").collect()} == {1, 2, 3, 4}


def test_empty_inputs(spark):
    raw = frames(spark)
    empty = {k: v.limit(0) for k, v in raw.items()}
    mart = marts.orders_mart(staging.stage_orders(empty["orders"]), staging.stage_deliveries(empty["deliveries"]))
    assert mart.count() == 0
    customers = marts.customers_mart(
        staging.stage_customers(raw["customers"]), mart, staging.stage_surveys(empty["surveys"]), as_of=AS_OF
    )
    rows = customers.collect()
    assert len(rows) == 4 and all(r.count_orders == 0 and r.count_orders_last_30_days is None for r in rows)
    report = quality.data_checks(empty["orders"], mart, customers.limit(0))
    assert all(r.failures == 0 and r.passed for r in report.collect())


def test_reporting_date_defaults_to_today(spark):
    import datetime as dt

    raw = frames(spark)
    orders, deliveries = staging.stage_orders(raw["orders"]), staging.stage_deliveries(raw["deliveries"])
    today = marts.customer_metrics_from_orders(orders, deliveries)
    pinned = marts.customer_metrics_from_orders(orders, deliveries, as_of=dt.date.today())
    assert sorted(map(tuple, today.collect()), key=str) == sorted(map(tuple, pinned.collect()), key=str)
