"""The project's declared data checks.

Ten rules guard the raw orders source and both marts. The unique rules on
``customers.customer_id`` and ``orders.order_id`` are the only guards against
join fan-out; the greater-than-zero rules flag deliveries recorded before
their pickup or order time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.durations import minutes_between
from storeroom.operators.checks import (
    GREATER_THAN_ZERO,
    NOT_NULL,
    UNIQUE,
    Rule,
    combine_results,
    rule_failures,
    summary_to_rule_rows,
)
from storeroom.plans.marts import delivered
from storeroom.sources.catalog import require_columns

ORDERS_SOURCE_TABLE = "ecomm.orders"
CUSTOMERS_MART_TABLE = "customers"
ORDERS_MART_TABLE = "orders"

# Declared rules, per checked relation.
SOURCE_RULES = (
    Rule(ORDERS_SOURCE_TABLE, "id", UNIQUE),
    Rule(ORDERS_SOURCE_TABLE, "id", NOT_NULL),
)
CUSTOMERS_MART_RULES = (
    Rule(CUSTOMERS_MART_TABLE, "customer_id", UNIQUE),
    Rule(CUSTOMERS_MART_TABLE, "customer_id", NOT_NULL),
    Rule(CUSTOMERS_MART_TABLE, "average_delivery_time_from_collection", GREATER_THAN_ZERO),
    Rule(CUSTOMERS_MART_TABLE, "average_delivery_time_from_order", GREATER_THAN_ZERO),
)
ORDERS_MART_RULES = (
    Rule(ORDERS_MART_TABLE, "order_id", UNIQUE),
    Rule(ORDERS_MART_TABLE, "order_id", NOT_NULL),
    Rule(ORDERS_MART_TABLE, "delivery_time_from_collection", GREATER_THAN_ZERO),
    Rule(ORDERS_MART_TABLE, "delivery_time_from_order", GREATER_THAN_ZERO),
)
DECLARED_RULES = SOURCE_RULES + CUSTOMERS_MART_RULES + ORDERS_MART_RULES


def source_checks(raw_orders: DataFrame) -> DataFrame:
    """The two checks on the raw orders source: id unique, id not null."""
    return rule_failures(raw_orders, SOURCE_RULES)


def orders_mart_checks(orders_mart_rows: DataFrame) -> DataFrame:
    return rule_failures(orders_mart_rows, ORDERS_MART_RULES)


def customers_mart_checks(customers_mart_rows: DataFrame) -> DataFrame:
    return rule_failures(customers_mart_rows, CUSTOMERS_MART_RULES)


def data_checks(raw_orders: DataFrame, orders_mart_rows: DataFrame, customers_mart_rows: DataFrame) -> DataFrame:
    """All ten declared rules as one report, one row per rule."""
    return combine_results(
        [
            source_checks(raw_orders),
            customers_mart_checks(customers_mart_rows),
            orders_mart_checks(orders_mart_rows),
        ]
    )


def customers_mart_checks_from_metrics(
    staged_customers: DataFrame, metrics: DataFrame, staged_surveys: DataFrame
) -> DataFrame:
    """The four customers mart rules, from order metrics per ``customer_id`` and without the mart.

    A customer has as many mart rows as survey answers under its email, or one,
    so a count of answers per email is all that the rules need of the surveys.
    """
    require_columns(staged_customers, ["customer_id", "email"], "customers mart checks customers")
    require_columns(staged_surveys, ["customer_email"], "customers mart checks surveys")
    durations = [rule.column_name for rule in CUSTOMERS_MART_RULES if rule.check_name == GREATER_THAN_ZERO]
    metrics = metrics.select(metrics["customer_id"].alias("__metrics_customer_id"), *durations)
    answers = staged_surveys.where(staged_surveys["customer_email"].isNotNull()).groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("__answers"))
    answers = answers.select("customer_email", "__answers", F.lit(True).alias("__has_email"))
    # Customers without an email match no answer; under their own ids they spread over all tasks.
    customers = staged_customers.select(
        "customer_id",
        F.coalesce("email", F.col("customer_id").cast("string")).alias("__email"),
        F.col("email").isNotNull().alias("__has_email"),
    )
    rows = customers.join(metrics, customers["customer_id"] == metrics["__metrics_customer_id"], "left").join(
        answers, (F.col("__email") == answers["customer_email"]) & (customers["__has_email"] == answers["__has_email"]), "left")
    n_rows = F.coalesce("__answers", F.lit(1))
    per_id = rows.groupBy("customer_id").agg(
        F.sum(n_rows).alias("__rows"), *[F.sum(F.when(F.col(c) <= 0, n_rows)).alias(f"__{c}") for c in durations])
    has_id = F.col("customer_id").isNotNull()
    counts = {UNIQUE: F.count_if(has_id & (F.col("__rows") > 1)), NOT_NULL: F.sum(F.when(~has_id, F.col("__rows")))}
    labelled = [(rule, f"__rule_{i}") for i, rule in enumerate(CUSTOMERS_MART_RULES)]
    summary = per_id.agg(*[
        (F.sum(f"__{rule.column_name}") if rule.check_name == GREATER_THAN_ZERO else counts[rule.check_name]).alias(alias)
        for rule, alias in labelled
    ])
    return summary_to_rule_rows(summary, labelled)


def _mart_rows_per_order(staged_orders: DataFrame, staged_deliveries: DataFrame) -> DataFrame:
    """Per order id (null as one group): order rows, deliveries and the mart rows they make."""
    require_columns(staged_orders, ["order_id"], "orders mart checks orders")
    require_columns(staged_deliveries, ["order_id", "delivery_status"], "orders mart checks deliveries")
    orders = staged_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("__order_rows"))
    done = delivered(staged_deliveries)
    done = done.where(done["order_id"].isNotNull())
    per_key = done.groupBy(done["order_id"].alias("__delivery_order_id")).agg(F.count(F.lit(1)).alias("__deliveries"))
    joined = orders.join(per_key, orders["order_id"] == per_key["__delivery_order_id"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "order_id",
        joined["__order_rows"],
        F.coalesce(joined["__deliveries"], zero).alias("__deliveries"),
        (joined["__order_rows"] * F.greatest(F.coalesce(joined["__deliveries"], zero), F.lit(1).cast("long"))).alias(
            "__mart_rows"
        ),
    )


def orders_mart_repeated_ids(staged_orders: DataFrame, staged_deliveries: DataFrame) -> DataFrame:
    """``(unique_field, n_records)`` for order ids held by 2+ orders mart rows.

    An order id appears in the mart once per order row and successful
    delivery, or once per order row without one, so its row count is known
    from two per-id counts without building the mart.
    """
    per_order = _mart_rows_per_order(staged_orders, staged_deliveries)
    return per_order.where(F.col("order_id").isNotNull() & (F.col("__mart_rows") > 1)).select(
        F.col("order_id").alias("unique_field"), F.col("__mart_rows").alias("n_records")
    )


def orders_mart_checks_from_staged(
    staged_orders: DataFrame, staged_deliveries: DataFrame, with_source: bool = False
) -> DataFrame:
    """The four orders mart rules, evaluated from the staged inputs without the mart.

    ``with_source`` adds the two rules on the raw orders, whose ids staging copies
    row for row, from the same grouping of orders by id.

    * ids held by several mart rows follow from per-id counts of order rows and
      successful deliveries;
    * mart rows with a null id are the order rows with a null id, since a null
      id never matches a delivery;
    * a duration can only be zero or negative on a mart row that pairs an order
      with a delivery, so both duration rules count over the inner join of the
      two, which adaptive execution can split on either side; order rows
      without a delivery have null durations and pass.
    """
    unique_rule, not_null_rule, collection_rule, order_rule = ORDERS_MART_RULES
    require_columns(staged_orders, ["order_id", "ordered_at"], "orders mart checks orders")
    require_columns(staged_deliveries, ["order_id", "picked_up_at", "delivered_at"], "orders mart checks deliveries")

    per_order = _mart_rows_per_order(staged_orders, staged_deliveries)
    # An id has several mart rows when it has several order rows or several
    # deliveries; testing the counts avoids multiplying two large ones.
    has_id, several = F.col("order_id").isNotNull(), F.col("__order_rows") > 1
    ids = per_order.agg(
        F.count_if(has_id & several).alias("__source_unique"),
        F.count_if(has_id & (several | (F.col("__deliveries") > 1))).alias("__unique"),
        F.sum(F.when(~has_id, F.col("__order_rows"))).alias("__not_null"),
    )
    id_rules = [(unique_rule, "__unique"), (not_null_rule, "__not_null")]
    if with_source:
        id_rules += zip(SOURCE_RULES, ("__source_unique", "__not_null"), strict=True)

    orders = staged_orders.where(staged_orders["order_id"].isNotNull()).select("order_id", "ordered_at")
    done = delivered(staged_deliveries)
    done = done.select(done["order_id"].alias("__delivery_order_id"), "picked_up_at", "delivered_at")
    pairs = orders.join(done, orders["order_id"] == done["__delivery_order_id"], "inner")
    durations = pairs.agg(
        F.count_if(minutes_between(pairs["picked_up_at"], pairs["delivered_at"]) <= 0).alias("__collection"),
        F.count_if(minutes_between(pairs["ordered_at"], pairs["delivered_at"]) <= 0).alias("__order"),
    )
    return combine_results(
        [
            summary_to_rule_rows(ids, id_rules),
            summary_to_rule_rows(durations, [(collection_rule, "__collection"), (order_rule, "__order")]),
        ]
    )
