"""Staging models: row-for-row cleanup of each raw source.

Every staging model keeps one output row per input row and starts from all
stored columns, so columns added to a source later flow through untouched.
Each is a single projection over the scan: no shuffle, and Spark prunes the
columns a downstream model does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeroom.functions.dates import DEFAULT_CENTURY_START, parse_mixed_date
from storeroom.functions.json_fields import json_text_field
from storeroom.functions.status import normalized_order_status
from storeroom.operators.columns import append_aliases, rename_columns, replace_column_last
from storeroom.sources.catalog import require_columns


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with ``id`` renamed ``customer_id`` in place."""
    return rename_columns(raw_customers, {"id": "customer_id"})


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with ``order_id``, ``ordered_at``, ``order_status`` copies and a status label.

    ``order_status_normalized`` is one of six labels, never null.
    """
    aliased = append_aliases(raw_orders, [("id", "order_id"), ("created_at", "ordered_at"), ("status", "order_status")])
    return aliased.select("*", normalized_order_status(aliased["order_status"]).alias("order_status_normalized"))


def stage_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """Deliveries with ``delivery_id`` and ``delivery_status`` copies of ``id`` and ``status``."""
    return append_aliases(raw_deliveries, [("id", "delivery_id"), ("status", "delivery_status")])


def stage_surveys(raw_surveys: DataFrame, century_start: int = DEFAULT_CENTURY_START) -> DataFrame:
    """Survey answers with the typed ``survey_date`` replaced by a DATE, moved last."""
    return replace_column_last(
        raw_surveys, "survey_date", parse_mixed_date(raw_surveys["survey_date"], century_start)
    )


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Only the ``order_id`` text read from each payment's JSON record."""
    require_columns(raw_payments, ["json_data"], "stage_payments input")
    return raw_payments.select(json_text_field(raw_payments["json_data"], "order_id").alias("order_id"))
