"""DataFrame-to-DataFrame operators the models are composed from."""

from storeroom.operators.aggregates import (
    average_delivery_times,
    customer_order_metrics,
    first_last_order,
    order_count,
    trailing_order_counts,
)
from storeroom.operators.checks import (
    CHECK_NAMES,
    GREATER_THAN_ZERO,
    NOT_NULL,
    RESULT_SCHEMA,
    UNIQUE,
    Rule,
    check_greater_than_zero,
    check_not_null,
    check_unique,
    combine_results,
    rule_failures,
    summary_to_rule_rows,
)
from storeroom.operators.columns import append_aliases, rename_columns, replace_column_last, select_columns
from storeroom.operators.joins import keep_all_left_join, rows_without_match

__all__ = [
    "CHECK_NAMES",
    "GREATER_THAN_ZERO",
    "NOT_NULL",
    "RESULT_SCHEMA",
    "UNIQUE",
    "Rule",
    "append_aliases",
    "average_delivery_times",
    "check_greater_than_zero",
    "check_not_null",
    "check_unique",
    "combine_results",
    "customer_order_metrics",
    "first_last_order",
    "keep_all_left_join",
    "order_count",
    "rename_columns",
    "replace_column_last",
    "rows_without_match",
    "rule_failures",
    "select_columns",
    "summary_to_rule_rows",
    "trailing_order_counts",
]
