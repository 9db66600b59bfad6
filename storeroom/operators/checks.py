"""Data-quality checks.

Each check comes in two forms. The ``check_*`` functions return the offending
rows (an empty result passes), for drilling into a failure. :func:`rule_failures`
evaluates a whole list of rules on one table and returns one summary row per
rule with its failure count; it scans the table once and shuffles it at most
once per distinct unique-key column, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.sources.catalog import require_columns

UNIQUE = "unique"
NOT_NULL = "not_null"
GREATER_THAN_ZERO = "greater_than_zero"
CHECK_NAMES = (UNIQUE, NOT_NULL, GREATER_THAN_ZERO)

RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Rule:
    """One declared check: ``check_name`` applied to ``column_name`` of ``table_name``."""

    table_name: str
    column_name: str
    check_name: str

    def __post_init__(self) -> None:
        if self.check_name not in CHECK_NAMES:
            raise ValueError(f"unknown check {self.check_name!r}; expected one of {CHECK_NAMES}")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """``(unique_field, n_records)`` for each non-null value held by 2+ rows."""
    require_columns(df, [column], "check_unique input")
    return (
        df.where(df[column].isNotNull())
        .groupBy(df[column].alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, all columns kept."""
    require_columns(df, [column], "check_not_null input")
    return df.where(df[column].isNull())


def check_greater_than_zero(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is zero or negative; null passes."""
    require_columns(df, [column], "check_greater_than_zero input")
    return df.where(df[column] <= F.lit(0))


def _row_failure(df: DataFrame, rule: Rule) -> Column:
    column = df[rule.column_name]
    if rule.check_name == NOT_NULL:
        return F.count_if(column.isNull())
    return F.count_if(column <= F.lit(0))


def summary_to_rule_rows(summary: DataFrame, labelled: Sequence[tuple[Rule, str]]) -> DataFrame:
    """Turn a one-row summary with one count column per rule into rule rows."""
    entries = [
        F.struct(
            F.lit(rule.table_name).alias("table_name"),
            F.lit(rule.column_name).alias("column_name"),
            F.lit(rule.check_name).alias("check_name"),
            F.coalesce(F.col(alias).cast("long"), F.lit(0).cast("long")).alias("failures"),
        )
        for rule, alias in labelled
    ]
    rows = summary.select(F.inline(F.array(*entries)))
    return rows.select("*", (F.col("failures") == 0).alias("passed"))


def rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One ``(table_name, column_name, check_name, failures, passed)`` row per rule.

    ``failures`` counts distinct non-null values found in more than one row
    for ``unique``, null rows for ``not_null`` and rows at or below zero for
    ``greater_than_zero`` (null passes). Every rule is evaluated even when
    others fail; the data is only read.
    """
    rules = list(rules)
    if not rules:
        raise ValueError("rule_failures needs at least one rule")
    require_columns(df, sorted({r.column_name for r in rules}), "rule_failures input")

    row_rules = [(r, f"__rule_{i}") for i, r in enumerate(rules) if r.check_name != UNIQUE]
    unique_rules = [(r, f"__rule_{i}") for i, r in enumerate(rules) if r.check_name == UNIQUE]
    unique_keys = list(dict.fromkeys(r.column_name for r, _ in unique_rules))

    parts: list[DataFrame] = []
    if not unique_keys:
        summary = df.agg(*[_row_failure(df, r).alias(a) for r, a in row_rules])
        return summary_to_rule_rows(summary, row_rules)

    for position, key in enumerate(unique_keys):
        carried = row_rules if position == 0 else []
        grouped = df.groupBy(df[key].alias("__key")).agg(
            F.count(F.lit(1)).alias("__rows"),
            *[_row_failure(df, r).alias(a) for r, a in carried],
        )
        key_rules = [(r, a) for r, a in unique_rules if r.column_name == key]
        summary = grouped.agg(
            *[F.count_if(F.col("__key").isNotNull() & (F.col("__rows") > 1)).alias(a) for _, a in key_rules],
            *[F.sum(a).alias(a) for _, a in carried],
        )
        parts.append(summary_to_rule_rows(summary, key_rules + carried))

    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def combine_results(results: Sequence[DataFrame]) -> DataFrame:
    """Union several rule-result DataFrames into one report."""
    combined = results[0]
    for part in results[1:]:
        combined = combined.unionByName(part)
    return combined
