"""Building every model from the raw sources, as written tables.

Models build in dependency order: the five staging tables, then the orders
mart, then the customers mart. Each downstream model reads its inputs back
from the tables just written, so a lost executor recomputes from the last
written table instead of from the raw sources, and each table is written by
exactly one Spark job.

:func:`build_and_test` interleaves the declared checks: source checks run
before the staging models, each mart's checks run right after the mart is
written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from storeroom.functions.cutoffs import TRAILING_DAYS, AsOf
from storeroom.plans import quality
from storeroom.plans.marts import customers_mart, orders_mart
from storeroom.plans.staging import stage_customers, stage_deliveries, stage_orders, stage_payments, stage_surveys
from storeroom.sources.catalog import SourceCatalog
from storeroom.sources.tables import new_run_id, publish_table

# Table names of the models, in build order.
STG_CUSTOMERS = "stg_ecomm__customers"
STG_ORDERS = "stg_ecomm__orders"
STG_DELIVERIES = "stg_ecomm__deliveries"
STG_SURVEYS = "stg_sheets__customer_survey_responses"
STG_PAYMENTS = "stg_stripe__payments"
ORDERS = "orders"
CUSTOMERS = "customers"
MODEL_TABLES = (STG_CUSTOMERS, STG_ORDERS, STG_DELIVERIES, STG_SURVEYS, STG_PAYMENTS, ORDERS, CUSTOMERS)

BUILD_REPORT_SCHEMA = (
    "step bigint, kind string, name string, column_name string, check_name string, "
    "rows bigint, failures bigint, passed boolean"
)


@dataclass
class BuildContext:
    """Where and for which reporting date one build run writes its tables."""

    sources: SourceCatalog
    target_root: str
    as_of: AsOf = None
    days: Sequence[int] = TRAILING_DAYS
    database: str | None = None
    run_id: str = field(default_factory=new_run_id)

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        return publish_table(df, name, self.target_root, self.run_id, database=self.database)


def _staging_steps(ctx: BuildContext):
    read = ctx.sources.read
    yield STG_CUSTOMERS, lambda built: stage_customers(read("ecomm", "customers"))
    yield STG_ORDERS, lambda built: stage_orders(read("ecomm", "orders"))
    yield STG_DELIVERIES, lambda built: stage_deliveries(read("ecomm", "deliveries"))
    yield STG_SURVEYS, lambda built: stage_surveys(read("sheets", "customer_survey_responses"))
    yield STG_PAYMENTS, lambda built: stage_payments(read("stripe", "payments"))


def _model_steps(ctx: BuildContext):
    yield from _staging_steps(ctx)
    yield ORDERS, lambda built: orders_mart(built[STG_ORDERS], built[STG_DELIVERIES])
    yield CUSTOMERS, lambda built: customers_mart(
        built[STG_CUSTOMERS], built[ORDERS], built[STG_SURVEYS], days=ctx.days, as_of=ctx.as_of
    )


def build_all_models(ctx: BuildContext) -> dict[str, DataFrame]:
    """Write every model as a table and return them by name, read back."""
    built: dict[str, DataFrame] = {}
    for name, make in _model_steps(ctx):
        built[name] = ctx.publish(make(built), name)
    return built


# Checks that run right after each written model, and before the staging
# models for the raw orders source.
_CHECKS_AFTER = {
    ORDERS: quality.orders_mart_checks,
    CUSTOMERS: quality.customers_mart_checks,
}


def build_and_test(ctx: BuildContext, fail_fast: bool = False) -> DataFrame:
    """Build every model, running each one's declared checks right after it.

    Returns one report row per step in execution order: ``kind`` is ``check``
    (with ``failures`` and ``passed``) or ``model`` (with the ``rows``
    written). With ``fail_fast``, a failing check stops the build and the
    models after it are reported with ``kind = 'skipped'``. Check summaries
    are a few rows per rule, so collecting them between steps is cheap.
    """
    spark = ctx.sources.spark
    report: list[tuple] = []
    failed = False

    def record_checks(result: DataFrame) -> bool:
        ok = True
        for row in result.collect():
            report.append(
                (len(report) + 1, "check", row.table_name, row.column_name, row.check_name, None, row.failures, row.passed)
            )
            ok = ok and bool(row.passed)
        return ok

    failed = not record_checks(quality.source_checks(ctx.sources.read("ecomm", "orders")))
    built: dict[str, DataFrame] = {}
    for name, make in _model_steps(ctx):
        if failed and fail_fast:
            report.append((len(report) + 1, "skipped", name, None, None, None, None, None))
            continue
        table = ctx.publish(make(built), name)
        built[name] = table
        report.append((len(report) + 1, "model", name, None, None, table.count(), None, None))
        if name in _CHECKS_AFTER:
            failed = (not record_checks(_CHECKS_AFTER[name](table))) or failed
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)
