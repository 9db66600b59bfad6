"""Runnable jobs: each takes a Spark session and the folder of raw tables.

These are the entry points a scheduler calls. Every job reads the raw Parquet
tables it needs from ``data_dir`` (one ``<stored name>.parquet`` per source),
runs the models and returns its result as a DataFrame; nothing is collected.
Jobs that write tables put them under the session's warehouse directory and
keep streaming progress under its checkpoint directory.

Jobs that depend on a reporting date take ``as_of``; by default they report as
of the current date.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storeroom.functions.cutoffs import AsOf, as_of_date
from storeroom.operators.checks import check_greater_than_zero, check_not_null, check_unique, combine_results
from storeroom.plans import assignments, audits, backlog, build, delivery_times, history, identities, marts, quality
from storeroom.plans import repeat_orders, sales, staging
from storeroom.sources.catalog import SourceCatalog
from storeroom.sources.locations import checkpoint_root, location_tag, warehouse_root
from storeroom.sources.tables import new_run_id, publish_table
from storeroom.streaming import appenders
from storeroom.streaming import customers_mart as mart_streams
from storeroom.streaming import late_orders
from storeroom.streaming import source_checks as check_streams


def _sources(spark: SparkSession, data_dir: str) -> SourceCatalog:
    return SourceCatalog(spark, data_dir)


class _Staged:
    """Staged models over one folder of raw tables, each read only when used."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.sources = _sources(spark, data_dir)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.sources.read("ecomm", "customers"))

    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.sources.read("ecomm", "orders"))

    @cached_property
    def deliveries(self) -> DataFrame:
        return staging.stage_deliveries(self.sources.read("ecomm", "deliveries"))

    @cached_property
    def surveys(self) -> DataFrame:
        return staging.stage_surveys(self.sources.read("sheets", "customer_survey_responses"))


# Sources and staging models.

def read_orders_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ecomm.orders`` source (stored as ``orders_us``) exactly as stored."""
    return _sources(spark, data_dir).read("ecomm", "orders")


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers with ``id`` renamed ``customer_id``; every row and column kept."""
    return staging.stage_customers(_sources(spark, data_dir).read("ecomm", "customers"))


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders plus ``order_id``, ``ordered_at``, ``order_status`` copies and the six-way status label."""
    return staging.stage_orders(_sources(spark, data_dir).read("ecomm", "orders"))


def stage_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deliveries plus ``delivery_id`` and ``delivery_status`` copies."""
    return staging.stage_deliveries(_sources(spark, data_dir).read("ecomm", "deliveries"))


def stage_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey answers with the typed date parsed to a DATE and moved last."""
    return staging.stage_surveys(_sources(spark, data_dir).read("sheets", "customer_survey_responses"))


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``order_id`` text per payment row, read from its JSON record."""
    return staging.stage_payments(_sources(spark, data_dir).read("stripe", "payments"))


# Marts.

def orders_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with minutes to each successful delivery, from ordering and from pickup."""
    st = _Staged(spark, data_dir)
    return marts.orders_mart(st.orders, st.deliveries)


def customer_order_metrics(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Order metrics per customer id of the orders mart, computed without its fan-out."""
    st = _Staged(spark, data_dir)
    return marts.customer_metrics_from_orders(st.orders, st.deliveries, as_of=as_of)


def customers_mart(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every customer with each survey answer and their order metrics as of ``as_of``."""
    st = _Staged(spark, data_dir)
    metrics = marts.customer_metrics_from_orders(st.orders, st.deliveries, as_of=as_of)
    return marts.customers_mart_from_metrics(st.customers, metrics, st.surveys)


# Drill-down reports.

def delivered_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged deliveries with status exactly ``delivered``: the ones the orders mart joins."""
    return audits.delivered_deliveries(stage_deliveries(spark, data_dir))


def order_status_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw order status with its label and row count, to review the label rules."""
    return audits.order_status_mapping(read_orders_source(spark, data_dir))


def survey_date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows whose date text is present but unreadable, as stored."""
    return audits.survey_date_parse_failures(_sources(spark, data_dir).read("sheets", "customer_survey_responses"))


def payments_missing_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows from which no order id can be read, as stored."""
    return audits.payments_missing_order_id(_sources(spark, data_dir).read("stripe", "payments"))


def payments_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows whose readable order id names no order, with that id appended."""
    src = _sources(spark, data_dir)
    return audits.payments_unmatched_orders(src.read("stripe", "payments"), src.read("ecomm", "orders"))


def undelivered_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw order status, order rows and those with no successful delivery."""
    st = _Staged(spark, data_dir)
    return audits.undelivered_orders_by_status(st.orders, st.deliveries)


def customers_without_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a null email, who can never match a survey answer."""
    return audits.customers_without_email(_sources(spark, data_dir).read("ecomm", "customers"))


def orders_unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders mart rows of null or unknown customers, which no customer's metrics include."""
    st = _Staged(spark, data_dir)
    return audits.orders_of_unknown_customers(st.orders, st.deliveries, st.sources.read("ecomm", "customers"))


def surveys_unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged survey answers matching no customer email exactly, which the customers mart drops."""
    src = _sources(spark, data_dir)
    return audits.surveys_unmatched_customers(stage_surveys(spark, data_dir), src.read("ecomm", "customers"))


# Reports over time.

def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of an order with the period in which it was current."""
    return history.order_history(read_orders_source(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who keep ordering, by month of their first order and months since then."""
    src = _sources(spark, data_dir)
    return history.customer_retention(src.read("ecomm", "customers"), src.read("ecomm", "orders"))


def predict_repeat_orders(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each customer's chance of ordering again within 90 days, estimated 90 days before ``as_of``, and whether they did."""
    src = _sources(spark, data_dir)
    return repeat_orders.predict_repeat_orders(src.read("ecomm", "customers"), src.read("ecomm", "orders"), as_of)


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total against its successful payments, to find unpaid and overpaid orders."""
    src = _sources(spark, data_dir)
    return history.reconcile_payments(src.read("ecomm", "orders"), src.read("stripe", "payments"))


def assign_unreferenced_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that name no order, each with the unpaid order that its amount and time fit best."""
    src = _sources(spark, data_dir)
    payments, orders = src.read("stripe", "payments"), src.read("ecomm", "orders")
    return assignments.assign_payments(assignments.free_payments(payments), assignments.unpaid_orders(orders, payments))


def survey_last_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each survey answer with its customer's last earlier order and that order's delivery time."""
    st = _Staged(spark, data_dir)
    return history.survey_last_orders(st.sources.read("ecomm", "customers"), st.orders, st.deliveries, st.surveys)


def delivery_time_percentiles(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Typical and worst delivery times per country over trailing days, from daily summaries written first."""
    customers = _sources(spark, data_dir).read("ecomm", "customers")
    summaries = publish_table(
        delivery_times.daily_summaries(customers, orders_mart(spark, data_dir)), "daily_delivery_times",
        f"{warehouse_root(spark)}/reports", new_run_id(), database=MODELS_DATABASE)
    return delivery_times.delivery_time_percentiles(summaries, as_of=as_of)


def open_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders opened, closed and still waiting for delivery, hour by hour."""
    st = _Staged(spark, data_dir)
    return backlog.open_orders_by_hour(st.orders, st.deliveries)


def match_survey_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers behind survey addresses, capitals, outer spaces and one typing error aside."""
    src = _sources(spark, data_dir)
    return identities.match_survey_emails(src.read("ecomm", "customers"), src.read("sheets", "customer_survey_responses"))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each customer account, and how many accounts they have."""
    return identities.link_customer_accounts(_sources(spark, data_dir).read("ecomm", "customers"))


def monthly_sales(spark: SparkSession, data_dir: str, loads: int = 4) -> DataFrame:
    """Orders and sales per month and status; order rows not yet taken in are, in ``loads`` loads by loading time."""
    root = f"{warehouse_root(spark)}/reports/monthly_sales-{location_tag(data_dir)}"
    return sales.monthly_sales(read_orders_source(spark, data_dir), root, loads)


# Checks: each rule's offending rows, and the summary reports.

def orders_source_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order ids held by more than one row, with their row counts."""
    return check_unique(read_orders_source(spark, data_dir), "id")


def orders_source_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows whose id is null."""
    return check_not_null(read_orders_source(spark, data_dir), "id")


def orders_mart_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids held by several orders mart rows, counted without building the mart."""
    st = _Staged(spark, data_dir)
    return quality.orders_mart_repeated_ids(st.orders, st.deliveries)


def orders_mart_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders mart rows whose order id is null."""
    return check_not_null(orders_mart(spark, data_dir), "order_id")


def orders_mart_collection_time_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders mart rows delivered no later than the pickup minute."""
    return check_greater_than_zero(orders_mart(spark, data_dir), "delivery_time_from_collection")


def orders_mart_order_time_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders mart rows delivered no later than the order minute."""
    return check_greater_than_zero(orders_mart(spark, data_dir), "delivery_time_from_order")


def customers_mart_id_unique(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customer ids held by several customers mart rows (several survey answers), with counts."""
    return check_unique(customers_mart(spark, data_dir, as_of), "customer_id")


def customers_mart_id_not_null(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customers mart rows whose customer id is null."""
    return check_not_null(customers_mart(spark, data_dir, as_of), "customer_id")


def customers_mart_collection_time_positive(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customers mart rows whose mean pickup-to-delivery minutes are zero or below."""
    return check_greater_than_zero(customers_mart(spark, data_dir, as_of), "average_delivery_time_from_collection")


def customers_mart_order_time_positive(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Customers mart rows whose mean order-to-delivery minutes are zero or below."""
    return check_greater_than_zero(customers_mart(spark, data_dir, as_of), "average_delivery_time_from_order")


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two declared checks on the raw orders source."""
    return quality.source_checks(read_orders_source(spark, data_dir))


def data_checks(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """All ten declared checks, one summary row per rule."""
    st = _Staged(spark, data_dir)
    metrics = marts.customer_metrics_from_orders(st.orders, st.deliveries, as_of=as_of)
    return combine_results(
        [
            quality.customers_mart_checks_from_metrics(st.customers, metrics, st.surveys),
            quality.orders_mart_checks_from_staged(st.orders, st.deliveries, with_source=True),
        ]
    )


# Builds that write tables.

# Schema the builds publish their tables in, apart from any session views
# that share the model names.
MODELS_DATABASE = "storeroom_models"


def _build_context(spark: SparkSession, data_dir: str, as_of: AsOf) -> build.BuildContext:
    return build.BuildContext(
        sources=_sources(spark, data_dir),
        target_root=f"{warehouse_root(spark)}/models",
        as_of=as_of,
        database=MODELS_DATABASE,
    )


def build_all_models(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write all seven models as tables and return the customers mart table."""
    return build.build_all_models(_build_context(spark, data_dir, as_of))[build.CUSTOMERS]


def build_and_test(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Build all models with each one's checks right after it; returns the step report."""
    return build.build_and_test(_build_context(spark, data_dir, as_of))


# Streams: each catches up with everything that has arrived, then returns the
# committed output. Output is kept per job and input folder, progress per
# output table, so a rerun over the same folder resumes where the last run
# stopped.

# Input files per micro-batch: on a large backlog, progress is committed in
# bounded steps, so a lost executor or a stop costs at most one batch of work.
STREAM_FILES_PER_BATCH = 1000


def _stream_target(spark: SparkSession, data_dir: str, job: str) -> appenders.StreamTarget:
    output_path = f"{warehouse_root(spark)}/streams/{job}-{location_tag(data_dir)}"
    # Progress belongs to one output table: a new output folder starts afresh.
    return appenders.StreamTarget(
        output_path=output_path,
        checkpoint_path=f"{checkpoint_root(spark)}/streams/{job}-{location_tag(output_path)}",
    )


def _run_append(spark: SparkSession, data_dir: str, job: str, start, staged_schema) -> DataFrame:
    target = _stream_target(spark, data_dir, job)
    query = start(_sources(spark, data_dir), target, max_files_per_trigger=STREAM_FILES_PER_BATCH)
    query.awaitTermination()
    return appenders.read_stream_output(spark, target, staged_schema)


def stream_stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage arriving orders into a table, exactly once; returns the table so far."""
    schema = stage_orders(spark, data_dir).schema
    return _run_append(spark, data_dir, "stage_orders", appenders.stream_stage_orders, schema)


def stream_stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each arriving payment's order id to a table, exactly once; returns the table so far."""
    schema = stage_payments(spark, data_dir).schema
    return _run_append(spark, data_dir, "stage_payments", appenders.stream_stage_payments, schema)


def stream_delivered_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the delivered, staged deliveries table up to date; returns the table so far."""
    schema = delivered_deliveries(spark, data_dir).schema
    return _run_append(spark, data_dir, "delivered_deliveries", appenders.stream_delivered_deliveries, schema)


def stream_orders_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw-orders id checks current as orders arrive; returns the two check rows."""
    target = _stream_target(spark, data_dir, "orders_source_checks")
    check_streams.stream_orders_source_checks(
        _sources(spark, data_dir), target, max_files_per_trigger=STREAM_FILES_PER_BATCH
    ).awaitTermination()
    return check_streams.source_check_report(spark, target)


def stream_customers_mart(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Keep the customers mart current as orders and deliveries arrive; returns the mart so far."""
    day = spark.range(1).select(as_of_date(as_of)).first()[0]
    # Sums taken for one reporting date say nothing of another, so each date has its own stream.
    target, sources = _stream_target(spark, data_dir, f"customers_mart-{day}"), _sources(spark, data_dir)
    mart_streams.stream_customers_mart(
        sources, target, day, max_files_per_trigger=STREAM_FILES_PER_BATCH).awaitTermination()
    return mart_streams.read_customers_mart(sources, target, day)


def late_order_alerts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Orders that were due by midnight of ``as_of`` and not delivered within seven days, from the rows so far."""
    target, sources = _stream_target(spark, data_dir, "late_orders"), _sources(spark, data_dir)
    late_orders.stream_late_orders(sources, target, max_files_per_trigger=STREAM_FILES_PER_BATCH).awaitTermination()
    day = spark.range(1).select(as_of_date(as_of)).first()[0]
    return late_orders.late_orders(sources, target, f"{day} 00:00:00")
