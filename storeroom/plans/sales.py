"""Monthly sales, kept current from newly loaded order rows.

A later row of an order replaces its earlier state, so an order may move to
another status or month long after it was counted. Each load therefore looks up
the orders that it touches, takes their old state out of the report and puts
their new one in. Order rows are read once, however many loads follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.functions.status import normalized_order_status
from storeroom.sources.locations import path_exists
from storeroom.sources.batch_tables import BatchTables

_REPORT_KEYS = ("sales_month", "order_status_normalized")
# Of an order's rows the greatest in these columns counts, null lowest.
_VERSION = ("loaded_at", "total_amount", "created_at", "status")


_EPOCH = dt.datetime(1970, 1, 1)


def _moment(micros: int) -> Column:
    return F.lit((_EPOCH + dt.timedelta(microseconds=micros)).isoformat(sep=" ")).cast("timestamp_ntz")


def _current(versions: DataFrame) -> DataFrame:
    return versions.groupBy("id").agg(F.max(F.struct(*_VERSION)).alias("version")).select("id", "version.*")


def _counted(orders: DataFrame, sign: int) -> DataFrame:
    """What ``orders``, one row each, add to the report, or take from it."""
    return orders.groupBy(
        F.trunc(F.to_date("created_at"), "month").alias("sales_month"),
        normalized_order_status(F.col("status")).alias("order_status_normalized"),
    ).agg(
        (F.count(F.lit(1)) * sign).alias("count_orders"),
        (F.coalesce(F.sum("total_amount"), F.lit(0)) * sign).cast("decimal(38,2)").alias("total_sales"),
    )


def take_in_orders(raw_orders: DataFrame, tables: BatchTables, upto: int) -> None:
    """Take in the rows loaded after the last load and no later than ``upto`` (microseconds since 1970)."""
    rows = raw_orders.where((F.col("loaded_at") <= _moment(upto)) & F.col("id").isNotNull())
    if tables.last is not None:
        rows = rows.where(F.col("loaded_at") > _moment(tables.last))
    new = tables.write(_current(rows.select("id", *_VERSION)), "orders")
    old = tables.all_parts("orders", new).join(new.select("id"), "id", "left_semi")
    changes = _counted(_current(old.unionByName(new)), 1).unionByName(_counted(_current(old), -1))
    last = tables.last_part("report")
    report = (changes.unionByName(last) if last else changes).groupBy(*_REPORT_KEYS).agg(
        F.sum("count_orders").alias("count_orders"), F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"))
    tables.write(report.where("count_orders > 0"), "report")
    tables.finish(upto)


def monthly_sales(raw_orders: DataFrame, root: str, loads: int = 1) -> DataFrame:
    """Orders and sales per month and status over all of ``raw_orders``, kept under ``root``.

    Rows taken in by earlier calls are not read again; the others are taken in
    by ``loaded_at``, in at most ``loads`` loads of equal time. Rows that share a ``loaded_at``
    must have been loaded together.
    """
    spark = raw_orders.sparkSession

    def tables() -> BatchTables:
        return BatchTables(spark, root, path_exists(spark, f"{root}/log"))

    span = raw_orders.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    first, final = ((moment or _EPOCH) - _EPOCH for moment in span)
    marks = sorted({(final - (final - first) * left / loads) // dt.timedelta(microseconds=1) for left in range(loads)})
    for mark in marks:
        now = tables()
        if now.last is None or mark > now.last:
            take_in_orders(raw_orders, now, mark)
    return tables().last_part("report")
