"""Monthly sales stay equal to a full count, however the order rows are divided into loads."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from support import  ts
from storeroom.plans.sales import monthly_sales

SCHEMA = "id bigint, created_at timestamp_ntz, status string, total_amount decimal(12,2), loaded_at timestamp_ntz"


def test_changed_orders_move_in_the_report(spark):
    day = "2024-03-0{} 10:00:00".format
    rows = [(1, ts("2024-01-31 23:00:00"), "ordered", 10, ts(day(1))), (2, None, "sent", None, ts(day(1))), (None, None, "sent", 5, ts(day(1))),
            (1, ts("2024-01-31 23:00:00"), "delivered", 12, ts(day(2))), (3, ts("2024-02-01 00:00:00"), "delivered", -4, ts(day(2))),
            (2, ts("2024-01-05 00:00:00"), "delivered", 1, ts(day(3))), (2, ts("2024-01-05 00:00:00"), "sent", 7, ts(day(3)))]
    table = spark.createDataFrame([(*r[:3], r[3], r[4]) for r in rows], SCHEMA.replace("decimal(12,2)", "int")).withColumn(
        "total_amount", F.col("total_amount").cast("decimal(12,2)"))
    root = tempfile.mkdtemp(prefix="sales-")

    def report(upto):
        loaded = table.where(F.col("loaded_at") <= F.lit(day(upto)).cast("timestamp_ntz"))
        return sorted((str(r[0]), r[1], r[2], float(r[3])) for r in monthly_sales(loaded, root).collect())

    assert report(1) == [("2024-01-01", "Ordered", 1, 10.0), ("None", "Shipped", 1, 0.0)]
    second = [("2024-01-01", "Delivered", 1, 12.0), ("2024-02-01", "Delivered", 1, -4.0), ("None", "Shipped", 1, 0.0)]
    assert report(2) == second and report(2) == second
    assert report(3) == [("2024-01-01", "Delivered", 1, 12.0), ("2024-01-01", "Shipped", 1, 7.0), ("2024-02-01", "Delivered", 1, -4.0)]


def test_without_orders(spark):
    assert monthly_sales(spark.createDataFrame([], SCHEMA), tempfile.mkdtemp(prefix="sales-"), 3).count() == 0
