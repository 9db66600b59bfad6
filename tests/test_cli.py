"""The command-line entry point."""

import os
import tempfile

import pytest

from storeroom.__main__ import JOBS, main


def test_every_job_is_offered():
    assert {"customers_mart", "orders_mart", "data_checks", "build_all_models", "stream_stage_orders"} <= set(JOBS)


def test_writes_result(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "status_mapping")
    assert main(["order_status_mapping", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["status", "order_status_normalized", "n_rows"]
    assert written.count() > 0


def test_rejects_date_for_undated_job(data_root):
    with pytest.raises(SystemExit):
        main(["orders_mart", os.path.join(data_root, "sf0.001"), "--as-of", "2025-01-15", "--show"])


def test_reporting_date_today(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "metrics")
    assert main(["customer_order_metrics", os.path.join(data_root, "sf0.001"), "--as-of", "today", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
