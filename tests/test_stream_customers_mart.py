"""The streamed customers mart equals the batch mart, whatever arrives first."""

import datetime as dt
import os
import tempfile

import pytest
from support import REPORT_DATE, rows_of

from storeroom.plans import jobs
from storeroom.streaming.customers_mart import read_customers_mart, stream_customers_mart


def _run(sources, target, day):
    stream_customers_mart(sources, target, day, max_files_per_trigger=1).awaitTermination()
    return rows_of(read_customers_mart(sources, target, day))


def _append(df, folder, table):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def test_each_reporting_date_has_its_own_stream(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for day in (REPORT_DATE, REPORT_DATE - dt.timedelta(days=100)):
        assert rows_of(jobs.stream_customers_mart(spark, folder, day)) == rows_of(jobs.customers_mart(spark, folder, day))
