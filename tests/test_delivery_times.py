import datetime as dt
import os
import random
from collections import defaultdict
from math import ceil, floor

from support import REPORT_DATE

from storeroom.plans import jobs
from storeroom.plans.delivery_times import SHARES, daily_summaries, delivery_time_percentiles


def within_error(value, values, share):
    n = len(values)
    low, high = max(1, floor((share - 0.01) * n)), min(n, max(1, ceil((share + 0.01) * n)))
    return values[low - 1] <= value <= values[high - 1]


def check(result, exact):
    rows = {(r.country, r.days): r for r in result.collect()}
    assert {key: r.count_deliveries for key, r in rows.items()} == {key: len(v) for key, v in exact.items()}
    for key, row in rows.items():
        assert row.p50 <= row.p90 <= row.p95
        assert all(within_error(row[name], sorted(exact[key]), share) for name, share in SHARES.items())


def test_merged_days_keep_to_the_error(spark):
    draw = random.Random(4)
    mart = [(draw.choice((1, 2, 3, 9, None)), dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 60), int(draw.expovariate(1 / 3000)) - 50 if i % 7 else None)
            for i in range(60_000)]
    customers = {1: "US", 2: "us", 3: None}
    exact = defaultdict(list)
    for customer, day, minutes in mart:
        for days in (7, 30):
            if customer in customers and minutes is not None and dt.datetime(2024, 2, 20) - dt.timedelta(days=days) <= day < dt.datetime(2024, 2, 20):
                exact[customers[customer], days].append(minutes)
    summaries = daily_summaries(spark.createDataFrame(list(customers.items()), "id long, country string"),
                                spark.createDataFrame(mart, "customer_id long, ordered_at timestamp_ntz, delivery_time_from_order long"))
    assert summaries.count() == 3 * 60
    check(delivery_time_percentiles(summaries, (7, 30), dt.date(2024, 2, 20)), exact)


def test_job_over_the_orders_mart(spark, data_root):
    folder = os.path.join(data_root, "odd")
    countries = {r.id: r.country for r in spark.read.parquet(f"{folder}/customers.parquet").collect()}
    exact = defaultdict(list)
    for row in jobs.orders_mart(spark, folder).collect():
        if row.customer_id in countries and row.delivery_time_from_order is not None and row.ordered_at.date() < REPORT_DATE:
            for days in (30, 90, 360):
                if row.ordered_at.date() >= REPORT_DATE - dt.timedelta(days=days):
                    exact[countries[row.customer_id], days].append(row.delivery_time_from_order)
    check(jobs.delivery_time_percentiles(spark, folder, REPORT_DATE), exact)
