"""Helpers shared by the tests: building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

# The test tables end in January 2025; the reference SQL counts back from this day.
REPORT_DATE = dt.date(2025, 1, 15)

RAW_TABLES = ("customers", "orders_us", "deliveries", "customer_survey_responses", "payments")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def normalize(value):
    """Make values from Spark and DuckDB comparable."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    rows = Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())
    con.close()
    return columns, rows


def diff_summary(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in Spark: {only_left}\nonly in DuckDB: {only_right}"
