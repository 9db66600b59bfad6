"""Whole-minute differences between wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed number of minute boundaries crossed going from ``start`` to ``end``.

    Both values are cut to the minute before subtracting, so 10:00:59 to
    10:01:00 is 1 and two instants within the same minute give 0. The result
    is a BIGINT, null when either side is null. It is computed from calendar
    fields alone, so it reads timestamps as wall-clock values and no session
    time zone or daylight-saving gap can shift it.
    """
    start, end = _as_column(start), _as_column(end)
    return (
        F.datediff(end, start).cast("long") * F.lit(1440)
        + (F.hour(end) - F.hour(start)).cast("long") * F.lit(60)
        + (F.minute(end) - F.minute(start)).cast("long")
    )


def day_number(ts: Column | str) -> Column:
    """Whole days from 1970-01-01 to the wall-clock date of ``ts``, as BIGINT."""
    return F.datediff(_as_column(ts), F.lit("1970-01-01")).cast("long")


def minute_of_day(ts: Column | str) -> Column:
    """Minutes since midnight of ``ts``, cut to the minute, as BIGINT."""
    ts = _as_column(ts)
    return F.hour(ts).cast("long") * F.lit(60) + F.minute(ts).cast("long")


def minute_number(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts`` cut to the minute, wall-clock.

    ``minutes_between(a, b)`` equals ``minute_number(b) - minute_number(a)``,
    and ``minute_number`` is ``day_number * 1440 + minute_of_day``; sums of
    durations can therefore be assembled from per-side sums of the two parts,
    which stay far from 64-bit overflow even over hundreds of billions of rows.
    """
    return day_number(ts) * F.lit(1440) + minute_of_day(ts)
