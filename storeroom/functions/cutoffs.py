"""Trailing-window cutoffs relative to a reporting date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing windows, in days, reported by the customers mart.
TRAILING_DAYS = (30, 90, 360)

AsOf = dt.date | dt.datetime | str | None


def as_of_date(as_of: AsOf = None) -> Column:
    """The reporting date as a DATE column; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(as_of))


def lookback_cutoff(days: int, as_of: AsOf = None) -> Column:
    """Midnight ``days`` days before the reporting date, as TIMESTAMP_NTZ.

    A row is inside the window when its timestamp is strictly after the
    cutoff; there is no upper bound, so rows later than the reporting date
    still count.
    """
    return F.date_sub(as_of_date(as_of), int(days)).cast("timestamp_ntz")
