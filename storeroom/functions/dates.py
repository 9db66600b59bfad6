"""Parsing of dates typed by hand.

Survey dates come from a spreadsheet and mix several shapes. Only three are
accepted, after trimming surrounding spaces:

* ``M/D/YY``   - month and day of one or two digits, two-digit year
* ``M/D/YYYY`` - month and day of one or two digits, four-digit year
* ``YYYY-M-D`` - four-digit year, month and day of one or two digits

A two-digit year is placed in the hundred years starting at
``century_start`` (1970 by default, so ``69`` is 2069 and ``70`` is 1970).
Anything else, including impossible calendar days and the year 0000, gives null; the parse never
raises, so one bad cell cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CENTURY_START = 1970

# Accepted shapes, matched against the trimmed text.
SHORT_YEAR_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
LONG_YEAR_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
ISO_SHAPE = r"^((?!0000)[0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _try_date(text: Column) -> Column:
    # Canonical yyyy-M-d text; impossible days such as 02/30 give null.
    return F.try_to_date(text, "yyyy-M-d")


def parse_mixed_date(text: Column | str, century_start: int = DEFAULT_CENTURY_START) -> Column:
    """Return a DATE column parsed from mixed-format text, null when unreadable."""
    trimmed = F.trim(_as_column(text))

    def part(shape: str, index: int) -> Column:
        return F.regexp_extract(trimmed, shape, index)

    short_year = part(SHORT_YEAR_SHAPE, 3).cast("int")
    pivot = century_start % 100
    century = century_start - pivot
    full_year = F.when(short_year >= pivot, short_year + century).otherwise(short_year + century + 100)

    from_short = _try_date(
        F.concat_ws("-", full_year.cast("string"), part(SHORT_YEAR_SHAPE, 1), part(SHORT_YEAR_SHAPE, 2))
    )
    from_long = _try_date(
        F.concat_ws("-", part(LONG_YEAR_SHAPE, 3), part(LONG_YEAR_SHAPE, 1), part(LONG_YEAR_SHAPE, 2))
    )
    from_iso = _try_date(trimmed)
    return (
        F.when(trimmed.rlike(SHORT_YEAR_SHAPE), from_short)
        .when(trimmed.rlike(LONG_YEAR_SHAPE), from_long)
        .when(trimmed.rlike(ISO_SHAPE), from_iso)
        .otherwise(F.lit(None).cast("date"))
    )
