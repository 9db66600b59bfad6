"""Column expressions used by the staging models and marts.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage code generation with no Python in
the data path.
"""

from storeroom.functions.cutoffs import TRAILING_DAYS, as_of_date, lookback_cutoff
from storeroom.functions.dates import parse_mixed_date
from storeroom.functions.durations import day_number, minute_number, minute_of_day, minutes_between
from storeroom.functions.json_fields import json_text_field
from storeroom.functions.status import STATUS_LABELS, normalized_order_status

__all__ = [
    "STATUS_LABELS",
    "TRAILING_DAYS",
    "as_of_date",
    "json_text_field",
    "day_number",
    "lookback_cutoff",
    "minute_number",
    "minute_of_day",
    "minutes_between",
    "normalized_order_status",
    "parse_mixed_date",
]
