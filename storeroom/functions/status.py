"""Order status normalization.

Raw order statuses are typed by several systems, so the same state arrives
spelled many ways. ``normalized_order_status`` maps them to six labels with
one searched CASE expression. The rules are applied in order, the first match
wins, and nothing is trimmed first; the quirks (some rules ignore case, some do
not) are part of the published labels and are kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label rules, in evaluation order. Patterns are SQL LIKE patterns matched
# ignoring case: "_" stands for any single character.
ORDERED_PATTERNS = ("ordered", "order_created")
# Compared with the lower-cased status.
SHIPPED_VALUES = ("shipped", "sent")
PENDING_VALUES = ("pending", "waiting", "processing", "payment_pending")
# Compared exactly, case-sensitive.
CANCELED_VALUES = ("canceled", "cancelled")
DELIVERED_VALUE = "delivered"
# Every status that no rule above accepts, null included.
UNKNOWN_LABEL = "Unknown"

CANCELED_LABEL = "Canceled"
STATUS_LABELS = ("Ordered", "Shipped", "Pending", CANCELED_LABEL, "Delivered", UNKNOWN_LABEL)


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def normalized_order_status(status: Column | str) -> Column:
    """Return the normalized label for a raw status column; never null."""
    status = _as_column(status)
    lowered = F.lower(status)
    ordered = None
    for pattern in ORDERED_PATTERNS:
        hit = status.ilike(pattern)
        ordered = hit if ordered is None else (ordered | hit)
    return (
        F.when(ordered, F.lit("Ordered"))
        .when(lowered.isin(*SHIPPED_VALUES), F.lit("Shipped"))
        .when(lowered.isin(*PENDING_VALUES), F.lit("Pending"))
        .when(status.isin(*CANCELED_VALUES), F.lit(CANCELED_LABEL))
        .when(status == F.lit(DELIVERED_VALUE), F.lit("Delivered"))
        .otherwise(F.lit(UNKNOWN_LABEL))
    )
