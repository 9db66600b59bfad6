"""Structured Streaming versions of the staging models and source checks."""
from storeroom.streaming.source_checks import source_check_report, stream_orders_source_checks

__all__ = [
    "source_check_report",
    "stream_orders_source_checks",
]
