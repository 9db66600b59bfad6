"""Reading raw sources by logical name and publishing model results."""

from storeroom.sources.catalog import (
    DEFAULT_SOURCES,
    MissingColumnsError,
    SourceCatalog,
    SourceTable,
    read_source,
    require_columns,
)
from storeroom.sources.locations import checkpoint_root, location_tag, warehouse_root
from storeroom.sources.tables import new_run_id, point_table, publish_table, publish_view

__all__ = [
    "DEFAULT_SOURCES",
    "MissingColumnsError",
    "SourceCatalog",
    "SourceTable",
    "checkpoint_root",
    "location_tag",
    "new_run_id",
    "point_table",
    "publish_table",
    "publish_view",
    "read_source",
    "require_columns",
    "warehouse_root",
]
