"""Source schemas, readers and writers."""

from clinlake.sources.io import (
    publish_view,
    read_source,
    read_table,
    read_written,
    table_path,
    warehouse_root,
    write_table,
)
from clinlake.sources.schemas import RAW_EVENT_TABLES, SOURCES

__all__ = [
    "RAW_EVENT_TABLES",
    "SOURCES",
    "publish_view",
    "read_source",
    "read_table",
    "read_written",
    "table_path",
    "warehouse_root",
    "write_table",
]
