"""Readers of landed tables and writers of landing, warehouse and JDBC tables."""

from spotcat.sources.tables import SourceTables, read_source, scan_landed_files
from spotcat.sources.landing import land_batches, land_snapshot, read_landed
from spotcat.sources.warehouse import (
    append_rows,
    latest_published,
    make_current,
    publish_version,
    write_table,
    read_table,
)
from spotcat.sources.jdbc import export_jdbc

__all__ = [
    "SourceTables", "read_source", "scan_landed_files", "land_batches", "land_snapshot",
    "read_landed", "append_rows", "latest_published", "make_current", "publish_version", "write_table",
    "read_table", "export_jdbc",
    
]
