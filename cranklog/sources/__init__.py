"""Readers for the landed tables and for JSON snapshot folders."""

from cranklog.sources.snapshots import read_detail_folder, read_snapshot, read_snapshot_folder, write_snapshot
from cranklog.sources.tables import FleetTables, open_tables, read_table

__all__ = [
    "FleetTables",
    "open_tables",
    "read_detail_folder",
    "read_snapshot",
    "read_snapshot_folder",
    "read_table",
    "write_snapshot",
]
