"""Readers and writers: event tables, report requests, TSV text and SQL sources."""

from feedpulse.sources.tables import (
    EventTables,
    read_feed,
    read_messages,
    read_report_runs,
    read_tables,
    valid,
)

__all__ = ["EventTables", "read_feed", "read_messages", "read_report_runs", "read_tables", "valid"]
