"""Readers and writers: parquet tables, delimited text and declared tables."""

from roadstat.sources.tables import read_table, read_tables, stream_table

__all__ = ["read_table", "read_tables", "stream_table"]
