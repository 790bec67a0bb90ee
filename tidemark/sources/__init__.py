"""Readers for the log archive, the broker snapshot and the state tables."""

from tidemark.sources.tables import LogTables, read_records_stream

__all__ = ["LogTables", "read_records_stream"]
