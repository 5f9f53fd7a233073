"""Readers for the event logs: Parquet tables, headerless text, topic records, generators."""

from tidemark.sources.tables import read_table, stream_table
from tidemark.sources.text import scan_log, scan_text, source_elements, stream_lines

__all__ = ["read_table", "stream_table", "scan_log", "scan_text", "source_elements", "stream_lines"]
