"""Readers: Parquet tables with fixed schemas, text files, file streams and broker topics."""

from tallyflow.sources.tables import SCHEMAS, read_table, table_path
from tallyflow.sources.files import read_pattern_files, read_text_lines
from tallyflow.sources.streams import (
    file_line_stream,
    kafka_source,
    request_stream,
    table_stream,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
    "read_pattern_files",
    "read_text_lines",
    "file_line_stream",
    "kafka_source",
    "request_stream",
    "table_stream",
]
