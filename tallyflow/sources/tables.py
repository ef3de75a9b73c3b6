"""The input tables, read from Parquet with schemas fixed in code (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Lines of text or log files, as a line reader returns them.
LINES_SCHEMA = "file_path STRING, line_no BIGINT, value STRING"

# The standard record layout of a message broker topic.
BROKER_RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

SCHEMAS = {
    "text_lines": LINES_SCHEMA,
    "log_lines": LINES_SCHEMA,
    "broker_messages": BROKER_RECORD_SCHEMA,
    "url_shares": "url STRING, sharer STRING, shared_at TIMESTAMP",
    "follow_edges": "followee STRING, follower STRING, followed_at TIMESTAMP",
    "call_requests": "request_id BIGINT, function STRING, args STRING, requested_at TIMESTAMP",
    "skip_patterns": "file_name STRING, line_no BIGINT, pattern STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
