"""Batch readers for folders of plain-text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Line breaks a line reader recognises: CRLF, a lone CR or a lone LF.
LINE_BREAK = "\\r\\n|\\r|\\n"


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of every file under ``path``: ``(file_path, value)``.

    Empty lines are kept; lines end at LF, CR or CRLF. Files are split across
    tasks by size, so a large file is read in parallel.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value")
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(file_path, line_no, value)`` with 1-based line numbers.

    Line numbers need each file whole in one task, so this is meant for small
    files such as pattern lists; use :func:`read_text_lines` for corpora.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value")
    )
    parts = F.split(F.col("value"), LINE_BREAK, -1)
    # A final line break ends the last line; it does not start an empty one.
    lines = F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""),
        F.slice(parts, 1, F.size(parts) - 1),
    ).otherwise(F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(parts))
    return whole.select("file_path", F.posexplode(lines).alias("pos", "value")).select(
        "file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"
    )


def read_pattern_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Regular-expression files, one pattern per line: ``(file_name, line_no, pattern)``.

    A missing or unreadable file fails the read instead of being skipped.
    """
    return read_numbered_lines(spark, paths).select(
        F.col("file_path").alias("file_name"), "line_no", F.col("value").alias("pattern")
    )
