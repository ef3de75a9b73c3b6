"""Streaming sources: files arriving in a folder, Parquet tables and broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyflow import fs
from tallyflow.sources.tables import BROKER_RECORD_SCHEMA, SCHEMAS


# Input a micro-batch covers unless a number of files is asked for.
BYTES_PER_BATCH = 64 << 30


def _bounded(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    """Bound each micro-batch, which bounds its work however far the stream is behind."""
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def table_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files under ``path`` as a stream; each file is read once.

    ``path`` is a folder that files arrive in, or a single Parquet file.
    A micro-batch takes as many files as ``BYTES_PER_BATCH`` allows, or
    ``files_per_batch`` if given.
    """
    reader = _bounded(spark.readStream.schema(schema), files_per_batch)
    if fs.is_file(spark, path):
        # A file stream watches a folder: watch the file's folder for this one name.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name}*")
    return reader.parquet(path)


def file_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``: ``(file_path, value)``, each file once."""
    return (
        _bounded(spark.readStream, files_per_batch)
        .text(folder)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))
    )


def kafka_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = 10_000_000,
) -> DataFrame:
    """Records of one topic or a comma-separated list of topics, read as one stream.

    The connector supplies the broker record schema (key, value, topic,
    partition, offset, timestamp, timestampType); offsets are kept in the
    query's checkpoint, so a restarted query continues where it stopped.
    Needs the spark-sql-kafka package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(*[c.split()[0] for c in BROKER_RECORD_SCHEMA.split(", ")])


def subscribed(records: DataFrame, topics: str | list[str] | None) -> DataFrame:
    """Keep the records of the listed topics (a comma-separated string or a list)."""
    if topics is None:
        return records
    names = [t.strip() for t in topics.split(",")] if isinstance(topics, str) else list(topics)
    return records.where(F.col("topic").isin(names))


def request_stream(
    spark: SparkSession, path: str, function: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Calls ``(request_id, function, args, requested_at)`` arriving as Parquet files.

    With ``function`` only the calls to that function are kept; each keeps its
    ``request_id`` so the reply can be matched to it.
    """
    calls = table_stream(spark, path, SCHEMAS["call_requests"], files_per_batch)
    if function is not None:
        calls = calls.where(F.col("function") == function)
    return calls
