"""Topic-to-topic message relay: decode, wrap as ``I'm <text>!`` and republish."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyflow.plans.messages import relayed
from tallyflow.sinks.kafka import kafka_writer
from tallyflow.streaming.runner import start
from tallyflow.streaming.totals import StreamJob

RELAYED_SCHEMA = "topic STRING, partition INT, offset BIGINT, message STRING"


def start_relay_to_topic(
    records: DataFrame, root: str, bootstrap_servers: str, topic: str, trigger: str | None = None
) -> StreamJob:
    """Publish each record's wrapped text as the value of a record on ``topic``, with no key."""
    writer = kafka_writer(relayed(records), bootstrap_servers, topic, "message")
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def start_relay_to_files(records: DataFrame, root: str, trigger: str | None = None) -> StreamJob:
    """Write the relayed records to Parquet under ``<root>/out``; the file sink commits each batch once."""
    writer = relayed(records).writeStream.format("parquet").option("path", f"{root}/out")
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def relayed_files(spark, root: str) -> DataFrame:
    return spark.read.schema(RELAYED_SCHEMA).parquet(f"{root}/out")
