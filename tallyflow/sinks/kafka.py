"""Publishing to a broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def kafka_writer(df: DataFrame, bootstrap_servers: str, topic: str, column: str = "message") -> DataStreamWriter:
    """A stream writer publishing ``column`` as the record value, with no key.

    Needs the spark-sql-kafka package on the classpath; the query's
    checkpoint records which batches were published.
    """
    return (
        df.select(F.col(column).cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
