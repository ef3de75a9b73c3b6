"""Per-batch and per-window message counts, and late-record quarantine.

Window counts keep no streaming state: each micro-batch adds its own
pre-aggregated counts per (window, word) to a compacting totals table (the
batch's counts as a part, a full snapshot every few batches). A record that
arrives late therefore still counts in its window, and the result is the
same for any split into batches.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.counting import count_by
from tallyflow.plans.messages import monitor_counts, rollup_windows, window_counts
from tallyflow.session import shuffle_partitions
from tallyflow.streaming.runner import start
from tallyflow.streaming.store import BatchParts, TotalsTable
from tallyflow.streaming.totals import StreamJob

# Shuffled counts that one task brings together; in memory they take several times that.
COUNTS_PER_TASK = "16m"

WINDOW_SCHEMA = "window_start TIMESTAMP, word STRING, cnt BIGINT"


def in_small_parts(batch: DataFrame) -> DataFrame:
    """``batch``, whose counts are then shuffled into no fewer partitions than it has, and into small ones.

    A task holds a bounded number of counts that way, however large the batch
    is. The settings are those of the stream's own session.
    """
    spark = batch.sparkSession
    spark.conf.set("spark.sql.shuffle.partitions", max(shuffle_partitions(spark), batch.rdd.getNumPartitions()))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", COUNTS_PER_TASK)
    return batch


def _window_schema(keys: Sequence[str]) -> str:
    return "".join(f"{k} STRING, " for k in keys) + WINDOW_SCHEMA


def _window_table(spark, root: str, keys: Sequence[str]) -> TotalsTable:
    return TotalsTable(spark, f"{root}/windows", _window_schema(keys), [*keys, "window_start", "word"], mode="add")


def start_window_counts(
    words: DataFrame,
    root: str,
    length: int = 10,
    slide: int | None = None,
    keys: Sequence[str] = (),
    trigger: str | None = None,
) -> StreamJob:
    """Count ``(timestamp, word)`` rows per window of record time, batch by batch."""
    table = _window_table(words.sparkSession, root, keys)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.publish(window_counts(in_small_parts(batch), length, slide, keys), batch_id)

    writer = words.writeStream.foreachBatch(each_batch)
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def window_totals(spark, root: str, keys: Sequence[str] = ()) -> DataFrame:
    """The window counts so far."""
    return _window_table(spark, root, keys).read().select(*keys, "window_start", "word", "cnt")


def window_rollup(spark, root: str, length: int = 60, keys: Sequence[str] = ()) -> DataFrame:
    """The window counts so far, rolled up into tumbling windows of ``length`` seconds."""
    return rollup_windows(window_totals(spark, root, keys), length, keys)


MONITOR_SCHEMA = "span STRING, window_start TIMESTAMP, word STRING, cnt BIGINT"


def _monitor_table(spark, root: str) -> TotalsTable:
    return TotalsTable(spark, f"{root}/monitor", MONITOR_SCHEMA, ["span", "window_start", "word"], mode="add")


def start_word_monitor(words: DataFrame, root: str, trigger: str | None = None) -> StreamJob:
    """Keep word counts per 10 seconds, per 60 seconds and in total, from one read of ``(timestamp, word)`` rows."""
    table = _monitor_table(words.sparkSession, root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.publish(monitor_counts(in_small_parts(batch)), batch_id)

    writer = words.writeStream.foreachBatch(each_batch)
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def monitored_words(spark, root: str) -> DataFrame:
    """The monitor's counts so far: ``(span, window_start, word, cnt)``."""
    return _monitor_table(spark, root).read().select("span", "window_start", "word", "cnt")


def start_micro_batch_counts(words: DataFrame, root: str, trigger: str | None = "10 seconds") -> StreamJob:
    """Word counts of each micro-batch on its own, with no memory of earlier batches."""
    parts = BatchParts(words.sparkSession, f"{root}/batches", "word STRING, cnt BIGINT")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        parts.write(count_by(batch, "word"), batch_id)

    writer = words.writeStream.foreachBatch(each_batch)
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def micro_batch_totals(spark, root: str) -> DataFrame:
    """``(batch_id, word, cnt)`` for every batch so far."""
    parts = BatchParts(spark, f"{root}/batches", "word STRING, cnt BIGINT").read(with_batch_id=True)
    return parts.select("batch_id", "word", "cnt")


LATE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "window_end TIMESTAMP, watermark TIMESTAMP"
)


def start_late_records(
    records: DataFrame,
    root: str,
    window: int = 10,
    lateness: int = 3600,
    trigger: str | None = None,
) -> StreamJob:
    """Set aside records whose window closed before they arrived.

    The watermark of a batch is the latest record time seen in all earlier
    batches minus ``lateness`` seconds, as a watermarked window aggregate
    computes it. A record whose ``window``-second window ends at or before
    that watermark is late: it is written to the quarantine with the
    watermark that closed its window. Each batch also writes the latest
    record time seen so far to a small ledger, so the next batch reads one
    value; that is all the state the job needs.
    """
    spark = records.sparkSession
    ledger = BatchParts(spark, f"{root}/ledger", "max_ts TIMESTAMP")
    quarantine = BatchParts(spark, f"{root}/late", LATE_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = ledger.finished(upto=batch_id - 1)
        latest = ledger.read(after=earlier[-1] - 1, upto=earlier[-1]).first()[0] if earlier else None
        end = F.window("timestamp", f"{window} seconds").end
        if latest is None:
            late = spark.createDataFrame([], LATE_SCHEMA)
        else:
            mark = F.lit(latest) - F.make_dt_interval(secs=F.lit(lateness))
            late = batch.select(
                "topic", "partition", "offset", "timestamp", end.alias("window_end"), mark.alias("watermark")
            ).where(F.col("window_end") <= F.col("watermark"))
        quarantine.write(late, batch_id)
        seen = batch.agg(F.max("timestamp").alias("max_ts"))
        if latest is not None:
            seen = seen.select(F.greatest(F.col("max_ts"), F.lit(latest)).alias("max_ts"))
        ledger.write(seen, batch_id)

    writer = records.writeStream.foreachBatch(each_batch)
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def late_records(spark, root: str) -> DataFrame:
    """Every record set aside so far, with the batch it arrived in."""
    return BatchParts(spark, f"{root}/late", LATE_SCHEMA).read(with_batch_id=True)
