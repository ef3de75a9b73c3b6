"""Live word counts over lines streamed from files.

One job does three things per micro-batch:

1. emits the running count of every word occurrence (1 + the occurrences
   before it in stream order), numbered in balanced slices so a hot word is
   not numbered by a single task;
2. adds the batch's counts to the published totals;
3. publishes the new totals as a text snapshot, ``<word>,count=<n>``.

When input ends, the newest totals are the final report; no end-of-input
marker is needed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.formats import count_line
from tallyflow.functions.text import space_tokens_all
from tallyflow.operators.counting import count_by
from tallyflow.operators.ordering import occurrence_numbers
from tallyflow.streaming.runner import start
from tallyflow.streaming.store import BatchParts, VersionedTable
from tallyflow.streaming.totals import StreamJob, totals_table

RUNNING_SCHEMA = "file_path STRING, line_no BIGINT, position INT, word STRING, cnt BIGINT"


def running_parts(spark, root: str) -> BatchParts:
    return BatchParts(spark, f"{root}/running", RUNNING_SCHEMA)


def text_snapshots(spark, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/snapshot", "value STRING", fmt="text")


def start_stream_word_count(
    lines: DataFrame,
    root: str,
    tokenizer: Callable[[Column | str], Column] = space_tokens_all,
    trigger: str | None = None,
    emit_running: bool = True,
    snapshot: bool = True,
) -> StreamJob:
    """Run the live word count over a stream of ``(file_path, line_no, value)`` lines.

    Without ``line_no`` (lines read straight from text files) the order of
    lines within a file is the order they were read in.
    """
    spark = lines.sparkSession
    totals = totals_table(spark, root, mode="add")
    running = running_parts(spark, root)
    snapshots = text_snapshots(spark, root)
    has_line_no = "line_no" in lines.columns

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        line_no = F.col("line_no") if has_line_no else F.lit(None).cast("bigint")
        tokens = batch.select(
            "file_path",
            line_no.alias("line_no"),
            F.monotonically_increasing_id().alias("_copy"),
            F.posexplode(tokenizer("value")).alias("position", "word"),
        )
        if emit_running:
            words = tokens.select("word").distinct()
            previous = totals.read(upto=batch_id - 1, only=words)
            order = ["file_path", "line_no", "position", "_copy"] if has_line_no else ["file_path", "_copy", "position"]
            numbered = occurrence_numbers(tokens, "word", order)
            before = previous.withColumnRenamed("cnt", "_before")
            emitted = numbered.join(before, "word", "left").select(
                "file_path", "line_no", "position", "word",
                (F.col("cnt") + F.coalesce(F.col("_before"), F.lit(0))).alias("cnt"),
            )
            running.write(emitted, batch_id)
        totals.publish(count_by(tokens, "word"), batch_id)
        if snapshot:
            current = totals.read(upto=batch_id)
            lines_out = current.select(count_line("word", "cnt", "snapshot").alias("value"))
            previous = snapshots.latest_version(before=batch_id)
            snapshots.publish(lines_out, batch_id)
            if previous is not None:
                snapshots.delete_before(previous)
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(each_batch)
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def emitted_counts(spark, root: str) -> DataFrame:
    """Every ``(word, cnt)`` the job has emitted, one row per occurrence."""
    return running_parts(spark, root).read()


def read_snapshot(spark, root: str) -> DataFrame:
    """The lines ``<word>,count=<n>`` of the newest finished snapshot as ``(line)``."""
    return text_snapshots(spark, root).read().withColumnRenamed("value", "line")
