"""Running totals per key, published after every micro-batch.

Two ways to keep totals:

* :func:`start_running_totals` - Spark's streaming aggregation keeps the
  totals in the state store (RocksDB when configured); each batch emits the
  keys it changed (update mode) and these replace their rows in the
  published table.
* :func:`start_incremental_totals` - no streaming state: each batch's counts
  are added to the stored totals (an upsert by key).

Both publish a :class:`~tallyflow.streaming.store.TotalsTable` that other
queries read while it grows: each batch writes only its changes, with a full
snapshot every few batches. Both emit only when data arrives.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.counting import count_by
from tallyflow.sinks.console import batch_preview
from tallyflow.streaming.runner import start
from tallyflow.streaming.store import TotalsTable


@dataclass
class StreamJob:
    """A started streaming query and the folder it publishes to."""

    query: StreamingQuery
    root: str

    def wait(self) -> "StreamJob":
        """Block until the query stops (an availableNow run stops at the end of input)."""
        try:
            self.query.awaitTermination()
        finally:
            if self.query.isActive:
                self.query.stop()
        error = self.query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
        return self


def totals_schema(keys: Sequence[str]) -> str:
    return ", ".join(f"{k} STRING" for k in keys) + ", cnt BIGINT"


def totals_table(spark, root: str, keys: Sequence[str] = ("word",), mode: str = "replace") -> TotalsTable:
    return TotalsTable(spark, f"{root}/totals", totals_schema(keys), keys, mode=mode)


def start_running_totals(
    keyed: DataFrame,
    root: str,
    keys: Sequence[str] = ("word",),
    trigger: str | None = None,
    preview: int = 0,
) -> StreamJob:
    """Count rows per key across all batches; publish the totals after each batch.

    ``keyed`` is a streaming DataFrame with the ``keys`` columns. With
    ``preview`` > 0 the first rows of each batch's changes are printed in key
    order.
    """
    keys = list(keys)
    spark = keyed.sparkSession
    table = totals_table(spark, root, keys)

    def publish(changes: DataFrame, batch_id: int) -> None:
        table.publish(changes.select(*keys, "cnt"), batch_id)
        if preview:
            # Reads what was just written; ``changes`` would run the batch again.
            written = table.changes.read(after=batch_id - 1, upto=batch_id)
            batch_preview(written, keys, preview).show(preview, truncate=False)

    writer = count_by(keyed, keys).writeStream.outputMode("update").foreachBatch(publish)
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def start_incremental_totals(
    keyed: DataFrame,
    root: str,
    keys: Sequence[str] = ("word",),
    trigger: str | None = None,
) -> StreamJob:
    """Add each batch's counts per key to the stored totals (an upsert by key).

    The counts of batch ``b`` are stored as its own part, so a replayed batch
    overwrites its part instead of adding its counts twice.
    """
    keys = list(keys)
    spark = keyed.sparkSession
    table = totals_table(spark, root, keys, mode="add")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.publish(count_by(batch, keys), batch_id)

    writer = keyed.writeStream.foreachBatch(upsert)
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def latest_totals(
    spark, root: str, keys: Sequence[str] = ("word",), mode: str = "replace", only: DataFrame | None = None
) -> DataFrame:
    """The newest finished totals a job under ``root`` has published (only the keys in ``only``)."""
    return totals_table(spark, root, keys, mode).read(only=only)


def dedupe_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop repeated deliveries of the same record, also across restarts.

    The seen keys live in the checkpointed state store, one entry per record;
    no watermark is used because late records must still count once.
    """
    return records.dropDuplicates(list(keys))
