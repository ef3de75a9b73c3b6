"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    ``trigger=None`` processes everything available now, in bounded batches,
    and then stops; a duration such as ``'10 seconds'`` runs continuously with
    one micro-batch per interval.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
