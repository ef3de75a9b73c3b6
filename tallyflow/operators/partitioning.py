"""Parallelism of narrow, CPU-heavy work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    A scan gets one task per file split; a small table stored as one row
    group would otherwise run its per-row work (regular expressions,
    decoding, tokenizing) in a single task. Inputs that already have enough
    splits - any large table - are returned unchanged, so no shuffle is
    added at scale. The round-robin is deterministic, so retried tasks see
    the same rows.
    """
    session = df.sparkSession
    try:
        wanted = min_partitions or session.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (e.g. remote clients): leave the plan as it is.
        return df
    return df if splits >= wanted else df.repartition(wanted)
