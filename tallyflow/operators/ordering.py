"""Occurrence numbering that stays balanced when one key dominates.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task; with a word holding a third of all tokens that task does a third
of the job. Instead the rows are range-partitioned on the full ordering,
sorted within each partition, and cut into contiguous slices of at most
``2**SLICE_BITS`` rows. Numbers are then computed in two bounded steps:

1. inside each (slice, key) group - never larger than one slice;
2. an offset per (slice, key): the number of rows of the key in earlier
   slices, a running sum over a table with one row per slice and key.

The answer is ``offset + local number``.

The slice of each row is written once with ``checkpoint()`` to the shared
checkpoint folder: range bounds come from a sample that differs between
evaluations, and both steps must see the same slices, also after a lost
executor forces a recomputation.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.session import shuffle_partitions

# Slices hold at most 2**SLICE_BITS rows (about a million): a hot key's share
# of one slice is what a single task numbers.
SLICE_BITS = 20


def _input_partitions(df: DataFrame) -> int:
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return 1


def occurrence_numbers(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    name: str = "cnt",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1 + the number of earlier rows with the same ``key``.

    ``order`` must be a total order over the rows (add a unique tie-breaker);
    then the numbering is deterministic, which keeps task retries consistent.
    ``partitions`` is the number of range partitions (default: the larger of
    the input's partitions and the shuffle partitions).
    """
    n = partitions or max(shuffle_partitions(df.sparkSession), _input_partitions(df))
    # Within a sorted partition the generated id counts rows upwards from
    # partition_index * 2**33, so shifting it gives contiguous, bounded slices.
    sliced = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_pos", SLICE_BITS))
        .checkpoint(eager=True)
    )
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", key).orderBy("_pos"))
    )
    per_slice = local.groupBy("_slice", key).agg(F.max("_local").alias("_rows"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_slice", key, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, ["_slice", key])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_slice", "_pos", "_local", "_offset")
    )
