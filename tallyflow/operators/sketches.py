"""Mergeable sketches for distinct counts.

Theta sketches are built with map-side partial aggregation and merged by
union. Merging happens in two levels: first per (key, group of tasks),
then per key. A heavy key (an account followed by a tenth of the graph, or
the single group of a whole-table estimate) is then never merged from one
partial sketch per map task in a single reducer, which at a hundred thousand
tasks would be gigabytes of sketches in one task. With ``lg_k`` = 14 the
relative standard error is about 0.8%, and sets of up to 16,384 values are
counted exactly. A union keeps the ``2**lg_k`` smallest hashes of all values,
so an estimate depends on the values alone, not on their order or grouping.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_LG_K = 14
# Partial sketches merged per reducer in the first level: map tasks are
# grouped by their partition index modulo this.
FAN_IN = 64


def _task_group() -> Column:
    return (F.spark_partition_id() % FAN_IN).alias("_group")


def sketch_by(df: DataFrame, keys: Sequence[str], column: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(*keys, sketch)``: a theta sketch of the non-null values of ``column`` per key."""
    keys = list(keys)
    grouped = df.select(*keys, column, _task_group())
    first = grouped.groupBy(*keys, "_group").agg(F.theta_sketch_agg(column, lg_k).alias("sketch"))
    if not keys:
        return first.agg(F.theta_union_agg("sketch", lg_k).alias("sketch"))
    return first.groupBy(*keys).agg(F.theta_union_agg("sketch", lg_k).alias("sketch"))


def distinct_estimate(df: DataFrame, column: str, name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row: estimated number of distinct non-null values of ``column`` (DOUBLE)."""
    return sketch_by(df, [], column, lg_k).select(F.theta_sketch_estimate("sketch").cast("double").alias(name))
