"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised to a few levels at its quantiles, which makes every
document a cell of a grid. Rows are ordered by the place of their cell on a
Hilbert curve and cut into runs of equal row counts. Neighbours on the curve
are neighbours in every column, so the files of a shard cover a narrow range of
all columns at once and filters on any of them skip most files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BITS = 4
# Rows numbered by one task at a time; a larger cell is split by row hash.
SLICE_ROWS = 100_000
# Error of the quantiles, as a share of the rows: one in this many.
QUANTILE_ACCURACY = 500
STRING_BYTES = 6


def hilbert_index(point: Sequence[int], bits: int = BITS) -> int:
    """Place on the Hilbert curve of a grid cell with ``bits`` bits per coordinate."""
    axes, last = list(point), len(point) - 1
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i, _ in enumerate(axes):
            if axes[i] & q:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ axes[i]) & low
                axes[0] ^= swap
                axes[i] ^= swap
        q >>= 1
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = 0
    for b in range(bits - 1, 0, -1):
        if axes[last] >> b & 1:
            flip ^= (1 << b) - 1
    index = 0
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ flip) >> b & 1
    return index


def _ordinal(docs: DataFrame, name: str) -> Column:
    """A number that orders like the column; strings by their first bytes."""
    column = F.col(f"`{name}`")
    if isinstance(docs.schema[name].dataType, T.StringType):
        digits = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, STRING_BYTES)), 2 * STRING_BYTES, "0")
        return F.conv(digits, 16, 10).cast("double")
    return column.cast("double")


def _level(value: Column, cuts: list[float]) -> Column:
    """Number of cut points below the value; nulls are level 0."""
    return sum((F.when(value > cut, 1).otherwise(0) for cut in cuts), F.lit(0))


def shard(docs: DataFrame, dimensions: Sequence[str], shards: int = 24, order: str = "doc_id") -> DataFrame:
    """Adds ``curve``, ``shard`` and ``slot`` to every row of ``docs``.

    Shards 0 to ``shards - 1`` follow the curve; their row counts differ by one
    at most. ``slot`` numbers the rows of a shard from 0. Rows of one cell are
    ordered by a hash and then by ``order``.

    Nulls in a dimension count as its lowest value and null ids come first.
    Repeated rows each get a slot of their own. Columns of ``docs`` that have
    the names of the added ones are replaced. An empty table gives no rows.
    """
    docs = docs.drop("curve", "shard", "slot")
    spark = docs.sparkSession
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    values = [_ordinal(docs, name) for name in dimensions]
    found = docs.agg(*[F.percentile_approx(v, steps, QUANTILE_ACCURACY) for v in values]).first()
    levels = [_level(v, sorted(set(cuts or []))) for v, cuts in zip(values, found, strict=True)]

    # A grid has 2 ** (BITS * dimensions) cells at most, whatever the corpus.
    cell = F.lit(0)
    for level in levels:
        cell = cell * (1 << BITS) + level
    counts = {r["cell"]: r["count"] for r in docs.groupBy(cell.alias("cell")).count().collect()}
    total = sum(counts.values())
    if not total:
        return docs.selectExpr("*", "0L AS curve", "0 AS shard", "0L AS slot")
    mask = (1 << BITS) - 1
    cells = spark.createDataFrame(
        [
            (c, hilbert_index([c >> BITS * i & mask for i in reversed(range(len(levels)))]), math.ceil(n / SLICE_ROWS))
            for c, n in counts.items()
        ],
        "_cell int, curve long, _slices int",
    )
    placed = (
        docs.withColumn("_cell", cell).join(F.broadcast(cells), "_cell")
        .withColumn("_slice", F.pmod(F.xxhash64(order), "_slices"))
        .drop("_cell", "_slices")
    )
    # One row per cell and SLICE_ROWS documents, small enough to add up in one task.
    before = Window.orderBy("curve", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("curve", "_slice").count().select(
        "curve", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("curve", "_slice").orderBy(order)
    place = F.col("_start") + F.row_number().over(within) - 1
    return (
        placed.join(starts, ["curve", "_slice"]).withColumn("_place", place)
        .withColumn("shard", F.expr(f"int(_place * {shards} div {total})"))
        .withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_slice", "_start", "_place")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
