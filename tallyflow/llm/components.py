"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.storage import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang(links: DataFrame, smaller: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours, and itself, on the smallest of them all."""
    near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) if smaller else _both_ways(links)
    lowest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = near.join(lowest, "a")
    if not smaller:
        moved = moved.where("b > a")
    hung = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if smaller:
        hung = hung.unionByName(lowest.select("a", F.col("low").alias("b")))
    return hung.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest reachable id) of every node in ``links`` (``a``, ``b``).

    Neighbours are hung on ever smaller nodes until every component is a star.
    A node's neighbours are never brought together, only their minimum, and
    the number of rounds grows with the logarithm of the size.
    """
    stars = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        after = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = after
        stars = materialize(_hang(_hang(stars, smaller=False), smaller=True), "links")
