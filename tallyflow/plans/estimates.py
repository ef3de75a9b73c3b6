"""Estimated word statistics for corpora too large to count exactly every time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.counting import count_by, whitespace_words
from tallyflow.operators.sketches import FAN_IN, distinct_estimate

VOCABULARY_LG_K = 16
# Items a frequent-items sketch tracks. Its count error stays below
# 3.5 / 65536 of all tokens (about 5e-5), well under the shares asked for.
TRACKED_ITEMS = 100_000


def approx_vocabulary_size(lines: DataFrame) -> DataFrame:
    """One row: estimated number of distinct whitespace tokens (about 0.4% standard error)."""
    return distinct_estimate(whitespace_words(lines), "word", "distinct_words", VOCABULARY_LG_K)


def approx_top_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """``(word, est_cnt)``: every word making up at least ``share`` of all tokens.

    Two passes, neither of which shuffles the vocabulary:

    1. a frequent-items sketch of the tokens (built per task, merged in two
       levels) gives the ``2 / share`` most frequent candidates and the token
       total. Its error is far below ``share / 2`` of the total, so every word
       at or above ``share`` is among the candidates;
    2. the candidates - a list whose size is fixed by ``share`` - are
       broadcast, and only their tokens are counted exactly.

    ``est_cnt`` is that exact count.
    """
    words = whitespace_words(lines)
    candidates_wanted = math.ceil(2 / share)
    grouped = words.select("word", (F.spark_partition_id() % FAN_IN).alias("_group"))
    partial = grouped.groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(word, {TRACKED_ITEMS})").alias("_sketch"),
        F.count(F.lit(1)).alias("_n"),
    )
    summary = partial.agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(_sketch, {TRACKED_ITEMS}), {candidates_wanted})"
        ).alias("_top"),
        F.sum("_n").alias("_total"),
    ).checkpoint(eager=True)
    total = summary.select("_total").scalar()
    candidates = summary.select(F.explode("_top.item").alias("word"))
    exact = count_by(words.join(F.broadcast(candidates), "word", "left_semi"), "word")
    return exact.where(F.col("cnt") >= F.lit(share) * total).select(
        "word", F.col("cnt").cast("double").alias("est_cnt")
    )
