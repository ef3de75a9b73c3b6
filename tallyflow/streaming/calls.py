"""Answering calls that arrive as a stream.

Each micro-batch holds the pending calls; all of them are answered together
by one plan per function (reach against the share and follow tables, words
against the newest finished word totals, exclaim from the argument). The
follower index and the share pairs that reach needs are built once when the
server starts and written under its folder, partitioned by key hash, so a
batch of calls reads only the partitions of its URLs and sharers instead of
the whole share and follow tables. A call
repeated by a retry is answered once, also across restarts, because the
request ids seen so far are kept in the checkpointed state. Calls to unknown
functions are written aside instead of waiting forever.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import space_tokens
from tallyflow.operators.calls import KNOWN_FUNCTIONS, calls_to
from tallyflow.operators.graph import build_follower_index
from tallyflow.plans.calls import call_replies
from tallyflow.plans.reach import build_share_pairs
from tallyflow.streaming.runner import start
from tallyflow.streaming.store import BatchParts
from tallyflow.streaming.totals import StreamJob

REPLY_SCHEMA = "request_id BIGINT, function STRING, result STRING"
UNROUTED_SCHEMA = "request_id BIGINT, function STRING, args STRING"


def start_call_server(
    calls: DataFrame,
    root: str,
    shares: DataFrame,
    follows: DataFrame,
    counts: Callable[[DataFrame], DataFrame],
    trigger: str | None = None,
) -> StreamJob:
    """Answer every call of the stream ``calls``.

    ``counts(words)`` returns the current totals of the words in ``words``
    (the distinct tokens the batch's words calls ask for), so each batch reads
    only the counts it needs.
    """
    spark = calls.sparkSession
    index = build_follower_index(follows, folder=f"{root}/follower-index")
    pairs = build_share_pairs(shares, f"{root}/share-pairs")
    replies = BatchParts(spark, f"{root}/replies", REPLY_SCHEMA)
    unrouted = BatchParts(spark, f"{root}/unrouted", UNROUTED_SCHEMA)
    known = F.col("function").isin(list(KNOWN_FUNCTIONS))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        asked = calls_to(batch, "words").select(F.explode(space_tokens("args")).alias("word")).distinct()
        replies.write(call_replies(batch.where(known), shares, follows, counts(asked), index, pairs), batch_id)
        unrouted.write(batch.where(~known).select("request_id", "function", "args"), batch_id)
        batch.unpersist()

    once = calls.dropDuplicates(["request_id"])
    writer = once.writeStream.foreachBatch(each_batch)
    return StreamJob(start(writer, f"{root}/checkpoint", trigger), root)


def replies(spark, root: str) -> DataFrame:
    return BatchParts(spark, f"{root}/replies", REPLY_SCHEMA).read()


def unrouted_calls(spark, root: str) -> DataFrame:
    return BatchParts(spark, f"{root}/unrouted", UNROUTED_SCHEMA).read()
