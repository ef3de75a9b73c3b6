"""Broker records: decoding, relaying and word counts over message payloads.

Payloads are decoded as UTF-8 with ill-formed bytes replaced, and split on
single spaces (trailing empty tokens dropped). The same functions serve batch
tables and streams; windows follow the record timestamp, aligned to the
epoch in UTC.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.messages import decode_utf8, wrap_message
from tallyflow.functions.text import fold_case, space_tokens, strip_patterns, whitespace_split
from tallyflow.operators.counting import count_by, sum_by
from tallyflow.operators.dedupe import one_per_key
from tallyflow.session import shuffle_partitions

RECORD_KEY = ["topic", "partition", "offset"]


def with_line(records: DataFrame) -> DataFrame:
    """Add ``line``: the payload decoded as UTF-8 (null for a null payload)."""
    return records.withColumn("line", decode_utf8("value"))


def decoded_messages(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, line)`` once per record (redeliveries collapsed)."""
    return with_line(one_per_key(records, [*RECORD_KEY, "value"])).select(*RECORD_KEY, "line")


def relayed(records: DataFrame) -> DataFrame:
    """``(topic, partition, offset, message)``: each record wrapped as ``I'm <text>!``."""
    return records.select(*RECORD_KEY, wrap_message(decode_utf8("value")).alias("message"))


def message_words(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per space-split token of each decoded payload."""
    return records.select(*keep, F.explode(space_tokens(decode_utf8("value"))).alias("word"))


def message_word_count(records: DataFrame) -> DataFrame:
    """``(word, cnt)`` over every record, redeliveries included."""
    return count_by(message_words(records), "word")


def topic_word_counts(records: DataFrame) -> DataFrame:
    """``(topic, word, cnt)`` over every record, redeliveries included."""
    return count_by(message_words(records, keep=["topic"]), ["topic", "word"])


def cleaned_message_words(records: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Whitespace tokens of each payload after lowercasing and pattern deletion."""
    line = strip_patterns(fold_case(decode_utf8("value")), list(patterns))
    return records.select(F.explode(whitespace_split(line)).alias("word")).where(F.col("word") != "")


def message_word_count_cleaned(records: DataFrame, patterns: Iterable[str]) -> DataFrame:
    return count_by(cleaned_message_words(records, patterns), "word")


# --- time windows ------------------------------------------------------------

# Lengths of a window that make a stretch of time, within which overlapping windows are counted.
STRETCH = 100


def _bucket_start(ts: Column, seconds: int) -> Column:
    return F.window(ts, f"{seconds} seconds").start


def window_counts(
    words: DataFrame,
    length: int,
    slide: int | None = None,
    keys: Sequence[str] = (),
    ts: str = "timestamp",
    value: str | None = None,
) -> DataFrame:
    """``(*keys, window_start, word, cnt)`` per window of ``length`` seconds every ``slide``.

    Rows (or their ``value`` counts) are first summed per ``slide``-second
    bucket, then each bucket is added to the ``length / slide`` windows that
    contain it, so the expansion works on pre-aggregated buckets, not rows.
    Buckets are brought together by word and stretch of time before they are
    expanded, so the rows of overlapping windows are never shuffled.
    """
    slide = slide or length
    if length % slide:
        raise ValueError("window length must be a multiple of the slide")
    bucketed = words.select(*keys, _bucket_start(F.col(ts), slide).alias("_bucket"), "word",
                            (F.col(value) if value else F.lit(1)).alias("_n"))
    buckets = sum_by(bucketed, [*keys, "_bucket", "word"], "_n", "cnt")
    per_bucket = length // slide
    if per_bucket == 1:
        return buckets.select(*keys, F.col("_bucket").alias("window_start"), "word", "cnt")
    stretch = STRETCH * length

    def stretch_of(second: Column) -> Column:
        return F.floor(second / stretch)

    # The windows of a bucket begin in one stretch of time, or in two where it is near a border.
    last = F.unix_seconds("_bucket")
    first = last - (length - slide)
    placed = buckets.select(
        *keys, last.alias("_last"), "word", "cnt", F.explode(F.sequence(stretch_of(first), stretch_of(last))).alias("_stretch")
    ).repartition(shuffle_partitions(words.sparkSession), *keys, "_stretch", "word")
    starts = F.explode(F.sequence(F.col("_last") - (length - slide), F.col("_last"), F.lit(slide).cast("bigint"))).alias("_start")
    spread = placed.select(*keys, "_stretch", "word", "cnt", starts).where(stretch_of(F.col("_start")) == F.col("_stretch"))
    return sum_by(spread, [*keys, "_stretch", "_start", "word"], "cnt", "cnt").select(
        *keys, F.timestamp_seconds("_start").alias("window_start"), "word", "cnt"
    )


def rollup_windows(counts: DataFrame, length: int, keys: Sequence[str] = ()) -> DataFrame:
    """Sum window counts into tumbling windows of ``length`` seconds."""
    coarse = counts.select(*keys, _bucket_start(F.col("window_start"), length).alias("window_start"), "word", "cnt")
    return sum_by(coarse, [*keys, "window_start", "word"], "cnt", "cnt")


def message_window_counts(records: DataFrame, length: int = 10, slide: int | None = None) -> DataFrame:
    return window_counts(message_words(records, keep=["timestamp"]), length, slide)


def topic_window_counts(records: DataFrame, length: int = 10) -> DataFrame:
    return window_counts(message_words(records, keep=["topic", "timestamp"]), length, keys=["topic"])


def message_window_rollup(records: DataFrame, length: int = 60, base: int = 10) -> DataFrame:
    return rollup_windows(message_window_counts(records, base), length)


# Spans that the word monitor counts over, in seconds.
MONITOR_SPANS = {"10s": 10, "60s": 60}


def monitor_counts(words: DataFrame) -> DataFrame:
    """``(span, window_start, word, cnt)`` per 10 seconds, per 60 seconds and in total (span ``all``).

    Rows are counted once, per 10 seconds; the longer spans add up these counts.
    """
    base = window_counts(words, min(MONITOR_SPANS.values()))
    start = F.unix_seconds("window_start")
    spans = [
        F.struct(F.lit(name).alias("span"), F.timestamp_seconds(start - F.pmod(start, F.lit(seconds))).alias("window_start"))
        for name, seconds in MONITOR_SPANS.items()
    ]
    spans.append(F.struct(F.lit("all").alias("span"), F.timestamp_seconds(F.lit(0)).alias("window_start")))
    rows = base.select(F.explode(F.array(*spans)).alias("at"), "word", "cnt").select("at.*", "word", "cnt")
    return sum_by(rows, ["span", "window_start", "word"], "cnt")


def trending_words(hourly: DataFrame, most: int = 10) -> DataFrame:
    """``(hour, rank, word, cnt, rise)``: the words of each hour that rose most against the hour before.

    ``hourly`` holds ``(window_start, word, cnt)`` per full hour. Each count is
    also sent to the hour after it, so one sum compares both. Every task keeps
    its own best words per hour before an hour is brought together.
    """
    here = hourly.select(F.col("window_start").alias("hour"), "word", "cnt", F.col("cnt").alias("rise"))
    later = hourly.select(
        F.timestamp_seconds(F.unix_seconds("window_start") + 3600).alias("hour"), "word", F.lit(0).alias("cnt"), (-F.col("cnt")).alias("rise")
    )
    risen = here.unionByName(later).groupBy("hour", "word").agg(F.sum("cnt").alias("cnt"), F.sum("rise").alias("rise")).where("rise > 0")
    order = Window.partitionBy("hour").orderBy(F.desc("rise"), "word")
    ranked = risen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("hour", "rank", "word", "cnt", "rise")
