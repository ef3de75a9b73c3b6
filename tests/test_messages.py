"""Broker records: decoding, relay, topic counts and time windows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tallyflow import catalog, fs
from tallyflow.plans import messages
from tallyflow.sources.tables import SCHEMAS, table_path
from tallyflow.streaming import windows
from tests.helpers import rows

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def records(spark, items):
    data = [
        (None, None if line is None else line.encode(), topic, 0, i, T0 + dt.timedelta(seconds=sec), 0)
        for i, (sec, line, topic) in enumerate(items)
    ]
    return spark.createDataFrame(data, SCHEMAS["broker_messages"])


# Made-up timed messages for the tests.
TIMED = [(1, "a b", "t1"), (9, "a", "t1"), (10, "b", "t2"), (59, "a", "t2"), (60, "c", "t1")]


def ts(sec):
    return (T0 + dt.timedelta(seconds=sec)).replace(tzinfo=None)


def as_naive(rows_):
    return sorted((r[0].replace(tzinfo=None) if hasattr(r[0], "tzinfo") else r[0], *r[1:]) for r in rows_)


def test_window_sample(spark):
    recs = records(spark, TIMED)
    got = as_naive(rows(messages.message_window_counts(recs)))
    assert got == [(ts(0), "a", 2), (ts(0), "b", 1), (ts(10), "b", 1), (ts(50), "a", 1), (ts(60), "c", 1)]
    rolled = as_naive(rows(messages.message_window_rollup(recs)))
    assert rolled == [(ts(0), "a", 3), (ts(0), "b", 2), (ts(60), "c", 1)]
    sliding = as_naive(rows(messages.message_window_counts(recs, 30, 10)))
    a_windows = [r for r in sliding if r[1] == "a"]
    assert a_windows == [(ts(-20), "a", 2), (ts(-10), "a", 2), (ts(0), "a", 2),
                         (ts(30), "a", 1), (ts(40), "a", 1), (ts(50), "a", 1)]
    per_topic = rows(messages.topic_window_counts(recs).groupBy("topic").agg(F.sum("cnt")))
    assert per_topic == [("t1", 4), ("t2", 2)]


def test_decoded_and_relayed(spark):
    recs = records(spark, [(0, "hi", "t"), (1, "", "t"), (2, None, "t")])
    doubled = recs.unionByName(recs)
    assert [r[3] for r in rows(messages.decoded_messages(doubled))] == ["hi", "", None]
    relayed = sorted(r[3] or "" for r in rows(messages.relayed(doubled)))
    assert relayed == ["", "", "I'm !", "I'm !", "I'm hi!", "I'm hi!"]
    counts = dict(rows(messages.message_word_count(doubled)))
    assert counts == {"hi": 2, "": 2}


def test_topic_counts_sum_to_totals(spark, sf001):
    per_topic = catalog.topic_word_counts(spark, sf001).groupBy("word").agg(F.sum("cnt").cast("bigint"))
    total = messages.message_word_count(catalog._records(spark, sf001))
    assert rows(per_topic) == rows(total)
    windows = catalog.message_window_counts(spark, sf001).groupBy("word").agg(F.sum("cnt").cast("bigint"))
    assert rows(windows) == rows(total)


def test_overlapping_windows_are_expanded_after_the_last_shuffle(spark):
    # Seconds around the border of two stretches of time, and before 1970.
    seconds = [-5, 0, 9, 10, 2985, 2999, 3000, 3001, 3029, 6000]
    words = spark.createDataFrame([(s, "ab"[s % 2]) for s in seconds * 2], "s long, word string").select(
        F.timestamp_seconds("s").alias("timestamp"), "word"
    )
    counts = messages.window_counts(words, 30, 10)
    want = Counter((s // 10 * 10 - k, "ab"[s % 2]) for s in seconds * 2 for k in (0, 10, 20))
    got = counts.select(F.unix_seconds("window_start"), "word", "cnt").collect()
    assert len(got) == len(want) and {(r[0], r[1]): r[2] for r in got} == want
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(sequence((_last") < plan.index("Exchange")


def test_larger_batches_are_counted_in_more_parts(spark, sf001, monkeypatch):
    own = spark.conf.get("spark.sql.shuffle.partitions")
    want = rows(catalog.message_window_counts(spark, sf001))
    parts = []

    def counted(batch, *args, inner=windows.window_counts):
        parts.append((batch.rdd.getNumPartitions(), int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
        return inner(batch, *args)

    monkeypatch.setattr(windows, "window_counts", counted)
    monkeypatch.setattr(catalog, "BYTES_PER_RANGE", fs.size(spark, table_path(sf001, "broker_messages")) // 30)
    assert rows(catalog.message_window_counts(spark, sf001)) == want
    assert len(parts) == 1 and parts[0][0] == parts[0][1] >= 30
    assert spark.conf.get("spark.sql.shuffle.partitions") == own
