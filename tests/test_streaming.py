"""Streaming jobs: the final result equals the batch result for any split
into batches, across restarts and when a batch is replayed."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyflow import catalog
from tallyflow.functions.text import space_tokens
from tallyflow.operators.counting import whitespace_words
from tallyflow.operators.logs import dimension_rows, level_and_module
from tallyflow.plans import logs, messages, text
from tallyflow.sources.files import read_text_lines
from tallyflow.sources.streams import file_line_stream, request_stream, table_stream
from tallyflow.sources.tables import SCHEMAS
from tallyflow.streaming import calls as call_server
from tallyflow.streaming import totals, windows, words
from tallyflow.streaming.store import TotalsTable, VersionedTable
from tests.helpers import rows

# Made-up text files for the tests.
TEXT_FILES = [
    ["the cow jumped over the moon", "", "  the  moon "],
    ["the man went to the store", "a\tb  c"],
    ["four score and seven years ago", "the the the"],
    ["how many apples can you eat"],
    ["to be or not to be the person", " "],
]


def land_text(folder, indexes):
    os.makedirs(folder, exist_ok=True)
    for i in indexes:
        staging = os.path.join(os.path.dirname(folder), f"staging-{i}.txt")
        with open(staging, "w") as fh:
            fh.write("\n".join(TEXT_FILES[i]) + "\n")
        os.rename(staging, os.path.join(folder, f"file-{i}.txt"))


def batch_lines(spark, folder):
    return read_text_lines(spark, folder)


def test_running_totals_resume_after_restart(spark, tmp_path):
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    land_text(landing, [0, 1])

    def run():
        lines = file_line_stream(spark, landing, files_per_batch=1)
        keyed = lines.select(F.explode(space_tokens("value")).alias("word"))
        totals.start_running_totals(keyed, root).wait()

    run()
    first = totals.latest_totals(spark, root).count()
    land_text(landing, [2, 3, 4])
    run()
    assert totals.totals_table(spark, root).batches() == [0, 1, 2, 3, 4]
    want = rows(text.word_count_space_split(batch_lines(spark, landing)))
    assert rows(totals.latest_totals(spark, root)) == want
    assert first < len(want)


def test_incremental_totals_replayed_batch_not_added_twice(spark, tmp_path):
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    land_text(landing, range(5))

    def run():
        totals.start_incremental_totals(whitespace_words(file_line_stream(spark, landing, 2)), root).wait()

    run()
    want = rows(text.word_count(batch_lines(spark, landing)))
    assert rows(totals.latest_totals(spark, root, mode="add")) == want
    # Forget that the last batch was committed: the restarted query replays it.
    commits = sorted(os.listdir(f"{root}/checkpoint/commits"))
    last = [c for c in commits if c.isdigit()][-1]
    os.remove(f"{root}/checkpoint/commits/{last}")
    if os.path.exists(f"{root}/checkpoint/commits/.{last}.crc"):
        os.remove(f"{root}/checkpoint/commits/.{last}.crc")
    run()
    assert rows(totals.latest_totals(spark, root, mode="add")) == want


def test_stream_word_count_outputs(spark, tmp_path):
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    land_text(landing, [0, 2])
    words.start_stream_word_count(file_line_stream(spark, landing, 1), root).wait()
    land_text(landing, [1, 3, 4])
    words.start_stream_word_count(file_line_stream(spark, landing, 2), root).wait()
    want = rows(text.word_count_all_spaces(batch_lines(spark, landing)))
    assert rows(totals.latest_totals(spark, root, mode="add")) == want
    snapshot = sorted(r[0] for r in rows(words.read_snapshot(spark, root)))
    assert snapshot == sorted(f"{w},count={c}" for w, c in want)
    emitted = words.emitted_counts(spark, root)
    per_word = emitted.groupBy("word").agg(F.count(F.lit(1)), F.max("cnt"), F.count_distinct("cnt"))
    assert rows(per_word) == sorted(((w, c, c, c) for w, c in want), key=repr)


def test_log_stream_equals_batch(spark, tmp_path):
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    os.makedirs(landing)
    logs_ = [["2025-01-01T00:00:00Z INFO auth ok", "2025-01-01T00:00:01Z WARN db slow", ""],
             ["2025-01-01T00:00:02Z  INFO auth", "2025-01-01T00:00:03Z ERROR", "\tat x.y"]]
    for i, lines in enumerate(logs_):
        with open(os.path.join(landing, f"app-{i}.log"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    rows_ = dimension_rows(level_and_module(file_line_stream(spark, landing, 1)))
    totals.start_running_totals(rows_, root, keys=("dimension", "value")).wait()
    got = rows(totals.latest_totals(spark, root, ("dimension", "value")))
    assert got == rows(logs.log_analysis(batch_lines(spark, landing)))


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def write_records(path, items, first_offset):
    table = pa.table({
        "key": pa.array([None] * len(items), pa.binary()),
        "value": pa.array([None if v is None else v.encode() for _, v in items], pa.binary()),
        "topic": pa.array(["t"] * len(items)),
        "partition": pa.array([0] * len(items), pa.int32()),
        "offset": pa.array(range(first_offset, first_offset + len(items)), pa.int64()),
        "timestamp": pa.array([T0 + dt.timedelta(seconds=s) for s, _ in items], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(items), pa.int32()),
    })
    pq.write_table(table, path)


def test_windows_late_records_and_micro_batches(spark, tmp_path):
    landing = str(tmp_path / "in")
    os.makedirs(landing)
    # One file per window of the sample, then a late record.
    files = [[(1, "a b"), (9, "a")], [(10, "b")], [(59, "a")], [(60, "c")], [(2, "a")]]
    offset = 0
    for i, items in enumerate(files):
        write_records(os.path.join(landing, f"r-{i}.parquet"), items, offset)
        offset += len(items)
        os.utime(os.path.join(landing, f"r-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))
    stream = lambda: table_stream(spark, landing, SCHEMAS["broker_messages"], 1)

    win_root = str(tmp_path / "win")
    windows.start_window_counts(messages.message_words(stream(), keep=["timestamp"]), win_root, 10).wait()
    got = {(r[0].replace(tzinfo=None), r[1]): r[2] for r in rows(windows.window_totals(spark, win_root))}
    t = lambda s: (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)
    assert got == {(t(0), "a"): 3, (t(0), "b"): 1, (t(10), "b"): 1, (t(50), "a"): 1, (t(60), "c"): 1}
    rolled = {(r[0].replace(tzinfo=None), r[1]): r[2] for r in rows(windows.window_rollup(spark, win_root, 60))}
    assert rolled == {(t(0), "a"): 4, (t(0), "b"): 2, (t(60), "c"): 1}

    late_root = str(tmp_path / "late")
    windows.start_late_records(stream(), late_root, window=10, lateness=0).wait()
    late = rows(windows.late_records(spark, late_root).select("offset", "batch_id"))
    assert late == [(5, 4)]

    micro_root = str(tmp_path / "micro")
    windows.start_micro_batch_counts(messages.message_words(stream()), micro_root, trigger=None).wait()
    per_batch = rows(windows.micro_batch_totals(spark, micro_root))
    assert per_batch == [(0, "a", 2), (0, "b", 1), (1, "b", 1), (2, "a", 1), (3, "c", 1), (4, "a", 1)]


def test_monitor_and_trends_for_any_split_and_a_restart(spark, tmp_path):
    # Made-up messages: (seconds, text).
    items = [(1, "a b"), (9, "a"), (10, "b "), (59, "a"), (60, "c"), (3600, "a c c"), (3700, ""), (7300, "a b b"), (20_000, "b"), (2, None)]
    want = {}
    for second, line in items:
        for word in (line or "").rstrip(" ").split(" ") if line is not None else []:
            for span, start in (("10s", second // 10 * 10), ("60s", second // 60 * 60)):
                want[span, T0.timestamp() + start, word] = want.get((span, T0.timestamp() + start, word), 0) + 1
            want["all", 0, word] = want.get(("all", 0, word), 0) + 1
    risen = [(0, 1, "a", 3, 3), (0, 2, "b", 2, 2), (0, 3, "c", 1, 1), (1, 1, "", 1, 1), (1, 2, "c", 2, 1), (2, 1, "b", 2, 2), (5, 1, "b", 1, 1)]
    for split in (len(items), 3):
        landing, root = str(tmp_path / f"in-{split}"), str(tmp_path / f"job-{split}")
        os.makedirs(landing)
        records = table_stream(spark, landing, SCHEMAS["broker_messages"], 1)
        keyed = messages.message_words(records, keep=["timestamp"])
        # Each start goes on where the last one ended.
        for first in range(0, len(items), split):
            write_records(os.path.join(landing, f"r-{first}.parquet"), items[first:first + split], first)
            windows.start_word_monitor(keyed, f"{root}/monitor").wait()
            windows.start_window_counts(keyed, f"{root}/hours", 3600).wait()
        found = windows.monitored_words(spark, f"{root}/monitor").select("span", F.unix_seconds("window_start"), "word", "cnt")
        assert {tuple(r)[:3]: r.cnt for r in found.collect()} == want
        hours = messages.trending_words(windows.window_totals(spark, f"{root}/hours"))
        got = hours.select((F.unix_seconds("hour") - int(T0.timestamp())) / 3600, "rank", "word", "cnt", "rise")
        assert sorted(map(tuple, got.collect())) == risen
        best = messages.trending_words(windows.window_totals(spark, f"{root}/hours"), 1).select("word").collect()
        assert sorted(r.word for r in best) == ["", "a", "b", "b"]


def test_exactly_once_totals_ignore_redeliveries(spark, tmp_path):
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    os.makedirs(landing)
    write_records(os.path.join(landing, "r-0.parquet"), [(1, "x y"), (2, "y")], 0)
    write_records(os.path.join(landing, "r-1.parquet"), [(1, "x y"), (2, "y"), (3, "z")], 0)

    records = totals.dedupe_records(table_stream(spark, landing, SCHEMAS["broker_messages"], 1),
                                    messages.RECORD_KEY)
    totals.start_running_totals(messages.message_words(records), root).wait()
    assert rows(totals.latest_totals(spark, root)) == [("x", 1), ("y", 2), ("z", 1)]


def test_call_server_answers_each_request_once(spark, tmp_path):
    landing, root = str(tmp_path / "calls"), str(tmp_path / "job")
    os.makedirs(landing)
    ts = [T0] * 3
    schema = pa.schema([("request_id", pa.int64()), ("function", pa.string()), ("args", pa.string()),
                        ("requested_at", pa.timestamp("us", tz="UTC"))])
    # Made-up calls; the second file retries call 1.
    pq.write_table(pa.table([[1, 2, 3], ["exclaim", "words", "nope"], ["hi", "a a", None], ts], schema=schema),
                   os.path.join(landing, "c-0.parquet"))
    counts = spark.createDataFrame([("a", 3)], "word string, cnt bigint")
    shares = spark.createDataFrame([], "url string, sharer string")
    follows = spark.createDataFrame([], "followee string, follower string")

    def run():
        call_server.start_call_server(request_stream(spark, landing, files_per_batch=1), root,
                                      shares, follows, counts=lambda words: counts).wait()

    run()
    pq.write_table(pa.table([[1, 4], ["exclaim", "reach"], ["hi", "u"], ts[:2]], schema=schema),
                   os.path.join(landing, "c-1.parquet"))
    run()
    assert rows(call_server.replies(spark, root)) == [(1, "exclaim", "hi!"), (2, "words", "6"), (4, "reach", "0")]
    assert rows(call_server.unrouted_calls(spark, root)) == [(3, "nope", None)]


def test_readers_skip_unfinished_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "word STRING, cnt BIGINT")
    table.publish(spark.createDataFrame([("a", 1)], table.schema), 0)
    os.makedirs(table.path(1))
    assert table.latest_version() == 0
    assert rows(table.read()) == [("a", 1)]


def test_totals_table_snapshots_and_changes(spark, tmp_path):
    from tallyflow.streaming.store import TotalsTable

    schema = "word STRING, cnt BIGINT"
    replace = TotalsTable(spark, str(tmp_path / "r"), schema, ["word"], compact_every=2)
    add = TotalsTable(spark, str(tmp_path / "a"), schema, ["word"], mode="add", compact_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1)], [("b", 5), ("c", 2)], [("a", 4)]]
    for i, batch in enumerate(batches):
        replace.publish(spark.createDataFrame(batch, schema), i)
        add.publish(spark.createDataFrame(batch, schema), i)
    assert replace.snapshots.finished_versions() == [1, 3]
    assert rows(replace.read()) == [("a", 4), ("b", 5), ("c", 2)]
    assert rows(replace.read(upto=2)) == [("a", 3), ("b", 2), ("c", 1)]
    assert rows(add.read()) == [("a", 8), ("b", 7), ("c", 3)]
    assert rows(add.read_before(3)) == [("a", 4), ("b", 2), ("c", 1)]
    # a replayed batch rewrites its part: nothing is added twice
    add.publish(spark.createDataFrame(batches[4], schema), 4)
    assert rows(add.read()) == [("a", 8), ("b", 7), ("c", 3)]
    only = spark.createDataFrame([("a",), ("x",)], "word STRING")
    assert rows(add.read(only=only)) == [("a", 8)]
    assert rows(replace.read(only=only)) == [("a", 4)]


def test_totals_table_keeps_few_folders_and_replays_snapshot_batches(spark, tmp_path):
    from tallyflow.streaming.store import TotalsTable

    schema = "word STRING, cnt BIGINT"
    table = TotalsTable(spark, str(tmp_path), schema, ["word"], mode="add", compact_every=2)
    for i in range(8):
        table.publish(spark.createDataFrame([("a", 1), (f"w{i}", 1)], schema), i)
    assert table.snapshots.finished_versions() == [5, 7]
    assert table.batches() == [6, 7]
    want = [("a", 8)] + [(f"w{i}", 1) for i in range(8)]
    assert rows(table.read()) == want
    # A restarted job replays the batch that wrote the newest snapshot, and deletes nothing of the earlier run.
    again = TotalsTable(spark, str(tmp_path), schema, ["word"], mode="add", compact_every=2)
    again.publish(spark.createDataFrame([("a", 1), ("w7", 1)], schema), 7)
    assert rows(again.read()) == want
    assert again.snapshots.finished_versions() == [5, 7]


def test_word_file_running_counts_and_snapshot(spark, tmp_path):
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    os.makedirs(landing)
    with open(os.path.join(landing, "data.dat"), "w") as fh:
        fh.write("harbour\ngravel\ntest\ndata\nharbour\n")
    words.start_stream_word_count(file_line_stream(spark, landing, 1), root).wait()
    assert rows(totals.latest_totals(spark, root, mode="add")) == [
        ("data", 1), ("gravel", 1), ("harbour", 2), ("test", 1)]
    emitted = sorted((r[3], r[4]) for r in rows(words.emitted_counts(spark, root)))
    assert emitted == [("data", 1), ("gravel", 1), ("harbour", 1), ("harbour", 2), ("test", 1)]
    snapshot = sorted(r[0] for r in rows(words.read_snapshot(spark, root)))
    assert snapshot == ["data,count=1", "gravel,count=1", "harbour,count=2", "test,count=1"]


def test_running_totals_after_each_window_file(spark, tmp_path):
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    os.makedirs(landing)
    files = [[(1, "a b"), (9, "a")], [(10, "b")], [(59, "a")], [(60, "c")]]
    offset = 0
    for i, items in enumerate(files):
        path = os.path.join(landing, f"r-{i}.parquet")
        write_records(path, items, offset)
        offset += len(items)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    records = table_stream(spark, landing, SCHEMAS["broker_messages"], 1)
    totals.start_running_totals(messages.message_words(records), root).wait()
    table = totals.totals_table(spark, root)
    after = [dict(rows(table.read(upto=b))) for b in range(4)]
    assert after == [{"a": 2, "b": 1}, {"a": 2, "b": 2}, {"a": 3, "b": 2}, {"a": 3, "b": 2, "c": 1}]


def test_redeliveries_after_restart_count_once(spark, tmp_path):
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    os.makedirs(landing)

    def run():
        records = totals.dedupe_records(table_stream(spark, landing, SCHEMAS["broker_messages"], 1),
                                        messages.RECORD_KEY)
        totals.start_running_totals(messages.message_words(records), root).wait()

    write_records(os.path.join(landing, "r-0.parquet"), [(1, "x y"), (2, "y")], 0)
    run()
    # After the restart the broker redelivers both records and adds one more.
    write_records(os.path.join(landing, "r-1.parquet"), [(1, "x y"), (2, "y"), (3, "x")], 0)
    run()
    assert rows(totals.latest_totals(spark, root)) == [("x", 2), ("y", 2)]


def test_table_streams_equal_batch_on_odd_rows(spark, odd):
    from tallyflow import catalog
    from tallyflow.sources.tables import read_table

    records, lines = read_table(spark, odd, "broker_messages"), read_table(spark, odd, "text_lines")
    assert rows(catalog.kafka_word_count(spark, odd)) == rows(messages.message_word_count(records))
    deduped = records.dropDuplicates(messages.RECORD_KEY)
    assert rows(catalog.exactly_once_word_totals(spark, odd)) == rows(messages.message_word_count(deduped))
    assert rows(catalog.persistent_word_counts(spark, odd)) == rows(text.word_count_space_split(lines))
    assert rows(catalog.incremental_word_totals(spark, odd)) == rows(text.word_count(lines))
    assert rows(catalog.log_analysis_stream(spark, odd)) == rows(catalog.log_analysis(spark, odd))
    assert rows(catalog.message_window_counts(spark, odd)) == rows(messages.message_window_counts(records))


def test_tasks_of_a_window_job_hold_ranges_of_time(spark, tmp_path):
    # One file of made-up records, out of order.
    made = spark.range(1000).select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.lit("a b"), "utf-8").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") * 7 % 1000).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    made.coalesce(1).write.parquet(str(tmp_path / "broker_messages.parquet"))
    ranges = []

    def each_batch(batch, batch_id):
        ranges.extend(batch.groupBy(F.spark_partition_id()).agg(F.min("timestamp"), F.max("timestamp")).collect())

    records = catalog._timed_records(spark, str(tmp_path))
    records.writeStream.foreachBatch(each_batch).trigger(availableNow=True).start().awaitTermination()
    ranges.sort(key=lambda r: r[1])
    assert len(ranges) > 1 and all(a[2] <= b[1] for a, b in zip(ranges, ranges[1:]))


def test_counts_of_one_batch_are_read_without_a_shuffle(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), "word STRING, cnt BIGINT", ["word"], mode="add", compact_every=3)

    def shuffled():
        return "Exchange" in table.read()._jdf.queryExecution().executedPlan().toString()

    for batch_id, (n, shuffles) in enumerate([(1, False), (2, True), (3, False), (4, True)]):
        table.publish(spark.createDataFrame([("a", 1), (None, 2)], "word STRING, cnt BIGINT"), batch_id)
        assert sorted(map(tuple, table.read().collect()), key=str) == [("a", n), (None, 2 * n)]
        assert shuffled() == shuffles
