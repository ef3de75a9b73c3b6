"""Every job bound to a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (``<folder>/<table>.parquet``) and returns the job's result as a
DataFrame. Streaming jobs run over the tables as file streams until all input
is processed, keeping checkpoints and published tables below the session's
checkpoint folder, and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import fs
from tallyflow.functions.text import space_tokens
from tallyflow.operators import udfs
from tallyflow.operators.calls import calls_to
from tallyflow.operators.counting import whitespace_words
from tallyflow.operators.logs import dimension_rows, level_and_module
from tallyflow.operators.partitioning import spread
from tallyflow.operators.patterns import ordered_patterns
from tallyflow.plans import calls, estimates, influence, logs, messages, reach, text
from tallyflow.session import run_folder, shuffle_partitions
from tallyflow.sources.streams import BYTES_PER_BATCH, subscribed, table_stream
from tallyflow.sources.tables import SCHEMAS, read_table, table_path
from tallyflow.streaming import calls as call_server
from tallyflow.streaming import relay, totals, windows, words

# Size of the stored records in a range of time that one task counts.
BYTES_PER_RANGE = 4 << 20


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines, spread over the cores first when the table has few splits."""
    return spread(read_table(spark, folder, "text_lines"))


def _patterns(spark: SparkSession, folder: str) -> list[str]:
    return ordered_patterns(read_table(spark, folder, "skip_patterns"))


# --- text ---------------------------------------------------------------------

def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count(_lines(spark, folder))


def word_count_space_split(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count_space_split(_lines(spark, folder))


def word_count_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_count_cleaned(_lines(spark, folder), _patterns(spark, folder))


def input_word_counter(spark: SparkSession, folder: str) -> DataFrame:
    return text.input_word_counter(_lines(spark, folder), _patterns(spark, folder))


def records_per_file(spark: SparkSession, folder: str) -> DataFrame:
    # A plain count per file: no per-row work worth spreading.
    return text.records_per_file(read_table(spark, folder, "text_lines"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text.line_tokens(_lines(spark, folder))


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.cleaned_lines(_lines(spark, folder), _patterns(spark, folder))


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.running_count(_lines(spark, folder))


def count_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return text.count_report_lines(word_count(spark, folder))


def counts_preview(spark: SparkSession, folder: str) -> DataFrame:
    return text.counts_preview(word_count(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.top_words(word_count(spark, folder))


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_index(_lines(spark, folder))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return text.common_phrases(_lines(spark, folder))


# --- logs -----------------------------------------------------------------------

def _log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "log_lines"))


def log_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_analysis(_log_lines(spark, folder))


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.rejected_log_lines(_log_lines(spark, folder))


def log_fields(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_fields(_log_lines(spark, folder))


def legacy_log_keys(spark: SparkSession, folder: str) -> DataFrame:
    return logs.legacy_log_keys(log_analysis(spark, folder))


def log_message_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_message_patterns(_log_lines(spark, folder))


def host_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return logs.host_incidents(_log_lines(spark, folder))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_vocabulary_size(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_top_words(_lines(spark, folder))


# --- reach ----------------------------------------------------------------------

def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_requests")


def _shares(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "url_shares")


def _follows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "follow_edges")


def best_sharers(spark: SparkSession, folder: str) -> DataFrame:
    return influence.best_sharers(_follows(spark, folder))


def influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    return influence.influence_rank(_follows(spark, folder))


def reach_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return influence.reach_over_time(_shares(spark, folder), _follows(spark, folder))


def url_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reach.url_reach(_calls(spark, folder), _shares(spark, folder), _follows(spark, folder))


def reach_all_urls(spark: SparkSession, folder: str) -> DataFrame:
    return reach.reach_all_urls(_shares(spark, folder), _follows(spark, folder))


def top_reach_urls(spark: SparkSession, folder: str) -> DataFrame:
    return reach.top_reach_urls(reach_all_urls(spark, folder))


def follower_lists(spark: SparkSession, folder: str) -> DataFrame:
    return reach.follower_lists(_follows(spark, folder))


def sharer_lists(spark: SparkSession, folder: str) -> DataFrame:
    return reach.sharer_lists(_shares(spark, folder))


def request_sharers(spark: SparkSession, folder: str) -> DataFrame:
    return reach.request_sharers(_calls(spark, folder), _shares(spark, folder))


def reach_paths(spark: SparkSession, folder: str) -> DataFrame:
    return reach.reach_paths(_calls(spark, folder), _shares(spark, folder), _follows(spark, folder))


def reach_audience(spark: SparkSession, folder: str) -> DataFrame:
    return reach.reach_audience(_calls(spark, folder), _shares(spark, folder), _follows(spark, folder))


def follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reach.follower_counts(_follows(spark, folder))


def k_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reach.k_hop_reach(_calls(spark, folder), _shares(spark, folder), _follows(spark, folder))


def approx_url_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_url_reach(_calls(spark, folder), _shares(spark, folder), _follows(spark, folder))


def approx_reach_all_urls(spark: SparkSession, folder: str) -> DataFrame:
    return reach.approx_reach_all_urls(_shares(spark, folder), _follows(spark, folder))


# --- calls ----------------------------------------------------------------------

def exclaim_requests(spark: SparkSession, folder: str) -> DataFrame:
    return calls.exclaim_requests(_calls(spark, folder))


def unrouted_calls(spark: SparkSession, folder: str) -> DataFrame:
    return calls.unrouted_calls(_calls(spark, folder))


# --- messages -------------------------------------------------------------------

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "broker_messages"))


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decoded_messages(_records(spark, folder))


def topic_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return messages.topic_word_counts(_records(spark, folder))


def user_row_function(spark: SparkSession, folder: str) -> DataFrame:
    """A user function (the message wrapper) applied to every decoded record."""
    lines = messages.with_line(_records(spark, folder))
    wrapped = udfs.apply_row_function(lines, udfs.wrap_text, "line", "message")
    return wrapped.select(*messages.RECORD_KEY, "message")


def user_table_function_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count whose tokenizer is a user table function (split on spaces, keep empties)."""
    tokens = udfs.apply_table_function(_lines(spark, folder), udfs.split_on_spaces, "value", "word")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def user_combiner_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per followee, the number of follow edges with a known follower, from user init/combine/zero."""
    return udfs.combine_by_key(
        _follows(spark, folder), "followee", "follower",
        init=lambda follower: 0 if follower is None else 1,
        combine=lambda a, b: a + b,
        zero=0,
        name="edges",
    )


# --- streams --------------------------------------------------------------------
# Each job below reads a table as a file stream, runs until all input is
# processed, and returns what it published.

def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table_stream(spark, table_path(folder, name), SCHEMAS[name])


def _message_totals(spark: SparkSession, folder: str, name: str, dedupe: bool = False) -> DataFrame:
    root = run_folder(spark, name)
    records = subscribed(_stream(spark, folder, "broker_messages"), None)
    if dedupe:
        records = totals.dedupe_records(records, messages.RECORD_KEY)
    totals.start_running_totals(messages.message_words(records), root, preview=10).wait()
    return totals.latest_totals(spark, root)


def kafka_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return _message_totals(spark, folder, "kafka_word_count")


def exactly_once_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _message_totals(spark, folder, "exactly_once_word_totals", dedupe=True)


def message_word_count_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "message_word_count_cleaned")
    patterns = _patterns(spark, folder)
    records = _stream(spark, folder, "broker_messages")
    totals.start_running_totals(messages.cleaned_message_words(records, patterns), root).wait()
    return totals.latest_totals(spark, root)


def message_relay(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "message_relay")
    relay.start_relay_to_files(_stream(spark, folder, "broker_messages"), root).wait()
    return relay.relayed_files(spark, root)


def _timed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records in ranges of time, so that a task holds whole windows and not more of them than others do.

    There are more ranges where a micro-batch is larger, so a range does not grow with it.
    """
    records = _stream(spark, folder, "broker_messages").select("topic", "timestamp", "offset", "value")
    batch = min(fs.size(spark, table_path(folder, "broker_messages")), BYTES_PER_BATCH)
    return records.repartitionByRange(max(shuffle_partitions(spark), batch // BYTES_PER_RANGE), "timestamp", "offset")


def _window_job(spark: SparkSession, folder: str, name: str, length: int, slide: int | None = None,
                keys: tuple[str, ...] = ()) -> str:
    root = run_folder(spark, name)
    words_ = messages.message_words(_timed_records(spark, folder), keep=[*keys, "timestamp"])
    windows.start_window_counts(words_, root, length, slide, keys).wait()
    return root


def message_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_totals(spark, _window_job(spark, folder, "message_window_counts", 10))


def message_window_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return windows.window_rollup(spark, _window_job(spark, folder, "message_window_rollup", 10), 60)


def message_sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = _window_job(spark, folder, "message_sliding_window_counts", 30, 10)
    return windows.window_totals(spark, root)


def topic_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    root = _window_job(spark, folder, "topic_window_counts", 10, keys=("topic",))
    return windows.window_totals(spark, root, keys=("topic",)).select("topic", "window_start", "word", "cnt")


def topic_word_monitor(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "topic_word_monitor")
    words_ = messages.message_words(_timed_records(spark, folder), keep=["timestamp"])
    windows.start_word_monitor(words_, root).wait()
    return windows.monitored_words(spark, root)


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    return messages.trending_words(windows.window_totals(spark, _window_job(spark, folder, "trending_words", 3600)))


def _stream_word_count(spark: SparkSession, folder: str, name: str) -> str:
    root = run_folder(spark, name)
    words.start_stream_word_count(_stream(spark, folder, "text_lines"), root).wait()
    return root


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return totals.latest_totals(spark, _stream_word_count(spark, folder, "stream_word_count"), mode="add")


def running_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = _stream_word_count(spark, folder, "running_count_stream")
    return words.emitted_counts(spark, root).select("word", "cnt")


def word_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return words.read_snapshot(spark, _stream_word_count(spark, folder, "word_snapshot"))


def _persistent_counts(spark: SparkSession, folder: str, name: str) -> str:
    root = run_folder(spark, name)
    lines = _stream(spark, folder, "text_lines")
    keyed = lines.select(F.explode(space_tokens("value")).alias("word"))
    totals.start_running_totals(keyed, root).wait()
    return root


def persistent_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return totals.latest_totals(spark, _persistent_counts(spark, folder, "persistent_word_counts"))


def incremental_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "incremental_word_totals")
    totals.start_incremental_totals(whitespace_words(_stream(spark, folder, "text_lines")), root).wait()
    return totals.latest_totals(spark, root, mode="add")


def stream_word_count_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_word_count_cleaned")
    patterns = _patterns(spark, folder)
    lines = text.cleaned(_stream(spark, folder, "text_lines").select("value"), patterns)
    totals.start_running_totals(whitespace_words(lines), root).wait()
    return totals.latest_totals(spark, root)


def log_analysis_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "log_analysis_stream")
    rows = dimension_rows(level_and_module(_stream(spark, folder, "log_lines").select("value")))
    keys = ("dimension", "value")
    totals.start_running_totals(rows, root, keys=keys).wait()
    return totals.latest_totals(spark, root, keys)


def _asked_words(calls_df: DataFrame) -> DataFrame:
    """The distinct tokens the words calls ask for."""
    return calls_to(calls_df, "words").select(F.explode(space_tokens("args")).alias("word")).distinct()


def word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words calls answered against the newest finished counts of the line stream."""
    root = _persistent_counts(spark, folder, "word_count_query")
    requests = _calls(spark, folder)
    counts = totals.latest_totals(spark, root, only=_asked_words(requests))
    return calls.word_count_query(requests, counts)


def word_query_lookups(spark: SparkSession, folder: str) -> DataFrame:
    root = _persistent_counts(spark, folder, "word_query_lookups")
    requests = _calls(spark, folder)
    counts = totals.latest_totals(spark, root, only=_asked_words(requests))
    return calls.word_query_lookups(requests, counts)


def word_query_on_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Words calls answered against the message stream's cumulative totals."""
    root = run_folder(spark, "word_query_on_messages")
    records = _stream(spark, folder, "broker_messages")
    totals.start_running_totals(messages.message_words(records), root).wait()
    requests = _calls(spark, folder)
    counts = totals.latest_totals(spark, root, only=_asked_words(requests))
    return calls.word_count_query(requests, counts)


def call_replies(spark: SparkSession, folder: str) -> DataFrame:
    """All calls answered by a call server reading the call table as a stream."""
    counts_root = _persistent_counts(spark, folder, "call_replies_counts")
    root = run_folder(spark, "call_replies")
    call_server.start_call_server(
        _stream(spark, folder, "call_requests"), root, _shares(spark, folder), _follows(spark, folder),
        counts=lambda words: totals.latest_totals(spark, counts_root, only=words),
    ).wait()
    return call_server.replies(spark, root)
