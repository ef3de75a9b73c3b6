"""Command-line jobs: ``python -m tallyflow <job> ...``.

Batch jobs read folders of text files and write text outputs; streaming jobs
read folders that files arrive in (or broker topics) and keep their
checkpoints and published tables below an output root.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from typing import Sequence

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from tallyflow import fs
from tallyflow.functions.formats import count_line
from tallyflow.functions.text import space_tokens, space_tokens_all
from tallyflow.operators.counting import count_by, whitespace_words
from tallyflow.operators.logs import dimension_rows, level_and_module
from tallyflow.operators.patterns import ordered_patterns
from tallyflow.plans import logs, messages, text
from tallyflow.session import build_session
from tallyflow.sinks.files import dated_path, write_by_dimension, write_tsv
from tallyflow.sources.files import read_pattern_files, read_text_lines
from tallyflow.sources.streams import file_line_stream, kafka_source, request_stream, table_stream
from tallyflow.sources.tables import SCHEMAS
from tallyflow.streaming import calls as call_server
from tallyflow.streaming import relay, totals, windows, words


# --- batch ------------------------------------------------------------------------

def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Whitespace-token counts of every text file under ``input_path`` as ``word<TAB>cnt`` files."""
    write_tsv(text.word_count(read_text_lines(spark, input_path)), output_path)


def word_count_cleaned_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pattern_files: Sequence[str] = (),
    case_sensitive: bool = True,
) -> dict:
    """Cleaned word count; also reports the token total and the lines read per file.

    Patterns come from ``pattern_files`` (one regular expression per line,
    repeats dropped, first appearance wins); an unreadable file fails the job.
    The lines-per-file report is written to ``<output_path>-records``.
    """
    lines = read_text_lines(spark, input_path)
    patterns = ordered_patterns(read_pattern_files(spark, list(pattern_files))) if pattern_files else []
    tokens = whitespace_words(text.cleaned(lines.select("value"), patterns, case_sensitive))
    observed = Observation("input_words")
    tokens = tokens.observe(observed, F.count(F.lit(1)).alias("input_words"))
    write_tsv(count_by(tokens, "word"), output_path)
    write_tsv(text.records_per_file(lines), f"{output_path}-records", keys=("file_path",), value="records")
    return {"input_words": observed.get["input_words"]}


def word_count_space_split_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Single-space word counts reported as ``Spark say: <word>=<cnt>`` lines."""
    counts = text.word_count_space_split(read_text_lines(spark, input_path))
    counts.sortWithinPartitions("word").select(count_line("word", "cnt", "spark").alias("value")) \
        .write.mode("errorifexists").text(output_path)


def log_analysis_job(spark: SparkSession, input_path: str, output_base: str, run_date: dt.date,
                     name: str = "log-analysis") -> str:
    """Level and module counts of the log files under ``input_path``.

    Written to ``<output_base>/<name>-yyyy.MM.dd`` (named by the run date),
    with level counts and module counts in separate folders and each file
    sorted by key. Fails if the input is missing.
    """
    if not fs.exists(spark, input_path):
        raise FileNotFoundError(input_path)
    out = dated_path(output_base, name, run_date)
    write_by_dimension(logs.log_analysis(read_text_lines(spark, input_path)), out)
    return out


# --- streaming ----------------------------------------------------------------------

def kafka_word_count_job(spark: SparkSession, servers: str, topics: str, root: str,
                         trigger: str = "10 seconds") -> totals.StreamJob:
    """Cumulative word counts over the listed topics; ten rows of each batch are printed."""
    records = kafka_source(spark, servers, topics)
    return totals.start_running_totals(messages.message_words(records), root, trigger=trigger, preview=10)


def word_monitor_job(spark: SparkSession, servers: str, topics: str, root: str,
                     trigger: str = "10 seconds") -> totals.StreamJob:
    """Word counts per 10 seconds, per 60 seconds and in total over the listed topics."""
    keyed = messages.message_words(kafka_source(spark, servers, topics), keep=["timestamp"])
    return windows.start_word_monitor(keyed, root, trigger)


def message_relay_job(spark: SparkSession, servers: str, topics: str, out_topic: str, root: str,
                      trigger: str | None = "1 second") -> totals.StreamJob:
    return relay.start_relay_to_topic(kafka_source(spark, servers, topics), root, servers, out_topic, trigger)


def stream_word_count_job(spark: SparkSession, input_dir: str, root: str, files_per_batch: int | None = None,
                          trigger: str | None = None) -> totals.StreamJob:
    """Live counts with per-occurrence output, a snapshot per batch and a final report."""
    lines = file_line_stream(spark, input_dir, files_per_batch)
    return words.start_stream_word_count(lines, root, space_tokens_all, trigger)


def persistent_counts_job(spark: SparkSession, input_dir: str, root: str, files_per_batch: int | None = None,
                          trigger: str | None = None) -> totals.StreamJob:
    lines = file_line_stream(spark, input_dir, files_per_batch)
    keyed = lines.select(F.explode(space_tokens("value")).alias("word"))
    return totals.start_running_totals(keyed, root, trigger=trigger)


def log_stream_job(spark: SparkSession, input_dir: str, root: str, files_per_batch: int | None = None,
                   trigger: str | None = None) -> totals.StreamJob:
    rows = dimension_rows(level_and_module(file_line_stream(spark, input_dir, files_per_batch)))
    return totals.start_running_totals(rows, root, keys=("dimension", "value"), trigger=trigger)


def incremental_totals_job(spark: SparkSession, input_dir: str, root: str, files_per_batch: int | None = None,
                           trigger: str | None = None) -> totals.StreamJob:
    """Whitespace-token counts of arriving text files, upserted into stored totals."""
    tokens = whitespace_words(file_line_stream(spark, input_dir, files_per_batch))
    return totals.start_incremental_totals(tokens, root, trigger=trigger)


def window_counts_job(spark: SparkSession, records_dir: str, root: str, length: int = 10,
                      slide: int | None = None, files_per_batch: int | None = None,
                      trigger: str | None = None) -> totals.StreamJob:
    """Word counts per window of record time over broker records arriving as Parquet files."""
    records = table_stream(spark, records_dir, SCHEMAS["broker_messages"], files_per_batch)
    keyed = messages.message_words(records, keep=["timestamp"])
    return windows.start_window_counts(keyed, root, length, slide, trigger=trigger)


def call_server_job(spark: SparkSession, calls_dir: str, tables: str, counts_root: str, root: str,
                    trigger: str | None = None) -> totals.StreamJob:
    """Answer calls arriving as Parquet files; reach uses the share and follow tables in
    ``tables``, words calls the newest totals published under ``counts_root``."""
    shares = spark.read.schema(SCHEMAS["url_shares"]).parquet(f"{tables}/url_shares.parquet")
    follows = spark.read.schema(SCHEMAS["follow_edges"]).parquet(f"{tables}/follow_edges.parquet")
    return call_server.start_call_server(
        request_stream(spark, calls_dir), root, shares, follows,
        counts=lambda words: totals.latest_totals(spark, counts_root, only=words), trigger=trigger,
    )


# --- command line ---------------------------------------------------------------------

def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyflow")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("word-count"); p.add_argument("input"); p.add_argument("output")
    p = sub.add_parser("word-count-cleaned"); p.add_argument("input"); p.add_argument("output")
    p.add_argument("--skip", action="append", default=[]); p.add_argument("--case-insensitive", action="store_true")
    p = sub.add_parser("word-count-space-split"); p.add_argument("input"); p.add_argument("output")
    p = sub.add_parser("log-analysis"); p.add_argument("input"); p.add_argument("output_base")
    p.add_argument("--run-date", default=None)
    for name in ("kafka-word-count", "word-monitor"):
        p = sub.add_parser(name); p.add_argument("servers"); p.add_argument("topics"); p.add_argument("root")
    p = sub.add_parser("message-relay"); p.add_argument("servers"); p.add_argument("topics")
    p.add_argument("out_topic"); p.add_argument("root")
    for name in ("stream-word-count", "persistent-counts", "log-stream", "incremental-totals", "window-counts"):
        p = sub.add_parser(name); p.add_argument("input"); p.add_argument("root")
        p.add_argument("--files-per-batch", type=int, default=None); p.add_argument("--trigger", default=None)
        if name == "window-counts":
            p.add_argument("--length", type=int, default=10); p.add_argument("--slide", type=int, default=None)
    p = sub.add_parser("call-server"); p.add_argument("calls"); p.add_argument("tables")
    p.add_argument("counts_root"); p.add_argument("root"); p.add_argument("--trigger", default=None)

    args = parser.parse_args(argv)
    spark = build_session(f"tallyflow-{args.job}", args.master)
    if args.job == "word-count":
        word_count_job(spark, args.input, args.output)
    elif args.job == "word-count-cleaned":
        report = word_count_cleaned_job(spark, args.input, args.output, args.skip, not args.case_insensitive)
        print(f"input_words={report['input_words']}")
    elif args.job == "word-count-space-split":
        word_count_space_split_job(spark, args.input, args.output)
    elif args.job == "log-analysis":
        run_date = dt.date.fromisoformat(args.run_date) if args.run_date else dt.date.today()
        started = dt.datetime.now()
        out = log_analysis_job(spark, args.input, args.output_base, run_date)
        print(f"wrote {out} in {(dt.datetime.now() - started).seconds} s")
    elif args.job == "kafka-word-count":
        kafka_word_count_job(spark, args.servers, args.topics, args.root).wait()
    elif args.job == "word-monitor":
        word_monitor_job(spark, args.servers, args.topics, args.root).wait()
    elif args.job == "message-relay":
        message_relay_job(spark, args.servers, args.topics, args.out_topic, args.root).wait()
    elif args.job == "stream-word-count":
        stream_word_count_job(spark, args.input, args.root, args.files_per_batch, args.trigger).wait()
    elif args.job == "persistent-counts":
        persistent_counts_job(spark, args.input, args.root, args.files_per_batch, args.trigger).wait()
    elif args.job == "log-stream":
        log_stream_job(spark, args.input, args.root, args.files_per_batch, args.trigger).wait()
    elif args.job == "incremental-totals":
        incremental_totals_job(spark, args.input, args.root, args.files_per_batch, args.trigger).wait()
    elif args.job == "window-counts":
        window_counts_job(spark, args.input, args.root, args.length, args.slide, args.files_per_batch,
                          args.trigger).wait()
    elif args.job == "call-server":
        call_server_job(spark, args.calls, args.tables, args.counts_root, args.root, args.trigger).wait()
    return 0


if __name__ == "__main__":
    sys.exit(main())
