"""Readers and writers: line breaks, pattern files, parallelism."""

import os

import pytest

from tallyflow.operators.partitioning import spread
from tallyflow.operators.patterns import ordered_patterns
from tallyflow.sinks.files import dated_path
from tallyflow.sources.files import read_numbered_lines, read_pattern_files, read_text_lines
from tests.helpers import rows


def test_line_breaks_and_numbers(spark, tmp_path):
    path = tmp_path / "a.txt"
    path.write_bytes(b"one\r\ntwo\rthree\n\nfour\n")
    (tmp_path / "b.txt").write_bytes(b"last line without break")
    numbered = sorted((os.path.basename(f), n, v) for f, n, v in rows(read_numbered_lines(spark, str(tmp_path))))
    assert numbered == [("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, "three"), ("a.txt", 4, ""),
                        ("a.txt", 5, "four"), ("b.txt", 1, "last line without break")]
    plain = sorted(v for _, v in rows(read_text_lines(spark, str(tmp_path))))
    assert plain == sorted(["one", "two", "three", "", "four", "last line without break"])


def test_pattern_files_order_and_failure(spark, tmp_path):
    (tmp_path / "b.txt").write_text("x\n\\.\n")
    (tmp_path / "a.txt").write_text("\\.\ny\n\n")
    patterns = ordered_patterns(read_pattern_files(spark, [str(tmp_path / "b.txt"), str(tmp_path / "a.txt")]))
    assert patterns == ["\\.", "y", "", "x"]
    with pytest.raises(Exception):
        read_pattern_files(spark, [str(tmp_path / "missing.txt")]).collect()


def test_dated_path_uses_run_date():
    import datetime as dt

    assert dated_path("/out/", "log-analysis", dt.date(2025, 3, 4)) == "/out/log-analysis-2025.03.04"


def test_spread_leaves_many_splits_alone(spark):
    many = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(many) is many
    one = spark.range(0, 1000, numPartitions=1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
