"""Word-count plans: samples, DuckDB SQL and brute force."""

import re

import pytest
from pyspark.sql import functions as F

from tallyflow import catalog
from tallyflow.plans import estimates, text
from tests.helpers import assert_same, duck, rows

SQL_CASES = [
    ("word_count", text.WORD_COUNT_SQL),
    ("word_count_space_split", text.WORD_COUNT_SPACE_SPLIT_SQL),
    ("records_per_file", text.RECORDS_PER_FILE_SQL),
    ("line_tokens", text.LINE_TOKENS_SQL),
    ("running_count", text.RUNNING_COUNT_SQL),
    ("count_report_lines", text.COUNT_REPORT_LINES_SQL),
    ("counts_preview", text.COUNTS_PREVIEW_SQL),
    ("top_words", text.TOP_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(catalog, name)(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(catalog, name)(spark, odd), duck(odd), sql)


def lines_df(spark, values):
    return spark.createDataFrame(
        [("f", i + 1, v) for i, v in enumerate(values)], "file_path string, line_no bigint, value string"
    )


def test_cleaned_sample(spark):
    lines = lines_df(spark, ["Red fox, red hen.", "A fox!"])
    exact = dict(rows(text.word_count_cleaned(lines, [], case_sensitive=True)))
    assert exact == {"Red": 1, "fox,": 1, "red": 1, "hen.": 1, "A": 1, "fox!": 1}
    for patterns in (["\\.", ",", "!"], ["\\.", ",", "!", "Red"]):
        assert dict(rows(text.word_count_cleaned(lines, patterns))) == {"red": 2, "fox": 2, "hen": 1, "a": 1}
        assert rows(text.input_word_counter(lines, patterns)) == [(6,)]


def _java_like_clean(line, patterns):
    line = line.lower()
    for p in patterns:
        if p:
            line = re.sub(p, "", line)
    return line


def test_cleaned_against_brute_force(spark, sf001):
    patterns = catalog._patterns(spark, sf001)
    assert patterns[0] == "<[^>]+>" and len(patterns) == len(set(patterns))
    source = spark.read.parquet(f"{sf001}/text_lines.parquet").toPandas()
    counts = {}
    total = 0
    for value in source["value"]:
        for token in re.split("[ \t\n\r\f]+", _java_like_clean(value, patterns)):
            if token:
                counts[token] = counts.get(token, 0) + 1
                total += 1
    got = dict(rows(catalog.word_count_cleaned(spark, sf001)))
    # Python's regex agrees with Java's on these patterns, so the counts must match exactly.
    differing = {w for w in set(got) | set(counts) if got.get(w) != counts.get(w)}
    assert not differing, sorted(differing)[:5]
    assert rows(catalog.input_word_counter(spark, sf001)) == [(sum(got.values()),)]
    cleaned = catalog.cleaned_lines(spark, sf001)
    assert cleaned.count() == source.drop_duplicates(["file_path", "line_no"]).shape[0]


def test_running_count_law_and_copies(spark):
    lines = lines_df(spark, ["a b a", "b", "a"]).unionByName(lines_df(spark, ["a b a"]))
    got = rows(text.running_count(lines, partitions=3))
    by_pos = {}
    for fp, ln, pos, word, cnt in got:
        by_pos.setdefault((ln, pos, word), []).append(cnt)
    # the line loaded twice takes consecutive numbers at each position
    assert sorted(by_pos[(1, 0, "a")]) == [1, 2]
    assert sorted(by_pos[(1, 2, "a")]) == [3, 4]
    assert sorted(by_pos[(3, 0, "a")]) == [5]
    assert sorted(by_pos[(2, 0, "b")]) == [3]


def test_running_count_hot_word_across_many_chunks(spark):
    values = ["hot " * 50 + "cold"] * 40 + ["hot x"] * 30
    lines = lines_df(spark, values)
    numbered = text.running_count(lines, partitions=16)
    stats = numbered.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.max("cnt").alias("mx"), F.count_distinct("cnt").alias("d")
    )
    for word, n, mx, d in rows(stats):
        assert n == mx == d, word
    pdf = numbered.toPandas().sort_values(["line_no", "position"])
    pdf["expected"] = pdf.groupby("word").cumcount() + 1
    assert (pdf["expected"] == pdf["cnt"]).all()


def test_reports_and_estimates(spark, sf001):
    counts = dict(rows(catalog.word_count(spark, sf001)))
    total = sum(counts.values())
    est = rows(catalog.approx_vocabulary_size(spark, sf001))[0][0]
    assert abs(est - len(counts)) <= 0.03 * len(counts)
    heavy = dict(rows(catalog.approx_top_words(spark, sf001)))
    for word, cnt in counts.items():
        if cnt >= 0.001 * total:
            assert word in heavy and abs(heavy[word] - cnt) <= 0.01 * cnt
    assert all(counts[w] >= 0.0005 * total for w in heavy)


def test_user_table_function_equals_space_split_all(spark, sf001):
    assert_same(catalog.user_table_function_word_count(spark, sf001), duck(sf001), text.WORD_COUNT_ALL_SPACES_SQL)


def test_vocabulary_estimate_on_made_up_words(spark):
    lines = lines_df(spark, [" ".join(f"w{i}_{j}" for j in range(50)) for i in range(400)])
    est = rows(estimates.approx_vocabulary_size(lines))[0][0]
    assert abs(est - 20000) <= 0.03 * 20000


def test_running_count_with_tiny_slices(spark, monkeypatch):
    from tallyflow.operators import ordering

    # Eight rows per slice: the hot word spans many slices within each partition.
    monkeypatch.setattr(ordering, "SLICE_BITS", 3)
    values = ["hot " * 30 + "cold", "cold hot", "hot"] * 20
    numbered = text.running_count(lines_df(spark, values), partitions=4)
    pdf = numbered.toPandas().sort_values(["line_no", "position"])
    pdf["expected"] = pdf.groupby("word").cumcount() + 1
    assert (pdf["expected"] == pdf["cnt"]).all()
