"""Calls: exclaim, words totals against counts, routing."""

import pytest

from tallyflow import catalog
from tallyflow.plans import calls, text
from tests.helpers import assert_same, duck, rows

SENTENCES = [
    "the cow jumped over the moon",
    "the man went to the store and bought some candy",
    "four score and seven years ago",
    "how many apples can you eat",
    "to be or not to be the person",
]


def test_words_call_sample(spark):
    lines = spark.createDataFrame([("s", i, v) for i, v in enumerate(SENTENCES)],
                                  "file_path string, line_no bigint, value string")
    counts = text.word_count_space_split(lines)
    assert sum(c for _, c in rows(counts)) == 36 and counts.count() == 28
    # The calls below are made up for the test.
    requests = spark.createDataFrame(
        [(1, "words", "cat the dog jumped cat the"), (2, "words", "cat dog"), (2, "words", "cat dog"),
         (3, "words", None), (4, "words", "  "), (5, "exclaim", "hello"), (6, "exclaim", ""),
         (7, "exclaim", None), (8, "Exclaim", "x"), (9, "ping", None)],
        "request_id bigint, function string, args string",
    )
    assert rows(calls.word_count_query(requests, counts)) == [(1, 11), (2, 0), (3, 0), (4, 0)]
    lookups = rows(calls.word_query_lookups(requests, counts))
    assert lookups == [(1, 1, "the", 5), (1, 3, "jumped", 1), (1, 5, "the", 5)]
    assert rows(calls.exclaim_requests(requests)) == [(5, "hello!"), (6, "!"), (7, None)]
    assert [r[0] for r in rows(calls.unrouted_calls(requests))] == [8, 9]


CASES = [
    ("exclaim_requests", calls.EXCLAIM_REQUESTS_SQL),
    ("unrouted_calls", calls.UNROUTED_CALLS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(catalog, name)(spark, sf001), duck(sf001), sql)


def test_word_calls_against_published_counts(spark, sf001):
    con = duck(sf001)
    assert_same(catalog.word_count_query(spark, sf001), con,
                calls.word_count_query_sql(text.WORD_COUNT_SPACE_SPLIT_SQL))
    assert_same(catalog.word_query_lookups(spark, sf001), con,
                calls.word_query_lookups_sql(text.WORD_COUNT_SPACE_SPLIT_SQL))
