"""Replies to calls: exclaim, words totals, and the router over all functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.messages import exclaim
from tallyflow.operators.graph import FollowerIndex
from tallyflow.operators.calls import KNOWN_FUNCTIONS, calls_to, unrouted, word_lookups, word_totals
from tallyflow.plans.reach import SharePairs, url_reach


def exclaim_requests(calls: DataFrame) -> DataFrame:
    """``(request_id, result)``: args followed by '!' for each distinct exclaim call."""
    return calls_to(calls, "exclaim").select("request_id", exclaim("args").alias("result"))


EXCLAIM_REQUESTS_SQL = """
SELECT DISTINCT request_id, args || '!' AS result FROM call_requests WHERE function = 'exclaim'
"""


def unrouted_calls(calls: DataFrame) -> DataFrame:
    """Distinct calls to no known function, kept aside with their arguments."""
    return unrouted(calls, KNOWN_FUNCTIONS)


UNROUTED_CALLS_SQL = """
SELECT DISTINCT request_id, function, args FROM call_requests
WHERE function NOT IN ('reach', 'words', 'exclaim')
"""


def word_count_query(calls: DataFrame, counts: DataFrame) -> DataFrame:
    """``(request_id, total)`` for each distinct words call against ``counts(word, cnt)``."""
    return word_totals(calls_to(calls, "words"), counts)


def word_query_lookups(calls: DataFrame, counts: DataFrame) -> DataFrame:
    """``(request_id, position, word, cnt)`` for each token that has a count."""
    return word_lookups(calls_to(calls, "words"), counts)


def call_replies(
    calls: DataFrame, shares: DataFrame, follows: DataFrame, counts: DataFrame,
    index: FollowerIndex | None = None, pairs: SharePairs | None = None,
) -> DataFrame:
    """``(request_id, function, result)``: every routable call answered by its function.

    Each function answers all of its calls in one plan; results are strings
    (decimal for reach and words totals). ``index`` and ``pairs`` are a
    prebuilt follower index and share-pair store for the reach calls.
    """
    reach = url_reach(calls, shares, follows, index, pairs).select(
        "request_id", F.lit("reach").alias("function"), F.col("reach").cast("string").alias("result")
    )
    words = word_count_query(calls, counts).select(
        "request_id", F.lit("words").alias("function"), F.col("total").cast("string").alias("result")
    )
    excl = exclaim_requests(calls).select("request_id", F.lit("exclaim").alias("function"), "result")
    return reach.unionByName(words).unionByName(excl)


# Words calls answered against the space-split word counts of text_lines.
_WORD_CALL_TOKENS_SQL = """
words AS (SELECT DISTINCT request_id, args FROM call_requests WHERE function = 'words'),
toks AS (
  SELECT request_id, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS word
  FROM (SELECT request_id,
               CASE WHEN args IS NULL THEN []::VARCHAR[] WHEN args = '' THEN ['']
                    WHEN rtrim(args, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(args, ' '), ' ') END AS t FROM words))
"""


def _with_counts(counts_sql: str) -> str:
    return f"WITH counts AS ({counts_sql}), {_WORD_CALL_TOKENS_SQL}"


def word_query_lookups_sql(counts_sql: str) -> str:
    return _with_counts(counts_sql) + """
SELECT toks.request_id, toks.position, toks.word, counts.cnt
FROM toks JOIN counts ON counts.word = toks.word
"""


def word_count_query_sql(counts_sql: str) -> str:
    return _with_counts(counts_sql) + """
SELECT w.request_id, coalesce(sum(c.cnt), 0)::BIGINT AS total
FROM words w LEFT JOIN toks t ON t.request_id = w.request_id LEFT JOIN counts c ON c.word = t.word
GROUP BY w.request_id
"""


def call_replies_sql(counts_sql: str, reach_sql: str) -> str:
    return f"""
SELECT request_id, 'reach' AS function, reach::VARCHAR AS result FROM ({reach_sql})
UNION ALL SELECT request_id, 'words', total::VARCHAR FROM ({word_count_query_sql(counts_sql)})
UNION ALL SELECT request_id, 'exclaim', result FROM ({EXCLAIM_REQUESTS_SQL})
"""
