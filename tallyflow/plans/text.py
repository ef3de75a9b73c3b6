"""Word counts over lines of text files.

Every function takes a DataFrame of lines with a ``value`` column (plus
``file_path`` and ``line_no`` where the output is per line) and returns a
DataFrame. Every row counts: a line loaded twice counts twice, unless the
output is one row per (file_path, line_no).
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.formats import REPORT_STYLES, count_line
from tallyflow.functions.text import (
    fold_case,
    space_tokens,
    space_tokens_all,
    strip_patterns,
    whitespace_split,
    whitespace_tokens,
)
from tallyflow.operators.counting import (
    count_by,
    explode_words,
    first_in_order,
    sum_by,
    token_total,
    top_ranked,
    whitespace_words,
)
from tallyflow.operators.dedupe import one_per_key
from tallyflow.operators.ordering import occurrence_numbers

LINE_KEY = ["file_path", "line_no"]


def one_row_per_line(lines: DataFrame) -> DataFrame:
    """Collapse repeated copies of a line (same file_path and line_no).

    Copies are identical rows, so this is a distinct planned as a two-phase
    hash aggregate: even a line repeated millions of times is collapsed
    inside each task before the shuffle.
    """
    return one_per_key(lines, [*LINE_KEY, "value"])


# --- counts -----------------------------------------------------------------

def word_count(lines: DataFrame) -> DataFrame:
    """Case-sensitive count of whitespace tokens: ``(word, cnt)``."""
    return count_by(whitespace_words(lines), "word")


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""


def word_count_space_split(lines: DataFrame) -> DataFrame:
    """Count of single-space tokens; the empty string can be a word."""
    return count_by(explode_words(lines, space_tokens("value")), "word")


# Space split dropping trailing empty tokens, as a DuckDB list expression.
SPACE_TOKENS_SQL = (
    "CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({c}, ' '), ' ') END"
)

WORD_COUNT_SPACE_SPLIT_SQL = f"""
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest({SPACE_TOKENS_SQL.format(c='value')}) AS word FROM text_lines)
GROUP BY word
"""


def word_count_all_spaces(lines: DataFrame) -> DataFrame:
    """Count of single-space tokens keeping every empty token."""
    return count_by(explode_words(lines, space_tokens_all("value")), "word")


WORD_COUNT_ALL_SPACES_SQL = """
SELECT word, count(*)::BIGINT AS cnt
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
GROUP BY word
"""


def cleaned(lines: DataFrame, patterns: Iterable[str], case_sensitive: bool = False) -> DataFrame:
    """Lines with ``value`` lowercased (unless case-sensitive) and every pattern match deleted."""
    value = strip_patterns(fold_case("value", case_sensitive), list(patterns))
    return lines.withColumn("value", value)


def word_count_cleaned(
    lines: DataFrame, patterns: Iterable[str], case_sensitive: bool = False
) -> DataFrame:
    """Whitespace-token count after optional lowercasing and pattern deletion."""
    return word_count(cleaned(lines.select("value"), patterns, case_sensitive))


def input_word_counter(
    lines: DataFrame, patterns: Iterable[str], case_sensitive: bool = False
) -> DataFrame:
    """One row: the number of tokens the cleaned word count is fed."""
    clean = cleaned(lines.select("value"), patterns, case_sensitive)
    return token_total(clean, whitespace_tokens("value"), "input_words")


def records_per_file(lines: DataFrame) -> DataFrame:
    """Lines read per input file, empty and repeated lines included."""
    return count_by(lines, "file_path", "records")


RECORDS_PER_FILE_SQL = """
SELECT file_path, count(*)::BIGINT AS records FROM text_lines GROUP BY file_path
"""


# --- per-line outputs -------------------------------------------------------

def line_tokens(lines: DataFrame) -> DataFrame:
    """The three tokenizations of each distinct line, side by side."""
    return one_row_per_line(lines).select(
        *LINE_KEY,
        whitespace_tokens("value").alias("ws_tokens"),
        space_tokens("value").alias("space_tokens"),
        space_tokens_all("value").alias("space_tokens_all"),
    )


LINE_TOKENS_SQL = f"""
SELECT DISTINCT ON (file_path, line_no) file_path, line_no,
       regexp_extract_all(value, '[^ \\t\\n\\r\\f]+') AS ws_tokens,
       {SPACE_TOKENS_SQL.format(c='value')} AS space_tokens,
       string_split(value, ' ') AS space_tokens_all
FROM text_lines
"""


def cleaned_lines(lines: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Each distinct line lowercased and with all pattern matches deleted."""
    return cleaned(one_row_per_line(lines), patterns).select(*LINE_KEY, "value")


def running_count(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number every occurrence of a word 1, 2, 3 ... in reading order.

    Reading order is file_path, line_no, then position in the line; copies of
    a line take consecutive numbers. A hot word is numbered in balanced slices
    (see :mod:`tallyflow.operators.ordering`).
    """
    tokens = lines.select(
        *LINE_KEY,
        F.monotonically_increasing_id().alias("_copy"),
        F.posexplode(whitespace_tokens("value")).alias("position", "word"),
    )
    numbered = occurrence_numbers(
        tokens, "word", ["file_path", "line_no", "position", "_copy"], "cnt", partitions
    )
    return numbered.select("file_path", "line_no", "position", "word", "cnt")


RUNNING_COUNT_SQL = r"""
WITH t AS (
  SELECT file_path, line_no, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS word
  FROM (SELECT file_path, line_no, regexp_extract_all(value, '[^ 	

]+') AS toks FROM text_lines))
SELECT file_path, line_no, position, word,
       row_number() OVER (PARTITION BY word ORDER BY file_path, line_no, position)::BIGINT AS cnt
FROM t
"""


# --- reports ----------------------------------------------------------------

def count_report_lines(counts: DataFrame) -> DataFrame:
    """Each count rendered in every report style: ``(style, word, line)``."""
    styles = F.array(
        *[
            F.struct(F.lit(style).alias("style"), count_line("word", "cnt", style).alias("line"))
            for style in REPORT_STYLES
        ]
    )
    return counts.select("word", F.explode(styles).alias("r")).select(
        "r.style", "word", "r.line"
    )


COUNT_REPORT_LINES_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT 'spark' AS style, word, 'Spark say: ' || word || '=' || cnt::VARCHAR AS line FROM wc
UNION ALL SELECT 'tsv', word, word || chr(9) || cnt::VARCHAR FROM wc
UNION ALL SELECT 'snapshot', word, word || ',count=' || cnt::VARCHAR FROM wc
"""


def counts_preview(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` counts in byte order of word."""
    return first_in_order(counts, [F.col("word")], n)


COUNTS_PREVIEW_SQL = f"""
SELECT word, cnt FROM ({WORD_COUNT_SQL}) ORDER BY word COLLATE "binary" LIMIT 10
"""


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words, ties by word in byte order, ranked 1..n."""
    ranked = top_ranked(counts, [F.col("cnt").desc(), F.col("word").asc()], n)
    return ranked.select("rank", "word", "cnt")


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, word COLLATE "binary")::INTEGER AS rank, word, cnt
FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word COLLATE "binary" LIMIT 20
"""


WORD_SNAPSHOT_SQL = f"""
SELECT word || ',count=' || cnt::VARCHAR AS line FROM ({WORD_COUNT_ALL_SPACES_SQL})
"""


def _pair_rows(lines: DataFrame) -> DataFrame:
    """Each word with the next one of its line, every line once."""
    once = one_per_key(lines, ["file_path", "line_no", "value"])
    words = once.select(F.filter(whitespace_split("value"), lambda w: w != "").alias("w")).where(F.size("w") > 1)
    following = F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("first"), F.slice("w", 2, F.size("w") - 1).alias("second"))
    return words.select(F.inline(following))


def common_phrases(lines: DataFrame, least: int = 5) -> DataFrame:
    """``(first, second, cnt, lift)``: neighbouring words that stand together more often than by chance.

    ``lift`` is how many times more often than their own frequencies explain.
    Everything follows from the counts of the pairs, which are written once.
    """
    pairs = count_by(_pair_rows(lines), ["first", "second"]).checkpoint()
    begins = sum_by(pairs, "first", "cnt", "begins")
    ends = sum_by(pairs, "second", "cnt", "ends")
    total = pairs.agg(F.sum("cnt")).scalar()
    lift = F.col("cnt").cast("double") * total / (F.col("begins").cast("double") * F.col("ends"))
    frequent = pairs.where(F.col("cnt") >= least).join(begins, "first").join(ends, "second")
    return frequent.select("first", "second", "cnt", lift.alias("lift")).where(F.col("lift") > 1)


_WORDS_OF_LINES_SQL = """
SELECT file_path, list_filter(string_split_regex(value, '[ \t\n\r\f]+'), lambda x: x <> '') AS w
FROM (SELECT DISTINCT file_path, line_no, value FROM text_lines)
"""

COMMON_PHRASES_SQL = f"""
WITH places AS (SELECT w, unnest(range(1, len(w))) AS i FROM ({_WORDS_OF_LINES_SQL}) WHERE len(w) > 1),
pairs AS (SELECT w[i] AS first, w[i + 1] AS second, count(*) AS cnt FROM places GROUP BY ALL),
lifts AS (
  SELECT *, cnt::DOUBLE * sum(cnt) OVER ()
    / ((sum(cnt) OVER (PARTITION BY first))::DOUBLE * sum(cnt) OVER (PARTITION BY second)) AS lift
  FROM pairs
)
SELECT first, second, cnt::BIGINT AS cnt, lift FROM lifts WHERE cnt >= 5 AND lift > 1
"""


def word_index(lines: DataFrame) -> DataFrame:
    """``(word, file_path, cnt, files, weight)``: how often each word occurs in each file.

    ``files`` is the number of files that hold the word and ``weight`` tells how
    well it tells this file from others; a word of every file weighs nothing.
    A word that most files hold is counted in all tasks before its few partial
    counts meet, and adaptive execution splits its rows in the join.
    """
    once = one_per_key(lines, ["file_path", "line_no", "value"])
    counts = count_by(whitespace_words(once, keep=["file_path"]), ["word", "file_path"]).checkpoint()
    holding = count_by(counts, "word", "files")
    all_files = lines.agg(F.countDistinct("file_path")).scalar()
    weight = F.col("cnt") * F.log(all_files / F.col("files"))
    return counts.join(holding, "word").select("word", "file_path", "cnt", "files", weight.alias("weight"))


WORD_INDEX_SQL = f"""
WITH counts AS (
  SELECT word, file_path, count(*) AS cnt
  FROM (SELECT file_path, unnest(w) AS word FROM ({_WORDS_OF_LINES_SQL})) GROUP BY ALL
), holding AS (SELECT word, count(*) AS files FROM counts GROUP BY word)
SELECT word, file_path, cnt::BIGINT AS cnt, files::BIGINT AS files,
  cnt * ln((SELECT count(DISTINCT file_path) FROM text_lines) / files) AS weight
FROM counts JOIN holding USING (word)
"""
