"""Log-line counts per level and per module.

Both counts come from one scan: each usable line becomes a level row and a
module row (an ``Expand``), which are counted together with map-side partial
aggregation, so the shuffle carries one partial count per distinct value and
task. Input lines are assumed unique per (file_path, line_no), as a log
reader produces them; per-line outputs pass ``unique_lines=False`` for input
that may repeat lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.formats import legacy_log_line, tagged_key
from tallyflow.operators.counting import count_by
from tallyflow.operators.dedupe import one_per_key
from tallyflow.operators.logs import dimension_rows, is_usable, level_and_module, rejection_reason
from tallyflow.operators.logs import log_fields as log_fields_of

LINE_KEY = ["file_path", "line_no"]


def _lines(lines: DataFrame, unique_lines: bool) -> DataFrame:
    return lines if unique_lines else one_per_key(lines, [*LINE_KEY, "value"])


def log_analysis(lines: DataFrame) -> DataFrame:
    """``(dimension, value, cnt)``: lines per level (logLevel) and per module (moduleName)."""
    return count_by(dimension_rows(level_and_module(lines.select("value"))), ["dimension", "value"])


# Log fields in DuckDB: the space split that drops trailing empty fields.
_FIELDS_SQL = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

LOG_FIELDS_SQL = f"""
SELECT file_path, line_no, f[2] AS level, f[3] AS module
FROM (SELECT file_path, line_no, {_FIELDS_SQL} AS f FROM log_lines)
WHERE len(f) >= 3
"""

LOG_ANALYSIS_SQL = f"""
WITH fields AS ({LOG_FIELDS_SQL})
SELECT 'logLevel' AS dimension, level AS value, count(*)::BIGINT AS cnt FROM fields GROUP BY level
UNION ALL
SELECT 'moduleName', module, count(*)::BIGINT FROM fields GROUP BY module
"""


def log_fields(lines: DataFrame, unique_lines: bool = True) -> DataFrame:
    """``(file_path, line_no, level, module)`` of every usable line."""
    return level_and_module(_lines(lines, unique_lines), keep=LINE_KEY)


def rejected_log_lines(lines: DataFrame, unique_lines: bool = True) -> DataFrame:
    """Lines the log count drops, with ``reason`` 'empty' or 'too_few_fields'."""
    return (
        _lines(lines, unique_lines)
        .select(*LINE_KEY, "value", rejection_reason("value").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


REJECTED_LOG_LINES_SQL = f"""
SELECT file_path, line_no, value,
       CASE WHEN value = '' THEN 'empty' ELSE 'too_few_fields' END AS reason
FROM (SELECT file_path, line_no, value, {_FIELDS_SQL} AS f FROM log_lines)
WHERE len(f) < 3
"""


def legacy_log_keys(counts: DataFrame) -> DataFrame:
    """Log counts in the legacy key forms: ``dimension::value`` and ``:value<TAB>cnt``."""
    return counts.select(
        "dimension",
        "value",
        tagged_key("dimension", "value").alias("tagged"),
        legacy_log_line("value", "cnt").alias("legacy_line"),
    )


LEGACY_LOG_KEYS_SQL = f"""
SELECT dimension, value, dimension || '::' || value AS tagged,
       ':' || value || chr(9) || cnt::VARCHAR AS legacy_line
FROM ({LOG_ANALYSIS_SQL})
"""


def log_message_patterns(lines: DataFrame) -> DataFrame:
    """``(level, module, pattern, cnt, files)``: kinds of message, numbers left out.

    A pattern is the message with every run of digits as ``#``. Lines are first
    counted per file, so the number of files is exact without a distinct set.
    """
    message = F.array_join(F.slice("_fields", 4, F.greatest(F.size("_fields") - 3, F.lit(0))), " ")
    usable = lines.select("file_path", log_fields_of("value").alias("_fields")).where(is_usable(F.col("_fields")))
    rows = usable.select(
        "file_path", F.get("_fields", F.lit(1)).alias("level"), F.get("_fields", F.lit(2)).alias("module"),
        F.regexp_replace(message, "[0-9]+", "#").alias("pattern"),
    )
    keys = ["level", "module", "pattern"]
    per_file = count_by(rows, [*keys, "file_path"])
    return per_file.groupBy(*keys).agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("files"))


LOG_MESSAGE_PATTERNS_SQL = f"""
SELECT f[2] AS level, f[3] AS module,
  regexp_replace(array_to_string(f[4:], ' '), '[0-9]+', '#', 'g') AS pattern,
  count(*)::BIGINT AS cnt, count(DISTINCT file_path)::BIGINT AS files
FROM (SELECT file_path, {_FIELDS_SQL} AS f FROM log_lines) WHERE len(f) >= 3 GROUP BY ALL
"""

LOG_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z\\z"
ERROR_LEVELS = ("ERROR", "FATAL")


def host_incidents(lines: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """``(host, started_at, ended_at, errors, modules)``: stretches of errors of each host.

    Errors belong together while each comes at most ``gap_minutes`` after the
    one before. Errors of the same ``gap_minutes`` of the clock always do, so
    they are summed up first; what is put in order is a few rows per host and
    hour, however many errors there are.
    """
    gap = gap_minutes * 60_000_000
    fields = F.col("_fields")
    errors = lines.select("file_path", log_fields_of("value").alias("_fields")).where(
        is_usable(fields) & F.get(fields, F.lit(1)).isin(*ERROR_LEVELS) & F.get(fields, F.lit(0)).rlike(LOG_TIME)
    ).select(
        F.get(F.reverse(F.split("file_path", "/")), F.lit(1)).alias("host"),
        F.unix_micros(F.get(fields, F.lit(0)).try_cast("timestamp")).alias("at"),
        F.get(fields, F.lit(2)).alias("module"),
    ).where(F.col("at").isNotNull())
    stretches = errors.groupBy("host", F.floor((F.col("at") - F.pmod("at", F.lit(gap))) / gap).alias("slot"), "module").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("errors")
    )
    slots = stretches.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("host").orderBy("slot")
    begins = F.coalesce((F.col("first") - F.lag("last").over(in_order) > gap).cast("int"), F.lit(1))
    numbered = slots.withColumn("begins", begins).select(
        F.col("host").alias("_host"), F.col("slot").alias("_slot"), F.sum("begins").over(in_order).alias("incident")
    )
    # A path without a folder has no host, so nulls match.
    same = F.col("host").eqNullSafe(F.col("_host")) & (F.col("slot") == F.col("_slot"))
    return stretches.join(numbered, same).groupBy("host", "incident").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("errors").alias("errors"), F.countDistinct("module").alias("modules"),
    ).select("host", "started_at", "ended_at", "errors", "modules")


HOST_INCIDENTS_SQL = f"""
WITH errors AS (
  SELECT string_split(file_path, '/')[-2] AS host, try_cast(replace(f[1], 'Z', '') AS TIMESTAMP) AS seen, f[3] AS module
  FROM (SELECT file_path, {_FIELDS_SQL} AS f FROM log_lines)
  WHERE len(f) >= 3 AND f[2] IN ('ERROR', 'FATAL')
    AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}Z')
), marked AS (
  SELECT *, coalesce(seen - lag(seen) OVER (PARTITION BY host ORDER BY seen) > INTERVAL 15 MINUTE, true)::INT AS begins
  FROM errors WHERE seen IS NOT NULL
), numbered AS (SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY seen) AS incident FROM marked)
SELECT host, min(seen) AS started_at, max(seen) AS ended_at,
  count(*)::BIGINT AS errors, count(DISTINCT module)::BIGINT AS modules
FROM numbered GROUP BY host, incident
"""
