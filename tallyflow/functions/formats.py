"""Report-line formats of the count jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report styles: name -> (text before the word, text between word and count).
REPORT_STYLES = {
    "spark": ("Spark say: ", "="),
    "tsv": ("", "\t"),
    "snapshot": ("", ",count="),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_line(word: Column | str, cnt: Column | str, style: str) -> Column:
    """A report line for one count; counts in plain decimal, words unquoted."""
    prefix, separator = REPORT_STYLES[style]
    return F.concat(F.lit(prefix), _col(word), F.lit(separator), _col(cnt).cast("string"))


def tagged_key(dimension: Column | str, value: Column | str) -> Column:
    """``dimension::value``, e.g. ``logLevel::INFO``."""
    return F.concat(_col(dimension), F.lit("::"), _col(value))


def legacy_log_line(value: Column | str, cnt: Column | str) -> Column:
    """The old log-count output line: ``:value<TAB>cnt``, stray colon included."""
    return F.concat(F.lit(":"), _col(value), F.lit("\t"), _col(cnt).cast("string"))
