"""Parsing of application log lines.

A well-formed line is ``<time> <LEVEL> <module> <message ...>`` separated by
single spaces. The line is split on each single space with trailing empty
fields dropped; field 1 (0-based) is the level and field 2 the module, taken
as they are (case kept, not trimmed, possibly empty after a double space).
Lines that are empty or have fewer than three fields are not usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import space_tokens

# The two dimensions a log line is counted under.
LEVEL = "logLevel"
MODULE = "moduleName"


def log_fields(value: Column | str = "value") -> Column:
    return space_tokens(value)


def is_usable(fields: Column) -> Column:
    """Non-empty line with at least three fields (an empty line has one empty field)."""
    return F.size(fields) >= 3


def rejection_reason(value: Column | str = "value") -> Column:
    """Why a line is not usable, or null when it is."""
    value = F.col(value) if isinstance(value, str) else value
    return (
        F.when(value == "", F.lit("empty"))
        .when(~is_usable(log_fields(value)), F.lit("too_few_fields"))
    )


def level_and_module(lines: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Usable lines with their ``level`` and ``module`` (unvalidated)."""
    fields = log_fields("value")
    return (
        lines.select(*keep, fields.alias("_fields"))
        .where(is_usable(F.col("_fields")))
        .select(
            *keep,
            F.get(F.col("_fields"), 1).alias("level"),
            F.get(F.col("_fields"), 2).alias("module"),
        )
    )


def dimension_rows(fields: DataFrame) -> DataFrame:
    """Each (level, module) row as two rows ``(dimension, value)``, one per dimension."""
    return fields.unpivot([], ["level", "module"], "dimension", "value").select(
        F.when(F.col("dimension") == "level", F.lit(LEVEL)).otherwise(F.lit(MODULE)).alias("dimension"),
        "value",
    )
