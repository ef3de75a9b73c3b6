"""Counting, ranking and previews over keyed rows.

Grouped counts use Spark's two-phase hash aggregation: every task first sums
its own rows per key (the map-side combine), so a key holding a third of all
rows still crosses the shuffle as one partial count per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import whitespace_split


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "cnt") -> DataFrame:
    """One row per distinct key with the number of rows as BIGINT ``name``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str] | str, value: str, name: str = "cnt") -> DataFrame:
    """One row per distinct key with the sum of ``value`` as BIGINT ``name``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(name))


def explode_words(df: DataFrame, tokens: Column, keep: Sequence[str] = (), name: str = "word") -> DataFrame:
    """One row per element of the array ``tokens`` (none for null or empty arrays)."""
    return df.select(*keep, F.explode(tokens).alias(name))


def whitespace_words(df: DataFrame, line: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per whitespace token of ``line``.

    Splits on separator runs and drops the empty strings a leading or trailing
    separator leaves; this keeps the whole path in generated code.
    """
    return explode_words(df, whitespace_split(line), keep).where(F.col("word") != "")


def token_total(df: DataFrame, tokens: Column, name: str) -> DataFrame:
    """One row: the total number of tokens, without materialising them."""
    return df.agg(F.coalesce(F.sum(F.size(tokens)), F.lit(0)).cast("bigint").alias(name))


def top_ranked(
    df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``rank`` (INT).

    Each task keeps only its own best ``n`` rows before they are merged, so the
    sort never sees more than ``n`` rows per task.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def first_in_order(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded, repeatable preview)."""
    return df.orderBy(*order).limit(n)
