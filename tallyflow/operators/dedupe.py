"""Collapsing repeated copies of a row.

Sources here repeat rows whole: a line loaded twice, a record redelivered, a
call retried. Rows that share a key are then identical, so a distinct over
the columns a job needs keeps one row per key. It plans as a hash aggregate
that collapses copies inside each task before the shuffle; deduplicating by
key alone would keep the other columns with ``first()``, which forces a
sort-based aggregate.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``columns`` (which include the key)."""
    return df.select(*columns).distinct()
