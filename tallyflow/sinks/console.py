"""Previews of results, for logs and consoles."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_preview(df: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order: a bounded, repeatable preview."""
    return df.orderBy(*[F.col(k) for k in keys]).limit(n)
