"""File outputs of the batch jobs.

Rows are sorted within each output file, not globally: every task sorts its
own share after the aggregation, so no extra shuffle is added and each part
file is in byte order of its keys.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tsv_lines(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``key<TAB>value`` lines, unquoted, each partition sorted by key."""
    keys = list(keys)
    parts = [F.col(k) for k in keys] + [F.col(value).cast("string")]
    return df.sortWithinPartitions(*keys).select(F.concat_ws("\t", *parts).alias("value"))


def write_tsv(df: DataFrame, path: str, keys: Sequence[str] = ("word",), value: str = "cnt") -> None:
    """Write counts as tab-separated text; fails if ``path`` already exists."""
    tsv_lines(df, keys, value).write.mode("errorifexists").text(path)


def write_by_dimension(df: DataFrame, path: str, dimension: str = "dimension",
                       key: str = "value", value: str = "cnt") -> None:
    """One output folder per dimension (``<path>/dimension=<name>``), files sorted by key."""
    lines = df.sortWithinPartitions(dimension, key).select(
        dimension, F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")
    )
    lines.write.mode("errorifexists").partitionBy(dimension).text(path)


def dated_path(base: str, name: str, run_date: dt.date) -> str:
    """``<base>/<name>-yyyy.MM.dd``, named by the run date rather than the data."""
    return f"{base.rstrip('/')}/{name}-{run_date:%Y.%m.%d}"
