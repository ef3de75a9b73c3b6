"""Running user-supplied Python code on Spark.

This is the slow path, kept to where user logic is the point: values travel
to Python workers in Arrow batches, never one row per call across the JVM
boundary.

* :func:`apply_row_function` - one value per row (a vectorised pandas UDF).
* :func:`apply_table_function` - zero or more rows per row (a Python UDTF in a lateral join).
* :func:`combine_by_key` - a grouped aggregate from ``init``, ``combine`` and
  ``zero``: every task folds its own rows into one partial per key first, so
  the shuffle carries at most one partial per key and task, and a key holding
  a third of the rows is merged from a handful of partials. Partials are
  hash-partitioned by key and merged with one Python call per task.
"""

from __future__ import annotations

import sys
from functools import reduce
from typing import Any, Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so workers need
# only pandas and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_row_function(
    df: DataFrame, fn: Callable[[Any], Any], column: str, name: str, return_type: str = "string"
) -> DataFrame:
    """Add ``name`` = ``fn(value)`` for each value of ``column``; nulls stay null."""

    @F.pandas_udf(return_type)
    def call(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return df.withColumn(name, call(F.col(column)))


def apply_table_function(
    df: DataFrame, fn: Callable[[Any], Iterator[Any]], column: str, name: str,
    return_type: str = "string", keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per value ``fn`` yields for each value of ``column`` (none for null input)."""

    class Rows:
        def eval(self, value):
            if value is not None:
                for item in fn(value):
                    yield (item,)

    table_function = F.udtf(Rows, returnType=f"{name}: {return_type}", useArrow=True)
    joined = df.lateralJoin(table_function(F.col(column).outer()))
    return joined.select(*keep, name)


def combine_by_key(
    df: DataFrame,
    key: str,
    column: str,
    init: Callable[[Any], Any],
    combine: Callable[[Any, Any], Any],
    zero: Any,
    value_type: str = "bigint",
    name: str = "value",
) -> DataFrame:
    """``(key, name)``: ``combine`` folded over ``init(value)`` of each row, starting from ``zero``.

    ``combine`` must be associative and ``zero`` its identity; partial results
    are combined in no particular order.
    """
    key_type = dict(df.dtypes)[key]
    partial_schema = f"{key} {key_type}, _partial {value_type}"

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            # pandas turns nulls into NaN; user code sees None.
            values = pdf[column].astype(object).where(pdf[column].notna(), None)
            for k, v in zip(pdf[key], values):
                x = init(v)
                acc[k] = combine(acc[k], x) if k in acc else x
        yield pd.DataFrame({key: list(acc.keys()), "_partial": list(acc.values())})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # All partials of a key are in this task; fold them starting from zero.
        acc: dict = {}
        for pdf in batches:
            for k, v in zip(pdf[key], pdf["_partial"]):
                acc[k] = combine(acc[k] if k in acc else zero, v)
        yield pd.DataFrame({key: list(acc.keys()), name: list(acc.values())})

    part = df.select(key, column).mapInPandas(partials, partial_schema)
    return part.repartition(key).mapInPandas(merge, f"{key} {key_type}, {name} {value_type}")


def split_on_spaces(line: str) -> Iterator[str]:
    """The project's own line splitter: each single space separates, every empty token kept."""
    return iter(line.split(" "))


def wrap_text(text: str) -> str:
    """A sample row function: ``x`` becomes ``I'm x!``."""
    return f"I'm {text}!"
