"""Positions of regular-expression matches as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Array of the totals of ``values`` up to each element, for an associative ``combine``.

    Step n combines each total with the one 2^n places before it, so an array
    of k elements takes log2(k) passes and no array grows element by element.
    """
    # Distances 1, 2, 4 and so on below the length; one element needs none.
    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    distances = F.slice(F.array(*[F.lit(1 << n) for n in range(31)]), F.lit(1), passes)

    def step(totals: Column, back: Column) -> Column:
        return F.transform(totals, lambda x, i: F.when(i < back, x).otherwise(combine(F.get(totals, i - back), x)))

    return F.aggregate(distances, values, step)


def match_spans(text: Column, pattern: str | Column, length: Callable[[Column], Column] = F.char_length) -> Column:
    """Array of ``(start, end, value)`` of all matches from left to right.

    The text between the matches gives the positions. They count code points,
    or what ``length`` counts; the end is exclusive. Matches must not be empty.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    steps = F.zip_with(gaps, values, lambda gap, value: (length(gap) + length(value)).cast("long"))
    spans = F.zip_with(running(steps, lambda before, own: before + own), values, lambda end, value: F.struct(
        (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
    ))
    none = F.array().cast("array<struct<start: long, end: long, value: string>>")
    return F.when(F.rlike(text, pattern), spans).otherwise(none)
