"""Skip-pattern lists for the cleaned word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_patterns(patterns: DataFrame) -> list[str]:
    """Distinct patterns in order of first appearance by (file_name, line_no).

    Patterns are configuration that users write, not data that grows; they
    become literals of the cleaning expression.
    """
    firsts = patterns.groupBy("pattern").agg(
        F.min(F.struct("file_name", "line_no")).alias("first")
    )
    return [r["pattern"] for r in firsts.orderBy("first").select("pattern").collect()]
