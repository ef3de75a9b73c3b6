"""Expressions over broker payloads and call arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Decode a binary payload as UTF-8.

    Each maximal subpart of an ill-formed sequence becomes one U+FFFD (so the
    encoded surrogate ED A0 80 gives three); a null payload stays null and an
    empty one gives ''.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def wrap_message(text: Column | str) -> Column:
    """``x`` becomes ``I'm x!``; null stays null."""
    return F.concat(F.lit("I'm "), _col(text), F.lit("!"))


def exclaim(text: Column | str) -> Column:
    """``x`` becomes ``x!``; null stays null."""
    return F.concat(_col(text), F.lit("!"))
