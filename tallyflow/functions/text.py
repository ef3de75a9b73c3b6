"""Tokenizers and line cleaning.

Three tokenizers are offered because the jobs disagree on what a word is:

* :func:`whitespace_tokens` - maximal runs of characters other than space,
  tab, LF, CR and form feed. Never yields an empty token. Vertical tab,
  no-break and ideographic spaces are part of tokens.
* :func:`space_tokens` - split on every single space; leading and inner empty
  tokens stay, trailing empty tokens are dropped, ``''`` gives one empty token
  and a line of only spaces gives none.
* :func:`space_tokens_all` - split on every single space keeping every empty
  token, so ``''`` gives ``['']`` and ``'  '`` three empty tokens.

A null line has no tokens under all three.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of whitespace tokens: space, tab, LF, CR and form feed (Java regex).
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"
# A whitespace token: a run of anything else (Java regex).
WHITESPACE_TOKEN = "[^ \\t\\n\\r\\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_split(line: Column | str) -> Column:
    """Split on whitespace runs; may hold empty strings at the ends.

    Exploding this and dropping empty strings is the cheapest way to get the
    whitespace tokens of many lines (no higher-order function on the path).
    """
    return F.split(_col(line), WHITESPACE_RUN, -1)


def whitespace_tokens(line: Column | str) -> Column:
    """The whitespace tokens of a line, in order, as an array."""
    return F.regexp_extract_all(_col(line), F.lit(WHITESPACE_TOKEN), 0)


def space_tokens(line: Column | str) -> Column:
    """Split on each single space, dropping trailing empty tokens (see module doc)."""
    line = _col(line)
    # rtrim removes trailing U+0020 only; tabs and other blanks stay in tokens.
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def space_tokens_all(line: Column | str) -> Column:
    """Split on each single space keeping every empty token."""
    return F.split(_col(line), " ", -1)


def fold_case(line: Column | str, case_sensitive: bool = False) -> Column:
    """Lowercase by the Unicode default mapping unless ``case_sensitive``.

    The collation makes the mapping the same for every locale of the JVM.
    """
    if case_sensitive:
        return _col(line)
    return F.collate(F.lower(F.collate(_col(line), "UNICODE")), "UTF8_BINARY")


def strip_patterns(line: Column | str, patterns: Iterable[str]) -> Column:
    """Delete every match of each pattern, one pattern after the other.

    Patterns are Java regular expressions applied in the given order, so a
    later pattern sees what earlier ones left ('ab' then 'bc' on 'abc' leaves
    'c'). The empty pattern deletes nothing and is skipped. Each pattern is a
    literal in the plan, compiled once per task.
    """
    return reduce(
        lambda acc, p: F.regexp_replace(acc, p, ""), [p for p in patterns if p], _col(line)
    )
