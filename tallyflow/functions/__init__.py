"""Column expressions. All are built-in Spark expressions, so they run inside
whole-stage code generation with no Python on the data path."""

from tallyflow.functions.text import (
    WHITESPACE_RUN,
    fold_case,
    space_tokens,
    space_tokens_all,
    strip_patterns,
    whitespace_tokens,
)
from tallyflow.functions.messages import decode_utf8, exclaim, wrap_message
from tallyflow.functions.formats import (
    REPORT_STYLES,
    count_line,
    legacy_log_line,
    tagged_key,
)

__all__ = [
    "WHITESPACE_RUN",
    "fold_case",
    "space_tokens",
    "space_tokens_all",
    "strip_patterns",
    "whitespace_tokens",
    "decode_utf8",
    "exclaim",
    "wrap_message",
    "REPORT_STYLES",
    "count_line",
    "legacy_log_line",
    "tagged_key",
]
