"""Text predicates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as a regex class usable by
# both Java (Spark) and RE2 engines: tab to carriage return, the four
# information separators U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
BLANK_PATTERN = "^" + WHITESPACE_CLASS + "*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is empty or only white space; NULL stays NULL."""
    return _col(c).rlike(BLANK_PATTERN)


def is_clean_user(c: str | Column = "user_id") -> Column:
    """True for a real user id: not NULL and not blank. Never NULL itself."""
    col = _col(c)
    return col.isNotNull() & ~col.rlike(BLANK_PATTERN)


def short_label(c: str | Column, width: int = 25) -> Column:
    """The value, or its first ``width`` characters plus '...' when it has
    ``width`` or more characters. NULL stays NULL."""
    col = _col(c)
    return F.when(F.length(col) >= width, F.concat(F.substring(col, 1, width), F.lit("..."))).otherwise(col)
