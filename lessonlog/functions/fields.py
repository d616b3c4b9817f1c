"""Splitting, validating and typing tab-separated log lines.

A line is valid when, with all trailing tabs removed, it has exactly 17
tab-separated fields, empty ones included. Trailing tabs are dropped before
splitting because a line writer that drops trailing empty fields produces them;
an empty 17th field therefore makes a line invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessonlog.schema import FIELD_COUNT, MAX_EVENT_TIME

# ``\z`` anchors at the very end of the text; ``$`` would also match before a
# trailing carriage return or line feed.
SIGNED_DIGITS = r"^-?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(value: Column | str) -> Column:
    """The line without trailing tabs."""
    return F.rtrim(_col(value), F.lit("\t"))


def log_fields(value: Column | str) -> Column:
    """The fields of a line: trailing tabs removed, then split on every tab.

    Use it in a projection and read fields from the resulting array column;
    row filters should use the cheaper ``is_valid_line`` and ``nth_field``,
    because Spark pushes filters below projections by repeating their
    expressions, which would repeat the split.
    """
    return F.split(trimmed(value), "\t", -1)


def field_count(value: Column | str) -> Column:
    """Number of fields after removing trailing tabs (tabs + 1); NULL for a NULL line.

    Counted from string lengths, without building the field array.
    """
    t = trimmed(value)
    return F.length(t) - F.length(F.replace(t, F.lit("\t"), F.lit(""))) + 1


def is_valid_line(value: Column | str) -> Column:
    """True for a line of exactly 17 fields; false (never NULL) otherwise."""
    return F.coalesce(field_count(value) == FIELD_COUNT, F.lit(False))


def nth_field(value: Column | str, position: int) -> Column:
    """Field at a zero-based position of a line, taken without splitting the whole line."""
    t = trimmed(value)
    if position == 0:
        return F.substring_index(t, "\t", 1)
    return F.substring_index(F.substring_index(t, "\t", position + 1), "\t", -1)


def field(fields: Column | str, position: int) -> Column:
    """Field at a zero-based position, NULL when the array is shorter."""
    return F.get(_col(fields), position)


def strict_long(text: Column) -> Column:
    """BIGINT of an optional '-' and ASCII digits (leading zeros allowed), else NULL."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """INT of an optional '-' and ASCII digits that fits, else NULL."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def unsigned_long(text: Column) -> Column:
    """BIGINT of ASCII digits only (no sign) that fits, else NULL."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def event_time_value(text: Column) -> Column:
    """Event time of a text field: ASCII digits up to 9999-12-31 23:59:59 UTC, else NULL."""
    t = unsigned_long(text)
    return F.when(t <= F.lit(MAX_EVENT_TIME), t)
