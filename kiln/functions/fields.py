"""Delimited and whitespace-separated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace for whitespace-separated records: space, tab, LF, CR, vertical
# tab and form feed.
WHITESPACE = "[ \\t\\n\\r\\x0B\\f]"
WHOLE_NUMBER = r"^-?[0-9]+\z"
SIGNED_NUMBER = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_fields(line: str | Column) -> Column:
    """Split at every comma, keeping empty fields (also trailing ones)."""
    return F.split(_col(line), ",", -1)


def field(parts: str | Column, i: int) -> Column:
    """0-based field, NULL when the record is too short."""
    return F.get(_col(parts), i)


def whole_number(text: str | Column) -> Column:
    """bigint of an optional '-' and ASCII digits that fit 64 bits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def int32_trimmed(text: str | Column) -> Column:
    """int of a field with surrounding spaces trimmed, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def int32(text: str | Column) -> Column:
    """int of an optionally signed decimal field that fits 32 bits, else NULL."""
    t = _col(text)
    return F.when(t.rlike(SIGNED_NUMBER), t.try_cast("int"))


def whitespace_fields(line: str | Column) -> Column:
    """Drop trailing whitespace, then split at runs of whitespace.

    Leading whitespace yields an empty first field.
    """
    stripped = F.regexp_replace(_col(line), WHITESPACE + r"+\z", "")
    return F.split(stripped, WHITESPACE + "+", -1)
