"""Web access-log lines in common or combined log format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 client IPv4 address, 2 local time, 3 zone, 4 method, 5 URL,
# 6 status. The request's protocol and everything after the status are
# matched loosely and not kept.
LOG_PATTERN = (r'^(\d{1,3}(?:\.\d{1,3}){3}) \S+ \S+ \[(\S+) ([+-]\d{4})\] '
               r'"([^\s"]+) ([^\s"]+)[^"]*" (\S+)')
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
LOG_FIELDS = ("ip", "date", "zone", "method", "url", "status")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_log(line: str | Column) -> Column:
    return _col(line).rlike(LOG_PATTERN)


def log_field(line: str | Column, name: str) -> Column:
    return F.regexp_extract(_col(line), LOG_PATTERN, LOG_FIELDS.index(name) + 1)


# No captured group can hold whitespace, so one replacement can lay all six
# groups out space-separated, and a split recovers them: two regex passes per
# line (match, replace) instead of one per field.
_WHOLE_LINE = "(?s)" + LOG_PATTERN + ".*"
_GROUPS = " ".join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))


def log_parts(line: str | Column) -> Column:
    """Array of the six groups of a matching line, NULL for other lines."""
    c = _col(line)
    return F.when(c.rlike(LOG_PATTERN), F.split(F.regexp_replace(c, _WHOLE_LINE, _GROUPS), " ", -1))


def part(parts: str | Column, name: str) -> Column:
    return F.get(_col(parts), LOG_FIELDS.index(name))


def log_instant(date: str | Column, zone: str | Column) -> Column:
    """The request time as an instant; NULL when the text is not a valid time."""
    return F.try_to_timestamp(F.concat_ws(" ", _col(date), _col(zone)),
                              F.lit(LOG_TIME_FORMAT))


def integer_status(status: str | Column) -> Column:
    """The status as int when it is a whole number that fits 32 bits."""
    s = _col(status)
    return F.when(s.rlike(r"^-?[0-9]+\z"), s.try_cast("int"))


def utc_date(instant: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / 86_400_000_000).cast("int"))
