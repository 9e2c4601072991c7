"""Lines and tokens of text files.

A file's lines are its content split at LF, CR LF or a lone CR; a final line
end adds no empty line and empty content has no lines. Tokens are the pieces
of a line between single spaces, with empty pieces dropped. Case, tabs,
punctuation and Unicode stay in the token byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r\n|\r|\n"
# One line end at the very end of the content (\z: end of input only).
FINAL_LINE_END = r"(?:\r\n|\r|\n)\z"
# Token separators: a space, or a line end character when splitting a whole
# file at once (a CR LF pair yields an empty piece, which is dropped).
TOKEN_SEPARATOR = r"[ \r\n]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lines_of(content: str | Column) -> Column:
    """Array of the lines of a file's content."""
    c = _col(content)
    body = F.regexp_replace(c, FINAL_LINE_END, "")
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_END, -1))


def tokens_of(text: str | Column) -> Column:
    """Array of the non-empty space-separated tokens of a line or a file.

    Splitting a whole file at spaces and line end characters gives the same
    tokens as splitting it into lines first, without the intermediate rows.
    """
    return F.filter(F.split(_col(text), TOKEN_SEPARATOR, -1), lambda t: t != "")


def tokens_keep_empty(line: str | Column) -> Column:
    """Tokens of one line with inner and leading empty tokens kept.

    Trailing empty tokens are dropped; a blank line is one empty token and an
    all-space line has none, the rule of the classic Java string split.
    """
    c = _col(line)
    body = F.regexp_replace(c, r" +\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def initial_bucket(word: str | Column, pivot: str = "m") -> Column:
    """0 when the lower-cased first character sorts above ``pivot``, else 1.

    Digits and punctuation give 1; accented Latin and CJK initials give 0.
    """
    first = F.substring(F.lower(F.substring(_col(word), 1, 1)), 1, 1)
    return F.when(first > F.lit(pivot), F.lit(0)).otherwise(F.lit(1)).cast("int")


def flatten_file(content: str | Column) -> Column:
    """A file as one line: drop one final LF or CR LF, other line ends to spaces."""
    c = _col(content)
    return F.regexp_replace(F.regexp_replace(c, r"(?:\r\n|\n)\z", ""), LINE_END, " ")


def base_name(path: str | Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)
