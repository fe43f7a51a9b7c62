"""Splitting, trimming and measuring text fields as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around every field: space, tab, LF, CR, VT, FF and no-break space.
FIELD_WHITESPACE = " \t\n\r\x0b\x0c\xa0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split at every literal ``sep``; quotes mean nothing and empty fields are kept.

    ``F.split`` takes a regular expression, so the separator is quoted.  The limit
    of -1 keeps trailing empty fields, and an empty line gives one empty field.
    """
    return F.split(_col(line), "\\Q" + sep + "\\E", -1)


def field(parts: Column, index: int) -> Column:
    """The 0-based ``index``-th element of a split, or null when it is absent."""
    return F.get(parts, index)


def trim_field(c: Column | str) -> Column:
    """Strip :data:`FIELD_WHITESPACE` from both ends; an empty string stays empty."""
    return F.btrim(_col(c), F.lit(FIELD_WHITESPACE))


def strip_line_end(c: Column | str) -> Column:
    """Remove one trailing CR, which belongs to a CRLF line terminator."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (``F.length`` counts characters, not UTF-16 units)."""
    return F.length(_col(c))
