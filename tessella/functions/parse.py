"""Column expressions that turn text fields into typed values.

All of them are built-in Spark expressions (regular expressions, ``split``,
``try_cast``), so parsing stays inside whole-stage code generation and never
calls Python per row. Each parser returns null for text it does not accept;
strict readers then flag the row, lenient readers keep the null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a matrix line field: space, tab, carriage return.
FIELD_TRIM = "[ \t\r]"
# The patterns end in \z because $ would also match before a trailing line break.
# A signed base-10 integer, as a 64-bit row or column index is written.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number with an optional exponent, such as 7, 7.0, -3.25, .5 or 1.25E1.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The spelled-out special values a matrix file may carry.
SPECIAL_TEXT = r"^[+-]?(NaN|Infinity)\z"


def trim_field(text: Column, chars: str = FIELD_TRIM) -> Column:
    """Strip the given character class from both ends of ``text``."""
    return F.regexp_replace(text, f"^{chars}+|{chars}+\\z", "")


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a delimited line into an array of fields, keeping empty trailing fields."""
    return F.split(line, sep, -1)


def field_at(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, position)


def parse_long(text: Column) -> Column:
    """A signed 64-bit integer, or null for anything else (including overflow)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """A signed 32-bit integer, or null for anything else (including overflow)."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """A decimal, exponent, NaN or Infinity value as a double, or null."""
    return F.when(
        text.rlike(DECIMAL_TEXT) | text.rlike(SPECIAL_TEXT), text.try_cast("double")
    )


def parse_key_number(text: Column) -> Column:
    """A record key written as a decimal integer, after trimming spaces (``007`` is 7).

    Null, empty or non-numeric keys give null, so they match nothing in a join.
    """
    return parse_int(trim_field(text, " "))


def matrix_fields(line: Column) -> tuple[Column, Column, Column, Column]:
    """Parse an ``i,j,value`` line; returns ``(n_fields, i, j, value)`` columns.

    Fields past the third are ignored. Each of i, j, value is null when its
    field is missing, empty after trimming or does not parse.
    """
    fields = split_fields(line)
    i = parse_long(trim_field(field_at(fields, 0)))
    j = parse_long(trim_field(field_at(fields, 1)))
    value = parse_double(trim_field(field_at(fields, 2)))
    return F.size(fields), i, j, value


def well_formed(n_fields: Column, i: Column, j: Column, value: Column) -> Column:
    """True for a line with at least three fields whose first three all parse."""
    return (n_fields >= 3) & i.isNotNull() & j.isNotNull() & value.isNotNull()
