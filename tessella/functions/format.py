"""Column expressions that render rows as output text lines.

Fields are written without quoting or escaping; a null field becomes empty
text so that the field positions never shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def as_text(col: Column) -> Column:
    """JVM rendering of a number or string, with null as empty text."""
    return F.coalesce(col.cast("string"), F.lit(""))


def value_text(value: Column) -> Column:
    """A double as text; -0.0 is written as 0.0 and null as empty text."""
    unsigned_zero = F.when(value == 0, F.lit(0.0)).otherwise(value)
    return as_text(unsigned_zero)


def join_fields(sep: str, *cols: Column) -> Column:
    """Fields joined by ``sep``; unlike ``concat_ws`` a null keeps its place."""
    return F.concat_ws(sep, *[as_text(c) for c in cols])


def matrix_line(i: Column, j: Column, value: Column, tab_before_value: bool = False) -> Column:
    """An ``i,j,value`` line, or ``i,j,<TAB>value`` in the key/value layout."""
    prefix = F.lit(TAB) if tab_before_value else F.lit("")
    return F.concat(as_text(i), F.lit(","), as_text(j), F.lit(","), prefix, value_text(value))


def key_value_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``, as a MapReduce text output writes a pair."""
    return F.concat(as_text(key), F.lit(TAB), as_text(value))
