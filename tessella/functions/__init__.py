"""Column expressions used by the scans, sinks and jobs."""

from tessella.functions.format import (
    as_text,
    join_fields,
    key_value_line,
    matrix_line,
    value_text,
)
from tessella.functions.parse import (
    matrix_fields,
    parse_double,
    parse_int,
    parse_key_number,
    parse_long,
    trim_field,
    well_formed,
)

__all__ = [
    "as_text",
    "join_fields",
    "key_value_line",
    "matrix_line",
    "value_text",
    "matrix_fields",
    "parse_double",
    "parse_int",
    "parse_key_number",
    "parse_long",
    "trim_field",
    "well_formed",
]
