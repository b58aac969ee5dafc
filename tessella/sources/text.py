"""Scans of headerless, unquoted, delimited text files.

Files are read with ``spark.read.text`` and split with built-in expressions
rather than the CSV reader: the CSV reader interprets quotes, skips blank
lines, accepts empty numbers and rejects extra fields, each the opposite of
what these files need.

Three modes decide what happens to a line that does not parse:

* ``"fail"``  the job fails with the offending line in the message;
* ``"null"``  unparsable or missing fields become null (lenient);
* ``"flag"``  a boolean column ``ok`` marks well-formed lines, fields are null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.parse import (
    field_at,
    matrix_fields,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    trim_field,
    well_formed,
)

MODES = ("fail", "null", "flag")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the files under ``path`` as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _fail_unless(ok: Column, col: Column, line: Column) -> Column:
    return F.when(ok, col).otherwise(
        F.raise_error(F.concat(F.lit("malformed line: "), F.coalesce(line, F.lit("<null>"))))
    )


def parse_matrix(lines: DataFrame, mode: str = "fail", line: str = "line") -> DataFrame:
    """Add typed ``i, j, value`` (and ``ok`` in flag mode) parsed from ``i,j,value`` lines.

    Fields are trimmed of spaces, tabs and carriage returns; fields past the
    third are ignored; ``NaN`` and ``Infinity`` are values.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    n_fields, i, j, value = matrix_fields(F.col(line))
    ok = well_formed(n_fields, i, j, value)
    if mode == "null":
        return lines.select("*", i.alias("i"), j.alias("j"), value.alias("value"))
    if mode == "flag":
        return lines.select(
            "*",
            ok.alias("ok"),
            F.when(ok, i).alias("i"),
            F.when(ok, j).alias("j"),
            F.when(ok, value).alias("value"),
        )
    src = F.col(line)
    return lines.select(
        "*",
        _fail_unless(ok, i, src).alias("i"),
        _fail_unless(ok, j, src).alias("j"),
        _fail_unless(ok, value, src).alias("value"),
    )


def read_matrix(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Matrix entries ``(i, j, value)`` from ``i,j,value`` text files.

    Strict reading fails the job on a short, blank or non-numeric line;
    lenient reading turns each bad field into null.
    """
    parsed = parse_matrix(read_lines(spark, path), "fail" if strict else "null")
    return parsed.select("i", "j", "value")


def _typed_field(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType):
        return parse_long(trim_field(text, " "))
    if isinstance(data_type, T.IntegerType):
        return parse_int(trim_field(text, " "))
    if isinstance(data_type, T.DoubleType):
        return parse_double(trim_field(text, " "))
    if isinstance(data_type, T.StringType):
        return text
    raise TypeError(f"unsupported field type {data_type}")


def parse_records(
    lines: DataFrame, schema: T.StructType, sep: str = ",", mode: str = "fail", line: str = "line"
) -> DataFrame:
    """Typed fields by position from delimited lines, following ``schema``.

    String fields are kept exactly as written (no trimming); numeric fields are
    trimmed of spaces. Extra trailing fields are ignored. A missing field, or a
    numeric field that does not parse, is a bad line.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    fields = split_fields(F.col(line), sep)
    typed = [_typed_field(field_at(fields, n), f.dataType) for n, f in enumerate(schema.fields)]
    checks = [c.isNotNull() for c in typed]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    if mode == "null":
        return lines.select(*[c.alias(f.name) for c, f in zip(typed, schema.fields)])
    if mode == "flag":
        return lines.select(
            F.col(line),
            ok.alias("ok"),
            *[F.when(ok, c).alias(f.name) for c, f in zip(typed, schema.fields)],
        )
    src = F.col(line)
    return lines.select(*[_fail_unless(ok, c, src).alias(f.name) for c, f in zip(typed, schema.fields)])


def read_records(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", strict: bool = True
) -> DataFrame:
    """Records from delimited text, typed by position with ``schema``."""
    return parse_records(read_lines(spark, path), schema, sep, "fail" if strict else "null")


def read_fields(spark: SparkSession, path: str, names: list[str], sep: str = ",") -> DataFrame:
    """Records from delimited text with every field kept as unconverted text.

    A missing field is null, and so is an empty one, so that empty keys never
    match in a join.
    """
    fields = split_fields(F.col("line"), sep)
    cols = []
    for n, name in enumerate(names):
        raw = field_at(fields, n)
        cols.append(F.when(raw != "", raw).alias(name))
    return read_lines(spark, path).select(*cols)
