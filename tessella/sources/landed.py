"""Matrix files as landed text: one row per physical line of a delivery.

The landing table has ``path, line_no, line, landed_at``. A *delivery* is one
``(path, landed_at)``: the same path may be delivered again later with the
same lines, and a line may be repeated inside one delivery. The first path
segment names the matrix (``m/...`` or ``n/...``).

Everything here is set-based: deliveries are chosen with aggregations and
semi-joins, never by looping over files on the driver, and a path holding a
large share of all lines is spread over tasks by ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.functions.dates import utc_day
from tessella.sources.text import parse_matrix

DELIVERY = ["path", "landed_at"]
LINE_KEY = ["path", "landed_at", "line_no"]


def matrix_name(path: str = "path"):
    """The first segment of a landed path: ``m`` or ``n``."""
    return F.split(F.col(path), "/", 2).getItem(0)


def distinct_lines(landed: DataFrame) -> DataFrame:
    """One row per physical line of a delivery; repeats inside a delivery collapse."""
    return landed.dropDuplicates(LINE_KEY)


def validate(landed: DataFrame) -> DataFrame:
    """Strict validation: every distinct line with ``ok`` and its fields (null unless ok)."""
    parsed = parse_matrix(distinct_lines(landed), "flag")
    return parsed.select("path", "line_no", "landed_at", "line", "ok", "i", "j", "value")


def lenient(landed: DataFrame) -> DataFrame:
    """Lenient typed load: every distinct line, each bad field null."""
    parsed = parse_matrix(distinct_lines(landed), "null")
    return parsed.select("path", "line_no", "landed_at", "i", "j", "value")


def latest_deliveries(landed: DataFrame) -> DataFrame:
    """Lines of each path's latest delivery only.

    The latest ``landed_at`` per path is found with a partially aggregated
    ``groupBy``; the lines are then kept with a semi-join, which adaptive
    execution splits when one delivery holds a large share of all lines.
    """
    latest = landed.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    return landed.join(latest, DELIVERY, "left_semi")


def first_deliveries(landed: DataFrame) -> DataFrame:
    """Lines of each path's first delivery only."""
    first = landed.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
    return landed.join(first, DELIVERY, "left_semi")


def delivery_periods(landed: DataFrame) -> DataFrame:
    """``(path, landed_at, since, until)``: the days at whose end a delivery is its path's latest.

    ``since`` is the UTC day on which it landed, ``until`` the day on which the next one replaced it, null while
    none has. A delivery replaced on the day it landed has no such day and is left out.
    """
    last = landed.groupBy("path", utc_day("landed_at").alias("since")).agg(F.max("landed_at").alias("landed_at"))
    replaced = F.lead("since").over(Window.partitionBy("path").orderBy("since"))
    return last.select("path", "landed_at", "since", replaced.alias("until"))


def accepted_only(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated lines into lines of clean deliveries and the rejected deliveries.

    A delivery holding any malformed line is rejected whole. Returns
    ``(lines of accepted deliveries, rejected (path, landed_at, n_malformed))``.
    """
    verdict = validated.groupBy(*DELIVERY).agg(
        F.count_if(~F.col("ok")).alias("n_malformed")
    )
    rejected = verdict.where(F.col("n_malformed") > 0)
    accepted = validated.join(rejected.select(*DELIVERY), DELIVERY, "left_anti")
    return accepted, rejected


def typed_entries(validated: DataFrame) -> DataFrame:
    """Well-formed lines as typed entries ``(matrix, path, line_no, i, j, value)``."""
    return validated.where(F.col("ok")).select(
        matrix_name().alias("matrix"), "path", "line_no", "i", "j", "value"
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Malformed lines with their delivery, line number and raw text."""
    return validated.where(~F.col("ok")).select("path", "landed_at", "line_no", "line")


def delivery_report(landed: DataFrame) -> DataFrame:
    """Per delivery: matrix, distinct lines, malformed lines, and whether a later
    delivery of the same path supersedes it.

    The window that finds later deliveries runs over the report (one row per
    delivery), not over the lines.
    """
    checked = validate(landed)
    per_delivery = checked.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("ok")).alias("n_malformed"),
    )
    newest = F.max("landed_at").over(Window.partitionBy("path"))
    return per_delivery.select(
        "path",
        "landed_at",
        matrix_name().alias("matrix"),
        "n_lines",
        "n_malformed",
        (newest > F.col("landed_at")).alias("superseded"),
    )


def split_matrices(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The M and N entry tables ``(i, j, value)`` from typed landed entries."""
    m = entries.where(F.col("matrix") == "m").select("i", "j", "value")
    n = entries.where(F.col("matrix") == "n").select("i", "j", "value")
    return m, n
