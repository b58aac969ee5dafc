import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessella.operators import matrix as mx
from tessella.plans.products import export_single_file, two_pass_product
from tessella.sources import sinks, text

M_LINES = ["0,0,5.0", "0,1,-3.0", "0,2,-1.0", "1,0,3.0", "1,1,-2.0", "1,2,4.0",
           "2,2,6.0", "2,0,1.0", "3,0,-4.0", "3,1,2.0", "3,2,7.0"]
N_LINES = ["0,0,5.0", "0,1,-3.0", "0,2,-1.0", "1,0,3.0", "1,1,8.0", "1,2,-2.0", "2,0,9.0", "2,1,4.0"]
# The 12 product lines, row-major, as one ordered file holds them.
PRODUCT_TEXT = (
    "0,0,7.0\n0,1,-43.0\n0,2,1.0\n1,0,45.0\n1,1,-9.0\n1,2,1.0\n"
    "2,0,59.0\n2,1,21.0\n2,2,-1.0\n3,0,49.0\n3,1,56.0\n3,2,0.0\n"
)


def write_text(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.txt", "w") as f:
        f.write("\n".join(lines) + "\n")


def data_files(path):
    return sorted(p for p in glob.glob(f"{path}/part-*") if not p.endswith(".crc"))


def test_single_ordered_file_is_byte_exact(spark, scratch):
    write_text(f"{scratch}/m", M_LINES)
    write_text(f"{scratch}/n", N_LINES)
    m = text.read_matrix(spark, f"{scratch}/m")
    n = text.read_matrix(spark, f"{scratch}/n")
    back = export_single_file(m, n, f"{scratch}/out")
    (only,) = data_files(f"{scratch}/out")
    content = open(only).read()
    assert content == PRODUCT_TEXT
    assert len(content.encode()) == 105
    assert back.count() == 12
    with pytest.raises(AnalysisException):
        sinks.write_matrix(m, f"{scratch}/out")


def test_single_file_is_read_from_sorted_files_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "PIECE_LINES", 7)
    rows = spark.range(0, 20_000, 1, 6).selectExpr("(id * 7919) % 20000 AS n").where("n != 5")
    ordered = sinks._in_file_order(rows.repartitionByRange(5, "n").sortWithinPartitions("n"))
    assert "Sort" not in ordered._jdf.queryExecution().toString()
    assert [r.n for r in ordered.collect()] == [n for n in range(20_000) if n != 5]
    sinks.write_lines(rows, F.col("n").cast("string"), f"{scratch}/out", sort_by=["n"], single_file=True)
    (only,) = data_files(f"{scratch}/out")
    assert open(only).read() == "".join(f"{n}\n" for n in range(20_000) if n != 5)
    sinks.write_lines(rows.where("n < 0"), F.col("n").cast("string"), f"{scratch}/none", sort_by=["n"], single_file=True)
    assert [open(file).read() for file in data_files(f"{scratch}/none")] == [""]


def line_frame(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


@pytest.mark.parametrize(
    "line, expected",
    [
        ("0,0,\t7.0", (0, 0, 7.0)),
        ("0,0,7.0,x", (0, 0, 7.0)),
        (" 5,-2,1.25E1 \r", (5, -2, 12.5)),
        ("1,2,NaN", (1, 2, "nan")),
        ("1,2,-Infinity", (1, 2, float("-inf"))),
    ],
)
def test_well_formed_lines(spark, line, expected):
    (row,) = text.parse_matrix(line_frame(spark, [line]), "flag").collect()
    assert row["ok"]
    value = "nan" if row["value"] != row["value"] else row["value"]
    assert (row["i"], row["j"], value) == expected


# Malformed lines made up for the test.
@pytest.mark.parametrize(
    "line, lenient",
    [
        ("0,0", (0, 0, None)),
        ("0,0,", (0, 0, None)),
        ("0,0,,7.0", (0, 0, None)),
        ("a,0,1.0", (None, 0, 1.0)),
        ("1.5,0,1.0", (None, 0, 1.0)),
        ("", (None, None, None)),
        ("0,0,7.0x", (0, 0, None)),
        ("99999999999999999999,0,1", (None, 0, 1.0)),
    ],
)
def test_malformed_lines(spark, line, lenient):
    (flagged,) = text.parse_matrix(line_frame(spark, [line]), "flag").collect()
    assert not flagged["ok"] and flagged["i"] is None and flagged["value"] is None
    (loose,) = text.parse_matrix(line_frame(spark, [line]), "null").collect()
    assert (loose["i"], loose["j"], loose["value"]) == lenient
    with pytest.raises(Exception, match="malformed line"):
        text.parse_matrix(line_frame(spark, [line]), "fail").collect()


def test_records_scans(spark, scratch):
    write_text(f"{scratch}/e", ["Smith,1,23 Park Ave", "Jones,2,100 Main St", "Mary,1,35 S. Center Str"])
    schema = "ename string, dno int, address string"
    from pyspark.sql.types import _parse_datatype_string

    typed = text.read_records(spark, f"{scratch}/e", _parse_datatype_string(schema))
    assert sorted(map(tuple, typed.collect())) == [
        ("Jones", 2, "100 Main St"), ("Mary", 1, "35 S. Center Str"), ("Smith", 1, "23 Park Ave")
    ]
    raw = text.read_fields(spark, f"{scratch}/e", ["ename", "dno", "address", "extra"])
    assert {r["dno"] for r in raw.collect()} == {"1", "2"}
    assert {r["extra"] for r in raw.collect()} == {None}


def test_two_pass_keeps_staging_and_writes_tab_lines(spark, scratch):
    m = mx.from_entries(spark, [(0, 0, 1.0), (0, 0, 2.0), (1, 0, None)])
    n = mx.from_entries(spark, [(0, 3, 4.0)])
    cells = two_pass_product(m, n, f"{scratch}/staging", f"{scratch}/out")
    assert {(r["i"], r["j"], r["value"]) for r in cells.collect()} == {(0, 3, 12.0), (1, 3, None)}
    staged = sorted(line for p in data_files(f"{scratch}/staging") for line in open(p).read().splitlines())
    assert staged == ["0,3,\t4.0", "0,3,\t8.0", "1,3,\t"]
    written = sorted(line for p in data_files(f"{scratch}/out") for line in open(p).read().splitlines())
    assert written == ["0,3,\t12.0", "1,3,\t"]
    with pytest.raises(AnalysisException):
        two_pass_product(m, n, f"{scratch}/staging", f"{scratch}/out2")


def test_key_value_and_delimited_sinks(spark, scratch):
    df = spark.createDataFrame([(1, "a b", None), (2, "c", 2.5)], "k int, name string, v double")
    sinks.write_key_value(df, f"{scratch}/kv", "k", F.col("name"))
    sinks.write_records(df, f"{scratch}/csv", ["k", "name", "v"], ",")
    kv = sorted(line for p in data_files(f"{scratch}/kv") for line in open(p).read().splitlines())
    assert kv == ["1\ta b", "2\tc"]
    csv = sorted(line for p in data_files(f"{scratch}/csv") for line in open(p).read().splitlines())
    assert csv == ["1,a b,", "2,c,2.5"]
    staged = sinks.stage(df, f"{scratch}/staged")
    assert staged.count() == 2
