import datetime

from pyspark.sql import functions as F

from tessella.plans import landing
from tessella.sources import landed as ld

T1 = datetime.datetime(2026, 3, 1, 10, 0)
T2 = datetime.datetime(2026, 3, 2, 10, 0)
T3 = datetime.datetime(2026, 3, 3, 10, 0)


def landed_frame(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no bigint, line string, landed_at timestamp")


def sample(spark):
    # Landed lines made up for the test, including a malformed one and a repeated delivery.
    return landed_frame(spark, [
        ("m/a.csv", 1, "0,0,1.0", T1),
        ("m/a.csv", 2, "0,1,2.0", T1),
        ("m/a.csv", 2, "0,1,2.0", T1),  # the same line twice in one delivery
        ("m/a.csv", 1, "0,0,1.0", T2),  # a later delivery of the same file
        ("m/a.csv", 2, "0,1,2.0", T2),
        ("n/b.csv", 1, "0,5,3.0", T1),
        ("n/b.csv", 2, "1,5,x", T1),
        ("n/c.csv", 1, "1,6,4.0\r", T2),
    ])


def test_delivery_report(spark):
    report = {(r["path"], r["landed_at"]): r for r in ld.delivery_report(sample(spark)).collect()}
    assert report[("m/a.csv", T1)]["n_lines"] == 2 and report[("m/a.csv", T1)]["superseded"]
    assert not report[("m/a.csv", T2)]["superseded"]
    assert report[("n/b.csv", T1)]["n_malformed"] == 1 and report[("n/b.csv", T1)]["matrix"] == "n"


def test_latest_and_first_deliveries(spark):
    df = sample(spark)
    assert {(r["path"], r["landed_at"]) for r in ld.latest_deliveries(df).collect()} == {
        ("m/a.csv", T2), ("n/b.csv", T1), ("n/c.csv", T2)
    }
    assert {(r["path"], r["landed_at"]) for r in ld.first_deliveries(df).collect()} == {
        ("m/a.csv", T1), ("n/b.csv", T1), ("n/c.csv", T2)
    }


def test_strict_file_product_rejects_whole_deliveries(spark, scratch):
    cells = landing.text_files_product_job(sample(spark), f"{scratch}/out", f"{scratch}/rejected")
    # n/b.csv holds a malformed line, so only n/c.csv (row 1) is accepted: nothing meets M's column 0 or 1... row 1 does.
    assert {(r["i"], r["j"], r["value"]) for r in cells.collect()} == {(0, 6, 8.0)}
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert [(r["path"], r["n_malformed"]) for r in rejected] == [("n/b.csv", 1)]


def test_lenient_file_product_keeps_good_fields(spark, scratch):
    cells = landing.lenient_script_job(sample(spark), f"{scratch}/out")
    assert {(r["i"], r["j"], r["value"]) for r in cells.collect()} == {(0, 5, 3.0), (0, 6, 8.0)}


def test_merge_in_batches_equals_merge_at_once_and_rerun_is_stable(spark, scratch):
    df = sample(spark)
    shrunk = landed_frame(spark, [("m/a.csv", 1, "bad", T3)])  # a later delivery with only a bad line
    whole = landing.upsert_job(spark, df.unionByName(shrunk), f"{scratch}/whole")
    first = landing.upsert_job(spark, df.where(F.col("landed_at") == T1), f"{scratch}/v1")
    second = landing.upsert_job(spark, df.where(F.col("landed_at") > T1), f"{scratch}/v2", f"{scratch}/v1")
    third = landing.upsert_job(spark, shrunk, f"{scratch}/v3", f"{scratch}/v2")
    again = landing.upsert_job(spark, shrunk, f"{scratch}/v4", f"{scratch}/v3")
    cols = ["matrix", "path", "line_no", "i", "j", "value"]

    def rows(t):
        return sorted(map(tuple, t.select(*cols).collect()))

    assert rows(whole) == rows(third) == rows(again)
    assert rows(second) == [("m", "m/a.csv", 1, 0, 0, 1.0), ("m", "m/a.csv", 2, 0, 1, 2.0),
                            ("n", "n/b.csv", 1, 0, 5, 3.0), ("n", "n/c.csv", 1, 1, 6, 4.0)]
    assert [r[1] for r in rows(third)] == ["n/b.csv", "n/c.csv"]
