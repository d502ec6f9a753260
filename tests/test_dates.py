import datetime as dt

from pyspark.sql import functions as F

from sheetstar.functions.dates import parse_report_date, with_report_date, with_report_date_format

D = dt.datetime

CASES = [
    ("2021-03-04 10:11:12", D(2021, 3, 4, 10, 11, 12), "yyyy-MM-dd HH:mm:ss"),
    ("2021-03-04T10:11:12", D(2021, 3, 4, 10, 11, 12), "yyyy-MM-dd'T'HH:mm:ss"),
    ("2021-3-4", D(2021, 3, 4), "yyyy-M-d"),
    ("2021/3/4", D(2021, 3, 4), "yyyy/M/d"),
    ("3/4/2021", D(2021, 3, 4), "M/d/yyyy"),
    ("13/4/2021", D(2021, 4, 13), "d/M/yyyy"),
    ("4 Mar 2021", D(2021, 3, 4), "d MMM yyyy"),
    ("4 march 2021", D(2021, 3, 4), "d MMMM yyyy"),
    ("Mar 4, 2021", D(2021, 3, 4), "MMM d, yyyy"),
    ("March 4, 2021", D(2021, 3, 4), "MMMM d, yyyy"),
    ("OCT 2017", D(2017, 10, 1), "MMM yyyy"),
    ("October 2017", D(2017, 10, 1), "MMMM yyyy"),
    ("2021-06", D(2021, 6, 1), "yyyy-MM"),
    ("2021", D(2021, 1, 1), "yyyy"),
    ("  2024-06-10 \t", D(2024, 6, 10), "yyyy-M-d"),
    (" 2024-06-10 ", D(2024, 6, 10), "yyyy-M-d"),
    ("May 2020", D(2020, 5, 1), "MMM yyyy"),
    ("2/30/2021", None, "unparsed"),
    ("13/13/2021", None, "unparsed"),
    ("3/4/21", None, "unparsed"),
    ("2021-001-01", None, "unparsed"),
    ("pending", None, "unparsed"),
    ("TBC", None, "unparsed"),
    ("—", None, "unparsed"),
    ("2021-03-04x10:11:12", None, "unparsed"),
    ("Sept 2020", None, "unparsed"),
    ("2021-02-29", None, "unparsed"),
    ("2020-02-29", D(2020, 2, 29), "yyyy-M-d"),
    ("", None, "unparsed"),
    (None, None, "null"),
]


def test_formats_in_order(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, raw string")
    parsed = with_report_date_format(with_report_date(df, "raw", "ts"), "raw", "fmt")
    got = {r["i"]: (r["ts"], r["fmt"]) for r in parsed.collect()}
    for i, (raw, ts, fmt) in enumerate(CASES):
        assert got[i] == (ts, fmt), raw


def test_column_form_agrees(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, raw string")
    rows = df.select("i", parse_report_date(F.col("raw")).alias("ts")).collect()
    for r in rows:
        assert r["ts"] == CASES[r["i"]][1]


def test_result_type_is_ntz(spark):
    df = spark.createDataFrame([("2021-01-01",)], "raw string")
    assert with_report_date(df, "raw", "ts").schema["ts"].dataType.simpleString() == "timestamp_ntz"
