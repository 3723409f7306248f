import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadstat.functions import bounded_rate, is_valid_period, parse_count, parse_panel_date, period_date


def test_period_validity_and_date(spark):
    values = ["201301", " 201312 ", "201313", "201200", "20131", "2013-01", "2013/05", " 2014", "TOTAL", None]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    out = df.select("p", is_valid_period("p").alias("ok"), period_date("p").alias("d")).collect()
    got = {r["p"]: (r["ok"], r["d"]) for r in out}
    assert got["201301"] == (True, dt.date(2013, 1, 1))
    assert got[" 201312 "] == (True, dt.date(2013, 12, 1))
    for bad in values[2:]:
        assert got[bad] == (False, None)


def test_parse_count_handles_separators_suffixes_and_na_tokens(spark):
    cases = {"1,108": 1108, " 1108 ": 1108, "1108.0": 1108, "12.00": 12, "0": 0, "12.5": None,
             "": None, " ": None, "NA": None, "#N/A": None, "NaN": None, "NULL": None, "#": None,
             "N/A": None, "n/a": None, "null": None, "-": None, "99999999999999999999": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_count("t").alias("v")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_bounded_rate_cases(spark):
    # numerator, denominator -> rate: zero denominator and out-of-range values are bounded
    df = spark.createDataFrame([(1, 4), (5, 0), (9, 3), (-1, 2), (None, 3), (3, None)], "a long, b long")
    got = [r[0] for r in df.select(bounded_rate("a", "b")).collect()]
    assert got == [0.25, 0.0, 1.0, 0.0, 0.0, 0.0]


def test_sanitize_handles_infinity_and_nan(spark):
    from roadstat.functions import sanitize_clip

    df = spark.createDataFrame([(float("inf"),), (float("nan"),), (0.5,), (-float("inf"),)], "x double")
    assert [r[0] for r in df.select(sanitize_clip("x")).collect()] == [0.0, 0.0, 0.5, 0.0]


@pytest.mark.parametrize("text,expected", [
    ("2013/1/1", dt.date(2013, 1, 1)), ("2013/01/01", dt.date(2013, 1, 1)), (" 2013/12/1 ", dt.date(2013, 12, 1)),
    ("2013-01-01", dt.date(2013, 1, 1)), ("2013/13/1", None), ("2013/2/30", None), ("2013-1-1", None),
    ("TOTAL", None), ("2013", None), (None, None)])
def test_panel_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_panel_date(F.col("t"))).first()[0] == expected
