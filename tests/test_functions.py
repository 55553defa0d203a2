"""Column helpers: date keys, text dates, blanks, ordered rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderflow.functions import (
    Rule,
    blank_to_null,
    day_of,
    first_match,
    first_match_number,
    iso_date_lenient,
    iso_date_strict,
    key_to_date,
    not_equal_keep_null,
)


def test_key_to_date_decodes_and_rejects(spark):
    df = spark.createDataFrame(
        [(20220105,), (0,), (None,), (20220230,), (2022011,), (120220101,), (-20220105,)], "k int")
    got = [r.d for r in df.select(key_to_date("k").alias("d")).collect()]
    assert got == [dt.date(2022, 1, 5), None, None, None, None, None, None]


def test_iso_date_lenient_and_strict(spark):
    values = ["2022-01-05", "", None, "TBD", "n/a", "31/12/2022", "2022-1-5", " 2022-01-05",
              "2022-02-30"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    lenient = [r.d for r in df.select(iso_date_lenient("s").alias("d")).collect()]
    assert lenient == [dt.date(2022, 1, 5)] + [None] * 8
    ok = spark.createDataFrame([("2022-01-05",), ("",), (None,)], "s string")
    strict = [r.d for r in ok.select(iso_date_strict("s", "s").alias("d")).collect()]
    assert strict == [dt.date(2022, 1, 5), None, None]
    bad = spark.createDataFrame([("TBD",)], "s string")
    with pytest.raises(Exception, match="not an ISO date"):
        bad.select(iso_date_strict("s", "s")).collect()


def test_day_of_is_utc_day(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 3, 1, 23, 30),), (None,)], "t timestamp")
    got = [r.d for r in df.select(day_of("t").alias("d")).collect()]
    assert got == [dt.date(2022, 3, 1), None]


def test_blank_to_null_keeps_other_text(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("abc",), ("TBD",)], "s string")
    assert [r.s for r in df.select(blank_to_null("s").alias("s")).collect()] == [
        None, " ", None, "abc", "TBD"]


def test_not_equal_keep_null(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    assert [r.s for r in df.where(not_equal_keep_null("s", "a")).collect()] == ["b", None]


def test_first_match_null_condition_falls_through(spark):
    df = spark.createDataFrame([(None, 1), (5, 1), (0, None)], "x int, y int")
    rules = [Rule(1, F.col("x") > 3, "big"), Rule(2, F.col("y") == 1, "y-one")]
    out = df.select(first_match(rules).alias("label"), first_match_number(rules).alias("n"))
    assert [(r.label, r.n) for r in out.collect()] == [("y-one", 2), ("big", 1), (None, None)]
