"""Edge texts of dates, volumes and tickers, and store files whose names Spark escapes. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.functions.parse import clean_ticker, parse_bar_date, parse_volume_text


def parsed(spark, parse, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r.x for r in rows.select("i", parse(F.col("t")).alias("x")).orderBy("i").collect()]


def test_volumes_are_whole_as_written(spark):
    cases = {
        "5": 5, "5.0": 5, "1.23e6": 1230000, "1500e-2": 15, "0.000": 0, "-0": 0, "0e-9": 0, ".5e1": 5, "12.50e1": 125,
        "1e-30": None, "5.0000000000000000001": None, "0.5": None, "15e-2": None, "5\n": None, "1e30": None, "": None, "NaN": None, None: None,
    }
    assert parsed(spark, parse_volume_text, list(cases)) == list(cases.values())


def test_dates_take_any_fraction_and_no_trailing_newline(spark):
    texts = ["2020-01-02", "2020-01-02 10:11:12.1234567899", "2020-01-02T10:11:12.5Z", "2020-01-02\n", "2020-01-02 10:11:121", "2020-02-30"]
    day = dt.datetime(2020, 1, 2)
    clock = day.replace(hour=10, minute=11, second=12)
    assert parsed(spark, parse_bar_date, texts) == [day, clock.replace(microsecond=123456), clock.replace(microsecond=500000), None, None, None]


def test_tickers_lose_white_space_of_any_kind_only(spark):
    assert parsed(spark, clean_ticker, ["\t ab\u00a0", "\ufeffab", " \t"]) == ["AB", "\ufeffAB", None]
