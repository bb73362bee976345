"""Checks over a small made-up feed."""

from __future__ import annotations

import re

from barlake.operators.feed_checks import approx_distinct_dates, feed_revisions
from barlake.schema import FEED_TEXT_SCHEMA


def test_distinct_dates_need_one_sketch_for_each_ticker(spark):
    # Three days, each delivered twice; one delivery landed twice, and two rows are no bars.
    landed = [(1, "a", 1), (2, " A", 1), (3, "A", 2), (4, "A", 2), (5, "A", 3), (6, "A", 3), (6, "A", 3), (7, "B", 1), (8, " ", 1)]
    rows = [(seq, symbol, None, f"2020-01-{day:02d}", *["1"] * 6) for seq, symbol, day in landed] + [(9, "B", None, "never", *["1"] * 6)]
    found = approx_distinct_dates(spark.createDataFrame(rows, FEED_TEXT_SCHEMA))
    assert sorted(map(tuple, found.collect())) == [("A", 6, 3.0), ("B", 1, 1.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    sketched = re.findall(r"Aggregate\(keys=\[([^\]]*)\], functions=\[[^\]]*approx_count_distinct", plan)
    assert sketched and all("," not in keys for keys in sketched)


def test_revisions_are_counted_without_copies_of_each_row(spark):
    # seq, symbol, day, close, adjusted close, volume
    landed = [
        (1, "a", 1, "5", "5", "1"), (2, " A", 1, "6", "5", "1"), (2, " A", 1, "6", "5", "1"), (3, "A", 1, "5", "5", "1"),  # a delivery landed twice
        (4, "A", 2, None, "7", None), (5, "A", 2, "1", None, None), (6, "A", 2, "-0", "8", "x"),  # missing values and a restated close
        (7, "A", 3, None, None, None), (8, "A", 3, "?", "", None),  # never a value
        (9, "B", 1, "0", "-0", "1"), (10, "B", 1, "-0", "0", "1"),  # zeros are equal whatever their sign
        (11, "B", 2, "3", "3", "1"), (12, "B", None, "1", "1", "1"), (13, "B", None, "2", "2", "2"), (14, " ", 1, "1", "1", "1"), (15, None, 1, "2", "1", "1"),
    ]
    rows = [(seq, symbol, None, day and f"2020-01-{day:02d}", "1", "1", "1", *values) for seq, symbol, day, *values in landed]
    found = feed_revisions(spark.createDataFrame(rows, FEED_TEXT_SCHEMA))
    got = sorted((r.ticker, r.date.day, *r[2:]) for r in found.collect())
    assert got == [("A", 1, 2, 3, 1, 3, 5.0, 5.0, False), ("A", 2, 3, 3, 4, 6, None, 0.0, True)]
    assert str(got[1][-2]) == "-0.0"
    assert found.dtypes[2:] == [("versions", "bigint"), ("deliveries", "bigint"), ("first_seq", "bigint"), ("last_seq", "bigint"), ("first_close", "double"), ("last_close", "double"), ("adj_restated", "boolean")]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
