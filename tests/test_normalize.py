"""Feed normalization: text parsing rules and the latest-landing rule."""

from __future__ import annotations

import random
from datetime import datetime

from barlake.operators import normalize
from barlake.schema import FEED_TEXT_SCHEMA


def _feed(spark, rows):
    """Made-up landed rows: (seq, symbol, date, close, volume); other prices left empty."""
    full = [(seq, sym, None, date, None, None, None, close, None, vol) for seq, sym, date, close, vol in rows]
    return spark.createDataFrame(full, FEED_TEXT_SCHEMA)


def test_latest_landing_wins_whole(spark):
    rows = [
        (1, "aapl", "2020-01-03", "11", "100"),
        (2, "aapl", "2020-01-02", "n/a", "1e3"),
        (3, " aapl ", "2020-01-03", "12", "200.0"),
        (4, "aapl", "junk", "13", "5"),
        (5, "aapl", "junk", "14", "x"),
        (3, " aapl ", "2020-01-03", "12", "200.0"),  # the same landing again
    ]
    random.Random(1).shuffle(rows)
    got = normalize.normalize_feed(_feed(spark, rows)).collect()
    by_date = {r["date"]: r for r in got}
    assert len(got) == 3
    assert {r["ticker"] for r in got} == {"AAPL"}
    d2, d3, dn = by_date[datetime(2020, 1, 2)], by_date[datetime(2020, 1, 3)], by_date[None]
    assert (d2["close"], d2["volume"], d2["seq"]) == (None, 1000, 2)
    assert (d3["close"], d3["volume"], d3["seq"]) == (12.0, 200, 3)
    assert (dn["close"], dn["volume"], dn["seq"]) == (14.0, None, 5)
    for r in got:
        assert r["open"] is None and r["adj_close"] is None


def test_text_rules(spark):
    rows = [
        (1, "a", "2020-01-02 23:30:00-05:00", "1.5e2", "1.5"),
        (2, "b", "2020-02-30", "NaN", "9223372036854775807"),
        (3, "c", "2020-01-02T10:11:12.5Z", "Infinity", "-7"),
        (4, "d", " ", "-.5", "9223372036854775808"),
        (5, "   ", "2020-01-02", "1", "1"),
    ]
    got = {r["ticker"]: r for r in normalize.normalize_feed(_feed(spark, rows)).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    assert got["A"]["date"] == datetime(2020, 1, 2, 23, 30) and got["A"]["close"] == 150.0
    assert got["A"]["volume"] is None
    assert got["B"]["date"] is None and got["B"]["close"] is None and got["B"]["volume"] == 9223372036854775807
    assert got["C"]["date"] == datetime(2020, 1, 2, 10, 11, 12, 500000) and got["C"]["close"] is None
    assert got["C"]["volume"] == -7
    assert got["D"]["date"] is None and got["D"]["close"] == -0.5 and got["D"]["volume"] is None
