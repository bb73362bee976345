"""Quality metrics on a small made-up file, as stored and after repair."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from barlake.operators import quality
from barlake.schema import STORE_SCHEMA


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        # row_pos, date, open, high, low, close, adj_close, volume
        (0, datetime(2020, 1, 3), 0.0, 0.0, -1.0, -2.0, None, 0),
        (1, datetime(2020, 1, 6), 0.0, None, 1.0, 2.0, None, None),
        (2, datetime(2020, 1, 6), 0.0, 0.0, 1.0, 3.0, None, 0),
        (3, datetime(2020, 1, 2), 0.0, 0.0, 1.0, 2.0, None, 0),
        (4, datetime(2020, 1, 7), 0.0, 0.0, 1.0, math.nan, None, 0),
    ]
    full = [("Q.parquet", p, d, o, h, lo, c, a, v, "Q") for p, d, o, h, lo, c, a, v in rows]
    return spark.createDataFrame(full, STORE_SCHEMA)


def _metrics(df):
    [r] = quality.quality_metrics(df).collect()
    return r


def test_as_stored(stored):
    r = _metrics(stored)
    assert r["row_count"] == 5 and r["col_ok"] and r["na_any"]
    assert dict(r["na_breakdown"]) == {"open": 0, "high": 1, "low": 0, "close": 1, "adj_close": 5, "volume": 1}
    assert r["empty_columns"] == ["open", "adj_close", "volume"]
    assert r["duplicate_dates"] == 1
    assert r["sorted"] is False
    assert r["negative_prices"] == 2
    assert r["zero_volume_days"] == 5
    assert r["gaps_gt3_days"] == 1


def test_after_repair(stored):
    repaired = quality.repair_bars(stored)
    assert [r["row_pos"] for r in repaired.orderBy("row_pos").collect()] == [0, 1, 2, 3]
    r = _metrics(repaired)
    assert r["row_count"] == 4
    assert dict(r["na_breakdown"]) == {"open": 0, "high": 0, "low": 0, "close": 1, "adj_close": 4, "volume": 0}
    assert r["empty_columns"] == ["open", "high", "adj_close", "volume"]
    assert (r["duplicate_dates"], r["sorted"], r["negative_prices"], r["zero_volume_days"], r["gaps_gt3_days"]) == (
        0, True, 2, 4, 0,
    )
    # Repairing twice changes nothing.
    again = quality.repair_bars(repaired)
    # Compared as text, so NaN cells compare equal.
    assert sorted(str(tuple(r)) for r in again.collect()) == sorted(str(tuple(r)) for r in repaired.collect())
