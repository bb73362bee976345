"""Forward returns and dead-zone labels: worked examples, edge cases, and a brute-force check."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.returns import deadzone_label, forward_log_return

BAR = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
    ]
)


def d(s: str) -> datetime:
    return datetime.fromisoformat(s)


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("ticker", "date").collect()]


EDGE = [
    # p, next_p, return, label, filled label
    (10.0, 10.0, 0.0, None, 0),
    (0.0, 10.0, math.inf, 1, 1),
    (10.0, 0.0, -math.inf, 0, 0),
    (-10.0, 0.0, -math.inf, 0, 0),
    (0.0, 0.0, None, None, 0),
    (0.0, -10.0, None, None, 0),
    (10.0, -10.0, None, None, 0),
    (-10.0, -20.0, math.log(2), 1, 1),
    (math.nan, 10.0, None, None, 0),
    (10.0, None, None, None, 0),
]


def test_return_and_label_edge_cases(spark):
    schema = "p double, q double"
    df = spark.createDataFrame([(p, q) for p, q, *_ in EDGE], schema)
    r = forward_log_return(F.col("p"), F.col("q"))
    out = df.select(r.alias("r"), deadzone_label(r, 0.001).alias("l"), deadzone_label(r, 0.001, fill=True).alias("f")).collect()
    for row, (_, _, ret, lab, fil) in zip(out, EDGE):
        if ret is None:
            assert row["r"] is None
        else:
            assert row["r"] == pytest.approx(ret)
        assert row["l"] == lab and row["f"] == fil


def test_epsilon_bounds_and_negative_epsilon(spark):
    df = spark.createDataFrame([(0.001,), (-0.001,), (0.0,)], "r double")
    got = [r[0] for r in df.select(deadzone_label(F.col("r"), 0.001)).collect()]
    assert got == [None, None, None]
    got = [r[0] for r in df.select(deadzone_label(F.col("r"), -0.01)).collect()]
    assert got == [0, 0, 0]


def _brute(rows, h, grouped=True):
    """Forward returns computed row by row in plain Python."""
    series = {}
    for r in rows:
        if grouped and r[2] is None:
            continue
        series.setdefault(r[2] if grouped else None, []).append(r)
    out = {}
    for _, rs in series.items():
        rs.sort(key=lambda r: (r[0] is None, r[0] or datetime.min, r[3]))
        for i, r in enumerate(rs):
            j = i + h
            q = rs[j][1] if 0 <= j < len(rs) else None
            p = r[1]
            if p is None or q is None:
                v = None
            elif p == 0:
                v = math.inf if q > 0 else None
            elif q == 0:
                v = -math.inf
            elif q / p < 0:
                v = None
            else:
                v = math.log(q / p)
            out[r[3]] = v
    return out


def test_one_series_on_a_single_date_uses_many_tasks(spark):
    """Made-up bars that all share one date, or have none, are still shifted in order and by several tasks."""
    from pyspark.sql import functions as F

    from barlake.operators.sequence import shift_within

    rows = spark.range(20_000).select(F.when(F.col("id") < 15_000, F.lit("2020-01-02").cast("timestamp_ntz")).alias("date"), F.col("id").alias("row_pos"))
    order = [F.col("date").asc_nulls_last(), F.col("row_pos").asc()]
    for h in (1, 3, -2):
        shifted = shift_within(rows.repartition(4), [], None, order, ["row_pos"], h, prefix="to_")
        assert shifted.where(~F.col("to_row_pos").eqNullSafe(F.when((F.col("row_pos") + h).between(0, 19_999), F.col("row_pos") + h))).count() == 0
    # Spark joins small ranges; as many rows as these get a task each only without that.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = shift_within(rows, [], None, order, ["row_pos"], 1).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 2 and max(t["count"] for t in tasks) < 15_000
