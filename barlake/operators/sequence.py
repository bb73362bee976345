"""Row-position operators over ordered series that stay distributed under skew.

A plain ``Window.partitionBy(ticker).orderBy(date)`` sends every row of a ticker to
one task, so one busy ticker (or the whole table, when there is no group) becomes
one task. These operators split each series into *buckets*: consecutive ranges
of the order that a monotone bucket expression (for example the month of the bar
date) assigns. Per-bucket windows do the bulk of the work. Positions add a small
table of bucket counts, which gives every bucket its offset within its series;
shifts add a window over the few rows whose neighbour may lie in another bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Bucket index given to rows whose order column is NULL; they sort after all others.
NULL_BUCKET = 1 << 62


def time_bucket(col, seconds: int) -> Column:
    """Monotone bucket of a TIMESTAMP_NTZ (or DATE) column in steps of ``seconds``; NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    secs = F.timestamp_diff("SECOND", _epoch_ntz(), c.cast("timestamp_ntz"))
    return F.coalesce(F.floor(secs / F.lit(seconds)).cast("long"), F.lit(NULL_BUCKET))


def number_bucket(col, width: int) -> Column:
    """Monotone bucket of a numeric order column in steps of ``width``; NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.floor(c / F.lit(width)).cast("long"), F.lit(NULL_BUCKET))


def _bucket_offsets(keyed: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows before each bucket within its series: a small (group, bucket) table."""
    counts = keyed.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*group_cols, "_b", "_bn", F.coalesce(F.sum("_bn").over(w), F.lit(0)).cast("long").alias("_off"))


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    pos_col: str = "_pos",
) -> DataFrame:
    """Add the 0-based position of every row within its group in ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a group. The result
    equals ``row_number() - 1`` over ``Window.partitionBy(group).orderBy(order)``
    without putting a whole group into one task.
    """
    group_cols = list(group_cols)
    keyed = df.withColumn("_b", bucket)
    offsets = _bucket_offsets(keyed, group_cols).drop("_bn")
    w = Window.partitionBy(*group_cols, "_b").orderBy(*order)
    numbered = keyed.withColumn("_i", F.row_number().over(w))
    out = numbered.join(offsets, [*group_cols, "_b"], "left")
    return out.withColumn(pos_col, (F.col("_off") + F.col("_i") - 1).cast("long")).drop("_b", "_i", "_off")


def shift_within(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column | None,
    order: Sequence[Column],
    value_cols: Sequence[str],
    h: int,
    prefix: str = "_next_",
) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` ``h`` rows later within the group (earlier if h < 0).

    Same result as ``F.lead(c, h)`` over ``Window.partitionBy(group).orderBy(order)``;
    rows without such a neighbour get NULL. Group columns must not be NULL.
    ``bucket`` must be non-decreasing in ``order`` within a group. Without one, buckets are
    ranges of equal size that Spark samples from the rows, so they stay even when most rows
    share a date; that takes a shuffle more.

    The input is read once. A first window shifts rows within their bucket. The rows within ``h``
    of a bucket's edges then form a short series of their own, in which those without a
    neighbour in their bucket are exactly as far from it as in the whole.
    """
    value_cols = list(value_cols)
    if h == 0:
        return df.select("*", *[F.col(c).alias(prefix + c) for c in value_cols])
    if bucket is None:
        keyed = df.repartitionByRange(*group_cols, *order).withColumn("_b", F.spark_partition_id())
    else:
        keyed = df.withColumn("_b", bucket)

    within = Window.partitionBy(*group_cols, "_b")
    placed = keyed.select(
        "*",
        F.row_number().over(within.orderBy(*order)).alias("_i"),
        F.count(F.lit(1)).over(within).alias("_n"),
        *[F.lead(c, h).over(within.orderBy(*order)).alias(prefix + c) for c in value_cols],
    )
    target = F.col("_i") + F.lit(h)
    inside = (target >= 1) & (target <= F.col("_n"))
    edge = (F.col("_i") <= abs(h)) | (F.col("_i") > F.col("_n") - abs(h))
    # Other rows keep their bucket here, so only edges of a group come together.
    placed = placed.withColumn("_e", F.when(~edge, F.col("_b")))
    edges = Window.partitionBy(*group_cols, "_e").orderBy("_b", "_i")
    shifted = [F.when(inside, F.col(prefix + c)).otherwise(F.lead(c, h).over(edges)).alias(prefix + c) for c in value_cols]
    return placed.select(*df.columns, *shifted)
