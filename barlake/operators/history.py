"""One history from several sources of bars, and the days missing from it.

A source is a DataFrame of bars with a number that says which of several rows for one
day is the latest. Both operators first reduce rows to one per series and day, so what
follows is bounded by the calendar, however often a bar was delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.parse import nan_to_null
from barlake.schema import PRICE_COLUMNS, VALUE_COLUMNS


def combine_sources(sources: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """One bar per ticker and day, each value from the first source whose bar of that day has it.

    ``sources`` holds (bars, order column) in order of preference. Of a source's rows for one ticker
    and day, that with the highest order value is its bar, whole; rows equal in it must be copies.
    NULL and NaN count as missing. Rows without a ticker or date are left out. ``filled`` names the
    values that come from a later source than the first with a bar for that day.

    All sources are reduced in one aggregation, which combines before the shuffle.
    """
    rows = None
    for i, (bars, order) in enumerate(sources):
        values = F.struct(
            F.col(order).cast("long").alias("_order"), *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], F.col("volume").cast("long").alias("volume")
        )
        part = bars.select("ticker", F.to_date("date").alias("date"), F.lit(i).alias("_source"), values.alias("_bar"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())

    names = [f"_bar{i}" for i in range(len(sources))]
    latest = [F.max(F.when(F.col("_source") == i, F.col("_bar"))).alias(name) for i, name in enumerate(names)]
    days = rows.groupBy("ticker", "date").agg(*latest)

    def first(has: list[Column]) -> Column:
        return F.coalesce(*[F.when(h, F.lit(i)) for i, h in enumerate(has)])

    own = first([F.col(name).isNotNull() for name in names])
    later = [F.when(first([F.col(name)[c].isNotNull() for name in names]) > own, F.lit(c)) for c in VALUE_COLUMNS]
    values = [F.coalesce(*[F.col(name)[c] for name in names]).alias(c) for c in VALUE_COLUMNS]
    return days.select("ticker", "date", *values, F.array_compact(F.array(*later)).alias("filled"))


def missed_ranges(bars: DataFrame, key: str = "file_name") -> DataFrame:
    """Ranges of trading days on which a series has no bar, between its first and last day.

    A trading day is one on which at least half of the series whose span contains it have a bar.
    Missed days form one range unless the series has a bar on a trading day between them.
    Rows without a date count for nothing. Output: ``key``, start_date, end_date (exclusive), days.

    Trading days are numbered, so the days missed between two bars follow from their numbers and no
    series is joined with the calendar. Windows run over the days of the calendar, or of one series.
    """
    days = bars.select(key, F.to_date("date").alias("day")).where(F.col("day").isNotNull() & F.col(key).isNotNull()).distinct()
    spans = days.groupBy(key).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # Series in span on a day: those begun so far less those that ended before.
    edges = spans.select(F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("step")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("step")))).alias("e"))
    counts = days.select("day", F.lit(1).alias("bars"), F.lit(0).alias("step")).unionByName(edges.select("e.day", F.lit(0).alias("bars"), "e.step"))
    calendar = counts.groupBy("day").agg(F.sum("bars").alias("bars"), F.sum("step").alias("step"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trading = (F.col("bars") > 0) & (2 * F.col("bars") >= F.sum("step").over(so_far))
    calendar = calendar.withColumn("trading", trading.cast("int")).withColumn("number", F.sum("trading").over(so_far))
    calendar = calendar.where(F.col("bars") > 0).select("day", "trading", "number")

    series = Window.partitionBy(key).orderBy("day")
    placed = days.join(calendar, "day").select(key, "day", "trading", "number", F.lag("day").over(series).alias("_before"), F.lead("day").over(series).alias("_after"))
    # A series' first and last day bound its span even if they aren't trading days.
    bounds = placed.where((F.col("trading") == 1) | F.col("_before").isNull() | F.col("_after").isNull())
    gaps = bounds.select(key, (F.lag("number").over(series) + 1).alias("_from"), (F.col("number") - F.col("trading")).alias("_to"))
    gaps = gaps.where(F.col("_to") >= F.col("_from"))
    numbered = calendar.where(F.col("trading") == 1)
    starts = numbered.select(F.col("number").alias("_from"), F.col("day").alias("start_date"))
    ends = numbered.select(F.col("number").alias("_to"), F.date_add("day", 1).alias("end_date"))
    missed = gaps.join(starts, "_from").join(ends, "_to")
    return missed.select(key, "start_date", "end_date", (F.col("_to") - F.col("_from") + 1).cast("long").alias("days"))
