"""Checks over the landed vendor feed.

These jobs read the feed's typed rows (``parse_feed_rows``) and aggregate per
(ticker, date) or per ticker. Every aggregation is algebraic or a distinct count,
so Spark combines map-side before the shuffle; a busy ticker such as an index fund
with most of the intraday snapshots therefore never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.parse import utc_date
from barlake.operators.normalize import parse_feed_rows
from barlake.schema import PRICE_COLUMNS, VALUE_COLUMNS

QUARANTINE_REASONS = ["no_ticker", "bad_date", "negative_price", "no_values"]


def distinct_landings(feed: DataFrame) -> DataFrame:
    """Typed feed rows with exact repeated landings (equal ``seq``) counted once."""
    return parse_feed_rows(feed).dropDuplicates(["seq"])


def quarantine_reasons(rows: DataFrame) -> Column:
    """Reasons a typed feed row cannot become a sound bar, in fixed order; empty when sound."""
    no_values = F.lit(True)
    for c in VALUE_COLUMNS:
        no_values = no_values & F.col(c).isNull()
    negative = F.lit(False)
    for c in PRICE_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return F.array_compact(
        F.array(
            F.when(F.col("ticker").isNull(), F.lit("no_ticker")),
            F.when(F.col("date").isNull(), F.lit("bad_date")),
            F.when(negative, F.lit("negative_price")),
            F.when(no_values, F.lit("no_values")),
        )
    )


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Landed rows that cannot become sound bars, one per distinct ``seq``, with reasons.

    Output: seq, ticker (cleaned; NULL when blank), raw_date (date text as landed), reasons.
    """
    rows = parse_feed_rows(feed, keep_raw_date=True).dropDuplicates(["seq"])
    flagged = rows.withColumn("reasons", quarantine_reasons(rows)).where(F.size("reasons") > 0)
    return flagged.select("seq", "ticker", "raw_date", "reasons")


def feed_revisions(feed: DataFrame) -> DataFrame:
    """Bars delivered with at least two distinct value tuples, with first and last delivery."""
    rows = distinct_landings(feed).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    # Each version of a bar becomes one row first. Two distinct counts side by side would shuffle every row three times over.
    versions = rows.groupBy("ticker", "date", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("seq", "close")).alias("_first"),
        F.max(F.struct("seq", "close")).alias("_last"),
    )
    agg = versions.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("deliveries").alias("deliveries"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        (F.min("adj_close") != F.max("adj_close")).alias("_restated"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "ticker",
        "date",
        F.col("versions").cast("long"),
        F.col("deliveries").cast("long"),
        F.col("_first.seq").alias("first_seq"),
        F.col("_last.seq").alias("last_seq"),
        F.col("_first.close").alias("first_close"),
        F.col("_last.close").alias("last_close"),
        F.coalesce("_restated", F.lit(False)).alias("adj_restated"),
    )


def late_arrivals(feed: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per ticker: deliveries, those a week or more after their bar date, and the worst lag."""
    rows = distinct_landings(feed).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    lag = F.datediff(utc_date("fetched_at"), F.col("date").cast("date"))
    agg = rows.withColumn("_lag", lag).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("_lag") >= lag_days).alias("late"),
        F.max("_lag").alias("max_lag_days"),
        F.min("date").alias("first_bar"),
        F.max("date").alias("last_bar"),
    )
    return agg.select(
        "ticker",
        F.col("deliveries").cast("long"),
        F.col("late").cast("long"),
        F.col("max_lag_days").cast("long"),
        "first_bar",
        "last_bar",
    )


def approx_distinct_dates(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ticker: exact distinct deliveries and a HyperLogLog++ estimate of distinct dates.

    Deliveries and dates are made distinct together, as rows that hold one or the other. So
    there is one sketch for each ticker, not one for each delivery, and a ticker with a huge
    share of the feed is combined map-side. ``rsd`` is the sketch's relative standard deviation.
    """
    rows = parse_feed_rows(feed).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    delivery = F.struct("seq", F.lit(None).cast("timestamp_ntz").alias("date"))
    day = F.struct(F.lit(None).cast("long").alias("seq"), "date")
    agg = rows.select("ticker", F.inline(F.array(delivery, day))).distinct().groupBy("ticker").agg(
        F.count("seq").alias("deliveries"),
        F.approx_count_distinct("date", rsd).alias("approx_dates"),
    )
    return agg.select("ticker", F.col("deliveries").cast("long"), F.col("approx_dates").cast("double"))


def differs(a: Column, b: Column, rel_tol: float = 0.001) -> Column:
    """True when exactly one side is missing, or both present and relatively apart by more than ``rel_tol``.

    Missing means NULL or NaN.
    """
    a = F.nanvl(a.cast("double"), F.lit(None).cast("double"))
    b = F.nanvl(b.cast("double"), F.lit(None).cast("double"))
    one_missing = a.isNull() != b.isNull()
    apart = F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    return one_missing | F.coalesce(apart, F.lit(False))


def differing_columns(left_prefix: str, right_prefix: str, rel_tol: float = 0.001) -> Column:
    """Names of the value columns whose two sides differ, in canonical order."""
    return F.array_compact(
        F.array(
            *[
                F.when(differs(F.col(left_prefix + c), F.col(right_prefix + c), rel_tol), F.lit(c))
                for c in VALUE_COLUMNS
            ]
        )
    )


def _prefixed(df: DataFrame, keys: list[str], prefix: str, extra: list[str] = ()) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(prefix + c) for c in VALUE_COLUMNS + list(extra)])


def store_feed_drift(stored: DataFrame, feed_bars: DataFrame, rel_tol: float = 0.001) -> DataFrame:
    """Stored bars whose values no longer match the feed's latest bar for the same ticker and date.

    Per stored file and date the highest ``row_pos`` stands; the file's ticker comes
    from its name. Output: file_name, date, differing columns, both closes.
    """
    from barlake.operators.quality import dedup_keep_last, name_ticker

    standing = dedup_keep_last(stored.where(F.col("date").isNotNull())).withColumn("_t", name_ticker())
    s = standing.select("file_name", F.col("_t").alias("ticker"), "date", *[F.col(c).alias("s_" + c) for c in VALUE_COLUMNS])
    f = _prefixed(feed_bars.where(F.col("date").isNotNull()), ["ticker", "date"], "f_")
    joined = s.join(f, ["ticker", "date"], "inner")
    out = joined.select(
        "file_name",
        "date",
        differing_columns("s_", "f_", rel_tol).alias("differing"),
        F.col("s_close").alias("stored_close"),
        F.col("f_close").alias("feed_close"),
    )
    return out.where(F.size("differing") > 0)


def vendor_source_agreement(long_bars: DataFrame, wide_bars: DataFrame, rel_tol: float = 0.001) -> DataFrame:
    """Bars present in both vendor landings whose latest values disagree."""
    a = _prefixed(long_bars.where(F.col("date").isNotNull()), ["ticker", "date"], "l_", ["seq"])
    b = _prefixed(wide_bars.where(F.col("date").isNotNull()), ["ticker", "date"], "w_", ["seq"])
    joined = a.join(b, ["ticker", "date"], "inner")
    out = joined.select(
        "ticker",
        "date",
        differing_columns("l_", "w_", rel_tol).alias("differing"),
        F.col("l_close").alias("long_close"),
        F.col("w_close").alias("wide_close"),
        F.col("l_seq").alias("long_seq"),
        F.col("w_seq").alias("wide_seq"),
    )
    return out.where(F.size("differing") > 0)
