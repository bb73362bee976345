"""Vendor feed to canonical bars.

The landed feed holds one row per bar as a fetch returned it, all values as text.
Normalization cleans the symbol, parses the date and the numbers, and keeps one
bar per (ticker, date): the whole row of the latest arrival. The de-duplication is
an aggregation on (ticker, date), so map-side partial aggregation collapses the
many intraday snapshots of a busy ticker before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.parse import (
    clean_ticker,
    nan_to_null,
    parse_bar_date,
    parse_price_text,
    parse_volume_text,
    whole_double_to_long,
)
from barlake.schema import BAR_COLUMNS, PRICE_COLUMNS, VALUE_COLUMNS


def parse_feed_rows(feed: DataFrame, keep_raw_date: bool = False) -> DataFrame:
    """Typed bar columns for every landed row (no row is dropped or merged).

    Output: seq, fetched_at, symbol, then the canonical bar columns, then ``raw_date``
    (the landed date text) when asked for. ``ticker`` is NULL for a blank symbol and
    ``date`` is NULL for text that is not a date.
    """
    raw = [F.col("date").alias("raw_date")] if keep_raw_date else []
    return feed.select(
        "seq",
        "fetched_at",
        "symbol",
        parse_bar_date("date").alias("date"),
        *[parse_price_text(c).alias(c) for c in PRICE_COLUMNS],
        parse_volume_text("volume").alias("volume"),
        clean_ticker("symbol").alias("ticker"),
        *raw,
    )


# Types whose aggregation buffers are fixed-width, so Spark can hash-aggregate them.
_FIXED_WIDTH = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)


def latest_per_key(rows: DataFrame, key_cols: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the whole row with the highest ``order_col``.

    NULL keys form one group each. Rows equal in ``order_col`` must be copies.
    When the order and value columns are all fixed-width, each value is taken with
    ``max_by`` on the order column, which Spark runs as a hash aggregation with a
    partial step before the shuffle. Otherwise the row is kept as
    ``max(struct(order, values...))``, a sort-based aggregation that also combines
    partially.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in [order_col, *value_cols]):
        agg = rows.groupBy(*key_cols).agg(
            F.max(order_col).alias(order_col), *[F.max_by(c, order_col).alias(c) for c in value_cols]
        )
        return agg.select(*key_cols, order_col, *value_cols)
    best = F.max(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in value_cols])).alias("_best")
    agg = rows.groupBy(*key_cols).agg(best)
    return agg.select(*key_cols, F.col("_best._o").alias(order_col), *[F.col("_best." + c).alias(c) for c in value_cols])


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Canonical bars from the text feed: one row per (ticker, date), latest ``seq`` wins whole.

    Rows with a blank ticker are dropped; NULL dates form one group per ticker.
    Output columns: date, open, high, low, close, adj_close, volume, ticker, seq.
    """
    return latest_bars(parse_feed_rows(feed).where(F.col("ticker").isNotNull()))


def latest_bars(rows: DataFrame) -> DataFrame:
    """The latest delivery of each bar among parsed feed rows; columns as ``normalize_feed``."""
    return latest_per_key(rows, ["ticker", "date"], "seq", VALUE_COLUMNS).select(*BAR_COLUMNS, "seq")


def flatten_wide(wide: DataFrame, members: list[str] | None = None) -> DataFrame:
    """Long rows from multi-symbol downloads: one row per download row and symbol.

    Each value column is a struct with one member per symbol; the ticker is the member
    name upper-cased. A NULL struct, a NULL member or NaN gives NULL; volume is kept
    only when whole and within BIGINT range. Every row is emitted, even with no values.
    Output: seq, ticker, fetched_at, date, open, high, low, close, adj_close, volume.
    """
    if members is None:
        members = [f.name for f in wide.schema["close"].dataType.fields]
    per_symbol = F.array(
        *[
            F.struct(
                F.lit(m.upper()).alias("ticker"),
                *[nan_to_null(F.col(c).getField(m)).alias(c) for c in VALUE_COLUMNS],
            )
            for m in members
        ]
    )
    long = wide.select("seq", "fetched_at", parse_bar_date("date").alias("date"), F.inline(per_symbol))
    return long.select(
        "seq",
        "ticker",
        "fetched_at",
        "date",
        *PRICE_COLUMNS,
        whole_double_to_long(F.col("volume")).alias("volume"),
    )


def normalize_wide(wide: DataFrame, members: list[str] | None = None) -> DataFrame:
    """Canonical bars from multi-symbol downloads.

    Rows of a symbol absent from a download (all six values NULL) are dropped; then per
    (ticker, date) the download with the highest ``seq`` wins whole, NULL dates forming
    one group. Output columns as ``normalize_feed``.
    """
    cond = F.lit(False)
    for c in VALUE_COLUMNS:
        cond = cond | F.col(c).isNotNull()
    rows = flatten_wide(wide, members).where(cond)
    latest = latest_per_key(rows, ["ticker", "date"], "seq", VALUE_COLUMNS)
    return latest.select(*BAR_COLUMNS, "seq")
