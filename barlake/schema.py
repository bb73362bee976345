"""Fixed schemas of the bar data model."""

from pyspark.sql import types as T

# The five price columns, then the volume column, in canonical order.
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
VALUE_COLUMNS = PRICE_COLUMNS + ["volume"]
# Canonical bar columns in canonical order.
BAR_COLUMNS = ["date"] + VALUE_COLUMNS + ["ticker"]

BAR_SCHEMA = T.StructType(
    [T.StructField("date", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
    + [T.StructField("volume", T.LongType()), T.StructField("ticker", T.StringType())]
)

# Normalized feed bars: the canonical columns plus the winning landing offset.
FEED_BAR_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("seq", T.LongType())])

# Rows of the bar store: one row per (file_name, row_pos).
STORE_COLUMNS = ["file_name", "row_pos"] + BAR_COLUMNS
STORE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("row_pos", T.LongType())]
    + BAR_SCHEMA.fields
)

# The landed vendor feed: every value is text as the vendor sent it.
FEED_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in VALUE_COLUMNS]
)

STORE_FILE_SUFFIX = ".parquet"
