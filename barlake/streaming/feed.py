"""Structured Streaming jobs over the landing vendor feed.

Feed files land in a folder; each job reads them as a stream with the feed's
all-text schema and keeps a result table current:

- current bars: one bar per (ticker, date), the highest ``seq`` winning whole,
  kept in a table with a part per ticker;
- bar store: the stored bars with every landed feed bar merged in, per
  (file_name, date), kept in a table with a part per file;
- quarantine: landed rows that cannot become sound bars, appended once per seq;
- label counts: per ticker, bars labelled up, down or neither, recomputed for the
  tickers each micro-batch touches.

Merges are "highest version wins" per key, so arrival order and batching do not
change the result and a replayed batch changes nothing. The tables replace whole
tickers or files in writes that count all at once, and the checkpoint folder that each
job is given tells which feed files are done, so a job may stop at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barlake.operators import feed_checks, labels, normalize
from barlake.operators.ingest import file_for
from barlake.schema import BAR_COLUMNS, FEED_BAR_SCHEMA, FEED_TEXT_SCHEMA, STORE_COLUMNS, VALUE_COLUMNS
from barlake.sources.versions import VersionedTable

# The merged store: bar columns per (file_name, date), which side won, and the
# version that won (row_pos of a stored row, seq of a feed bar).
STREAM_STORE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType())]
    + FEED_BAR_SCHEMA.fields[: len(BAR_COLUMNS)]
    + [T.StructField("from_feed", T.BooleanType()), T.StructField("version", T.LongType())]
)

LABEL_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("label", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("raw_date", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)


def read_feed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing feed as a stream of text rows (a folder or a glob of feed files)."""
    reader = spark.readStream.schema(FEED_TEXT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_path)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def merge_current_bars(existing: DataFrame, batch_bars: DataFrame) -> DataFrame:
    """Per (ticker, date), the bar with the highest seq among the table's and the batch's."""
    both = existing.select(*FEED_BAR_SCHEMA.fieldNames()).unionByName(batch_bars.select(*FEED_BAR_SCHEMA.fieldNames()))
    merged = normalize.latest_per_key(both, ["ticker", "date"], "seq", VALUE_COLUMNS)
    return merged.select(*FEED_BAR_SCHEMA.fieldNames())


def current_bars_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, FEED_BAR_SCHEMA, "ticker")


def label_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, LABEL_COUNTS_SCHEMA, "ticker")


def start_normalize_stream(
    spark: SparkSession,
    landing_path: str,
    bars_path: str,
    checkpoint: str,
    counts_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the current-bars table at ``bars_path`` updated as feed files land.

    With ``counts_path``, also keep per-ticker label counts (next-bar return of the
    adjusted close, dead zone 0.001) current for every ticker a batch touches.
    """
    bars = current_bars_table(spark, bars_path)
    counts = label_counts_table(spark, counts_path) if counts_path else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_bars = normalize.normalize_feed(batch)
        merged = merge_current_bars(bars.touched(batch_bars), batch_bars)
        merged_bars = bars.written(bars.replace(merged))
        if counts is not None:
            labelled = labels.make_labels(merged_bars, price_col="adj_close", horizon=1, epsilon=0.001, tie_cols=())
            per_ticker = labels.label_counts(labelled).select("ticker", "label", F.col("n").cast("long"))
            counts.replace(per_ticker)
            counts.drop_own_replaced()
        bars.drop_own_replaced()

    return _start(read_feed_stream(spark, landing_path, max_files_per_trigger), handle, checkpoint, available_now, "normalize_feed")


def stream_store_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, STREAM_STORE_SCHEMA, "file_name")


def initial_stream_store(stored: DataFrame) -> DataFrame:
    """The store before any feed bar: per (file_name, date) the stored row with the highest row_pos."""
    ranked = stored.select(*STORE_COLUMNS).withColumnRenamed("row_pos", "version")
    latest = normalize.latest_per_key(ranked, ["file_name", "date"], "version", VALUE_COLUMNS + ["ticker"])
    return latest.select(*BAR_COLUMNS, "file_name", F.lit(False).alias("from_feed"), "version")


def merge_into_stream_store(existing: DataFrame, batch_bars: DataFrame) -> DataFrame:
    """Per (file_name, date): a feed bar beats a stored row, and a higher version beats a lower one."""
    incoming = batch_bars.select(
        file_for("ticker").alias("file_name"), *BAR_COLUMNS, F.lit(True).alias("from_feed"), F.col("seq").alias("version")
    )
    both = existing.select(*STREAM_STORE_SCHEMA.fieldNames()).unionByName(incoming.select(*STREAM_STORE_SCHEMA.fieldNames()))
    rank = F.struct(F.col("from_feed").cast("int").alias("f"), F.col("version").alias("v"))
    best = F.max(F.struct(rank.alias("_r"), *[F.col(c) for c in VALUE_COLUMNS + ["ticker"]])).alias("_best")
    agg = both.groupBy("file_name", "date").agg(best)
    return agg.select(
        "file_name",
        "date",
        *[F.col("_best." + c).alias(c) for c in VALUE_COLUMNS + ["ticker"]],
        (F.col("_best._r.f") == 1).alias("from_feed"),
        F.col("_best._r.v").alias("version"),
    )


def start_upsert_stream(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint: str,
    initial_store: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Merge landing feed bars into the store at ``store_path``, replacing only the files touched.

    ``initial_store`` (store columns) seeds the table when it does not exist yet.
    """
    store = stream_store_table(spark, store_path)
    if initial_store is not None and not store.exists():
        store.replace(initial_stream_store(initial_store))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_bars = normalize.normalize_feed(batch).withColumn("file_name", file_for("ticker"))
        merged = merge_into_stream_store(store.touched(batch_bars.select("file_name")), batch_bars)
        store.replace(merged)
        store.drop_own_replaced()

    return _start(read_feed_stream(spark, landing_path, max_files_per_trigger), handle, checkpoint, available_now, "upsert_store")


def start_quarantine_stream(
    spark: SparkSession,
    landing_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append landed rows that cannot become sound bars, with reasons, once per seq.

    Rows equal in seq are copies, so only flagged rows are de-duplicated and the
    streaming state holds just the seqs already set aside. The Parquet file sink
    and the checkpoint make the appends exactly-once across restarts.
    """
    rows = normalize.parse_feed_rows(read_feed_stream(spark, landing_path, max_files_per_trigger), keep_raw_date=True)
    flagged = rows.withColumn("reasons", feed_checks.quarantine_reasons(rows)).where(F.size("reasons") > 0)
    out = flagged.select("seq", "ticker", "raw_date", "reasons").dropDuplicates(["seq"])
    writer = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("feed_quarantine")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(quarantine_path)
