"""Streaming jobs run to completion over the whole landed feed.

Each job starts its stream with an available-now trigger over the feed table,
waits until every landed file has been processed, and returns the table the
stream kept current. Output and checkpoint folders are fresh folders under the
shared work folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.plans.sinks import fresh_folder
from barlake.schema import BAR_COLUMNS, FEED_BAR_SCHEMA
from barlake.sources.tables import feed_landing_path, read_stored_bars
from barlake.streaming import feed as sfeed


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = fresh_folder(spark, job)
    return posixpath.join(root, "table"), posixpath.join(root, "checkpoint")


def stream_normalize_feed(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Current bars kept by the streaming normalizer after the whole feed has landed."""
    table, checkpoint = _folders(spark, "stream_current_bars")
    q = sfeed.start_normalize_stream(
        spark, feed_landing_path(base_dir), table, checkpoint,
        max_files_per_trigger=files_per_batch, available_now=True,
    )
    q.awaitTermination()
    return sfeed.current_bars_table(spark, table).read().select(*FEED_BAR_SCHEMA.fieldNames())


def stream_upsert_store(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The bar store after the whole feed has streamed into it."""
    table, checkpoint = _folders(spark, "stream_store")
    q = sfeed.start_upsert_stream(
        spark, feed_landing_path(base_dir), table, checkpoint, initial_store=read_stored_bars(spark, base_dir),
        max_files_per_trigger=files_per_batch, available_now=True,
    )
    q.awaitTermination()
    return sfeed.stream_store_table(spark, table).read().select("file_name", *BAR_COLUMNS, "from_feed")


def stream_feed_quarantine(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed rows set aside by the streaming quarantine after the whole feed has landed."""
    table, checkpoint = _folders(spark, "stream_quarantine")
    q = sfeed.start_quarantine_stream(
        spark, feed_landing_path(base_dir), table, checkpoint,
        max_files_per_trigger=files_per_batch, available_now=True,
    )
    q.awaitTermination()
    return spark.read.schema(sfeed.QUARANTINE_SCHEMA).parquet(table)


def stream_label_counts(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-ticker label counts kept by the stream after the whole feed has landed."""
    bars, checkpoint = _folders(spark, "stream_current_bars")
    counts = posixpath.join(posixpath.dirname(bars), "label_counts")
    q = sfeed.start_normalize_stream(
        spark, feed_landing_path(base_dir), bars, checkpoint, counts_path=counts,
        max_files_per_trigger=files_per_batch, available_now=True,
    )
    q.awaitTermination()
    return sfeed.label_counts_table(spark, counts).read().select("ticker", "label", F.col("n").cast("long"))
