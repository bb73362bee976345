"""Table readers.

Every reader takes the folder holding the tables as an argument; nothing here
names a data location of its own. Reads use explicit schemas where the bar
model fixes one, so partition inference or a stray file cannot change a type.
"""

from __future__ import annotations

import posixpath
import re
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.schema import FEED_TEXT_SCHEMA, STORE_COLUMNS, STORE_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the folder by its own Parquet schema."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed vendor feed with its all-text schema, as landed."""
    return spark.read.schema(FEED_TEXT_SCHEMA).parquet(table_path(base_dir, "vendor_bars"))


def read_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-symbol downloads: one struct member per symbol in each value column."""
    return read_table(spark, base_dir, "vendor_wide")


def read_stored_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the bar store with the fixed store schema."""
    df = spark.read.schema(STORE_SCHEMA).parquet(table_path(base_dir, "stored_bars"))
    return df.select(*STORE_COLUMNS)


def literal_path(path: str) -> str:
    """A path for a reader to take as it is, not as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decoded_path(path: Column) -> Column:
    """A path or name from ``_metadata`` as written; there it is percent-encoded, but for plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder of its own; a cluster must name one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder")
    d = tempfile.mkdtemp(prefix="barlake-work-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def feed_landing_path(base_dir: str) -> str:
    """A path the file stream source can watch for the feed table of ``base_dir``.

    The stream source wants a folder or a glob; the bracket makes the table's own
    name a glob that matches it whether it is one file or a folder of files.
    """
    return posixpath.join(base_dir, "vendor_bars.parque[t]")
