"""Jobs over all sources of bars at once: one complete history, and what to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import history
from barlake.operators.ingest import file_for, ticker_of_file
from barlake.operators.normalize import flatten_wide, parse_feed_rows
from barlake.plans.feed import NORMALIZE_BARS_SQL, NORMALIZE_WIDE_SQL
from barlake.plans.ingest import UPSERT_BARS_SQL
from barlake.schema import VALUE_COLUMNS
from barlake.sources.tables import read_feed, read_stored_bars, read_wide


def complete_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One daily history per ticker from feed, multi-symbol downloads and store, gaps filled in that order.

    The latest delivery of a day is the same whether or not deliveries were first reduced to one
    per time of day, so the sources are read as landed and reduced once.
    """
    downloads = flatten_wide(read_wide(spark, base_dir))
    carried = F.coalesce(*[F.col(c).cast("double") for c in VALUE_COLUMNS]).isNotNull()
    stored = read_stored_bars(spark, base_dir).withColumn("ticker", ticker_of_file())
    return history.combine_sources(
        [(parse_feed_rows(read_feed(spark, base_dir)), "seq"), (downloads.where(carried), "seq"), (stored, "row_pos")]
    )


def refetch_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar file, the ranges of trading days that neither the store nor the feed covers."""
    feed = parse_feed_rows(read_feed(spark, base_dir)).select(file_for("ticker").alias("file_name"), "date")
    return history.missed_ranges(read_stored_bars(spark, base_dir).select("file_name", "date").unionByName(feed))


# The same questions as plain SQL (DuckDB dialect), used by the tests as independent checks.

# complete_history: the latest bar of each source and day side by side, values from the first that has them.
COMPLETE_HISTORY_SQL = f"""
WITH rows AS (
  SELECT 1 AS src, ticker, date, seq AS o, open, high, low, close, adj_close, volume FROM ({NORMALIZE_BARS_SQL}) a
  UNION ALL
  SELECT 2, ticker, date, seq, open, high, low, close, adj_close, volume FROM ({NORMALIZE_WIDE_SQL}) b
  UNION ALL
  SELECT 3, regexp_replace(file_name, '\\.parquet$', ''), date, row_pos, open, high, low, close, adj_close, volume FROM stored_bars
), bars AS (
  SELECT * FROM (
    SELECT *, CAST(date AS DATE) AS day, row_number() OVER (PARTITION BY src, ticker, CAST(date AS DATE) ORDER BY o DESC) AS k
    FROM rows WHERE date IS NOT NULL) r
  WHERE k = 1
), cells AS (
  SELECT ticker, day, src, min(src) OVER (PARTITION BY ticker, day) AS own, name, i, v FROM (
    {" UNION ALL ".join(f"SELECT ticker, day, src, '{c}' AS name, {i} AS i, CAST({c} AS DOUBLE) AS v FROM bars" for i, c in enumerate(VALUE_COLUMNS))}) c
), found AS (
  SELECT ticker, day, name, i, own, min(src) AS src, arg_min(v, src) AS v
  FROM cells WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
), days AS (SELECT DISTINCT ticker, day FROM bars)
SELECT d.ticker, d.day AS date,
       {", ".join(f"max(v) FILTER (name = '{c}') AS {c}" for c in VALUE_COLUMNS)},
       coalesce(list(name ORDER BY i) FILTER (src > own), []) AS filled
FROM days d LEFT JOIN found f ON f.ticker = d.ticker AND f.day = d.day
GROUP BY d.ticker, d.day
"""

# refetch_ranges: every trading day of a file's span without a bar, grouped by the file's trading days before it.
REFETCH_RANGES_SQL = f"""
WITH b AS (SELECT DISTINCT file_name, CAST(date AS DATE) AS day FROM ({UPSERT_BARS_SQL}) u WHERE date IS NOT NULL),
s AS (SELECT file_name, min(day) AS lo, max(day) AS hi FROM b GROUP BY file_name),
t AS (
  SELECT c.day FROM (SELECT day, count(*) AS n FROM b GROUP BY day) c JOIN s ON c.day BETWEEN s.lo AND s.hi
  GROUP BY c.day, c.n HAVING 2 * c.n >= count(*)
), x AS (
  SELECT s.file_name, t.day, b.day IS NULL AS missed,
         count(b.day) OVER (PARTITION BY s.file_name ORDER BY t.day) AS own
  FROM s JOIN t ON t.day BETWEEN s.lo AND s.hi LEFT JOIN b ON b.file_name = s.file_name AND b.day = t.day
)
SELECT file_name, min(day) AS start_date, CAST(max(day) + 1 AS DATE) AS end_date, count(*) AS days
FROM x WHERE missed GROUP BY file_name, own
"""
