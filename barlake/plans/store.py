"""Jobs over the bar store: quality metrics, repairs and store listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import quality
from barlake.sources.tables import read_stored_bars, read_table


def store_compaction_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bar file, the data files that merges left in its folder, and whether to write them as one."""
    parts = read_table(spark, base_dir, "store_parts")
    # A data file lies directly in a bar file's folder; hidden files, markers and unfinished parts don't count.
    data = parts.where(F.col("path").rlike(r"^(?![._])[^/]*\.parquet/(?![._])[^/]*\.parquet\z"))
    sizes = data.groupBy(F.split("path", "/")[0].alias("file_name")).agg(F.count(F.lit(1)).alias("parts"), F.sum("size_bytes").alias("bytes"))
    return sizes.withColumn("compact", F.col("parts") > 1)


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten data-quality metrics for every listed bar file, on its rows as stored."""
    return quality.quality_report(read_stored_bars(spark, base_dir), read_table(spark, base_dir, "store_files"))


def repair_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored file repaired: one row per date, last written kept, in date order."""
    return quality.repair_bars(read_stored_bars(spark, base_dir))


def dedup_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate dates dropped within each file, keeping the row written last, positions unchanged."""
    return quality.dedup_keep_last(read_stored_bars(spark, base_dir))


def gap_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gap of four days or more between neighbouring stored rows of a file."""
    return quality.gap_list(read_stored_bars(spark, base_dir))


def duplicate_dates_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each date held more than once within a file, with copies and disagreement."""
    return quality.duplicate_dates_detail(read_stored_bars(spark, base_dir))


def unsorted_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows that break ascending date order within their file."""
    return quality.unsorted_rows(read_stored_bars(spark, base_dir))


def negative_price_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored price cell below zero."""
    return quality.negative_price_cells(read_stored_bars(spark, base_dir))


def store_quality_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary line: how many bar files show each kind of quality problem."""
    return quality.quality_rollup(quality_report(spark, base_dir))


def file_ticker_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored files whose ticker column disagrees with the file's name."""
    return quality.file_ticker_mismatch(read_stored_bars(spark, base_dir))


def store_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed bar file: rows, distinct dates, date range, size and writer."""
    return quality.store_inventory(read_stored_bars(spark, base_dir), read_table(spark, base_dir, "store_files"))


# The same questions as plain SQL (DuckDB dialect) for the store jobs, used by the tests as independent checks.

# dedup_keep_last: per file and date (NULL dates together) the row with the highest row_pos.
DEDUP_KEEP_LAST_SQL = """
SELECT file_name, row_pos, date, open, high, low, close, adj_close, volume, ticker
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, date ORDER BY row_pos DESC) AS k FROM stored_bars) t
WHERE k = 1
"""

# repair_bars: the kept rows renumbered from 0 by date, NULL date last.
REPAIR_BARS_SQL = f"""
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY date ASC NULLS LAST) - 1 AS BIGINT) AS row_pos,
       date, open, high, low, close, adj_close, volume, ticker
FROM ({DEDUP_KEEP_LAST_SQL}) kept
"""

# gap_list: neighbouring rows of a file at least 96 hours apart, both dated.
GAP_LIST_SQL = """
WITH s AS (
  SELECT file_name, row_pos, date, lag(date) OVER (PARTITION BY file_name ORDER BY row_pos) AS prev_date
  FROM stored_bars
)
SELECT file_name, row_pos, prev_date, date,
       CAST(floor((epoch(date) - epoch(prev_date)) / 86400) AS BIGINT) AS gap_days
FROM s
WHERE prev_date IS NOT NULL AND date IS NOT NULL AND epoch(date) - epoch(prev_date) >= 96 * 3600
"""

# unsorted_rows: NULL dates, and dates below a dated predecessor.
UNSORTED_ROWS_SQL = """
WITH s AS (
  SELECT file_name, row_pos, date, lag(date) OVER (PARTITION BY file_name ORDER BY row_pos) AS prev_date
  FROM stored_bars
)
SELECT file_name, row_pos, date, prev_date,
       CASE WHEN date IS NULL THEN 'null_date' ELSE 'backward' END AS reason
FROM s
WHERE date IS NULL OR (prev_date IS NOT NULL AND date < prev_date)
"""

# duplicate_dates_detail: dates held twice or more in a file, with copies and disagreement.
DUPLICATE_DATES_DETAIL_SQL = """
SELECT file_name, date, count(*) AS copies, min(row_pos) AS first_row_pos, max(row_pos) AS last_row_pos,
       count(DISTINCT (open, high, low, close, adj_close, volume, ticker)) > 1 AS differ
FROM stored_bars
GROUP BY file_name, date
HAVING count(*) > 1
"""

# negative_price_cells: every price cell below zero.
NEGATIVE_PRICE_CELLS_SQL = """
SELECT file_name, row_pos, "column", value, date FROM (
  SELECT file_name, row_pos, date, 'open' AS "column", open AS value FROM stored_bars
  UNION ALL SELECT file_name, row_pos, date, 'high', high FROM stored_bars
  UNION ALL SELECT file_name, row_pos, date, 'low', low FROM stored_bars
  UNION ALL SELECT file_name, row_pos, date, 'close', close FROM stored_bars
  UNION ALL SELECT file_name, row_pos, date, 'adj_close', adj_close FROM stored_bars
) c
WHERE value < 0 AND NOT isnan(value)
"""

# file_ticker_mismatch: files whose ticker column disagrees with the ticker in the name.
FILE_TICKER_MISMATCH_SQL = """
WITH s AS (
  SELECT *, regexp_replace(file_name, '\\.parquet$', '') AS name_ticker FROM stored_bars
)
SELECT file_name, name_ticker,
       count(*) FILTER (WHERE ticker IS NULL OR ticker <> name_ticker) AS mismatched,
       count(*) AS rows,
       coalesce(list_sort(list_distinct(list(ticker) FILTER (WHERE ticker IS NOT NULL AND ticker <> name_ticker))), []) AS "values"
FROM s
GROUP BY file_name, name_ticker
HAVING count(*) FILTER (WHERE ticker IS NULL OR ticker <> name_ticker) > 0
"""

# store_inventory: per listed bar file, rows, distinct dates, date range and listing facts.
STORE_INVENTORY_SQL = """
SELECT f.file_name, coalesce(b.n, 0) AS rows, coalesce(b.d, 0) AS distinct_dates, b.first_date, b.last_date,
       f.size_bytes, f.modified_at, f.writer
FROM store_files f
LEFT JOIN (SELECT file_name, count(*) AS n, count(DISTINCT date) AS d, min(date) AS first_date, max(date) AS last_date
           FROM stored_bars GROUP BY file_name) b ON b.file_name = f.file_name
WHERE f.file_name LIKE '%.parquet'
"""

# Per-file metric counts over a relation of store rows (``{rows}``), in stored order.
FILE_METRICS_SQL_TEMPLATE = """
SELECT file_name, count(*) AS row_count,
       count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS na_open,
       count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS na_high,
       count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS na_low,
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS na_close,
       count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS na_adj_close,
       count(*) FILTER (WHERE volume IS NULL) AS na_volume,
       count(*) FILTER (WHERE open = 0) AS zero_open,
       count(*) FILTER (WHERE high = 0) AS zero_high,
       count(*) FILTER (WHERE low = 0) AS zero_low,
       count(*) FILTER (WHERE close = 0) AS zero_close,
       count(*) FILTER (WHERE adj_close = 0) AS zero_adj_close,
       count(*) FILTER (WHERE volume <> 0) AS nonzero_volume,
       count(*) - count(DISTINCT date) - CASE WHEN count(*) FILTER (WHERE date IS NULL) > 0 THEN 1 ELSE 0 END
         AS duplicate_dates,
       count(*) FILTER (WHERE date IS NULL OR (prev_date IS NOT NULL AND date < prev_date)) = 0 AS sorted,
       count(*) FILTER (WHERE open < 0) + count(*) FILTER (WHERE high < 0) + count(*) FILTER (WHERE low < 0)
         + count(*) FILTER (WHERE close < 0) + count(*) FILTER (WHERE adj_close < 0) AS negative_prices,
       count(*) FILTER (WHERE volume IS NULL OR volume = 0) AS zero_volume_days,
       count(*) FILTER (WHERE prev_date IS NOT NULL AND date IS NOT NULL
                        AND epoch(date) - epoch(prev_date) >= 96 * 3600) AS gaps_gt3_days
FROM (SELECT *, lag(date) OVER (PARTITION BY file_name ORDER BY row_pos) AS prev_date FROM ({rows}) r) s
GROUP BY file_name
"""

# Report rows for the names in ``{names}`` (with file_name) joined to metrics ``{metrics}`` on
# ``{on}``; ``{guard}`` says when a row gets metrics at all, ``{lead}`` its leading columns.
REPORT_SQL_TEMPLATE = """
WITH z AS (
  SELECT nm.*, coalesce(m.row_count, 0) AS n,
         coalesce(m.na_open, 0) AS v_open, coalesce(m.na_high, 0) AS v_high, coalesce(m.na_low, 0) AS v_low,
         coalesce(m.na_close, 0) AS v_close, coalesce(m.na_adj_close, 0) AS v_adj_close,
         coalesce(m.na_volume, 0) AS v_volume,
         m.zero_open, m.zero_high, m.zero_low, m.zero_close, m.zero_adj_close, m.nonzero_volume,
         m.duplicate_dates, m.sorted, m.negative_prices, m.zero_volume_days, m.gaps_gt3_days
  FROM ({names}) nm LEFT JOIN ({metrics}) m ON {on}
)
SELECT {lead},
       CASE WHEN {guard} THEN CAST(n AS BIGINT) END AS row_count,
       CASE WHEN {guard} THEN true END AS col_ok,
       CASE WHEN {guard} THEN v_open + v_high + v_low + v_close + v_adj_close + v_volume > 0 END AS na_any,
       CASE WHEN {guard} THEN MAP {{'open': v_open, 'high': v_high, 'low': v_low, 'close': v_close,
                                   'adj_close': v_adj_close, 'volume': v_volume}} END AS na_breakdown,
       CASE WHEN {guard} THEN list_filter([
         CASE WHEN n = v_open OR n = zero_open OR n = 0 THEN 'open' END,
         CASE WHEN n = v_high OR n = zero_high OR n = 0 THEN 'high' END,
         CASE WHEN n = v_low OR n = zero_low OR n = 0 THEN 'low' END,
         CASE WHEN n = v_close OR n = zero_close OR n = 0 THEN 'close' END,
         CASE WHEN n = v_adj_close OR n = zero_adj_close OR n = 0 THEN 'adj_close' END,
         CASE WHEN coalesce(nonzero_volume, 0) = 0 THEN 'volume' END
       ], lambda x: x IS NOT NULL) END AS empty_columns,
       CASE WHEN {guard} THEN CAST(coalesce(duplicate_dates, 0) AS BIGINT) END AS duplicate_dates,
       CASE WHEN {guard} THEN coalesce(sorted, true) END AS sorted,
       CASE WHEN {guard} THEN CAST(coalesce(negative_prices, 0) AS BIGINT) END AS negative_prices,
       CASE WHEN {guard} THEN CAST(coalesce(zero_volume_days, 0) AS BIGINT) END AS zero_volume_days,
       CASE WHEN {guard} THEN CAST(coalesce(gaps_gt3_days, 0) AS BIGINT) END AS gaps_gt3_days
FROM z
"""

# quality_report: the ten metrics per listed bar file, on its rows as stored.
QUALITY_REPORT_SQL = REPORT_SQL_TEMPLATE.format(
    names="SELECT file_name FROM store_files WHERE file_name LIKE '%.parquet'",
    metrics=FILE_METRICS_SQL_TEMPLATE.format(rows="SELECT * FROM stored_bars"),
    on="m.file_name = nm.file_name",
    guard="true",
    lead="file_name AS ticker_file",
)

# store_quality_rollup: one line counting files with each kind of problem.
STORE_QUALITY_ROLLUP_SQL = f"""
SELECT count(*) AS files, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS rows,
       count(*) FILTER (WHERE row_count = 0) AS empty_files,
       count(*) FILTER (WHERE na_any) AS files_with_missing,
       count(*) FILTER (WHERE len(empty_columns) > 0) AS files_with_empty_columns,
       count(*) FILTER (WHERE duplicate_dates > 0) AS files_with_duplicates,
       count(*) FILTER (WHERE NOT sorted) AS files_unsorted,
       count(*) FILTER (WHERE negative_prices > 0) AS files_with_negatives,
       count(*) FILTER (WHERE zero_volume_days > 0) AS files_with_zero_volume,
       count(*) FILTER (WHERE gaps_gt3_days > 0) AS files_with_gaps
FROM ({QUALITY_REPORT_SQL}) r
"""

# store_compaction_plan: data files directly in each bar file's folder.
STORE_COMPACTION_PLAN_SQL = """
SELECT file_name, count(*) AS parts, CAST(sum(size_bytes) AS BIGINT) AS bytes, count(*) > 1 AS compact
FROM (SELECT split_part(path, '/', 1) AS file_name, split_part(path, '/', 2) AS part, size_bytes
      FROM store_parts WHERE len(path) - len(replace(path, '/', '')) = 1) p
WHERE file_name LIKE '%.parquet' AND part LIKE '%.parquet' AND left(file_name, 1) NOT IN ('.', '_') AND left(part, 1) NOT IN ('.', '_')
GROUP BY file_name
"""
