"""Labelling jobs: forward log returns and up/down/dead-zone labels.

Series are split into yearly buckets of bar dates, and the ungrouped series into even
ranges of its rows, so neither a ticker nor the whole store is ever sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import labels
from barlake.plans.feed import feed_bars
from barlake.plans.sinks import write_job_table
from barlake.schema import STORE_COLUMNS
from barlake.sources.tables import read_stored_bars

# Quantile sketch accuracy: rank error about 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def _store_labels(spark: SparkSession, base_dir: str, drop_deadzone: bool, grouped: bool) -> DataFrame:
    stored = read_stored_bars(spark, base_dir)
    labelled = labels.make_labels(
        stored,
        price_col="adj_close",
        horizon=1,
        epsilon=0.001,
        drop_deadzone=drop_deadzone,
        group_cols=("ticker",) if grouped else (),
    )
    out = labelled.select(*STORE_COLUMNS, labels.return_column(1), "label")
    return out


def make_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored bar labelled from its next-bar log return within its ticker, written in input order."""
    return write_job_table(
        _store_labels(spark, base_dir, drop_deadzone=True, grouped=True), "labels", order=["file_name", "row_pos"]
    )


def make_labels_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """As make_labels, with every unknown or dead-zone label set to 0."""
    return _store_labels(spark, base_dir, drop_deadzone=False, grouped=True)


def make_labels_ungrouped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole store labelled as one price series."""
    return _store_labels(spark, base_dir, drop_deadzone=True, grouped=False)


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, bars followed by a rise, a fall or neither."""
    labelled = _store_labels(spark, base_dir, drop_deadzone=True, grouped=True)
    return labels.label_counts(labelled).select("ticker", "label", F.col("n").cast("long"))


def forward_log_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-bar-ahead log return of the close for every stored bar, within its ticker."""
    stored = read_stored_bars(spark, base_dir)
    out = labels.with_forward_return(stored, price_col="close", horizon=5)
    return out.select("file_name", "row_pos", "ticker", "date", labels.return_column(5))


def feed_labels_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = feed_bars(spark, base_dir)
    return labels.make_labels(bars, price_col="adj_close", horizon=1, epsilon=0.001, tie_cols=())


def feed_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vendor's latest bars, labelled per ticker by next-bar return."""
    return feed_labels_frame(spark, base_dir)


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, approximate quantiles of one-bar log returns of the latest feed bars."""
    r = F.col(labels.return_column(1))
    finite = feed_labels_frame(spark, base_dir).where(r.isNotNull() & (F.abs(r) < F.lit(float("inf"))))
    agg = finite.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(r, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
        F.percentile_approx(F.abs(r), 0.5, QUANTILE_ACCURACY).alias("abs_q50"),
    )
    return agg.select(
        "ticker",
        F.col("n").cast("long"),
        F.col("_q")[0].alias("q05"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q95"),
        "abs_q50",
    )


# The same question as plain SQL, for make_labels (DuckDB dialect), used by the tests as an independent check.
MAKE_LABELS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS p,
         row_number() OVER (PARTITION BY ticker ORDER BY date ASC NULLS LAST, file_name, row_pos) AS rn
  FROM stored_bars WHERE ticker IS NOT NULL
), j AS (
  SELECT a.*, b.p AS q FROM s a LEFT JOIN s b ON a.ticker = b.ticker AND b.rn = a.rn + 1
), r AS (
  SELECT *, CASE WHEN p IS NULL OR q IS NULL THEN NULL
                 WHEN p = 0 THEN CASE WHEN q > 0 THEN CAST('inf' AS DOUBLE) END
                 WHEN q = 0 THEN CAST('-inf' AS DOUBLE)
                 WHEN q / p < 0 THEN NULL
                 ELSE ln(q / p) END AS ret
  FROM j
)
SELECT file_name, row_pos, date, open, high, low, close, adj_close, volume, ticker,
       ret AS next_1d_logret,
       CAST(CASE WHEN ret < -0.001 THEN 0 WHEN ret > 0.001 THEN 1 END AS BIGINT) AS label
FROM r
"""

# The same question as plain SQL, for label_counts, over the same labelling.
LABEL_COUNTS_SQL = f"""
SELECT ticker, label, count(*) AS n FROM ({MAKE_LABELS_SQL}) t GROUP BY ticker, label
"""

# The same question as plain SQL, for forward_log_return: five rows ahead on the close.
FORWARD_LOG_RETURN_SQL = """
WITH s AS (
  SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS p,
         row_number() OVER (PARTITION BY ticker ORDER BY date ASC NULLS LAST, file_name, row_pos) AS rn
  FROM stored_bars WHERE ticker IS NOT NULL
), j AS (
  SELECT a.*, b.p AS q FROM s a LEFT JOIN s b ON a.ticker = b.ticker AND b.rn = a.rn + 5
)
SELECT file_name, row_pos, ticker, date,
       CASE WHEN p IS NULL OR q IS NULL THEN NULL
            WHEN p = 0 THEN CASE WHEN q > 0 THEN CAST('inf' AS DOUBLE) END
            WHEN q = 0 THEN CAST('-inf' AS DOUBLE)
            WHEN q / p < 0 THEN NULL
            ELSE ln(q / p) END AS next_5d_logret
FROM j
"""


# make_labels_filled: as make_labels with every NULL label set to 0.
MAKE_LABELS_FILLED_SQL = f"""
SELECT file_name, row_pos, date, open, high, low, close, adj_close, volume, ticker, next_1d_logret,
       coalesce(label, 0) AS label
FROM ({MAKE_LABELS_SQL}) l
"""

# make_labels_ungrouped: the whole store as one series, null tickers included.
MAKE_LABELS_UNGROUPED_SQL = """
WITH s AS (
  SELECT *, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS p,
         row_number() OVER (ORDER BY date ASC NULLS LAST, file_name, row_pos) AS rn
  FROM stored_bars
), j AS (
  SELECT a.*, b.p AS q FROM s a LEFT JOIN s b ON b.rn = a.rn + 1
), r AS (
  SELECT *, CASE WHEN p IS NULL OR q IS NULL THEN NULL
                 WHEN p = 0 THEN CASE WHEN q > 0 THEN CAST('inf' AS DOUBLE) END
                 WHEN q = 0 THEN CAST('-inf' AS DOUBLE)
                 WHEN q / p < 0 THEN NULL
                 ELSE ln(q / p) END AS ret
  FROM j
)
SELECT file_name, row_pos, date, open, high, low, close, adj_close, volume, ticker,
       ret AS next_1d_logret,
       CAST(CASE WHEN ret < -0.001 THEN 0 WHEN ret > 0.001 THEN 1 END AS BIGINT) AS label
FROM r
"""
