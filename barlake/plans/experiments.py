"""Experiment dataset jobs: labelled series, chronological splits, class balance,
lookback windows and universe coverage, all over the repaired bar store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import experiments as ex
from barlake.operators import quality
from barlake.sources.tables import read_stored_bars, read_table


def _experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "experiments")


def labelled_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every experiment's series with positions, prices, parameters, returns and labels."""
    repaired = quality.repair_bars(read_stored_bars(spark, base_dir))
    return ex.label_series(ex.experiment_series(_experiments(spark, base_dir), repaired))


def experiment_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each experiment's universe labelled with its own price column, horizon and dead zone."""
    out = labelled_series(spark, base_dir)
    return out.select(
        F.col("experiment_id").cast("long"), "ticker", "date", "price", "logret", "label"
    )


def chrono_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled bar assigned to train, validation or test by the experiment's split dates."""
    out = labelled_series(spark, base_dir)
    return out.select(
        F.col("experiment_id").cast("long"), "ticker", "date", ex.split_of().alias("split"), "label"
    )


def label_balance_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up, down and dead-zone counts and shares per experiment and split."""
    return ex.label_balance(chrono_split(spark, base_dir))


def lookback_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each labelled bar, the window of past prices a sequence model reads."""
    experiments = _experiments(spark, base_dir)
    # One number from the experiment configuration table: the longest window any experiment asks for.
    max_lookback = experiments.agg(F.max("lookback")).first()[0] or 1
    labelled = labelled_series(spark, base_dir)
    windows = ex.lookback_windows(labelled, max_lookback)
    return windows.select(
        F.col("experiment_id").cast("long"), "ticker", "date", ex.split_of().alias("split"), "window", "label"
    )


def experiment_feature_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable lookback window as log returns relative to its last price, ready for a classifier."""
    features = ex.window_features(lookback_windows(spark, base_dir))
    return features.select("experiment_id", "ticker", "date", "split", "features", "label")


def universe_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment and universe ticker: whether it has a file and its bar span from the start."""
    return ex.universe_coverage(
        _experiments(spark, base_dir), read_table(spark, base_dir, "store_files"), read_stored_bars(spark, base_dir)
    ).withColumn("experiment_id", F.col("experiment_id").cast("long"))


# The same questions as plain SQL (DuckDB dialect) for the experiment jobs, used by the tests as independent checks.

# Repaired bars of each experiment's tickers from its start, labelled with the experiment's
# price column, horizon and dead zone, with the experiment's split dates alongside.
LABELLED_EXPERIMENTS_SQL = """
WITH u AS (
  SELECT DISTINCT e.experiment_id, upper(trim(t.x)) AS ticker, e.start_date, e.train_end, e.val_end,
         e.horizon_days, e.epsilon, e.price_col, e.lookback
  FROM experiments e, unnest(e.universe) AS t(x)
  WHERE t.x IS NOT NULL
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, date ORDER BY row_pos DESC) AS k
    FROM stored_bars WHERE date IS NOT NULL) d
  WHERE k = 1
), s AS (
  SELECT u.experiment_id, u.ticker, r.date, u.horizon_days, u.epsilon, u.train_end, u.val_end, u.lookback,
         CASE u.price_col WHEN 'open' THEN r.open WHEN 'high' THEN r.high WHEN 'low' THEN r.low
                          WHEN 'close' THEN r.close WHEN 'adj_close' THEN r.adj_close END AS price
  FROM u JOIN kept r ON r.file_name = u.ticker || '.parquet'
  WHERE CAST(r.date AS DATE) >= u.start_date
), n AS (
  SELECT *, row_number() OVER (PARTITION BY experiment_id, ticker ORDER BY date) AS rn FROM s
), j AS (
  SELECT a.*, CASE WHEN isnan(a.price) THEN NULL ELSE a.price END AS p,
         CASE WHEN isnan(b.price) THEN NULL ELSE b.price END AS q
  FROM n a LEFT JOIN n b
    ON a.experiment_id = b.experiment_id AND a.ticker = b.ticker AND b.rn = a.rn + a.horizon_days
), r AS (
  SELECT *, CASE WHEN p IS NULL OR q IS NULL THEN NULL
                 WHEN p = 0 THEN CASE WHEN q > 0 THEN CAST('inf' AS DOUBLE) END
                 WHEN q = 0 THEN CAST('-inf' AS DOUBLE)
                 WHEN q / p < 0 THEN NULL
                 ELSE ln(q / p) END AS logret
  FROM j
)
SELECT CAST(experiment_id AS BIGINT) AS experiment_id, ticker, date, price, logret,
       CAST(CASE WHEN logret < -epsilon THEN 0 WHEN logret > epsilon THEN 1 END AS BIGINT) AS label,
       train_end, val_end, lookback, rn
FROM r
"""

# experiment_labels: the labelled series without the split dates.
EXPERIMENT_LABELS_SQL = f"""
SELECT experiment_id, ticker, date, price, logret, label FROM ({LABELLED_EXPERIMENTS_SQL}) l
"""

# chrono_split: the labelled bars with their split by calendar date.
CHRONO_SPLIT_SQL = f"""
SELECT experiment_id, ticker, date,
       CASE WHEN CAST(date AS DATE) <= train_end THEN 'train'
            WHEN CAST(date AS DATE) <= val_end THEN 'val' ELSE 'test' END AS split,
       label
FROM ({LABELLED_EXPERIMENTS_SQL}) l
"""

# label_balance_by_split: rows per experiment, split and label, with their share of the split.
LABEL_BALANCE_BY_SPLIT_SQL = f"""
SELECT experiment_id, split, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment_id, split) AS share
FROM ({CHRONO_SPLIT_SQL}) c
GROUP BY experiment_id, split, label
"""

# universe_coverage: listed file and distinct dated bars from the start, per universe ticker.
UNIVERSE_COVERAGE_SQL = """
WITH u AS (
  SELECT DISTINCT e.experiment_id, upper(trim(t.x)) AS ticker, e.start_date
  FROM experiments e, unnest(e.universe) AS t(x)
  WHERE t.x IS NOT NULL
)
SELECT CAST(u.experiment_id AS BIGINT) AS experiment_id, u.ticker,
       EXISTS (SELECT 1 FROM store_files f WHERE f.file_name = u.ticker || '.parquet') AS has_file,
       (SELECT count(DISTINCT b.date) FROM stored_bars b
         WHERE b.file_name = u.ticker || '.parquet' AND b.date IS NOT NULL
           AND CAST(b.date AS DATE) >= u.start_date) AS bars,
       (SELECT min(b.date) FROM stored_bars b
         WHERE b.file_name = u.ticker || '.parquet' AND CAST(b.date AS DATE) >= u.start_date) AS first_date,
       (SELECT max(b.date) FROM stored_bars b
         WHERE b.file_name = u.ticker || '.parquet' AND CAST(b.date AS DATE) >= u.start_date) AS last_date
FROM u
"""

# lookback_windows: the prices of the lookback rows ending at each labelled bar, oldest first.
LOOKBACK_WINDOWS_SQL = f"""
WITH l AS ({LABELLED_EXPERIMENTS_SQL})
SELECT a.experiment_id, a.ticker, a.date,
       CASE WHEN CAST(a.date AS DATE) <= a.train_end THEN 'train'
            WHEN CAST(a.date AS DATE) <= a.val_end THEN 'val' ELSE 'test' END AS split,
       list(b.price ORDER BY b.rn) AS "window", a.label
FROM l a JOIN l b
  ON a.experiment_id = b.experiment_id AND a.ticker = b.ticker AND b.rn BETWEEN a.rn - a.lookback + 1 AND a.rn
WHERE a.label IS NOT NULL AND a.lookback >= 1 AND a.rn >= a.lookback
GROUP BY a.experiment_id, a.ticker, a.date, a.train_end, a.val_end, a.label
"""

# experiment_feature_windows: ln(price / last price) over windows whose prices are all finite and above zero.
EXPERIMENT_FEATURE_WINDOWS_SQL = f"""
SELECT experiment_id, ticker, date, split, list_transform("window", lambda p: ln(p / "window"[-1])) AS features, label
FROM ({LOOKBACK_WINDOWS_SQL}) w
WHERE len(list_filter("window", lambda p: p IS NOT NULL AND p > 0 AND p < CAST('inf' AS DOUBLE))) = len("window")
"""
