"""Jobs over the landed vendor feeds: normalization and feed checks.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame. The feed is read with its all-text schema; every cleaning step is a
built-in column expression, so the whole parse stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import feed_checks, normalize
from barlake.plans.sinks import write_job_table
from barlake.schema import FEED_BAR_SCHEMA
from barlake.sources.tables import read_feed, read_stored_bars, read_wide


def feed_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical bars of the long feed, not yet written anywhere."""
    return normalize.normalize_feed(read_feed(spark, base_dir))


def wide_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical bars of the multi-symbol downloads, not yet written anywhere."""
    return normalize.normalize_wide(read_wide(spark, base_dir))


def normalize_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical daily bars from the vendor feed, written with the fixed bar schema.

    One row per (ticker, date); the latest landing wins whole.
    """
    bars = feed_bars(spark, base_dir)
    typed = bars.select(*[F.col(f.name).cast(f.dataType) for f in FEED_BAR_SCHEMA.fields])
    return write_job_table(typed, "normalized_bars")


def flatten_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-symbol downloads as long rows: one per download row and symbol."""
    return normalize.flatten_wide(read_wide(spark, base_dir))


def normalize_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical bars from the multi-symbol downloads; the latest download carrying a ticker wins."""
    return wide_bars(spark, base_dir)


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows that cannot become sound bars, with reasons, written to their own table."""
    return write_job_table(feed_checks.feed_quarantine(read_feed(spark, base_dir)), "feed_quarantine")


def feed_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars delivered with differing values over time."""
    return feed_checks.feed_revisions(read_feed(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, deliveries a week or more after their bar date and the worst delay."""
    return feed_checks.late_arrivals(read_feed(spark, base_dir), lag_days=7)


def approx_distinct_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, exact deliveries and an approximate count of distinct bar dates."""
    return feed_checks.approx_distinct_dates(read_feed(spark, base_dir))


def store_feed_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars that no longer match the feed's latest delivery."""
    return feed_checks.store_feed_drift(read_stored_bars(spark, base_dir), feed_bars(spark, base_dir))


def vendor_source_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars on which the long feed and the multi-symbol downloads disagree."""
    return feed_checks.vendor_source_agreement(feed_bars(spark, base_dir), wide_bars(spark, base_dir))


# The same questions as plain SQL (DuckDB dialect), used by the tests as independent checks.

# Every landed row typed: cleaned ticker (NULL when blank), parsed date, prices and volume.
PARSED_FEED_SQL = r"""
SELECT seq, fetched_at, date AS raw_date,
       open AS raw_open, high AS raw_high, low AS raw_low, close AS raw_close, adj_close AS raw_adj_close,
       volume AS raw_volume,
       NULLIF(upper(regexp_replace(symbol,
         '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$',
         '', 'g')), '') AS ticker,
       CASE WHEN regexp_matches(date, '^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(?:Z|[+-]\d{2}:\d{2})?$')
            THEN TRY_CAST(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                          coalesce(NULLIF(regexp_extract(date, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                          AS TIMESTAMP) END AS date,
       CASE WHEN regexp_matches(open, '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') AND isfinite(TRY_CAST(open AS DOUBLE)) THEN TRY_CAST(open AS DOUBLE) END AS open,
       CASE WHEN regexp_matches(high, '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') AND isfinite(TRY_CAST(high AS DOUBLE)) THEN TRY_CAST(high AS DOUBLE) END AS high,
       CASE WHEN regexp_matches(low, '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') AND isfinite(TRY_CAST(low AS DOUBLE)) THEN TRY_CAST(low AS DOUBLE) END AS low,
       CASE WHEN regexp_matches(close, '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') AND isfinite(TRY_CAST(close AS DOUBLE)) THEN TRY_CAST(close AS DOUBLE) END AS close,
       CASE WHEN regexp_matches(adj_close, '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') AND isfinite(TRY_CAST(adj_close AS DOUBLE)) THEN TRY_CAST(adj_close AS DOUBLE) END AS adj_close,
       CASE WHEN regexp_matches(volume, '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$')
                 AND TRY_CAST(volume AS DECIMAL(38, 18)) = floor(TRY_CAST(volume AS DECIMAL(38, 18)))
                 AND TRY_CAST(volume AS DECIMAL(38, 18)) BETWEEN -9223372036854775808 AND 9223372036854775807
            THEN CAST(TRY_CAST(volume AS DECIMAL(38, 18)) AS BIGINT) END AS volume
FROM vendor_bars
"""

# normalize_bars: per (ticker, date) the highest-seq landing, whole.
NORMALIZE_BARS_SQL = f"""
SELECT date, open, high, low, close, adj_close, volume, ticker, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq DESC) AS k
  FROM ({PARSED_FEED_SQL}) p WHERE ticker IS NOT NULL) t
WHERE k = 1
"""

# feed_quarantine: landed rows that cannot become sound bars, once per seq, with reasons.
FEED_QUARANTINE_SQL = f"""
SELECT DISTINCT seq, ticker, raw_date, reasons FROM (
  SELECT seq, ticker, raw_date,
         list_filter([
           CASE WHEN ticker IS NULL THEN 'no_ticker' END,
           CASE WHEN date IS NULL THEN 'bad_date' END,
           CASE WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0 THEN 'negative_price' END,
           CASE WHEN open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND adj_close IS NULL
                     AND volume IS NULL THEN 'no_values' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM ({PARSED_FEED_SQL}) p) t
WHERE len(reasons) > 0
"""

# feed_labels: the latest bars labelled per ticker by next-bar return of the adjusted close.
FEED_LABELS_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS p,
         row_number() OVER (PARTITION BY ticker ORDER BY date ASC NULLS LAST) AS rn
  FROM ({NORMALIZE_BARS_SQL}) n
), j AS (
  SELECT a.*, c.p AS q FROM b a LEFT JOIN b c ON a.ticker = c.ticker AND c.rn = a.rn + 1
), r AS (
  SELECT *, CASE WHEN p IS NULL OR q IS NULL THEN NULL
                 WHEN p = 0 THEN CASE WHEN q > 0 THEN CAST('inf' AS DOUBLE) END
                 WHEN q = 0 THEN CAST('-inf' AS DOUBLE)
                 WHEN q / p < 0 THEN NULL
                 ELSE ln(q / p) END AS ret
  FROM j
)
SELECT date, open, high, low, close, adj_close, volume, ticker, seq, ret AS next_1d_logret,
       CAST(CASE WHEN ret < -0.001 THEN 0 WHEN ret > 0.001 THEN 1 END AS BIGINT) AS label
FROM r
"""

# Label counts per ticker over feed_labels.
FEED_LABEL_COUNTS_SQL = f"""
SELECT ticker, label, count(*) AS n FROM ({FEED_LABELS_SQL}) l GROUP BY ticker, label
"""

# late_arrivals: per ticker, deliveries and those landing a week or more after their bar date.
LATE_ARRIVALS_SQL = f"""
WITH p AS (
  SELECT DISTINCT seq, ticker, date,
         date_diff('day', CAST(date AS DATE), CAST(timezone('UTC', fetched_at) AS DATE)) AS lag
  FROM ({PARSED_FEED_SQL}) f WHERE ticker IS NOT NULL AND date IS NOT NULL
)
SELECT ticker, count(DISTINCT seq) AS deliveries, count(DISTINCT seq) FILTER (WHERE lag >= 7) AS late,
       max(lag) AS max_lag_days, min(date) AS first_bar, max(date) AS last_bar
FROM p GROUP BY ticker
"""

# The bar date expression of PARSED_FEED_SQL, for tables other than the long feed.
BAR_DATE_SQL = r"""CASE WHEN regexp_matches(date, '^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?))?(?:Z|[+-]\d{2}:\d{2})?$')
            THEN TRY_CAST(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                          coalesce(NULLIF(regexp_extract(date, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)', 1), ''), '00:00:00')
                          AS TIMESTAMP) END"""

# The struct members of the multi-symbol downloads, one per symbol.
WIDE_MEMBERS = ("xqidx", "xqbnd", "xqgld")


def _member_sql(column: str, member: str) -> str:
    # DuckDB may fold isnan() from Parquet statistics, so NaN is recognised by its text.
    x = f"struct_extract(\"{column}\", '{member}')"
    return f"CASE WHEN CAST({x} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {x} END"


def _flatten_member_sql(member: str) -> str:
    v = _member_sql("volume", member)
    prices = ", ".join(f"{_member_sql(c, member)} AS {c}" for c in ("open", "high", "low", "close", "adj_close"))
    return f"""SELECT seq, '{member.upper()}' AS ticker, fetched_at, {BAR_DATE_SQL} AS date, {prices},
       CASE WHEN isfinite({v}) AND {v} = floor({v}) AND {v} >= -9.223372036854775808e18 AND {v} < 9.223372036854775808e18
            THEN CAST({v} AS BIGINT) END AS volume
FROM vendor_wide"""


# flatten_vendor: one row per download row and symbol member, values as they are.
FLATTEN_VENDOR_SQL = "\nUNION ALL\n".join(_flatten_member_sql(m) for m in WIDE_MEMBERS)

# normalize_wide: per (ticker, date) the highest-seq download that carries the ticker, whole.
NORMALIZE_WIDE_SQL = f"""
SELECT date, open, high, low, close, adj_close, volume, ticker, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq DESC) AS k
  FROM ({FLATTEN_VENDOR_SQL}) w
  WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL
     OR adj_close IS NOT NULL OR volume IS NOT NULL) t
WHERE k = 1
"""

# feed_revisions: (ticker, date) delivered with two or more distinct value tuples.
FEED_REVISIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT seq, ticker, date, open, high, low, close, adj_close, volume
  FROM ({PARSED_FEED_SQL}) p WHERE ticker IS NOT NULL AND date IS NOT NULL
), v AS (
  SELECT ticker, date, count(*) AS versions FROM (
    SELECT DISTINCT ticker, date, open, high, low, close, adj_close, volume FROM d) t
  GROUP BY ticker, date
), g AS (
  SELECT ticker, date, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
         count(DISTINCT adj_close) >= 2 AS adj_restated
  FROM d GROUP BY ticker, date
)
SELECT g.ticker, g.date, v.versions, g.deliveries, g.first_seq, g.last_seq,
       f.close AS first_close, l.close AS last_close, g.adj_restated
FROM g JOIN v USING (ticker, date)
JOIN d f ON f.seq = g.first_seq
JOIN d l ON l.seq = g.last_seq
WHERE v.versions >= 2
"""


def _differs_sql(a: str, b: str) -> str:
    a = f"(CASE WHEN isnan(CAST({a} AS DOUBLE)) THEN NULL ELSE CAST({a} AS DOUBLE) END)"
    b = f"(CASE WHEN isnan(CAST({b} AS DOUBLE)) THEN NULL ELSE CAST({b} AS DOUBLE) END)"
    return f"(({a} IS NULL) <> ({b} IS NULL) OR coalesce(abs({a} - {b}) > 0.001 * greatest(abs({a}), abs({b})), false))"


def _differing_sql(left: str, right: str) -> str:
    cases = ", ".join(
        f"CASE WHEN {_differs_sql(left + '.' + c, right + '.' + c)} THEN '{c}' END"
        for c in ("open", "high", "low", "close", "adj_close", "volume")
    )
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


# store_feed_drift: standing stored bars whose values differ from the feed's latest bar.
STORE_FEED_DRIFT_SQL = f"""
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, date ORDER BY row_pos DESC) AS k
    FROM stored_bars WHERE date IS NOT NULL) t
  WHERE k = 1
), f AS ({NORMALIZE_BARS_SQL}),
j AS (
  SELECT s.file_name, s.date, {_differing_sql('s', 'f')} AS differing,
         s.close AS stored_close, f.close AS feed_close
  FROM s JOIN f ON regexp_replace(s.file_name, '\\.parquet$', '') = f.ticker AND s.date = f.date
)
SELECT * FROM j WHERE len(differing) > 0
"""

# vendor_source_agreement: bars in both landings whose latest values differ.
VENDOR_SOURCE_AGREEMENT_SQL = f"""
WITH l AS (SELECT * FROM ({NORMALIZE_BARS_SQL}) a WHERE date IS NOT NULL),
w AS (SELECT * FROM ({NORMALIZE_WIDE_SQL}) b WHERE date IS NOT NULL),
j AS (
  SELECT l.ticker, l.date, {_differing_sql('l', 'w')} AS differing,
         l.close AS long_close, w.close AS wide_close, l.seq AS long_seq, w.seq AS wide_seq
  FROM l JOIN w ON l.ticker = w.ticker AND l.date = w.date
)
SELECT * FROM j WHERE len(differing) > 0
"""
