"""Incremental ingest as DataFrame transformations over every requested ticker at once.

An ingest request names tickers and a date window. For each requested ticker the
store's latest date gives a resume date; the feed's canonical bars from that date
up to the window's exclusive end are merged into the ticker's file, the incoming
bar winning per date. A full refresh replaces the file with the window's bars.

The request tables are tiny next to the bars; joins against them are left to
adaptive execution, which broadcasts them when their measured size allows and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.parse import clean_ticker, utc_date
from barlake.operators.normalize import latest_per_key
from barlake.operators.sequence import time_bucket, with_positions
from barlake.schema import BAR_COLUMNS, STORE_COLUMNS, STORE_FILE_SUFFIX, VALUE_COLUMNS

_MONTH_SECONDS = 32 * 86400


def file_for(ticker) -> Column:
    """Store file name of a ticker: '<TICKER>.parquet'."""
    t = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.concat(t, F.lit(STORE_FILE_SUFFIX))


def ticker_of_file(file_name="file_name") -> Column:
    """Ticker of a store file: its name without the trailing '.parquet'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(c, r"\.parquet$", "")


def clean_requests(run_tickers: DataFrame) -> DataFrame:
    """Requested tickers per run: cleaned, blanks dropped, with how often each was typed."""
    rows = run_tickers.select("run_id", clean_ticker("symbol").alias("ticker")).where(F.col("ticker").isNotNull())
    return rows.groupBy("run_id", "ticker").agg(F.count(F.lit(1)).cast("long").alias("times"))


def requested(run_tickers: DataFrame) -> DataFrame:
    """Distinct (run_id, ticker) pairs after cleaning."""
    return clean_requests(run_tickers).select("run_id", "ticker")


def default_end(started_at) -> Column:
    """Exclusive default end of a run: the day after its start's UTC calendar date."""
    return F.date_add(utc_date(started_at), 1)


def _windows(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        F.col("start_date").cast("date").alias("start"),
        F.coalesce(F.col("end_date").cast("date"), default_end("started_at")).alias("end"),
        F.col("force_full").alias("full"),
    )


def run_windows(runs: DataFrame, run_tickers: DataFrame) -> DataFrame:
    """Per run: start, exclusive end, full-refresh flag and number of distinct requested tickers."""
    counts = requested(run_tickers).groupBy("run_id").agg(F.count(F.lit(1)).alias("tickers"))
    out = _windows(runs).join(counts, "run_id", "left")
    return out.select("run_id", "start", "end", "full", F.coalesce("tickers", F.lit(0)).cast("long").alias("tickers"))


def store_file_stats(stored: DataFrame) -> DataFrame:
    """Per stored file: its ticker, rows and latest non-null date."""
    return stored.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("stored_rows"),
        F.max("date").alias("last_stored"),
    ).withColumn("ticker", ticker_of_file())


def resume_dates(
    runs: DataFrame, run_tickers: DataFrame, stored: DataFrame, force_full: bool | None = None
) -> DataFrame:
    """Per run and requested ticker: the first date the run fetches, its exclusive end, and file facts.

    The resume date is the day after the file's latest stored date, or the run's start
    when the file has no dated row or the run is a full refresh. ``force_full`` overrides
    every run's own flag when given. Output: run_id, ticker, resume_date, end_date,
    has_file, stored_rows, full, start.
    """
    windows = _windows(runs)
    if force_full is not None:
        windows = windows.withColumn("full", F.lit(force_full))
    req = requested(run_tickers).join(windows, "run_id")
    stats = store_file_stats(stored).drop("file_name")
    j = req.join(stats, "ticker", "left")
    resume = F.when(F.col("full") | F.col("last_stored").isNull(), F.col("start")).otherwise(
        F.date_add(F.col("last_stored").cast("date"), 1)
    )
    return j.select(
        "run_id",
        "ticker",
        resume.alias("resume_date"),
        F.col("end").alias("end_date"),
        F.col("stored_rows").isNotNull().alias("has_file"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        "full",
        "start",
    )


def midnight(d) -> Column:
    """Midnight of a DATE as TIMESTAMP_NTZ."""
    c = F.col(d) if isinstance(d, str) else d
    return c.cast("timestamp_ntz")


def requested_feed(resume: DataFrame, rows: DataFrame) -> DataFrame:
    """Parsed feed rows of requested tickers within the dates that any request for them covers.

    Deliveries of one bar share ticker and date, so they are kept or left out together, and
    the latest can be found afterwards, among far fewer rows.
    """
    ranges = resume.groupBy("ticker").agg(F.min("resume_date").alias("_from"), F.max("end_date").alias("_until"))
    wanted = (F.col("date") >= midnight("_from")) & (F.col("date") < midnight("_until"))
    return rows.join(ranges, "ticker").where(wanted).drop("_from", "_until")


def incoming_bars(resume: DataFrame, bars: DataFrame) -> DataFrame:
    """Feed bars each (run, ticker) pulls: dated from its resume date up to its exclusive end.

    ``bars`` are canonical bars (ticker, date, values, seq). NULL dates never match.
    Output: run_id, ticker, date, the six values, seq.
    """
    j = bars.join(resume.select("run_id", "ticker", "resume_date", "end_date"), "ticker")
    rng = (F.col("date") >= midnight("resume_date")) & (F.col("date") < midnight("end_date"))
    return j.where(rng).select("run_id", "ticker", "date", *VALUE_COLUMNS, "seq")


def renumber(rows: DataFrame) -> DataFrame:
    """Give every file's rows ``row_pos`` from 0 in date order, NULL date last.

    Dates must already be unique per file. Runs on monthly buckets of dates, so a
    long file is numbered by many tasks.
    """
    rows = rows.drop("row_pos") if "row_pos" in rows.columns else rows
    numbered = with_positions(
        rows, ["file_name"], time_bucket("date", _MONTH_SECONDS), [F.col("date").asc_nulls_last()], pos_col="row_pos"
    )
    return numbered.select(*STORE_COLUMNS)


def merge_into_files(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming bars into stored files: per file and date the incoming bar wins whole.

    ``stored`` has the store columns; ``incoming`` has file_name plus the bar columns.
    Among stored rows of equal date the highest ``row_pos`` wins; NULL dates form one
    group. Output: file_name, date, values, ticker, from_feed (unnumbered).
    """
    s = stored.select(
        "file_name", *BAR_COLUMNS, F.struct(F.lit(0).alias("src"), F.col("row_pos").alias("pos")).alias("_rank")
    )
    i = incoming.select(
        "file_name", *BAR_COLUMNS, F.struct(F.lit(1).alias("src"), F.lit(0).cast("long").alias("pos")).alias("_rank")
    )
    both = s.unionByName(i)
    merged = latest_per_key(both, ["file_name", "date"], "_rank", VALUE_COLUMNS + ["ticker"])
    return merged.select("file_name", *BAR_COLUMNS, (F.col("_rank.src") == 1).alias("from_feed"))


def upsert_bars(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Every feed bar merged into the store, per (file_name, date); tickers only in the feed get new files."""
    incoming = bars.select(file_for("ticker").alias("file_name"), *BAR_COLUMNS)
    return merge_into_files(stored, incoming)


def apply_incremental(stored: DataFrame, resume: DataFrame, bars: DataFrame) -> DataFrame:
    """New rows of the requested files of one run: stored rows merged with the run's incoming bars.

    ``resume`` holds the run's requested tickers (one run). Output: store columns of the
    requested files only, renumbered in date order.
    """
    files = resume.select(file_for("ticker").alias("file_name")).distinct()
    mine = stored.join(files, "file_name", "left_semi")
    inc = incoming_bars(resume, bars).select(file_for("ticker").alias("file_name"), *BAR_COLUMNS)
    merged = merge_into_files(mine, inc).drop("from_feed")
    return renumber(merged)


def apply_full_refresh(resume: DataFrame, bars: DataFrame) -> DataFrame:
    """New rows of the requested files of one full-refresh run: the feed's bars in the window.

    ``resume`` must carry the run's start as its resume date (``force_full``).
    """
    inc = incoming_bars(resume, bars).select(file_for("ticker").alias("file_name"), *BAR_COLUMNS)
    return renumber(inc)


def replace_files(stored: DataFrame, new_rows: DataFrame, files: DataFrame) -> DataFrame:
    """The store with every file in ``files`` replaced by its rows in ``new_rows``."""
    keep = stored.join(files.select("file_name"), "file_name", "left_anti").select(*STORE_COLUMNS)
    return keep.unionByName(new_rows.select(*STORE_COLUMNS))


def feed_range_scan(runs: DataFrame, run_tickers: DataFrame, typed_feed: DataFrame) -> DataFrame:
    """Raw landed rows per run for its requested tickers within [start, end), before de-duplication.

    ``typed_feed`` is the feed with ``ticker`` and parsed ``date`` next to the landed texts.
    """
    # Midnights are found once for each run, not for each pair of a run and a landed row.
    windows = run_windows(runs, run_tickers).select("run_id", midnight("start").alias("_from"), midnight("end").alias("_until"))
    req = requested(run_tickers).join(windows, "run_id")
    j = typed_feed.join(req, "ticker")
    rng = (F.col("date") >= F.col("_from")) & (F.col("date") < F.col("_until"))
    return j.where(rng).select("run_id", "seq", "ticker", "date", *[F.col("raw_" + c).alias(c) for c in VALUE_COLUMNS])


def dry_run(runs: DataFrame, run_tickers: DataFrame, stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Per run and requested ticker, alone against the store: resume date, rows taken and rows after."""
    resume = resume_dates(runs, run_tickers, stored)
    inc = incoming_bars(resume, bars)
    stored_dates = stored.where(F.col("date").isNotNull()).select(
        ticker_of_file().alias("ticker"), "date"
    ).distinct()
    tagged = inc.join(stored_dates.withColumn("_seen", F.lit(True)), ["ticker", "date"], "left")
    counts = tagged.groupBy("run_id", "ticker").agg(
        F.count(F.lit(1)).alias("incoming"),
        F.count_if(F.col("_seen").isNull()).alias("new_dates"),
    )
    # Rows after an incremental run: distinct stored dates (NULL once) plus incoming dates not stored.
    distinct_stored = stored.groupBy("file_name").agg(F.count_distinct(F.struct("date")).alias("_d")).withColumn(
        "ticker", ticker_of_file()
    )
    out = resume.join(counts, ["run_id", "ticker"], "left").join(distinct_stored.drop("file_name"), "ticker", "left")
    incoming = F.coalesce("incoming", F.lit(0)).cast("long")
    new_dates = F.coalesce("new_dates", F.lit(0)).cast("long")
    rows_after = F.when(F.col("full"), incoming).otherwise(F.coalesce("_d", F.lit(0)).cast("long") + new_dates)
    return out.select(
        "run_id", "ticker", "stored_rows", "resume_date", incoming.alias("incoming"), new_dates.alias("new_dates"),
        rows_after.alias("rows_after"),
    )


def store_lag(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker in the store or the feed: last stored date, last feed date, newer feed bars, days behind."""
    s = stored.groupBy("file_name").agg(F.max("date").alias("last_stored")).select(
        ticker_of_file().alias("ticker"), "last_stored"
    )
    f = bars.groupBy("ticker").agg(F.max("date").alias("last_feed"))
    both = s.join(f, "ticker", "full")
    dated = bars.where(F.col("date").isNotNull()).join(s, "ticker", "left")
    newer = dated.where(
        F.col("last_stored").isNull() | (F.col("date").cast("date") > F.col("last_stored").cast("date"))
    ).groupBy("ticker").agg(F.count(F.lit(1)).alias("newer_bars"))
    out = both.join(newer, "ticker", "left")
    return out.select(
        "ticker",
        "last_stored",
        "last_feed",
        F.coalesce("newer_bars", F.lit(0)).cast("long").alias("newer_bars"),
        F.datediff(F.col("last_feed").cast("date"), F.col("last_stored").cast("date")).cast("long").alias("behind_days"),
    )
