"""Data-quality metrics and repairs for the bar store.

A store file is a series of rows in stored order (``row_pos``). Ten metrics describe
each file: row count, column presence, missing cells, empty columns, duplicate dates,
sortedness, negative prices, zero-volume days and gaps of four days or more.

All metrics of a file come out of one ``groupBy(unit).agg`` with partial aggregation,
so no file is ever gathered into one task. The two order-dependent metrics (sorted,
gaps) need each row's predecessor; that comes from ``shift_within`` over buckets of
``row_pos``, which spreads even a huge file over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.normalize import latest_per_key
from barlake.operators.sequence import number_bucket, shift_within, time_bucket, with_positions
from barlake.schema import BAR_COLUMNS, PRICE_COLUMNS, STORE_COLUMNS, STORE_FILE_SUFFIX, VALUE_COLUMNS

# Rows per bucket when a file's stored order is split for order-dependent metrics.
ROW_BUCKET = 8192

# Four whole days: a step between neighbours at least this long is a gap.
GAP_SECONDS = 96 * 3600

REPORT_METRICS = [
    "row_count",
    "col_ok",
    "na_any",
    "na_breakdown",
    "empty_columns",
    "duplicate_dates",
    "sorted",
    "negative_prices",
    "zero_volume_days",
    "gaps_gt3_days",
]

NA_MAP_TYPE = "map<string,bigint>"


def _missing(c: str, dtype: str) -> Column:
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def listed_bar_files(files: DataFrame) -> DataFrame:
    """Names in a store listing that are bar files: ending exactly in '.parquet'."""
    return files.where(F.col("file_name").endswith(STORE_FILE_SUFFIX))


def with_previous_date(
    rows: DataFrame,
    unit_cols: Sequence[str] = ("file_name",),
    order_col: str = "row_pos",
    date_col: str = "date",
    out_col: str = "prev_date",
) -> DataFrame:
    """Add the date of the row just before each row within its unit in stored order."""
    shifted = shift_within(
        rows,
        list(unit_cols),
        number_bucket(order_col, ROW_BUCKET),
        [F.col(order_col).asc()],
        [date_col],
        -1,
        prefix="_prev_",
    )
    return shifted.withColumnRenamed("_prev_" + date_col, out_col)


def _is_gap(prev: Column, cur: Column) -> Column:
    return prev.isNotNull() & cur.isNotNull() & (F.timestamp_diff("SECOND", prev, cur) >= F.lit(GAP_SECONDS))


def _is_backward(prev: Column, cur: Column) -> Column:
    return prev.isNotNull() & (cur < prev)


def quality_metrics(
    rows: DataFrame,
    unit_cols: Sequence[str] = ("file_name",),
    order_col: str = "row_pos",
    present_columns: Sequence[str] | None = None,
) -> DataFrame:
    """The ten quality metrics per unit over rows holding the bar columns.

    ``order_col`` is the stored order within a unit. ``present_columns`` names the bar
    columns the unit's files really have (default: all); absent columns read as NULL
    and make ``col_ok`` false. Units without rows produce no output row; see
    ``empty_report``.
    """
    unit_cols = list(unit_cols)
    present = set(BAR_COLUMNS if present_columns is None else present_columns)
    dtypes = dict(rows.dtypes)
    with_prev = with_previous_date(rows, unit_cols, order_col)
    d, prev = F.col("date"), F.col("prev_date")

    na_counts = [F.count_if(_missing(c, dtypes[c])) for c in VALUE_COLUMNS]
    empty_flags = []
    for c in VALUE_COLUMNS:
        col = F.col(c)
        if dtypes[c] in ("double", "float"):
            no_value = F.count_if(~_missing(c, dtypes[c])) == 0
            all_zero = F.count_if(col == 0) == F.count(F.lit(1))
            empty_flags.append(F.when(no_value | all_zero, F.lit(c)))
        else:
            empty_flags.append(F.when(F.count_if(col != 0) == 0, F.lit(c)))

    agg = with_prev.groupBy(*unit_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.create_map(*[x for c, n in zip(VALUE_COLUMNS, na_counts) for x in (F.lit(c), n)]).alias("na_breakdown"),
        F.array_compact(F.array(*empty_flags)).alias("empty_columns"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(d))).alias("duplicate_dates"),
        (F.count_if(d.isNull() | _is_backward(prev, d)) == 0).alias("sorted"),
        sum((F.count_if(F.col(c) < 0) for c in PRICE_COLUMNS), F.lit(0)).cast("long").alias("negative_prices"),
        F.count_if(F.coalesce(F.col("volume"), F.lit(0)) == 0).alias("zero_volume_days"),
        F.count_if(_is_gap(prev, d)).alias("gaps_gt3_days"),
    )
    col_ok = F.lit(set(BAR_COLUMNS) <= present)
    na_any = F.exists(F.map_values("na_breakdown"), lambda n: n > 0)
    return agg.select(
        *unit_cols,
        F.col("row_count").cast("long").alias("row_count"),
        col_ok.alias("col_ok"),
        na_any.alias("na_any"),
        "na_breakdown",
        "empty_columns",
        F.col("duplicate_dates").cast("long").alias("duplicate_dates"),
        "sorted",
        "negative_prices",
        F.col("zero_volume_days").cast("long").alias("zero_volume_days"),
        F.col("gaps_gt3_days").cast("long").alias("gaps_gt3_days"),
    )


def empty_report_columns() -> list[Column]:
    """Metrics of a unit with no rows: zero counts, sorted, all six columns empty."""
    return [
        F.lit(0).cast("long").alias("row_count"),
        F.lit(True).alias("col_ok"),
        F.lit(False).alias("na_any"),
        F.create_map(*[x for c in VALUE_COLUMNS for x in (F.lit(c), F.lit(0).cast("long"))]).alias("na_breakdown"),
        F.array(*[F.lit(c) for c in VALUE_COLUMNS]).alias("empty_columns"),
        F.lit(0).cast("long").alias("duplicate_dates"),
        F.lit(True).alias("sorted"),
        F.lit(0).cast("long").alias("negative_prices"),
        F.lit(0).cast("long").alias("zero_volume_days"),
        F.lit(0).cast("long").alias("gaps_gt3_days"),
    ]


def report_for_files(names: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join a set of file names (column ``file_name``) to per-file metrics.

    Files without rows get the empty report. Output: file_name, then the metrics.
    """
    joined = names.select("file_name").join(metrics, "file_name", "left")
    has = F.col("row_count").isNotNull()
    fills = dict(zip(REPORT_METRICS, empty_report_columns()))
    return joined.select(
        "file_name",
        *[F.when(has, F.col(m)).otherwise(fills[m]).alias(m) for m in REPORT_METRICS],
    )


def quality_report(stored: DataFrame, files: DataFrame) -> DataFrame:
    """One report row per listed bar file, computed on its rows as stored."""
    metrics = quality_metrics(stored)
    report = report_for_files(listed_bar_files(files), metrics)
    return report.withColumnRenamed("file_name", "ticker_file")


def dedup_keep_last(stored: DataFrame) -> DataFrame:
    """Per file and date (NULL dates equal), the row with the highest ``row_pos``, unchanged.

    An aggregation of ``max(struct(row_pos, ...))`` per key, so repeated blocks of one
    file collapse map-side before the shuffle.
    """
    others = [c for c in STORE_COLUMNS if c not in ("file_name", "date", "row_pos")]
    kept = latest_per_key(stored, ["file_name", "date"], "row_pos", others)
    return kept.select(*STORE_COLUMNS)


def repair_bars(stored: DataFrame) -> DataFrame:
    """Repaired files: one row per date, the last written kept, in date order.

    After ``dedup_keep_last`` every file's dates are unique, so ``row_pos`` is renumbered
    from 0 by date ascending with the NULL date last. Values are copied unchanged.
    """
    kept = dedup_keep_last(stored).drop("row_pos")
    numbered = with_positions(
        kept,
        ["file_name"],
        time_bucket("date", 32 * 86400),
        [F.col("date").asc_nulls_last()],
        pos_col="row_pos",
    )
    return numbered.select(*STORE_COLUMNS)


def gap_list(stored: DataFrame) -> DataFrame:
    """Every neighbouring pair of a file, both dated, at least 96 hours apart."""
    rows = with_previous_date(stored.select("file_name", "row_pos", "date"))
    gaps = rows.where(_is_gap(F.col("prev_date"), F.col("date")))
    days = F.floor(F.timestamp_diff("SECOND", F.col("prev_date"), F.col("date")) / F.lit(86400)).cast("long")
    return gaps.select("file_name", "row_pos", "prev_date", "date", days.alias("gap_days"))


def unsorted_rows(stored: DataFrame) -> DataFrame:
    """Rows that break ascending date order: a NULL date, or a date below its dated predecessor."""
    rows = with_previous_date(stored.select("file_name", "row_pos", "date"))
    d, prev = F.col("date"), F.col("prev_date")
    reason = F.when(d.isNull(), F.lit("null_date")).when(_is_backward(prev, d), F.lit("backward"))
    return rows.select("file_name", "row_pos", "date", "prev_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def duplicate_dates_detail(stored: DataFrame) -> DataFrame:
    """Each date held by two or more rows of a file, with copy count, span and disagreement."""
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS + ["ticker"]])
    agg = stored.groupBy("file_name", "date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("row_pos").alias("first_row_pos"),
        F.max("row_pos").alias("last_row_pos"),
        (F.count_distinct(values) > 1).alias("differ"),
    )
    return agg.where(F.col("copies") > 1).select(
        "file_name", "date", F.col("copies").cast("long"), "first_row_pos", "last_row_pos", "differ"
    )


def negative_price_cells(stored: DataFrame) -> DataFrame:
    """One row per stored price cell below zero."""
    cells = stored.select(
        "file_name",
        "row_pos",
        "date",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in PRICE_COLUMNS])),
    )
    return cells.where(F.col("value") < 0).select("file_name", "row_pos", "column", "value", "date")


def name_ticker(file_name_col="file_name") -> Column:
    """The ticker a store file's name gives: the name without the trailing '.parquet'."""
    c = F.col(file_name_col) if isinstance(file_name_col, str) else file_name_col
    return F.regexp_replace(c, r"\.parquet$", "")


def file_ticker_mismatch(stored: DataFrame) -> DataFrame:
    """Files with rows whose ticker is NULL or differs exactly from the file's name."""
    nt = name_ticker()
    bad = F.col("ticker").isNull() | (F.col("ticker") != nt)
    agg = stored.groupBy("file_name").agg(
        F.count_if(bad).alias("mismatched"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(F.when(bad, F.col("ticker")))).alias("values"),
    )
    return agg.where(F.col("mismatched") > 0).select(
        "file_name",
        nt.alias("name_ticker"),
        F.col("mismatched").cast("long"),
        F.col("rows").cast("long"),
        "values",
    )


def store_inventory(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed bar file: rows, distinct dates, date range and the listing's size and writer."""
    per_file = stored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("date").alias("distinct_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = listed_bar_files(files)
    out = listed.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("distinct_dates"), F.lit(0)).cast("long").alias("distinct_dates"),
        "first_date",
        "last_date",
        "size_bytes",
        "modified_at",
        "writer",
    )


def quality_rollup(report: DataFrame) -> DataFrame:
    """One line over a quality report: how many files show each kind of problem."""
    return report.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("row_count") == 0).alias("empty_files"),
        F.count_if(F.col("na_any")).alias("files_with_missing"),
        F.count_if(F.size("empty_columns") > 0).alias("files_with_empty_columns"),
        F.count_if(F.col("duplicate_dates") > 0).alias("files_with_duplicates"),
        F.count_if(~F.col("sorted")).alias("files_unsorted"),
        F.count_if(F.col("negative_prices") > 0).alias("files_with_negatives"),
        F.count_if(F.col("zero_volume_days") > 0).alias("files_with_zero_volume"),
        F.count_if(F.col("gaps_gt3_days") > 0).alias("files_with_gaps"),
    )
