"""Validation requests against the bar store.

A request names symbols (or none: every listed bar file), and whether to repair
before measuring and to write repairs back. Requests resolve to file names by a
join with the store listing; metrics come from ``quality_metrics`` computed once
over the rows as stored and once over the repaired rows, then joined to the
resolved requests, so many requests for the same file share one computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.parse import clean_ticker
from barlake.operators.ingest import file_for
from barlake.operators.quality import REPORT_METRICS, empty_report_columns, listed_bar_files, quality_metrics, repair_bars
from barlake.schema import VALUE_COLUMNS

REPORT_COLUMNS = ["check_id", "ticker_file", "exists", *REPORT_METRICS]


def resolve_requests(checks: DataFrame, files: DataFrame) -> DataFrame:
    """One row per check and requested file name, with whether the listing holds it.

    NULL symbols request every listed bar file; otherwise each symbol is cleaned,
    blanks dropped, repeats once, and names '<TICKER>.parquet'. Output: check_id,
    file_name, exists, fix, write_back, report_out.
    """
    meta = checks.select("check_id", "fix", "write_back", "report_out")
    listed = listed_bar_files(files).select("file_name")
    # A request for every file is one for each listed file: the result itself has all these pairs.
    every = checks.where(F.col("symbols").isNull()).select("check_id")
    all_files = listed.crossJoin(every)
    named = (
        checks.where(F.col("symbols").isNotNull())
        .select("check_id", F.explode("symbols").alias("symbol"))
        .select("check_id", clean_ticker("symbol").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .select("check_id", file_for("ticker").alias("file_name"))
        .distinct()
    )
    present = files.select("file_name").distinct().withColumn("exists", F.lit(True))
    resolved = all_files.unionByName(named).join(present, "file_name", "left")
    return resolved.select(
        "check_id", "file_name", F.coalesce("exists", F.lit(False)).alias("exists")
    ).join(meta, "check_id")


def store_discover(checks: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Each request's resolved files, whether listed, and whether the store holds rows for them."""
    with_rows = stored.select("file_name").distinct().withColumn("has_rows", F.lit(True))
    r = resolve_requests(checks, files).join(with_rows, "file_name", "left")
    return r.select("check_id", "file_name", "exists", F.coalesce("has_rows", F.lit(False)).alias("has_rows"))


def validate(checks: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """One report row per check and requested file; repaired rows are measured when the check asks to fix.

    Missing files get NULL metrics. Listed files without rows get the empty report.
    """
    req = resolve_requests(checks, files)

    def requested(fix: bool) -> DataFrame:
        return stored.join(req.where(F.col("fix") == fix).select("file_name").distinct(), "file_name", "left_semi")

    as_stored = quality_metrics(requested(False)).withColumn("_fixed", F.lit(False))
    repaired = quality_metrics(repair_bars(requested(True))).withColumn("_fixed", F.lit(True))
    metrics = as_stored.unionByName(repaired)
    j = req.join(metrics, (req["file_name"] == metrics["file_name"]) & (req["fix"] == metrics["_fixed"]), "left").drop(
        metrics["file_name"]
    )
    has = F.col("row_count").isNotNull()
    fills = dict(zip(REPORT_METRICS, empty_report_columns()))
    cols = [
        F.when(~F.col("exists"), F.lit(None)).when(has, F.col(m)).otherwise(fills[m]).alias(m) for m in REPORT_METRICS
    ]
    return j.select(
        "check_id", F.col("file_name").alias("ticker_file"), "exists", *cols, "fix", "write_back", "report_out"
    )


def report_as_text(report: DataFrame) -> DataFrame:
    """The report with the map and array cells as compact JSON text, keys in canonical order."""
    na_json = F.concat(
        F.lit("{"),
        F.concat_ws(
            ",",
            *[F.concat(F.lit(f'"{c}":'), F.col("na_breakdown")[c].cast("string")) for c in VALUE_COLUMNS],
        ),
        F.lit("}"),
    )
    return report.select(
        "check_id",
        "report_out",
        "ticker_file",
        "exists",
        "row_count",
        "col_ok",
        "na_any",
        F.when(F.col("na_breakdown").isNotNull(), na_json).alias("na_breakdown"),
        F.when(F.col("empty_columns").isNotNull(), F.to_json("empty_columns")).alias("empty_columns"),
        *[m for m in REPORT_METRICS if m not in ("row_count", "col_ok", "na_any", "na_breakdown", "empty_columns")],
    )
