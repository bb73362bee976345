"""Validation jobs: resolve requests, report quality, write CSV reports, write repairs back.

A validation run measures every requested file, writes each request's report as
one CSV file when it names a path, and -- when a request asks to fix and write
back -- rewrites the requested existing files with their repaired rows. The report
is written before any file is rewritten, so it always describes the store as it
was when the run began. Findings never fail a run.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import quality, validation
from barlake.plans import store as store_jobs
from barlake.plans.bar_store import BarStore
from barlake.plans.sinks import fresh_folder, write_parquet
from barlake.sources.tables import decoded_path, literal_path, read_stored_bars, read_table

REPORT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("ticker_file", T.StringType()),
        T.StructField("exists", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("col_ok", T.BooleanType()),
        T.StructField("na_any", T.BooleanType()),
        T.StructField("na_breakdown", T.StringType()),
        T.StructField("empty_columns", T.StringType()),
        T.StructField("duplicate_dates", T.LongType()),
        T.StructField("sorted", T.BooleanType()),
        T.StructField("negative_prices", T.LongType()),
        T.StructField("zero_volume_days", T.LongType()),
        T.StructField("gaps_gt3_days", T.LongType()),
    ]
)


def _checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "check_runs")


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_files")


def report_path(report_root: str, report_out: str) -> str:
    """Where a request's CSV report goes: its ``report_out`` under the caller's report folder."""
    return posixpath.join(report_root, report_out.lstrip("/"))


def write_csv_reports(report: DataFrame, report_root: str) -> list[tuple[int, str, str]]:
    """Write each request's report as one CSV file with a header under ``report_root``.

    All reports are written by one job; each file then takes its place in one step, so a reader
    sees the old report or the new one. If requests name the same path, the one with the highest
    check_id has it. Returns (check_id, report_out, file) for every request that names a path.
    """
    spark = report.sparkSession
    wanted = report.where(F.col("report_out").isNotNull())
    requests = sorted(tuple(r) for r in wanted.select("check_id", "report_out").distinct().collect())
    if not requests:
        return []
    stage = posixpath.join(report_root, f"_unfinished-{uuid.uuid4().hex}")
    text = validation.report_as_text(wanted).select("check_id", *REPORT_TEXT_SCHEMA.fieldNames())
    one_file_each = text.repartition("check_id").sortWithinPartitions("check_id", "ticker_file")
    one_file_each.write.partitionBy("check_id").option("maxRecordsPerFile", 0).option("header", True).option("escape", '"').csv(stage)

    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    files = hadoop.Path(stage).getFileSystem(conf)
    context = hadoop.FileContext.getFileContext(files.getUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    written = []
    for check_id, report_out in requests:
        (part,) = (f.getPath() for f in files.listStatus(hadoop.Path(stage, f"check_id={check_id}")) if f.getPath().getName().startswith("part-"))
        path = files.makeQualified(hadoop.Path(report_path(report_root, report_out)))
        files.mkdirs(path.getParent())
        context.rename(part, path, overwrite)
        written.append((check_id, report_out, path.toString()))
    files.delete(hadoop.Path(stage), True)
    return written


def read_csv_reports(spark: SparkSession, written: list[tuple[int, str, str]]) -> DataFrame:
    """The written CSV reports read back in one scan, with their request's check_id and report_out."""
    owners = {path: (path, check_id, report_out) for check_id, report_out, path in written}
    requests = spark.createDataFrame(list(owners.values()), "path string, check_id bigint, report_out string")
    fields = REPORT_TEXT_SCHEMA.fieldNames()
    if not owners:
        return requests.crossJoin(spark.createDataFrame([], REPORT_TEXT_SCHEMA)).select("check_id", "report_out", *fields)
    lines = spark.read.schema(REPORT_TEXT_SCHEMA).option("header", True).option("escape", '"').csv([literal_path(p) for p in owners])
    return lines.withColumn("path", decoded_path(F.col("_metadata.file_path"))).join(requests, "path").select("check_id", "report_out", *fields)


def write_back(store: BarStore, report: DataFrame) -> DataFrame:
    """Rewrite every existing file requested by a check with fix and write_back, with its repaired rows.

    Returns the names of the rewritten files, changed or not.
    """
    asked = report.where(F.col("fix") & F.col("write_back") & F.col("exists")).select(F.col("ticker_file").alias("file_name")).distinct()
    return store.replace_files(quality.repair_bars(store.touched(asked)), asked)


def run_validation(
    spark: SparkSession, store: BarStore, checks: DataFrame, files: DataFrame, report_root: str
) -> tuple[DataFrame, list[tuple[int, str, str]], DataFrame]:
    """Answer every validation request against ``store``.

    The report is computed and persisted first; then CSV reports are written and
    repairs written back. Returns the persisted report, the CSV reports written
    and the rewritten files.
    """
    report = validation.validate(checks, files, store.read())
    persisted = write_parquet(report, fresh_folder(spark, "validation_report"))
    written = write_csv_reports(persisted, report_root)
    rewritten = write_back(store, persisted)
    return persisted, written, rewritten


def _store(spark: SparkSession, base_dir: str) -> BarStore:
    return BarStore(spark, fresh_folder(spark, "store")).create(read_stored_bars(spark, base_dir))


def store_discover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each validation request resolved to its files: listed or not, holding rows or not."""
    return validation.store_discover(
        _checks(spark, base_dir), _files(spark, base_dir), read_stored_bars(spark, base_dir)
    )


def validate_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """One quality row per request and requested file; CSV reports and write-backs are carried out."""
    report, _, _ = run_validation(
        spark, _store(spark, base_dir), _checks(spark, base_dir), _files(spark, base_dir), fresh_folder(spark, "reports")
    )
    return report.select(*validation.REPORT_COLUMNS)


def report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every requested CSV report, read back as written."""
    _, written, _ = run_validation(
        spark, _store(spark, base_dir), _checks(spark, base_dir), _files(spark, base_dir), fresh_folder(spark, "reports")
    )
    return read_csv_reports(spark, written)


def repair_write_back(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after every fix-and-write-back request has rewritten its files."""
    store = _store(spark, base_dir)
    run_validation(spark, store, _checks(spark, base_dir), _files(spark, base_dir), fresh_folder(spark, "reports"))
    return store.read()


# The validation queries as plain SQL (DuckDB dialect), used by the tests as independent checks.

# Each check run resolved to file names: every listed bar file, or its cleaned symbols.
RESOLVED_REQUESTS_SQL = r"""
SELECT c.check_id, f.file_name, c.fix, c.write_back FROM check_runs c
JOIN store_files f ON c.symbols IS NULL AND f.file_name LIKE '%.parquet'
UNION
SELECT check_id, ticker || '.parquet', fix, write_back FROM (
  SELECT c.check_id, c.fix, c.write_back, NULLIF(upper(regexp_replace(t.x,
    '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$',
    '', 'g')), '') AS ticker
  FROM check_runs c, unnest(c.symbols) AS t(x)
  WHERE c.symbols IS NOT NULL) u
WHERE ticker IS NOT NULL
"""

# store_discover: resolved names, whether listed and whether the store holds rows for them.
STORE_DISCOVER_SQL = f"""
SELECT r.check_id, r.file_name,
       r.file_name IN (SELECT file_name FROM store_files) AS "exists",
       r.file_name IN (SELECT file_name FROM stored_bars) AS has_rows
FROM ({RESOLVED_REQUESTS_SQL}) r
"""

# validate_store: metrics per request, on repaired rows when the request asks to fix.
VALIDATE_STORE_SQL = store_jobs.REPORT_SQL_TEMPLATE.format(
    names=f"""SELECT r.check_id, r.file_name, r.fix, r.file_name IN (SELECT file_name FROM store_files) AS "exists"
              FROM ({RESOLVED_REQUESTS_SQL}) r""",
    metrics=f"""SELECT *, false AS fixed FROM ({store_jobs.FILE_METRICS_SQL_TEMPLATE.format(rows='SELECT * FROM stored_bars')}) a
                UNION ALL
                SELECT *, true AS fixed FROM ({store_jobs.FILE_METRICS_SQL_TEMPLATE.format(rows=store_jobs.REPAIR_BARS_SQL)}) b""",
    on="m.file_name = nm.file_name AND m.fixed = nm.fix",
    guard='"exists"',
    lead='check_id, file_name AS ticker_file, "exists"',
)

# repair_write_back: listed files requested with fix and write_back hold their repaired rows.
REPAIR_WRITE_BACK_SQL = f"""
WITH t AS (
  SELECT DISTINCT file_name FROM ({RESOLVED_REQUESTS_SQL}) r
  WHERE fix AND write_back AND file_name IN (SELECT file_name FROM store_files)
)
SELECT * FROM ({store_jobs.REPAIR_BARS_SQL}) k WHERE file_name IN (SELECT file_name FROM t)
UNION ALL
SELECT file_name, row_pos, date, open, high, low, close, adj_close, volume, ticker
FROM stored_bars WHERE file_name NOT IN (SELECT file_name FROM t)
"""

# report_csv: validate_store rows of every request naming a report path, map and list cells as JSON.
REPORT_CSV_SQL = f"""
SELECT v.check_id, c.report_out, v.ticker_file, v."exists", v.row_count, v.col_ok, v.na_any,
       CAST(to_json(v.na_breakdown) AS VARCHAR) AS na_breakdown,
       CAST(to_json(v.empty_columns) AS VARCHAR) AS empty_columns,
       v.duplicate_dates, v.sorted, v.negative_prices, v.zero_volume_days, v.gaps_gt3_days
FROM ({VALIDATE_STORE_SQL}) v
JOIN check_runs c ON c.check_id = v.check_id
WHERE c.report_out IS NOT NULL
"""
