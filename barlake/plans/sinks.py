"""Writing job results to the shared work folder and reading them back.

Jobs that must persist a result (labelled tables, canonical bars, quarantine,
reports) write under the folder the cluster names in ``spark.checkpoint.dir``,
each run into a fresh sub-folder, and return a DataFrame read from what was
written. Reading back cuts the lineage, so an executor lost later does not make
Spark recompute the whole job.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.tables import work_dir


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared work folder."""
    return posixpath.join(work_dir(spark), "barlake", job, uuid.uuid4().hex)


def write_parquet(df: DataFrame, path: str, order: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (parent folders are created) and read it back.

    With ``order`` the rows are range-partitioned and sorted on those columns, so the
    files hold them in that order.
    """
    out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_job_table(df: DataFrame, job: str, order: Sequence[str] | None = None) -> DataFrame:
    """Write a job's result to a fresh work folder and return it read back."""
    return write_parquet(df, fresh_folder(df.sparkSession, job), order)
