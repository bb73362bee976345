"""Resolving validation requests: a request for every file has one row for each listed bar file."""

from __future__ import annotations

from barlake.operators import validation
from barlake.sources.tables import read_table


def test_whole_store_requests_get_every_listed_file(spark, sf001):
    checks, files = read_table(spark, sf001, "check_runs"), read_table(spark, sf001, "store_files")
    found = validation.resolve_requests(checks, files).collect()
    listed = {r.file_name for r in files.collect() if r.file_name.endswith(".parquet")}
    every = {r.check_id for r in checks.collect() if r.symbols is None}
    pairs = [(r.check_id, r.file_name) for r in found if r.check_id in every]
    assert every and len(pairs) == len(set(pairs))
    assert set(pairs) == {(c, f) for c in every for f in listed}
