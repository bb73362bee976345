"""Streaming jobs: any batching and a restart must give exactly the batch results."""

from __future__ import annotations

import os
from datetime import datetime
import random

import pytest

from barlake.operators import feed_checks, ingest, normalize
from barlake.schema import BAR_COLUMNS, FEED_TEXT_SCHEMA, STORE_SCHEMA
from barlake.streaming import feed as sfeed


def _feed_rows():
    """A made-up landed feed: revisions, copies, late lower-seq rows, bad rows."""
    rng = random.Random(11)
    rows = []
    seq = 0
    for day in range(1, 21):
        for sym in ["aapl", " msft ", "XQ"]:
            for _ in range(rng.choice([1, 1, 2])):
                seq += 1
                close = f"{100 + rng.random():.4f}"
                rows.append((seq, sym, None, f"2020-01-{day:02d}", close, close, close, close, close, "1000"))
    # Bad rows: blank symbol, junk date, negative price, nothing at all.
    rows += [
        (9001, "  ", None, "2020-01-05", "1", "1", "1", "1", "1", "1"),
        (9002, "aapl", None, "junk", "1", "1", "1", "1", "1", "1"),
        (9003, "msft", None, "2020-01-06", "-1", "1", "1", "1", "1", "1"),
        (9004, "xq", None, "2020-01-07", None, None, None, None, None, None),
    ]
    return rows


def _land(spark, rows, folder, name):
    df = spark.createDataFrame(rows, FEED_TEXT_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _same(a, b):
    """Equal as multisets of rows (small frames: compared on the driver)."""
    cols = a.columns

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    return sorted(a.collect(), key=key) == sorted(b.select(*cols).collect(), key=key)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    landing = os.path.join(root, "landing")
    rows = _feed_rows()
    rng = random.Random(5)
    shuffled = rows[:]
    rng.shuffle(shuffled)
    half = len(shuffled) // 2
    first, second = shuffled[:half], shuffled[half:]
    # Copies of landed rows, landing again later.
    second = second + first[:10]
    return root, landing, rows, [first[: half // 2], first[half // 2 :]], [second[: len(second) // 2], second[len(second) // 2 :]]


def _run_in_two_stages(spark, landed, start, tag):
    root, landing, rows, early, late = landed
    out = os.path.join(root, f"out-{tag}")
    ck = os.path.join(root, f"ck-{tag}")
    stage_dir = os.path.join(root, f"landing-{tag}")
    for i, part in enumerate(early):
        _land(spark, part, stage_dir, f"early-{i}")
    start(spark, stage_dir + "/*", out, ck).awaitTermination()
    for i, part in enumerate(late):
        _land(spark, part, stage_dir, f"late-{i}")
    # Restart from the same checkpoint: only the new files are read.
    start(spark, stage_dir + "/*", out, ck).awaitTermination()
    return out, spark.createDataFrame(rows, FEED_TEXT_SCHEMA)


def test_upsert_stream(spark, landed):
    stored = spark.createDataFrame(
        [
            ("AAPL.parquet", 0, datetime(2019, 12, 31), 1.0, 1.0, 1.0, 1.0, 1.0, 5, "AAPL"),
            ("AAPL.parquet", 1, datetime(2020, 1, 2), 2.0, 2.0, 2.0, 2.0, 2.0, 5, "AAPL"),
            ("OLD.parquet", 0, datetime(2020, 1, 2), 3.0, 3.0, 3.0, 3.0, 3.0, 5, "OLD"),
        ],
        STORE_SCHEMA,
    )

    def start(spark, landing, out, ck):
        return sfeed.start_upsert_stream(
            spark, landing, out, ck, initial_store=stored, max_files_per_trigger=1, available_now=True
        )

    out, feed = _run_in_two_stages(spark, landed, start, "upsert")
    got = sfeed.stream_store_table(spark, out).read().select("file_name", *BAR_COLUMNS, "from_feed")
    want = ingest.upsert_bars(stored, normalize.normalize_feed(feed))
    assert _same(got, want)
    assert got.where("file_name = 'OLD.parquet'").count() == 1


def test_quarantine_stream(spark, landed):
    def start(spark, landing, out, ck):
        return sfeed.start_quarantine_stream(spark, landing, out, ck, max_files_per_trigger=1, available_now=True)

    out, feed = _run_in_two_stages(spark, landed, start, "quarantine")
    got = spark.read.schema(sfeed.QUARANTINE_SCHEMA).parquet(out)
    want = feed_checks.feed_quarantine(feed)
    assert got.count() == 4
    assert _same(got, want)
