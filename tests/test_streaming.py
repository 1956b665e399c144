"""Streaming jobs: final results equal the batch answer whatever the arrival
order and batch split, and a stop / restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import controls
from ledgerloom.streaming import queries
from tests.compare import assert_same_bag

CASES = [
    (queries.stream_latest_trade_version, queries.STREAM_LATEST_TRADE_VERSION_SQL),
    (queries.stream_restatement_floor, queries.STREAM_RESTATEMENT_FLOOR_SQL),
    (queries.stream_hourly_landing_counts, queries.STREAM_HOURLY_LANDING_COUNTS_SQL),
    (queries.stream_latest_exception_note, queries.STREAM_LATEST_EXCEPTION_NOTE_SQL),
    (queries.stream_extract_readiness, controls.GATE_EXTRACT_READY_SQL),
    (queries.stream_book_totals, queries.STREAM_BOOK_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_whole_table_matches_batch_answer(spark, sf_dir, duck, query, sql):
    assert assert_same_bag(query(spark, sf_dir), duck, sql) > 0


def _split(spark, sf_dir, table, parts, seed):
    """Write the table as ``parts`` files in a shuffled order; returns their paths."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{sf_dir}/{table}.parquet").withColumn("_r", F.rand(seed))
    paths = []
    for i in range(parts):
        lo, hi = i / parts, (i + 1) / parts
        p = f"{src}/part{i}"
        df.where((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths, into):
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(into, f"{i:03d}-{f}"))


@pytest.mark.parametrize("job,table,sql", [
    (queries.stream_latest_trade_version, "lake_landing", queries.STREAM_LATEST_TRADE_VERSION_SQL),
    (queries.stream_latest_exception_note, "trade_exception", queries.STREAM_LATEST_EXCEPTION_NOTE_SQL),
    (queries.stream_hourly_landing_counts, "lake_landing", queries.STREAM_HOURLY_LANDING_COUNTS_SQL),
    (queries.stream_book_totals, "lake_landing", queries.STREAM_BOOK_TOTALS_SQL),
], ids=["trade_version", "exception_note", "hourly_counts", "book_totals"])
def test_restart_and_order_independence(spark, sf_dir, duck, job, table, sql):
    paths = _split(spark, sf_dir, table, 4, seed=7)
    paths.reverse()  # arrive in another order than written
    incoming = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    _feed(paths[:2], incoming)
    job(spark, sf_dir, out_dir=out_dir, source_dir=incoming, max_files_per_trigger=1)
    _feed(paths[2:], incoming)  # the query was stopped; more files arrive, then it restarts
    final = job(spark, sf_dir, out_dir=out_dir, source_dir=incoming, max_files_per_trigger=1)
    assert_same_bag(final, duck, sql)


def test_empty_stream_gives_empty_result(spark, sf_dir):
    incoming = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    result = queries.stream_restatement_floor(spark, sf_dir, out_dir=out_dir, source_dir=incoming)
    assert result.count() == 0 and result.columns == ["rss_trade_sk", "floor_dt", "n_rows"]
