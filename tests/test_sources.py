"""Snapshots never overwrite, map write failures to the step's code, and
staging exposes the batch under a session or global name."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql.types import StructType

from ledgerloom.sources.snapshots import SnapshotWriteError, stage_table, write_snapshot
from ledgerloom.sources.tables import LANDING_SCHEMA, conform_schema, stage_landing


def test_snapshot_never_overwrites_and_maps_the_code(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    back = write_snapshot(df, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(1, "a"), (1, "a"), (2, None)], key=str)
    with pytest.raises(SnapshotWriteError) as err:
        write_snapshot(df, path, code=-30)
    assert err.value.code == -30
    assert back.count() == 3  # the first snapshot is untouched


def test_empty_partitioned_snapshot_reads_as_empty(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    empty = spark.createDataFrame([], "k int, v string")
    back = write_snapshot(empty, path, partition_by=["k"])
    assert back.count() == 0 and back.columns == ["k", "v"]


def test_stage_table_session_and_global(spark, sf_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = stage_landing(spark, sf_dir, "FEED")
    staged = stage_table(feed, "feed_batch", run + "/a")
    assert spark.table("feed_batch").count() == staged.count() == feed.count()
    stage_table(feed, "feed_batch_shared", run + "/b", scope="global")
    assert spark.table("global_temp.feed_batch_shared").count() == feed.count()
    assert [f.name for f in staged.schema] == [f.name for f in LANDING_SCHEMA]
    assert staged.where("is_processed_trade <> 'N' OR message_id IS NOT NULL").count() == 0


def test_conform_casts_and_orders_by_name(spark):
    df = spark.createDataFrame([("x", 5)], "src_trade_id string, rss_trade_sk int")
    out = conform_schema(df, StructType(LANDING_SCHEMA.fields[:2]))
    assert out.columns == ["rss_trade_sk", "src_trade_id"] and dict(out.dtypes)["rss_trade_sk"] == "bigint"
