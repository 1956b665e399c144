"""Rows that cannot match a batch skip the join with it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.history import delete_later, delete_matching, possibly_restated, restatement_floor, rollback_history
from ledgerloom.operators.membership import membership_table, split_by_membership


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def history(spark):
    """Made-up versions of 5,000 trades, four each, and some without a trade or a start."""
    rows = [(t, day(d), "MAIN" if t % 5 else "ALT") for t in range(5000) for d in (0, 10, 20, 30)]
    return spark.createDataFrame(rows + [(None, day(20), "MAIN"), (7, None, "MAIN")] * 2, "rss_trade_id long, start_dt timestamp_ntz, sys string")


@pytest.fixture(scope="module")
def batch(spark):
    rows = [(t, day(20 + t % 3)) for t in range(0, 100)] + [(3, day(5)), (None, day(1)), (9999, day(2))]
    return spark.createDataFrame(rows, "rss_trade_sk int, src_last_update_dt timestamp_ntz")


def test_both_parts_are_the_table(history, batch):
    for slots in (64, 1 << 20):
        table = membership_table(batch, [F.col("rss_trade_sk").cast("long")], slots=slots)
        parts = split_by_membership(history, table, [F.col("rss_trade_id")], slots=slots)
        assert sorted(map(str, parts[0].union(parts[1]).collect())) == sorted(map(str, history.collect()))
        assert parts[1].join(batch, F.col("rss_trade_id") == F.col("rss_trade_sk")).count() == 0


def test_only_possible_matches_are_joined(history, batch):
    possible, untouched = possibly_restated(history, restatement_floor(batch), "rss_trade_id", "rss_trade_sk", "start_dt", F.col("sys") == "MAIN")
    assert 100 <= possible.count() < 200 < 19_000 < untouched.count()
    assert untouched._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(rss_trade_id") == 0


def test_results_equal_plain_comparison(history, batch):
    times = {}
    for t, ts in batch.collect():
        times.setdefault(t, []).append(ts)
    rows = [tuple(r) for r in history.collect()]
    keys = [("rss_trade_id", "rss_trade_sk")]

    def left(gone):
        return sorted(map(str, (r for r in rows if not (r[0] in times and r[0] is not None and r[1] and gone(r, times[r[0]])))))

    def got(df):
        return sorted(str(tuple(r)) for r in df.collect())

    assert got(rollback_history(history, batch, scope=F.col("sys") == "MAIN")) == left(lambda r, ts: r[2] == "MAIN" and r[1] >= min(ts))
    assert got(delete_matching(history, batch, keys)) == left(lambda r, ts: r[1] in ts)
    assert got(delete_later(history, batch, keys)) == left(lambda r, ts: r[1] > min(ts))


def test_empty_sides(history, batch):
    assert rollback_history(history, batch.limit(0)).count() == history.count()
    assert rollback_history(history.limit(0), batch).count() == 0
