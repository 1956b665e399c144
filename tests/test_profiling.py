"""Approximate profiles checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

from ledgerloom.plans import profiling


def test_distinct_trades_within_bounds(spark, sf_dir, duck):
    got = {r.src_book_id: r.n_trades_est for r in profiling.approx_distinct_trades_per_book(spark, sf_dir).collect()}
    exact = dict(duck.sql("SELECT src_book_id, count(DISTINCT rss_trade_sk) FROM lake_landing GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for book, n in exact.items():
        if n <= 100:
            assert got[book] == n
        else:
            assert abs(got[book] - n) <= 0.05 * n


def test_lag_quantiles_within_rank_bounds(spark, sf_dir, duck):
    rows = profiling.approx_update_lag_quantiles(spark, sf_dir).collect()
    lags = {}
    for s, lag in duck.sql("SELECT src_system_cd, (epoch_us(extract_dt) - epoch_us(src_last_update_dt)) / 1e6 "
                           "FROM lake_landing").fetchall():
        lags.setdefault(s, []).append(lag)
    assert {r.src_system_cd for r in rows} == set(lags)
    for r in rows:
        xs = sorted(lags[r.src_system_cd])
        n = len(xs)
        assert r.n_rows == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= v <= xs[hi - 1]


def test_heavy_hitters(spark, sf_dir, duck):
    got = {r.src_book_id: r.est_rows for r in profiling.heavy_hitter_books(spark, sf_dir).collect()}
    n = duck.sql("SELECT count(*) FROM lake_landing").fetchall()[0][0]
    counts = dict(duck.sql("SELECT src_book_id, count(*) FROM lake_landing WHERE src_book_id IS NOT NULL GROUP BY 1").fetchall())
    for book, c in counts.items():
        if c >= 0.05 * n:
            assert book in got
        if c < 0.04 * n:
            assert book not in got
    for book, est in got.items():
        assert abs(est - counts[book]) <= 0.005 * n


def test_sample_is_reproducible_sub_bag(spark, sf_dir):
    a = profiling.sample_landing_by_system(spark, sf_dir).collect()
    b = profiling.sample_landing_by_system(spark, sf_dir).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    full = Counter(map(tuple, spark.read.parquet(f"{sf_dir}/lake_landing.parquet")
                       .select("rss_trade_sk", "src_system_cd", "src_last_update_dt", "message_id").collect()))
    assert not Counter(map(tuple, a)) - full
    per_system = Counter(r[1] for r in full.elements())
    got = Counter(r.src_system_cd for r in a)
    for s, n in per_system.items():
        assert abs(got.get(s, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
