"""Randomised checks of the intricate operators against brute-force Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators.hierarchy import inherit_rules
from ledgerloom.operators.lookup import lookup_effective
from ledgerloom.operators.relational import latest_per_key

BASE = dt.date(2024, 1, 1)
day = st.integers(0, 30)
maybe_day = st.one_of(st.none(), day)

intervals = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), maybe_day, maybe_day, st.integers(1, 9)), max_size=25)
points = st.lists(st.tuples(st.sampled_from(["A", "B", "D", None]), day), min_size=1, max_size=25)


def _d(x):
    return None if x is None else BASE + dt.timedelta(days=x)


@settings(max_examples=8, deadline=None)
@given(intervals, points)
def test_lookup_effective_equals_brute_force(spark, lk_rows, pt_rows):
    lk = spark.createDataFrame([(k, _d(s), _d(e), p) for k, s, e, p in lk_rows],
                               "key string, s date, e date, p bigint")
    pts = spark.createDataFrame([(i, k, _d(x)) for i, (k, x) in enumerate(pt_rows)], "i int, k string, d date")
    got = {r.i: (r.best, r.n) for r in lookup_effective(pts, F.col("k"), "d", lk, "key", "s", "e", "p", "best", "n").collect()}
    for i, (k, x) in enumerate(pt_rows):
        hits = [p for kk, s, e, p in lk_rows if k is not None and kk == k and s is not None and e is not None and s <= x < e]
        assert got[i] == ((min(hits), len(hits)) if hits else (None, None))


rows_strategy = st.lists(st.tuples(st.sampled_from(["t1", "t2", "t3", None]), st.one_of(st.none(), st.integers(0, 4)),
                                   st.integers(0, 3)), max_size=30)


@settings(max_examples=8, deadline=None)
@given(rows_strategy)
def test_latest_per_key_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, ts int, v int")
    got = Counter(map(tuple, latest_per_key(df, ["k"], "ts").collect()))
    top = {}
    for k, ts, _ in rows:
        if k is not None and ts is not None:
            top[k] = max(top.get(k, ts), ts)
    want = Counter(r for r in rows if r[0] is not None and r[1] is not None and r[1] == top[r[0]])
    assert got == want


# a fixed four-level tree: 1 -> (2, 3); 2 -> (4, 5); 3 -> 6; 4 -> 7 (7 lists itself twice)
TREE = [(1, 1, [1]), (2, 2, [1, 2]), (3, 2, [1, 3]), (4, 3, [1, 2, 4]), (5, 3, [1, 2, 5]), (6, 3, [1, 3, 6]),
        (7, 4, [1, 2, 4, 7, 7]), (8, None, [1, 8])]
rules_strategy = st.lists(st.tuples(st.sampled_from([1, 2, 3, 4, 5, 7, 9]), st.sampled_from(["Y", "N", "y", None]),
                                    st.sampled_from(["FI", "EQ", None]), st.integers(1, 3)), max_size=20)


@settings(max_examples=8, deadline=None)
@given(rules_strategy)
def test_inherit_rules_equals_brute_force(spark, rules):
    cols = "rss_product_id bigint, product_hierarchy_depth int, " + ", ".join(
        f"rss_product_lvl{i}_id bigint" for i in range(1, 6))
    product = spark.createDataFrame([(pid, d, *(lv + [None] * 5)[:5]) for pid, d, lv in TREE], cols)
    start, end = dt.date(2024, 1, 1), dt.date(2025, 1, 1)
    rdf = spark.createDataFrame([(n, w, c, start, end, Decimal(m)) for n, w, c, m in rules],
                                "rss_product_id bigint, with_children string, cc_code string, start_dt date, end_dt date, "
                                "multiplier decimal(20,6)")
    got = Counter((r.rss_product_id, r.cc_code, r.multiplier) for r in
                  inherit_rules(rdf, product, ["cc_code", "start_dt", "end_dt"]).collect())
    depth = {pid: d for pid, d, _ in TREE}
    direct = [(n, c, Decimal(m)) for n, w, c, m in rules if w == "N"]
    cands = []
    for n, w, c, m in rules:
        if w != "Y" or c is None or depth.get(n) is None:
            continue
        for pid, _, lv in TREE:
            if n in lv:
                cands.append((pid, c, Decimal(m), depth[n]))
    best = {}
    for pid, c, m, d in cands:
        best[(pid, c)] = max(best.get((pid, c), d), d)
    direct_keys = {(n, c) for n, c, _ in direct}
    inherited = [(pid, c, m) for pid, c, m, d in cands if d == best[(pid, c)] and (pid, c) not in direct_keys]
    assert got == Counter(direct + inherited)
