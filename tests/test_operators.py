"""Edge cases of the operators on small hand-built tables (including odd rows:
NULL keys, repeated rows, blanks)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq
from ledgerloom.functions.scalars import fixed_width_timestamp, millis_between
from ledgerloom.operators.gates import gate_exists, gate_extract_ready, gate_first_match
from ledgerloom.operators.history import rollback_history
from ledgerloom.operators.ids import assign_ids
from ledgerloom.operators.lookup import lookup_effective, match_wildcard, update_from_lookup
from ledgerloom.operators.relational import insert_if_absent, latest_per_key, union_distinct
from ledgerloom.plans.batch import map_products_frame
from ledgerloom.plans.channels import channel_lookups, classify

D = dt.date
T = dt.datetime


def test_update_from_lookup_takes_smallest_and_never_fans_out(spark):
    df = spark.createDataFrame([(1, "B1", 0), (2, "B2", 0), (3, None, 0), (4, "B1", 0)], "k int, book string, pid bigint")
    lk = spark.createDataFrame([("B1", 30), ("B1", 20), ("B1", 20)], "key string, prod bigint")
    out = update_from_lookup(df, [F.col("book")], lk, ["key"], ["prod"], {"pid": "prod"}).orderBy("k").collect()
    assert [(r.k, r.pid) for r in out] == [(1, 20), (2, 0), (3, 0), (4, 20)]


def test_lookup_effective_bounds(spark):
    df = spark.createDataFrame(
        [(1, "B", D(2024, 1, 1)), (2, "B", D(2024, 6, 1)), (3, "B", D(2024, 3, 1)), (4, "C", D(2024, 1, 1)),
         (5, None, D(2024, 1, 1))],
        "k int, book string, d date",
    )
    lk = spark.createDataFrame(
        [("B", D(2024, 1, 1), D(2024, 6, 1), 7), ("B", D(2024, 2, 1), D(2024, 4, 1), 5), ("B", D(2024, 2, 1), D(2024, 4, 1), 5),
         ("C", None, D(2025, 1, 1), 9), ("C", D(2024, 1, 1), D(2024, 1, 1), 8)],
        "key string, s date, e date, p bigint",
    )
    out = {r.k: (r.best, r.n) for r in lookup_effective(df, F.col("book"), "d", lk, "key", "s", "e", "p", "best", "n").collect()}
    assert out[1] == (7, 1)  # equal to the start: match
    assert out[2] == (None, None)  # equal to the end: no match
    assert out[3] == (5, 3)  # overlapping intervals: smallest product, repeats counted
    assert out[4] == (None, None)  # NULL bound and empty interval match nothing
    assert out[5] == (None, None)


def test_match_wildcard_and_classify_electronic_wins(spark):
    echannel = spark.createDataFrame(
        [("MAIN", "C1", "Voice", "N"), ("MAIN", "C2", "Electronic (Sales)", "Y"), ("MAIN", "C3", "Electronic (Trade Desk)", "N"),
         ("MAIN ", "C4", "voice", "Y"), ("ALT", "C5", "Voice", "Y"), ("MAIN", "XDA", "Electronic (Sales)", "N")],
        "src_system_cd string, src_e_trade_ind string, e_trade_ind_category string, processed_trade string",
    )
    lookups = channel_lookups(echannel)
    rows = {(r.category, r.src_e_trade_ind, r.processed_trade) for r in lookups.collect()}
    assert ("V", "VCE", None) in rows and ("V", "C1", None) in rows and ("V", "C2", "Y") in rows
    assert ("E", "C3", "N") in rows and ("E", "C3", "Y") in rows and not any(r[1] in ("C4", "C5", "XDA") for r in rows)
    batch = spark.createDataFrame(
        [(1, "C1", "Y"), (2, "C2", "Y"), (3, "C3", "Y"), (4, "C2", "N"), (5, None, "N"), (6, "C9", None), (7, "C1", None),
         (8, "C3 ", "N")],
        "k int, src_e_trade_ind string, is_processed_trade string",
    )
    got = {r.k: r.trade_ind_category for r in classify(batch, lookups).collect()}
    # C2 is electronic flagged Y: its Y trades fall to the voice row (C2, Y), its N trades are electronic
    assert got == {1: "V", 2: "V", 3: "E", 4: "E", 5: " ", 6: " ", 7: "V", 8: "E"}
    voice = lookups.where("category = 'V'")
    m = {r.k: r.hit for r in match_wildcard(batch, F.col("src_e_trade_ind"), F.col("is_processed_trade"), voice,
                                            F.col("src_e_trade_ind"), F.col("processed_trade"), "hit").collect()}
    assert m[2] and m[1] and not m[4] and not m[5]


def test_latest_per_key_keeps_ties_and_repeats_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [("t1", T(2024, 1, 1), "a"), ("t1", T(2024, 1, 2), "b"), ("t1", T(2024, 1, 2), "c"), ("t1", T(2024, 1, 2), "c"),
         (None, T(2025, 1, 1), "x"), ("t2", None, "y")],
        "k string, ts timestamp_ntz, v string",
    )
    out = sorted(r.v for r in latest_per_key(df, ["k"], "ts").collect())
    assert out == ["b", "c", "c"]


def test_rollback_boundaries_and_provider(spark):
    hist = spark.createDataFrame(
        [(1, "MAIN", T(2024, 1, 1)), (1, "MAIN", T(2024, 1, 2)), (1, "MAIN", T(2024, 1, 3)), (1, "MAIN", None),
         (1, "ALT", T(2024, 1, 3)), (2, "MAIN", T(2024, 1, 3)), (1, "MAIN ", T(2024, 1, 2))],
        "rss_trade_id bigint, src_system_cd string, start_dt timestamp_ntz",
    )
    batch = spark.createDataFrame([(1, T(2024, 1, 2))], "rss_trade_sk bigint, src_last_update_dt timestamp_ntz")
    left = rollback_history(hist, batch, scope=code_eq("src_system_cd", "MAIN"))
    got = sorted((r.rss_trade_id, r.src_system_cd, r.start_dt) for r in left.collect() if r.start_dt is not None)
    assert got == [(1, "ALT", T(2024, 1, 3)), (1, "MAIN", T(2024, 1, 1)), (2, "MAIN", T(2024, 1, 3))]
    assert left.where("start_dt IS NULL").count() == 1
    again = rollback_history(left, batch, scope=code_eq("src_system_cd", "MAIN"))
    assert again.count() == left.count()


def test_assign_ids_dense_with_a_hot_key(spark):
    rows = [(1, "x")] * 500 + [(2, "y"), (None, "z"), (3, None)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(7)
    out = assign_ids(df, [F.col("k").asc_nulls_first()]).orderBy("id").collect()
    assert [r.id for r in out] == list(range(1, len(rows) + 1))
    assert out[0].k is None and [r.k for r in out[1:501]] == [1] * 500 and out[-1].k == 3


def test_gates(spark):
    empty = spark.createDataFrame([], "k int")
    assert not gate_exists(empty, None, "g", -20).first().passed
    assert gate_exists(empty, None, "g", 0, negate=True).first().passed
    df = spark.createDataFrame([(1,), (2,)], "k int")
    arms = [("big", F.max("k") > 5), ("two", F.count(F.lit(1)) == 2), ("pos", F.min("k") > 0)]
    assert gate_first_match(df, arms, "other").first().outcome == "two"
    control = spark.createDataFrame(
        [("S1", 1, "Y"), ("S1", 2, "N"), ("S2", 3, "N"), ("S3 ", 4, "Y"), ("S3", 5, "Y "), ("S4", 6, "y"), ("S5", 7, "Y")],
        "source_system_code string, extract_id bigint, status string",
    )
    got = {r.source_system_code: (r.passed, r.code, r.extract_id) for r in gate_extract_ready(control).collect()}
    assert got == {"S1": (False, -10, 2), "S2": (False, 0, 3), "S3": (False, -20, 5), "S4": (False, 0, 6),
                   "S5": (True, 0, 7)}


def test_sets_and_inserts(spark):
    a = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    assert sorted(map(tuple, union_distinct(a, b).collect()), key=str) == sorted([(1, "a"), (2, None), (3, "c")], key=str)
    seeded = insert_if_absent(a, b, ["k"])
    assert seeded.count() == 4 and insert_if_absent(seeded, b, ["k"]).count() == 4


def test_time_text_and_millisecond_lag(spark):
    df = spark.createDataFrame([(T(2024, 3, 10, 1, 59, 59, 999999), T(2024, 3, 10, 3, 0, 0, 1000)),
                                (T(2024, 1, 1), None)], "a timestamp_ntz, b timestamp_ntz")
    out = df.select(fixed_width_timestamp("a").alias("t"), millis_between("a", "b").alias("ms")).collect()
    assert out[0].t == "2024-03-10 01:59:59.999" and out[0].ms == 3600002
    assert out[1].ms is None


def _prepared(spark, rows):
    return spark.createDataFrame(
        rows, "rss_trade_sk bigint, src_trade_id string, src_book_id string, src_trade_dt date, src_product_id string, "
              "rss_product_id bigint, mapping_type string")


def test_mapping_priorities(spark):
    product = spark.createDataFrame([(50, "Structured Notes ")], "rss_product_id bigint, product_nm string")
    scope = spark.createDataFrame([("BS",)], "src_book_id string")
    xref = spark.createDataFrame(
        [("MAIN", "BX", 10, "PLAIN", None, None), ("MAIN", "BX", 11, "DATED", D(2024, 1, 1), D(2025, 1, 1)),
         ("MAIN", "PX1", 12, "PLAIN", None, None), ("MAIN", "BP", 13, "PLAIN", None, None)],
        "src_system_cd string, src_sys_product_id string, rss_product_id bigint, xref_kind string, start_dt date, end_dt date",
    )
    exc = spark.createDataFrame(
        [("T1", "MAIN", "PRODUCT OVERRIDE", "PX1 ", T(2024, 1, 1)), ("T1", "MAIN", "PRODUCT OVERRIDE", "PX9", T(2024, 2, 1)),
         ("T2 ", "MAIN", "PRODUCT OVERRIDE", "PX1", T(2024, 1, 1)), ("T2", "MAIN", "PRODUCT OVERRIDE", " ", T(2024, 3, 1)),
         ("T3", "MAIN", "product override", "PX1", T(2024, 1, 1))],
        "src_trade_id string, src_system_cd string, exception_type string, note string, src_last_update_dt timestamp_ntz",
    )
    d = D(2024, 6, 1)
    batch = _prepared(spark, [(1, "T9", "BS", d, "BS", 1, None), (2, "T1", "BX", d, "BX", 1, None),
                              (3, "T2", "BX", d, "BX", 1, None), (4, "T3", "BX", d, "BX", 1, None),
                              (5, "T3", "BP", d, "BP", 1, None), (6, "T3", "BQ", d, "BQ", 1, None),
                              (7, "T3", None, d, None, 1, None)])
    got = {r.rss_trade_sk: (r.rss_product_id, r.mapping_type, r.src_product_id)
           for r in map_products_frame(batch, scope, exc, xref, product).collect()}
    assert got[1] == (50, "BDR", "BS")
    assert got[2] == (11, None, "BX")  # latest note PX9 is unmapped: no fallback to the older mapped note
    assert got[3] == (12, "NOTE", "PX1")  # blank later note ignored, trimmed trade id matches
    assert got[4] == (11, None, "BX")  # lower-case exception type does not qualify; dated beats plain
    assert got[5] == (13, None, "BP")
    assert got[6] == (1, None, "BQ")
    assert got[7] == (1, None, None)


def test_overlapping_pairs_matches_brute_force(spark):
    import random

    from ledgerloom.operators.intervals import overlapping_pairs

    rnd = random.Random(5)
    rows = set()
    for _ in range(400):
        k = rnd.choice([1, 1, 1, 1, 2, 3])  # key 1 dominates
        s = rnd.randint(0, 60)
        e = None if rnd.random() < 0.1 else s + rnd.randint(0, 15)
        rows.add((k, s, e))
    rows = sorted(rows, key=str)
    df = spark.createDataFrame(rows, "k int, s int, e int")
    got = sorted(map(tuple, overlapping_pairs(df, ["k"], "s", "e").collect()), key=str)
    want = sorted(((a[0], a[1], a[2], b[1], b[2]) for a in rows for b in rows
                   if a[0] == b[0] and a[1] < b[1] and (a[2] is None or a[2] > b[1])), key=str)
    assert got == want

    closed = sorted({(k, s, e, rnd.randint(1, 3)) for k, s, e in rows if e is not None and e > s}, key=str)
    cdf = spark.createDataFrame(closed, "k int, s int, e int, p int")
    got2 = sorted(map(tuple, overlapping_pairs(cdf, ["k"], "s", "e", tie_break=["e", "p"]).collect()), key=str)
    want2 = sorted(((a[0], a[1], a[2], a[3], b[1], b[2], b[3]) for a in closed for b in closed
                    if a[0] == b[0] and a[1:] < b[1:] and a[1] < b[2] and b[1] < a[2]), key=str)
    assert got2 == want2
