"""Control gates, history and quality reports against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.plans import controls, history, quality
from tests.compare import assert_same_bag

CASES = [
    (controls.gate_extract_ready, controls.GATE_EXTRACT_READY_SQL),
    (controls.gate_batch_not_empty, controls.GATE_BATCH_NOT_EMPTY_SQL),
    (controls.ensure_identity_rates, controls.ENSURE_IDENTITY_RATES_SQL),
    (history.rollback_trade_history, history.ROLLBACK_TRADE_HISTORY_SQL),
    (history.restated_history_versions, history.RESTATED_HISTORY_VERSIONS_SQL),
    (history.trades_missing_history, history.TRADES_MISSING_HISTORY_SQL),
    (history.history_current_anomalies, history.HISTORY_CURRENT_ANOMALIES_SQL),
    (history.history_version_overlaps, history.HISTORY_VERSION_OVERLAPS_SQL),
    (quality.landing_duplicate_versions, quality.LANDING_DUPLICATE_VERSIONS_SQL),
    (quality.late_landing_versions, quality.LATE_LANDING_VERSIONS_SQL),
    (quality.rows_per_book, quality.ROWS_PER_BOOK_SQL),
    (quality.fx_rate_duplicates, quality.FX_RATE_DUPLICATES_SQL),
    (quality.exception_orphans, quality.EXCEPTION_ORPHANS_SQL),
    (quality.latest_exception_note, quality.LATEST_EXCEPTION_NOTE_SQL),
    (quality.exception_note_ties, quality.EXCEPTION_NOTE_TIES_SQL),
    (quality.plain_xref_lookup, quality.PLAIN_XREF_LOOKUP_SQL),
    (quality.dated_xref_lookup, quality.DATED_XREF_LOOKUP_SQL),
    (quality.dated_xref_overlaps, quality.DATED_XREF_OVERLAPS_SQL),
    (quality.extract_lag_ms, quality.EXTRACT_LAG_MS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, query, sql):
    assert assert_same_bag(query(spark, sf_dir), duck, sql) >= 0


def test_assign_output_ids_dense_and_ordered(spark, sf_dir):
    rows = quality.assign_output_ids(spark, sf_dir).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((v is not None, v) for v in (r.rss_trade_sk, r.src_last_update_dt, r.message_id))

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == spark.read.parquet(f"{sf_dir}/lake_landing.parquet").count()


def test_required_members_codes(spark):
    product = spark.createDataFrame([(5, "Structured Notes "), (3, "old Unknown"), (9, None)],
                                    "rss_product_id bigint, product_nm string")
    fx = spark.createDataFrame([(1, "XXX", "XXX", dt.date(1900, 1, 1)), (2, "CAD", "CAD", dt.date(1900, 1, 1))],
                               "fx_rate_id bigint, from_currency_code string, to_currency_code string, fx_rate_date date")
    members = spark.createDataFrame([(7, "UNKNOWN"), (4, None), (8, "UNKNOWN")], "member_id bigint, member_nm string")
    got = {r.gate: (r.member_id, r.passed, r.code) for r in controls.required_members(product, fx, members).collect()}
    assert got == {"security": (7, True, 0), "salesperson": (7, True, 0), "structured_product": (5, True, 0),
                   "unknown_product": (3, True, 0), "unknown_rate": (1, True, 0)}
    none = spark.createDataFrame([], "member_id bigint, member_nm string")
    missing = {r.gate: (r.passed, r.code) for r in controls.required_members(product.limit(0), fx.limit(0), none).collect()}
    assert missing == {"security": (False, -25), "salesperson": (False, -80), "structured_product": (False, -39),
                       "unknown_product": (False, -50), "unknown_rate": (False, -60)}


def test_reset_log_replaces_only_the_latest_slice(spark):
    import tempfile

    control = spark.createDataFrame([("SRC01", 10), ("SRC01 ", 12), ("SRC02", 15)], "source_system_code string, extract_id bigint")
    log = spark.createDataFrame([(10, 2, 0, "loaded"), (12, 2, 0, "loaded"), (12, 3, 5, "step"), (15, 2, 0, "loaded"),
                                 (15, 2, 0, "loaded")], controls.LOG_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    first = sorted(map(tuple, controls.reset_log(log, control, "SRC01", path).collect()))
    assert first == [(10, 2, 0, "loaded"), (12, 1, -10000, "Unexpected Error"), (15, 2, 0, "loaded"), (15, 2, 0, "loaded")]
    again = sorted(map(tuple, controls.reset_log_slice(path, 12, spark).collect()))
    assert again == first
