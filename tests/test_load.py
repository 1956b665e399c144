"""The end-to-end load, its feed variant, staging, gating and metrics."""

from __future__ import annotations

import tempfile

import pytest

from ledgerloom.plans import batch, controls, grids, history, load
from ledgerloom.plans.params import LoadParams
from ledgerloom.sources.tables import UnknownProviderError, MissingColumnError, conform_schema, LANDING_SCHEMA
from tests.compare import assert_same_bag


def test_load_trade_batch_publishes_shape_output(spark, sf_dir, duck):
    result = load.load_batch(spark, sf_dir)
    assert result.passed and result.code == 0, result.steps
    assert [s for s, _, _ in result.steps][-1] == "publish"
    out = result.output
    ids = sorted(r.id for r in out.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert_same_bag(out.drop("id"), duck, batch.SHAPE_OUTPUT_WITHOUT_ID_SQL)
    for g in list(grids.INHERITED_GRIDS) + list(grids.EXPANDED_GRIDS):
        table = spark.read.parquet(result.tables[f"grid_{g}"])
        dims = grids.INHERITED_GRIDS.get(g) or grids.EXPANDED_GRIDS[g]
        assert set(table.columns) == {"rss_product_id", "multiplier", *dims}
    manifest = {r.table for r in spark.read.json(result.run_dir + "/_manifest").collect()}
    assert {"trade_history", "fx_rate", "output", "extract_log"} <= manifest
    rolled = spark.read.parquet(result.tables["trade_history"])
    assert_same_bag(rolled, duck, history.ROLLBACK_TRADE_HISTORY_SQL)
    observed = {r.step: r.rows_affected for r in load.step_metrics(spark, sf_dir).collect()}
    assert result.metrics == {k: observed[k] for k in result.metrics}
    assert set(result.metrics) == set(observed)


def test_load_feed_batch_conforms_narrow_landing(spark, sf_dir, duck):
    feed_sql = batch.SHAPE_OUTPUT_WITHOUT_ID_SQL.replace("FROM lake_landing l", f"FROM ({load.STAGE_LANDING_BATCH_SQL}) l")
    out = load.load_feed_batch(spark, sf_dir)
    assert out.count() > 0
    assert_same_bag(out.drop("id"), duck, feed_sql)


def test_stage_landing_batch(spark, sf_dir, duck):
    assert assert_same_bag(load.stage_landing_batch(spark, sf_dir), duck, load.STAGE_LANDING_BATCH_SQL) > 0


def test_unknown_provider_and_missing_column_fail(spark, sf_dir):
    with pytest.raises(UnknownProviderError):
        load.stage_landing_batch(spark, sf_dir, "NOPE")
    feed = spark.read.parquet(f"{sf_dir}/feed_landing.parquet").drop("src_book_id")
    with pytest.raises(MissingColumnError):
        conform_schema(feed, LANDING_SCHEMA, {})


def test_step_metrics(spark, sf_dir, duck):
    assert_same_bag(load.step_metrics(spark, sf_dir), duck, load.STEP_METRICS_SQL) == 6


def test_gated_grid_load_reports_steps(spark, sf_dir, duck):
    rows = load.gated_grid_load(spark, sf_dir).collect()
    verdicts = {r.source_system_code: r for r in controls.gate_extract_ready(spark, sf_dir).collect()}
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source_system_code, []).append(r)
    assert set(by_source) == set(verdicts)
    for src, steps in by_source.items():
        steps.sort(key=lambda r: r.step_no)
        if verdicts[src].passed:
            assert [s.step for s in steps] == ["extract_ready", "stage_batch", "batch_not_empty", "build_grids"]
            assert all(s.passed for s in steps)
        else:
            assert len(steps) == 1 and not steps[0].passed and steps[0].code == verdicts[src].code


def test_load_stops_on_unready_source(spark, sf_dir):
    codes = {r.source_system_code: r for r in controls.gate_extract_ready(spark, sf_dir).collect()}
    failing = next(s for s, r in codes.items() if not r.passed)
    result = load.load_batch(spark, sf_dir, LoadParams(control_source=failing))
    assert not result.passed and result.step == "extract_ready" and result.code == codes[failing].code
    assert result.output.count() == 0


def test_rollback_and_rates_and_log_are_idempotent(spark, sf_dir):
    lake = spark.read.parquet(f"{sf_dir}/lake_landing.parquet")
    hist = spark.read.parquet(f"{sf_dir}/trade_history.parquet")
    once = history.rolled_back(hist, lake)
    twice = history.rolled_back(once, lake)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    fx = spark.read.parquet(f"{sf_dir}/fx_rate.parquet")
    added = controls.identity_rate_rows(fx)
    assert added.count() == 1  # CAD exists twice, USD is missing
    again = controls.identity_rate_rows(fx.unionByName(added))
    assert again.count() == 0
    control = spark.read.parquet(f"{sf_dir}/etl_control.parquet")
    log = control.selectExpr("CAST(extract_id AS BIGINT) AS extract_id", "2 AS type", "0 AS code", "'loaded' AS message")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log"
    first = sorted(map(tuple, controls.reset_log(log, control, "SRC01", path).collect()))
    e = [r for r in first if r[2] == -10000]
    assert len(e) == 1
    relog = controls.reset_log_slice(path, e[0][0], spark)
    assert sorted(map(tuple, relog.collect())) == first


def test_failed_history_write_ends_with_code_and_publishes_nothing(spark, sf_dir, monkeypatch):
    import os

    from pyspark.sql import functions as F

    def broken(history_df, batch_df, params):
        return history_df.withColumn("start_dt", F.raise_error(F.lit("disk full")).cast("timestamp_ntz"))

    monkeypatch.setattr(load, "rolled_back", broken)
    result = load.load_batch(spark, sf_dir)
    assert not result.passed and result.code == -30 and result.step == "rollback_history"
    assert not os.path.exists(result.run_dir + "/_manifest")
    assert result.output.count() == 0


def test_unknown_provider_fails_before_any_step(spark, sf_dir):
    with pytest.raises(UnknownProviderError):
        load.load_batch(spark, sf_dir, LoadParams(provider="NOPE"))
