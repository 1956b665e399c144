"""What is left in the folders of a load that ends well, is stopped or breaks off."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import batch, controls, grids, history, load
from ledgerloom.plans.params import LoadParams
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.snapshots import SnapshotWriteError, new_run_dir, remove_work_tables, work_root, write_snapshot
from ledgerloom.sources.tables import read_table


def tables_in(folder):
    """The paths below ``folder`` that hold data files."""
    return {os.path.relpath(at, folder).split("/in_load=")[0].split("/extract_id=")[0] for at, _, files in os.walk(folder) if any(f.startswith("part-") for f in files)}


@pytest.fixture
def warehouse(spark, sf_dir):
    return Warehouse.create(spark, *[read_table(spark, sf_dir, t) for t in ("trade_history", "fx_rate", "run_log")])


def count(duck, sql):
    return duck.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def test_only_published_tables_stay_after_a_load(spark, sf_dir):
    result = load.load_batch(spark, sf_dir)
    assert result.passed and "batch" not in result.tables
    assert tables_in(result.run_dir) == {os.path.relpath(p, result.run_dir) for p in result.tables.values()} | {"_manifest"}


def test_nothing_stays_after_a_stopped_load(spark, sf_dir, monkeypatch):
    def full(*args, **kwargs):
        raise SnapshotWriteError("disk full", -70)

    monkeypatch.setattr(controls, "ensure_rates", full)
    result = load.load_batch(spark, sf_dir)
    assert (result.passed, result.code, result.tables) == (False, -70, {}) and tables_in(result.run_dir) == set()


def test_only_own_runs_are_removed(spark):
    path = new_run_dir(spark, "test_own")
    write_snapshot(spark.range(3), f"{path}/a")
    write_snapshot(spark.range(3), f"{path}/sub/b", partition_by=None)
    with pytest.raises(ValueError):
        remove_work_tables(spark, work_root(spark))
    with pytest.raises(ValueError):
        remove_work_tables(spark, f"{path}/sub")
    assert remove_work_tables(spark, path, [f"{path}/a"]) == [f"{path}/sub/b"]
    assert spark.read.parquet(f"{path}/a").count() == 3


def test_rerun_after_a_broken_load(spark, sf_dir, duck, warehouse):
    broken = warehouse.new_run()
    batch.stage_batch(read_table(spark, sf_dir, "lake_landing"), f"{broken}/batch")
    log = read_table(spark, sf_dir, "run_log")
    extract = controls.latest_extract(read_table(spark, sf_dir, "etl_control"), "SRC01")
    other = f"{warehouse.log_path}/extract_id={log.where(f'extract_id <> {extract}').first()['extract_id']}"
    untouched = {f: os.stat(f"{other}/{f}").st_mtime_ns for f in os.listdir(other)}
    want = {
        "output": count(duck, batch.SHAPE_OUTPUT_WITHOUT_ID_SQL), "trade_history": count(duck, history.ROLLBACK_TRADE_HISTORY_SQL),
        "fx_rate": count(duck, controls.ENSURE_IDENTITY_RATES_SQL), "run_log": log.where(f"extract_id <> {extract}").count() + 1,
    } | {g: 0 for g in [*grids.INHERITED_GRIDS, *grids.EXPANDED_GRIDS]}
    want |= dict(duck.sql(f"SELECT grid_nm, count(*) FROM ({grids.BUILD_SALES_GRIDS_SQL}) GROUP BY ALL").fetchall())
    for _ in range(2):
        assert warehouse.load(sf_dir).passed
        assert {r["table_nm"]: r["n_rows"] for r in warehouse.sizes().collect()} == want
        assert len([t for t in tables_in(f"{warehouse.root}/runs") if not t.endswith("/_manifest")]) == 9
        assert len(tables_in(f"{warehouse.root}/runs")) == 10
    rows = [tuple(r) for r in warehouse.read("run_log").collect()]
    assert [r for r in rows if r[0] == extract] == [(extract, 2, 0, "loaded")]
    assert sorted(map(str, rows)) == sorted(map(str, [tuple(r) for r in log.where(f"extract_id <> {extract}").select("extract_id", "type", "code", "message").collect()] + [(extract, 2, 0, "loaded")]))
    assert {f: os.stat(f"{other}/{f}").st_mtime_ns for f in os.listdir(other)} == untouched


def test_stopped_or_failed_load_changes_nothing(spark, sf_dir, warehouse, monkeypatch):
    before = warehouse.tables()
    log = sorted(map(str, warehouse.read("run_log").collect()))
    control = controls.gate_extract_ready(spark, sf_dir)
    assert not warehouse.load(sf_dir, LoadParams(control_source=control.where("NOT passed").first()["source_system_code"])).passed
    monkeypatch.setattr(load, "publish_run", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.load(sf_dir)
    assert warehouse.tables() == before and warehouse.sizes().count() == 3
    assert sorted(map(str, warehouse.read("run_log").collect())) == log
    assert len(tables_in(f"{warehouse.root}/runs")) == 2
