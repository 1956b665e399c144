"""Multipliers, rates, provider comparison and history updates against row-by-row SQL,
and the audited load's order, stops and published tables."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import audit, comparison, grids, history, load
from ledgerloom.plans.batch import BatchInputs, processed
from ledgerloom.sources.snapshots import work_root
from ledgerloom.sources.tables import read_table, stage_landing
from tests.compare import spark_rows


def test_same_batch_again_leaves_history_unchanged(spark, sf_dir):
    batch = stage_landing(spark, sf_dir, "DLAKE")
    mapped = processed(batch, BatchInputs(spark, sf_dir), stage="map")
    once = history.history_insert_after_rollback(spark, sf_dir)
    assert sorted(map(str, spark_rows(once))) == sorted(map(str, spark_rows(history.updated_history(once, batch, mapped))))


def _members(spark, *names):
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "member_id bigint, member_nm string")


def test_audited_load_replaces_its_own_log_rows(spark, sf_dir):
    members = _members(spark, "UNKNOWN")
    first = audit.audited_load(spark, sf_dir, members)
    other = first.withColumn("extract_id", F.lit(-1).cast("bigint"))
    again = audit.audited_load(spark, sf_dir, members, first.unionByName(other))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect())) and again.count() == 16
    newest = max(glob.glob(f"{work_root(spark)}/audited_load/*/run_log"), key=lambda p: spark.read.parquet(p).count())
    assert spark.read.parquet(newest).count() == 32


def test_missing_member_stops_the_run_unpublished(spark, sf_dir):
    before = set(glob.glob(f"{work_root(spark)}/audited_load/*/_manifest"))
    log = audit.audited_load(spark, sf_dir, _members(spark, "Somebody")).orderBy("step_no").collect()
    assert [r.step for r in log] == ["extract_ready", "batch_not_empty", "sales_grids", "security"]
    assert (log[-1].passed, log[-1].code) == (False, -25)
    assert set(glob.glob(f"{work_root(spark)}/audited_load/*/_manifest")) == before
    assert load.load_batch(spark, sf_dir, members=_members(spark, "Somebody")).code == -25


def test_grids_are_written_only_for_sources_that_pass(spark, sf_dir):
    steps = load.gated_grid_load(spark, sf_dir)
    passed = {r[0] for r in steps.where("step = 'build_grids'").select("source_system_code").collect()}
    folders = max(glob.glob(f"{work_root(spark)}/gated_grid_load/*"))
    assert passed and {p.rsplit("=", 1)[1] for p in glob.glob(f"{folders}/source=*")} == passed


def test_sources_share_grids_that_are_written_once(spark, sf_dir):
    before = set(glob.glob(f"{work_root(spark)}/gated_grid_load/*"))
    steps = load.gated_grid_load(spark, sf_dir)
    passed = steps.where("step = 'build_grids'").count()
    (run_dir,) = set(glob.glob(f"{work_root(spark)}/gated_grid_load/*")) - before
    written = {p.removesuffix("/_SUCCESS") for p in glob.glob(f"{run_dir}/**/_SUCCESS", recursive=True)} - {run_dir, f"{run_dir}/batch"}
    listed = [r.path for p in glob.glob(f"{run_dir}/source=*") for r in spark.read.json(p).collect()]
    assert passed > 1 and len(written) == 6 and sorted(listed) == sorted([*written] * passed)
    assert all(spark.read.parquet(p).count() for p in written)


def test_looked_up_rules_are_rows_of_the_grids(spark, sf_dir):
    rules, product = read_table(spark, sf_dir, "grid_rule"), read_table(spark, sf_dir, "product")
    leaf = product.where("product_hierarchy_depth = 5").agg(F.min("rss_product_id")).first()[0]
    # Codes with trailing blanks, an unknown product and a missing code, made up for the test.
    wanted = [(leaf, "EQ ", "A", "USD", "Y"), (leaf, "FX", "SA ", "EUR", "N"), (-5, "EQ", "A", "USD", "Y"), (leaf, None, None, "USD", "N")]
    wanted = spark.createDataFrame(wanted, "rss_product_id long, cc_code string, src_risk_cd string, src_ccy_cd string, etrade_flag string")
    whole, some = grids.build_grids(rules, product, "MAIN"), grids.build_grids(rules, product, "MAIN", wanted)
    sizes = set()
    for name, grid in whole.items():
        codes = grids.grid_codes(name)
        asked = {tuple(r) for r in wanted.select("rss_product_id", *[F.rtrim(c) for c in codes]).collect() if None not in tuple(r)}
        rows = [r for r in grid.select("rss_product_id", *codes, "start_dt", "end_dt", "multiplier").collect()
                if (r[0], *[c and c.rstrip(" ") for c in r[1 : 1 + len(codes)]]) in asked]
        got = some[name].select("rss_product_id", *codes, "start_dt", "end_dt", "multiplier").collect()
        assert sorted(map(str, got)) == sorted(map(str, rows))
        sizes.add(len(rows))
    assert max(sizes) > 0
