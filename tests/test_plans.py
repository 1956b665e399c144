"""Plan properties: no nested-loop or cartesian joins, no Python UDFs in the
batch jobs, no window without a partition key, filters pushed into the scan,
and results independent of how the input is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerloom.plans import batch, grids, history, quality
from ledgerloom.plans.batch import BatchInputs, processed
from ledgerloom.sources.tables import stage_landing

JOBS = [
    grids.inherit_adjustment_grid,
    grids.expand_risk_ccy_channel_grid,
    batch.map_products,
    batch.label_pricing_rules,
    history.restated_history_versions,
    quality.dated_xref_lookup,
    quality.landing_duplicate_versions,
]

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_nested_loops_or_python(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for op in FORBIDDEN:
        assert op not in plan, op
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line and "specifiedwindowframe" in line
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith(("specifiedwindowframe", "_pid")), line


def test_codes_reach_the_scan(spark, sf_dir):
    plan = batch.prepare_batch(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(src_system_cd,MAIN)" in plan and "StringStartsWith(error_cd,0)" in plan


def test_results_ignore_input_partitioning(spark, sf_dir):
    inputs = BatchInputs(spark, sf_dir)
    lake = stage_landing(spark, sf_dir, "DLAKE")
    cols = ["rss_trade_sk", "src_last_update_dt", "src_book_id", "src_product_id", "mapping_type", "rss_product_id",
            "trade_ind_category", "grid_info"]
    a = Counter(map(tuple, processed(lake, inputs).select(*cols).collect()))
    b = Counter(map(tuple, processed(lake.repartition(13, "src_book_id"), inputs).select(*cols).collect()))
    c = Counter(map(tuple, processed(lake.coalesce(1), inputs).select(*cols).collect()))
    assert a == b == c
