"""The daily load as one audited run: each gate and step in order, with a written log.

The steps write their tables into the run's folder.  They are published together, by a
manifest, only after the last step; a run that a gate stops publishes nothing but its log.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.gates import gate_extract_ready, gate_row_count
from ledgerloom.plans import controls
from ledgerloom.plans.batch import BatchInputs, processed, shape, stage_batch, working_rows
from ledgerloom.plans.grids import build_grids, write_grids
from ledgerloom.plans.history import count_restated, rolled_back
from ledgerloom.plans.load import mapping_counts
from ledgerloom.plans.params import DEFAULT_PARAMS, LoadParams
from ledgerloom.sources.snapshots import SnapshotWriteError, new_run_dir, publish_run, write_snapshot
from ledgerloom.sources.tables import read_table, stage_landing

AUDIT_SCHEMA = "extract_id bigint, step_no int, step string, passed boolean, code int, rows_affected bigint"


def audited_load(
    spark: SparkSession, data_dir: str, members: DataFrame, earlier_log: DataFrame | None = None,
    params: LoadParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Run the load and return one row for each step reached; a failed gate is the last.

    ``members`` (member_id, member_nm) holds securities and salespeople.  The written log
    holds ``earlier_log`` with this extract's rows replaced.
    """
    run_dir = new_run_dir(spark, "audited_load")
    control, product, fx_rate, history = (
        read_table(spark, data_dir, t) for t in ("etl_control", "product", "fx_rate", "trade_history"))
    ready = gate_extract_ready(control, params.control_source).first()
    extract = ready["extract_id"] if ready else None

    @cache
    def batch() -> DataFrame:
        return stage_batch(stage_landing(spark, data_dir, params.provider), f"{run_dir}/batch", params)

    @cache
    def member_gates() -> dict:
        return {r["gate"]: r for r in controls.required_members(product, fx_rate, members).collect()}

    @cache
    def restated() -> dict[str, int]:
        write_snapshot(rolled_back(history, batch(), params), f"{run_dir}/trade_history", code=controls.CODE_HISTORY_WRITE)
        return count_restated(history, batch(), params)

    @cache
    def loaded() -> dict[str, int]:
        rules = Observation("mapping_rules")
        rows = processed(working_rows(batch()), BatchInputs(spark, data_dir), params).observe(rules, *mapping_counts())
        written = write_snapshot(shape(rows, params), f"{run_dir}/output")
        return {**rules.get, "output": written.count()}

    def grids() -> int:
        built = build_grids(read_table(spark, data_dir, "grid_rule"), product, params.system)
        return write_grids(built, f"{run_dir}/grids").count()

    def rates() -> int:
        controls.ensure_rates(fx_rate, f"{run_dir}/fx_rate", params)
        return controls.identity_rate_rows(fx_rate, params).count()

    gates = {
        "extract_ready": lambda: ready or {"passed": False, "code": 0},
        "batch_not_empty": lambda: gate_row_count(batch(), "batch_not_empty", controls.CODE_EMPTY_BATCH).first(),
    }
    work = {"sales_grids": grids, "identity_rates": rates}
    order = ["extract_ready", "batch_not_empty", "sales_grids", "security", "history_same_time_deleted",
             "history_later_deleted", "structured_product", "unknown_product", "unknown_rate", "identity_rates",
             "salesperson", "map_bdr", "map_note", "map_plain_xref", "map_dated_xref", "output"]

    log = []
    for number, step in enumerate(order, 1):
        passed, code, affected = True, 0, None
        try:
            if step in gates or step in ("security", "structured_product", "unknown_product", "unknown_rate", "salesperson"):
                verdict = gates[step]() if step in gates else member_gates()[step]
                passed, code = verdict["passed"], verdict["code"]
            elif step in work:
                affected = work[step]()
            else:
                affected = (restated() if step.startswith("history") else loaded())[step]
        except SnapshotWriteError as failure:
            passed, code = False, failure.code
        log.append((extract, number, step, passed, code, affected))
        if not passed:
            break

    rows = spark.createDataFrame(log, AUDIT_SCHEMA)
    kept = rows if earlier_log is None else earlier_log.where(~F.col("extract_id").eqNullSafe(extract)).unionByName(rows)
    written = write_snapshot(kept, f"{run_dir}/run_log")
    if log[-1][3]:
        publish_run(spark, run_dir, {t: f"{run_dir}/{t}" for t in ("grids", "trade_history", "fx_rate", "output", "run_log")})
    return written.where(F.col("extract_id").eqNullSafe(extract))
