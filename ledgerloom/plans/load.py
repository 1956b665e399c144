"""The daily load end to end.

Steps, in order, each stopping the run with its code when it fails:

1. conformance: the provider's landing is aligned to the wide layout (an
   unknown provider or a missing required column fails the run here);
2. extract readiness of the control source (stop 0, reject -10 / -20), then
   staging: the conformed batch is snapshotted, so every later step reads the
   same rows;
3. empty batch (-20);
4. required dimension members (-25, -39, -50, -60, -80);
5. run-log reset of the extract (its slice only);
6. history rollback, written as a new snapshot (-30 on failure);
7. identity FX rates, written as a new snapshot (-70 / -75);
8. the six sales grids, each written as its own table;
9. the batch pipeline to the output layout, written as a snapshot.

Steps 6-9 read only the staged batch and reference tables, so they run as
concurrent jobs; a failure is reported for the first failing step in order.

The run is published (a manifest listing every table) only after all writes
succeeded, so a failed run leaves no half-published state; the inputs are
never overwritten.  Then the staged batch and other work tables are removed.  Gates collect one small verdict row each; all data work
is Spark jobs over the snapshots.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq
from ledgerloom.operators.gates import gate_extract_ready as extract_ready_gate
from ledgerloom.operators.gates import gate_required_members as required_members_gate
from ledgerloom.operators.gates import gate_row_count, step_metrics as step_metrics_rows
from ledgerloom.operators.history import restated_versions
from ledgerloom.plans import controls
from ledgerloom.plans.batch import (
    MAPPED_CTE,
    OUTPUT_COLUMNS,
    BatchInputs,
    counted_rows,
    processed,
    shape,
    stage_batch,
    working_rows,
)
from ledgerloom.plans.grids import build_grids, write_grids
from ledgerloom.plans.history import count_restated, rolled_back
from ledgerloom.plans.params import DEFAULT_PARAMS, LoadParams
from ledgerloom.sources.snapshots import SnapshotWriteError, new_run_dir, publish_run, remove_work_tables, stage_table, write_snapshot
from ledgerloom.sources.tables import read_table, stage_landing


class LoadStopped(RuntimeError):
    """A gate stopped the run with ``code``."""

    def __init__(self, message: str, code: int):
        super().__init__(message)
        self.code = code


@dataclass
class LoadResult:
    """Outcome of one run: ``code`` 0 and ``passed`` when the output was published."""

    passed: bool
    code: int
    step: str
    run_dir: str
    output: DataFrame
    tables: dict[str, str] = field(default_factory=dict)
    steps: list[tuple[str, bool, int]] = field(default_factory=list)
    seconds: dict[str, float] = field(default_factory=dict)
    metrics: dict[str, int] = field(default_factory=dict)


def _empty_output(spark: SparkSession) -> DataFrame:
    schema = ("id bigint, rss_trade_sk bigint, src_trade_id string, src_last_update_dt timestamp_ntz, src_trade_dt date, "
              "src_book_id string, src_product_id string, mapping_type string, rss_product_id bigint, "
              "src_e_trade_ind string, trade_ind_category string, src_risk_cd string, src_ccy_cd string, "
              "src_settlement_ccy string, src_legal_entity string, src_trade_qty decimal(20,6), "
              "src_revenue_grid_amt decimal(20,6), revenue_grid_amt_orig decimal(20,6), grid_info string")
    return spark.createDataFrame([], schema)


def load_batch(
    spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS, run_log: DataFrame | None = None,
    members: DataFrame | None = None, run_dir: str | None = None, current: Mapping[str, DataFrame] | None = None,
) -> LoadResult:
    """Run the whole load; see the module docstring for the steps.

    ``run_log`` is the existing run log (extract_id, type, code, message); the
    load writes it to the run's folder with the extract's slice reset.  Without
    one the log starts empty.  ``members`` (member_id, member_nm) holds securities and
    salespeople; with it, a missing unknown member stops the run with -25 or -80.

    The run writes into ``run_dir``, a new folder from :func:`new_run_dir`.  ``current`` may
    hold the ``trade_history`` and ``fx_rate`` to change, instead of those in ``data_dir``.
    Work tables are removed at the end, and if the run stops all its tables are.
    """
    run_dir = run_dir or new_run_dir(spark, f"load_{params.provider.lower()}")
    current = current or {}
    steps: list[tuple[str, bool, int]] = []
    tables: dict[str, str] = {}
    seconds: dict[str, float] = {}
    clock = [time.perf_counter()]

    def mark(step: str) -> None:
        now = time.perf_counter()
        seconds[step] = round(now - clock[0], 3)
        clock[0] = now
        steps.append((step, True, 0))

    def stop(step: str, code: int) -> LoadResult:
        steps.append((step, False, code))
        remove_work_tables(spark, run_dir)
        return LoadResult(False, code, step, run_dir, _empty_output(spark), {}, steps, seconds)

    # conform first: an unknown provider or a missing landing column fails
    # the run before anything else runs (the snapshot is written after the gate)
    conformed = stage_landing(spark, data_dir, params.provider)
    control = read_table(spark, data_dir, "etl_control")
    ready = extract_ready_gate(control, params.control_source).first()
    if ready is None or not ready["passed"]:
        return stop("extract_ready", 0 if ready is None else ready["code"])
    mark("extract_ready")

    batch = stage_batch(conformed, f"{run_dir}/batch", params)
    mark("stage_batch")

    if not gate_row_count(batch, "batch_not_empty", controls.CODE_EMPTY_BATCH).first()["passed"]:
        return stop("batch_not_empty", controls.CODE_EMPTY_BATCH)
    mark("batch_not_empty")

    product = read_table(spark, data_dir, "product")
    fx_rate = current.get("fx_rate", read_table(spark, data_dir, "fx_rate"))
    members = required_members_gate(controls.member_specs(product, fx_rate, members)).where(~F.col("passed")).first()
    if members is not None:
        return stop("required_members", members["code"])
    mark("required_members")

    tables["extract_log"] = f"{run_dir}/extract_log"
    controls.reset_log(run_log if run_log is not None else controls.empty_log(spark), control,
                       params.control_source, tables["extract_log"])
    mark("reset_extract_log")

    tables["trade_history"] = f"{run_dir}/trade_history"
    tables["fx_rate"] = f"{run_dir}/fx_rate"
    tables["output"] = f"{run_dir}/output"
    grids = build_grids(read_table(spark, data_dir, "grid_rule"), product, params.system)
    tables.update({f"grid_{g}": f"{run_dir}/grids/{g}" for g in grids})
    observation = Observation("mapping_rules")

    def write_output() -> DataFrame:
        observed = processed(working_rows(batch), BatchInputs(spark, data_dir), params).observe(observation, *mapping_counts())
        return write_snapshot(shape(observed, params), tables["output"])

    # the four writes depend only on the staged batch and reference tables, so
    # they run as concurrent Spark jobs; nothing is published unless all succeed
    history = current.get("trade_history", read_table(spark, data_dir, "trade_history"))
    writes = [
        ("rollback_history", lambda: write_snapshot(
            rolled_back(history, batch, params),
            tables["trade_history"], code=controls.CODE_HISTORY_WRITE)),
        ("ensure_identity_rates", lambda: controls.ensure_rates(fx_rate, tables["fx_rate"], params)),
        ("build_grids", lambda: write_grids(grids, f"{run_dir}/grids")),
        ("shape_output", write_output),
    ]

    def timed(fn):
        t0 = time.perf_counter()
        out = fn()
        return out, round(time.perf_counter() - t0, 3)

    results: dict[str, DataFrame] = {}
    failure: tuple[str, int] | None = None
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [(name, pool.submit(timed, fn)) for name, fn in writes]
        for name, fut in futures:
            try:
                results[name], seconds[name] = fut.result()
            except SnapshotWriteError as err:
                failure = failure or (name, err.code)
    if failure is not None:
        return stop(*failure)
    for name, _ in writes:
        steps.append((name, True, 0))
    output = results["shape_output"]
    metrics = {k: int(v) for k, v in observation.get.items()} | count_restated(history, batch, params)
    clock[0] = time.perf_counter()

    publish_run(spark, run_dir, tables)
    remove_work_tables(spark, run_dir, tables.values())
    mark("publish")
    return LoadResult(True, 0, "publish", run_dir, output.select(*OUTPUT_COLUMNS), tables, steps, seconds, metrics)


def mapping_counts() -> list:
    """Rows meeting each product-mapping rule as it runs (each among rows still
    without a mapping type), as aggregate expressions for ``observe``."""
    not_bdr = ~F.col("_m_bdr")
    untyped = not_bdr & ~F.col("_m_note")
    return [
        F.count_if(F.col("_m_bdr")).alias("map_bdr"),
        F.count_if(not_bdr & F.col("_m_note")).alias("map_note"),
        F.count_if(untyped & F.col("_m_plain")).alias("map_plain_xref"),
        F.count_if(untyped & F.col("_m_dated")).alias("map_dated_xref"),
    ]


def load_trade_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output rows of the standard load of the wide landing."""
    return load_batch(spark, data_dir, DEFAULT_PARAMS).output


def load_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output rows of the load when the batch comes from the narrow feed provider."""
    return load_batch(spark, data_dir, LoadParams(provider="FEED")).output


def stage_landing_batch(spark: SparkSession, data_dir: str, provider: str = "FEED") -> DataFrame:
    """The provider's landing in the wide layout, staged as the run's snapshot.  An
    empty batch stops the run with -20."""
    path = new_run_dir(spark, "staged_batch") + "/batch"
    staged = stage_table(stage_landing(spark, data_dir, provider), "landing_batch", path)
    if staged.isEmpty():
        raise LoadStopped("the staged batch is empty", controls.CODE_EMPTY_BATCH)
    return staged


def gated_grid_load(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Front half of the load per control source: readiness, staging, empty
    check, grids; one row per step reached.  Grids are written only for
    sources that pass every earlier step.

    The batch and the grids depend on the provider and the system alone, so they are
    written once.  Each source that passes gets a list of its grid tables in
    ``source=<code>``."""
    control = read_table(spark, data_dir, "etl_control")
    verdicts = {r["source_system_code"]: r for r in extract_ready_gate(control).collect()}
    run_dir = new_run_dir(spark, "gated_grid_load")
    rows = [(source, 1, "extract_ready", bool(v["passed"]), int(v["code"])) for source, v in sorted(verdicts.items())]
    ready = [source for source, _, _, passed, _ in rows if passed]
    if ready:
        staged = stage_table(stage_landing(spark, data_dir, params.provider), "landing_batch", f"{run_dir}/batch")
        filled = not staged.isEmpty()
        rows += [(source, 2, "stage_batch", True, 0) for source in ready]
        rows += [(source, 3, "batch_not_empty", filled, 0 if filled else controls.CODE_EMPTY_BATCH) for source in ready]
        if filled:
            grids = build_grids(read_table(spark, data_dir, "grid_rule"), read_table(spark, data_dir, "product"), params.system)
            write_grids(grids, f"{run_dir}/grids")
            tables = [(source, name, f"{run_dir}/grids/{name}") for source in ready for name in grids]
            tables = spark.createDataFrame(tables, "source string, table string, path string").coalesce(1)
            tables.write.mode("append").partitionBy("source").json(run_dir)  # beside the written tables
            rows += [(source, 4, "build_grids", True, 0) for source in ready]
    schema = "source_system_code string, step_no int, step string, passed boolean, code int"
    return spark.createDataFrame(rows, schema)


def step_metrics(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows affected by the history deletes and each product-mapping rule.

    History rows removed by the rollback count as same-time when a counted
    batch row of the trade has exactly their start, else as later.  Mapping
    rules are counted in the order they run, each among rows still without a
    mapping type.
    """
    lake = stage_landing(spark, data_dir, params.provider)
    counted = counted_rows(lake, params.system, params.excluded_provider)
    removed = restated_versions(read_table(spark, data_dir, "trade_history"), counted,
                                scope=code_eq("src_system_cd", params.system))
    mapped = processed(lake, BatchInputs(spark, data_dir), params, stage="map")
    not_bdr = ~F.col("_m_bdr")
    untyped = not_bdr & ~F.col("_m_note")
    return step_metrics_rows(
        [
            ("history_same_time_deleted", removed, F.col("reason") == "same_time"),
            ("history_later_deleted", removed, F.col("reason") == "later"),
            ("map_bdr", mapped, F.col("_m_bdr")),
            ("map_note", mapped, not_bdr & F.col("_m_note")),
            ("map_plain_xref", mapped, untyped & F.col("_m_plain")),
            ("map_dated_xref", mapped, untyped & F.col("_m_dated")),
        ]
    )


_COUNTED = """(SELECT * FROM lake_landing WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN'
   AND (src_provider IS NULL OR rtrim(src_provider) <> 'HOLD'))"""


def _step_metrics_sql() -> str:
    return f"""
WITH {MAPPED_CTE},
b AS {_COUNTED},
h AS (SELECT * FROM trade_history WHERE rtrim(src_system_cd) = 'MAIN'),
same_del AS (SELECT count(*) AS n FROM h WHERE EXISTS (SELECT 1 FROM b WHERE b.rss_trade_sk = h.rss_trade_id
             AND b.src_last_update_dt = h.start_dt)),
later_del AS (SELECT count(*) AS n FROM h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.rss_trade_sk = h.rss_trade_id
              AND b.src_last_update_dt = h.start_dt)
              AND EXISTS (SELECT 1 FROM b WHERE b.rss_trade_sk = h.rss_trade_id AND b.src_last_update_dt < h.start_dt))
SELECT 'history_same_time_deleted' AS step, (SELECT n FROM same_del) AS rows_affected
UNION ALL SELECT 'history_later_deleted', (SELECT n FROM later_del)
UNION ALL SELECT 'map_bdr', count(*) FILTER (WHERE m_bdr) FROM mapped2
UNION ALL SELECT 'map_note', count(*) FILTER (WHERE NOT m_bdr AND m_note) FROM mapped2
UNION ALL SELECT 'map_plain_xref', count(*) FILTER (WHERE NOT m_bdr AND NOT m_note AND plain_pid IS NOT NULL) FROM mapped2
UNION ALL SELECT 'map_dated_xref', count(*) FILTER (WHERE NOT m_bdr AND NOT m_note AND dated_pid IS NOT NULL) FROM mapped2
"""


STEP_METRICS_SQL = _step_metrics_sql()

STAGE_LANDING_BATCH_SQL = """
SELECT rss_trade_sk, src_trade_id, src_system_cd, src_provider, error_cd, src_last_update_dt, src_trade_dt, extract_dt,
  src_book_id, src_longnote_3, src_risk_cd, src_ccy_cd, src_instrument_ccy, src_e_trade_ind, src_comment,
  src_legal_entity, NULL::VARCHAR AS src_cpty_legal_entity, NULL::VARCHAR AS src_competitive_flag,
  NULL::INTEGER AS src_pre_num_dealers, 'N' AS is_processed_trade, NULL::VARCHAR AS message_id,
  NULL::VARCHAR AS src_gtm_trade_id, src_num_dealers, src_trade_qty, src_trade_price_amt, src_revenue_grid_amt,
  src_security_id, src_client_id, src_client_nm, src_coverage_salesperson_id, src_trade_status_cd, src_trade_type
FROM feed_landing
"""
