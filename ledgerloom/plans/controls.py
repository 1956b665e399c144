"""Run control: readiness and member gates, the run log reset and the
identity FX rates the load needs before it writes anything."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, trimmed
from ledgerloom.functions.scalars import audit_columns
from ledgerloom.operators.gates import MemberSpec, gate_extract_ready as _extract_ready
from ledgerloom.operators.gates import gate_required_members as _required_members
from ledgerloom.operators.gates import gate_row_count
from ledgerloom.plans.params import DEFAULT_PARAMS, LoadParams
from ledgerloom.sources.snapshots import SnapshotWriteError, new_run_dir, write_snapshot
from ledgerloom.sources.tables import read_table, stage_landing

#: Return codes of the load's stop and reject conditions.
CODE_NOT_READY = -10
CODE_EMPTY_BATCH = -20
CODE_HISTORY_WRITE = -30
CODE_RATE_INSERT = -70
CODE_RATE_MISSING = -75
PLACEHOLDER_TYPE, PLACEHOLDER_CODE, PLACEHOLDER_MESSAGE = 1, -10000, "Unexpected Error"
SENTINEL_DATE = dt.date(1900, 1, 1)


def gate_extract_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readiness verdict of every control source."""
    return _extract_ready(read_table(spark, data_dir, "etl_control"))


def gate_batch_not_empty(spark: SparkSession, data_dir: str, provider: str = DEFAULT_PARAMS.provider) -> DataFrame:
    """Stops the load with -20 when the staged batch holds no rows."""
    return gate_row_count(stage_landing(spark, data_dir, provider), "batch_not_empty", CODE_EMPTY_BATCH)


def member_specs(product: DataFrame, fx_rate: DataFrame, members: DataFrame | None) -> list[MemberSpec]:
    specs = []
    if members is not None:
        specs.append(MemberSpec("security", members, "member_id", code_eq("member_nm", "UNKNOWN"), -25))
    specs.append(MemberSpec("structured_product", product, "rss_product_id", code_eq("product_nm", "Structured Notes"), -39))
    specs.append(MemberSpec("unknown_product", product, "rss_product_id", F.upper("product_nm").contains("UNKNOWN"), -50))
    specs.append(
        MemberSpec(
            "unknown_rate", fx_rate, "fx_rate_id",
            code_eq("from_currency_code", "XXX") & code_eq("to_currency_code", "XXX")
            & (F.col("fx_rate_date") == F.lit(SENTINEL_DATE)),
            -60,
        )
    )
    if members is not None:
        specs.append(MemberSpec("salesperson", members, "member_id", code_eq("member_nm", "UNKNOWN"), -80))
    return specs


def required_members(product: DataFrame, fx_rate: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(gate, member_id, passed, code) for the sentinel members the load points
    unmapped rows at: the structured and unknown products, the sentinel rate,
    and, given a member table (member_id, member_nm), the unknown security and
    salesperson."""
    return _required_members(member_specs(product, fx_rate, members))


#: Columns of the run log: one message per extract and step.
LOG_SCHEMA = "extract_id bigint, type int, code int, message string"


def empty_log(spark: SparkSession) -> DataFrame:
    """A run log without messages."""
    return spark.createDataFrame([], LOG_SCHEMA)


def latest_extract(control: DataFrame, source: str) -> int | None:
    row = control.where(code_eq("source_system_code", source)).agg(F.max("extract_id").alias("e")).first()
    return None if row is None else row["e"]


def replace_log_slice(log_path: str, extract_id: int, spark: SparkSession, type: int, code: int, message: str) -> DataFrame:
    """Replace the written log's messages of ``extract_id`` by one.

    The log is partitioned by extract id and overwritten with dynamic partition
    overwrite, so the messages of other extracts are not rewritten.
    """
    row = spark.createDataFrame([(type, code, message, extract_id)], "type int, code int, message string, extract_id bigint")
    (
        row.coalesce(1).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("extract_id")
        .parquet(log_path)
    )
    return read_log(spark, log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The messages of a written run log."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_path).select("extract_id", "type", "code", "message")


def reset_log_slice(log_path: str, extract_id: int, spark: SparkSession) -> DataFrame:
    """Replace the messages of ``extract_id`` by the placeholder of a run without a result;
    a rerun writes the same row again."""
    return replace_log_slice(log_path, extract_id, spark, PLACEHOLDER_TYPE, PLACEHOLDER_CODE, PLACEHOLDER_MESSAGE)


def reset_log(log: DataFrame, control: DataFrame, source: str, log_path: str) -> DataFrame:
    """Write the run log as a snapshot partitioned by extract, then reset the
    slice of ``source``'s latest extract to one placeholder row.

    Only that slice is rewritten; applying the reset again gives the same
    rows.  Returns the log after the reset.
    """
    spark = log.sparkSession
    write_snapshot(log.select("extract_id", "type", "code", "message"), log_path, partition_by=["extract_id"],
                   cluster=True)
    extract = latest_extract(control, source)
    if extract is None:
        return read_log(spark, log_path)
    return reset_log_slice(log_path, extract, spark)


def identity_rate_rows(fx_rate: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """New identity rows for the currencies that lack one; ids continue after the highest id."""
    spark = fx_rate.sparkSession
    identity = (trimmed("from_currency_code") == trimmed("to_currency_code")) & trimmed("from_currency_code").isin(
        list(params.identity_currencies)
    )
    row = fx_rate.agg(
        F.max("fx_rate_id").alias("top"),
        F.collect_set(F.when(identity, trimmed("from_currency_code"))).alias("have"),
    ).first()
    have = set(row["have"] or [])
    missing = [c for c in params.identity_currencies if c not in have]
    top = row["top"] or 0
    rows = [(top + i + 1, c) for i, c in enumerate(missing)]
    new = spark.createDataFrame(rows, "fx_rate_id bigint, from_currency_code string").withColumns(
        {
            "to_currency_code": F.col("from_currency_code"),
            "fx_rate": F.lit(1).cast("decimal(20,6)"),
            "fx_rate_date": F.lit(SENTINEL_DATE),
            "producer_last_update_id": F.lit(params.rate_producer),
            "error_cd": F.lit("0"),
            **audit_columns(params.run_ts, params.run_user),
        }
    )
    return new.select(*fx_rate.columns)


def ensure_rates(fx_rate: DataFrame, path: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Write ``fx_rate`` plus the missing identity rows as a new snapshot.

    A failed write raises with -70; a currency still missing in the written
    snapshot raises with -75.
    """
    written = write_snapshot(fx_rate.unionByName(identity_rate_rows(fx_rate, params)), path, code=CODE_RATE_INSERT)
    check = identity_rate_rows(written, params)
    if check.limit(1).count():
        raise SnapshotWriteError("identity rates still missing after insert", CODE_RATE_MISSING)
    return written


def ensure_identity_rates(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """``fx_rate`` with the identity rates of the home currencies present."""
    return ensure_rates(read_table(spark, data_dir, "fx_rate"), new_run_dir(spark, "fx_rate") + "/fx_rate", params)


GATE_EXTRACT_READY_SQL = """
WITH c AS (SELECT rtrim(source_system_code) AS s, extract_id, coalesce(rtrim(status) = 'Y', false) AS ready FROM etl_control),
g AS (SELECT s, count(*) FILTER (WHERE ready) AS n_ready, max(extract_id) AS last_id FROM c GROUP BY s)
SELECT g.s AS source_system_code, 'extract_ready' AS gate,
  (g.n_ready = 1 AND (SELECT ready FROM c WHERE c.s = g.s AND c.extract_id = g.last_id)) AS passed,
  (CASE WHEN g.n_ready = 0 THEN 0 WHEN NOT (SELECT ready FROM c WHERE c.s = g.s AND c.extract_id = g.last_id) THEN -10
        WHEN g.n_ready > 1 THEN -20 ELSE 0 END)::INTEGER AS code,
  g.last_id AS extract_id
FROM g
"""

GATE_BATCH_NOT_EMPTY_SQL = """
SELECT 'batch_not_empty' AS gate, count(*) AS row_count, count(*) > 0 AS passed,
       (CASE WHEN count(*) > 0 THEN 0 ELSE -20 END)::INTEGER AS code FROM lake_landing
"""

ENSURE_IDENTITY_RATES_SQL = """
WITH cur(c, pos) AS (VALUES ('CAD', 1), ('USD', 2)),
miss AS (SELECT c, pos FROM cur WHERE NOT EXISTS (SELECT 1 FROM fx_rate WHERE rtrim(from_currency_code) = c
         AND rtrim(to_currency_code) = c)),
new AS (SELECT (SELECT max(fx_rate_id) FROM fx_rate) + row_number() OVER (ORDER BY pos) AS fx_rate_id,
        1::DECIMAL(20,6) AS fx_rate, c AS from_currency_code, c AS to_currency_code, DATE '1900-01-01' AS fx_rate_date,
        'WH' AS producer_last_update_id, '0' AS error_cd, TIMESTAMP '2026-01-01 00:00:00' AS src_last_update_dt,
        'loader' AS stg_created_by_uid, TIMESTAMP '2026-01-01 00:00:00' AS stg_creation_dt,
        'loader' AS stg_last_update_uid, TIMESTAMP '2026-01-01 00:00:00' AS stg_last_update_dt FROM miss)
SELECT fx_rate_id, fx_rate, from_currency_code, to_currency_code, fx_rate_date, producer_last_update_id, error_cd,
       src_last_update_dt, stg_created_by_uid, stg_creation_dt, stg_last_update_uid, stg_last_update_dt FROM fx_rate
UNION ALL SELECT * FROM new
"""

