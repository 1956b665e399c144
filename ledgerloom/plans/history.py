"""History rollback and the history / landing consistency reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, code_ne_or_null
from ledgerloom.operators.history import restated_versions, rollback_history
from ledgerloom.operators.intervals import overlapping_pairs
from ledgerloom.operators.membership import membership_table, split_by_membership
from ledgerloom.plans.batch import MAPPED_CTE, BatchInputs, clean_rows, counted_rows, processed
from ledgerloom.plans.params import DEFAULT_PARAMS, LoadParams
from ledgerloom.sources.snapshots import new_run_dir, publish_run, write_snapshot
from ledgerloom.sources.tables import read_table, stage_landing

HISTORY_COLUMNS = [
    "rss_trade_id", "src_system_cd", "start_dt", "end_dt", "src_trade_dt", "is_current_ind", "src_book_id",
    "rss_product_id", "src_trade_qty", "src_revenue_grid_amt",
]


def rolled_back(history: DataFrame, batch: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """History without the versions the batch restates (system-scoped)."""
    counted = counted_rows(batch, params.system, params.excluded_provider)
    return rollback_history(history, counted, scope=code_eq("src_system_cd", params.system))


def rollback_trade_history(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """History after rollback, written as a new snapshot (the input is never overwritten)."""
    history = read_table(spark, data_dir, "trade_history")
    batch = stage_landing(spark, data_dir, params.provider)
    path = new_run_dir(spark, "trade_history") + "/trade_history"
    return write_snapshot(rolled_back(history, batch, params), path, code=-30)


def version_rows(mapped: DataFrame, params: LoadParams = DEFAULT_PARAMS, *by: Column) -> DataFrame:
    """One version for each trade, update time and value of ``by`` in product-mapped landing
    rows.  Of several rows the latest extracted counts, then the greatest values."""
    counted = mapped.where(code_ne_or_null("src_provider", params.excluded_provider))
    quantity = F.coalesce("src_trade_qty", F.lit(0).cast("decimal(20,6)")).alias("src_trade_qty")
    keys = [F.col("rss_trade_sk").alias("rss_trade_id"), F.col("src_last_update_dt").alias("start_dt"), *by]
    return counted.groupBy(*keys).agg(
        F.max(F.struct("extract_dt", "src_trade_dt", "src_book_id", "rss_product_id", quantity, "src_revenue_grid_amt")).alias("_v"))


def history_rows(versions: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Versions with their ``end_dt`` in the layout of the history; those without an end are current."""
    return versions.select("*", "_v.*").withColumns({
        "src_system_cd": F.lit(params.system), "is_current_ind": F.when(F.col("end_dt").isNull(), "Y").otherwise("N"),
    }).select(*HISTORY_COLUMNS)


def added_versions(mapped: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """The history versions that product-mapped landing rows add.  Each ends where the trade's next one starts."""
    following = F.lead("start_dt").over(Window.partitionBy("rss_trade_id").orderBy("start_dt"))
    return history_rows(version_rows(mapped, params).withColumn("end_dt", following), params)


def closed_history(history: DataFrame, batch: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """History without the versions that a batch restates, each of its trades' previous
    versions closed at the first new one."""
    first = counted_rows(batch, params.system, params.excluded_provider).groupBy(F.col("rss_trade_sk").alias("_t")).agg(
        F.min("src_last_update_dt").alias("_first"))
    table = membership_table(first, [F.col("_t").cast(history.schema["rss_trade_id"].dataType)])
    touched, untouched = split_by_membership(
        rolled_back(history, batch, params), table, [F.col("rss_trade_id")], scope=code_eq("src_system_cd", params.system))
    kept = touched.join(first, F.col("rss_trade_id") == F.col("_t"), "left")
    closes = F.col("_first").isNotNull()
    open_later = closes & (F.col("end_dt").isNull() | (F.col("end_dt") > F.col("_first")))
    closed = kept.withColumns({
        "end_dt": F.when(open_later, F.col("_first")).otherwise(F.col("end_dt")),
        "is_current_ind": F.when(closes, "N").otherwise(F.col("is_current_ind")),
    })
    return closed.select(*HISTORY_COLUMNS).unionByName(untouched.select(*HISTORY_COLUMNS))


def updated_history(history: DataFrame, batch: DataFrame, mapped: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """History after a batch: restated versions removed, each trade's previous versions
    closed at its first new one, the new ones added.  ``mapped`` is ``batch`` after product
    mapping.  Applying the same batch again changes nothing."""
    return closed_history(history, batch, params).unionByName(added_versions(mapped, params))


def history_insert_after_rollback(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Trade history brought up to date with the batch, published as a new snapshot.  A
    failed write ends the run with -30 and leaves the history as it was."""
    batch = stage_landing(spark, data_dir, params.provider)
    mapped = processed(batch, BatchInputs(spark, data_dir), params, "map")
    run_dir = new_run_dir(spark, "updated_history")
    path = f"{run_dir}/trade_history"
    written = write_snapshot(updated_history(read_table(spark, data_dir, "trade_history"), batch, mapped, params), path, code=-30)
    publish_run(spark, run_dir, {"trade_history": path})
    return written


def count_restated(history: DataFrame, batch: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> dict[str, int]:
    """How many versions the rollback removes because the batch holds one of the same time, or an earlier one."""
    counted = counted_rows(batch, params.system, params.excluded_provider)
    removed = restated_versions(history, counted, scope=code_eq("src_system_cd", params.system))
    row = removed.agg(F.count_if(F.col("reason") == "same_time").alias("history_same_time_deleted"),
                      F.count_if(F.col("reason") == "later").alias("history_later_deleted")).first()
    return row.asDict()


def restated_history_versions(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """The versions the rollback removes, with the reason and the trade's floor."""
    history = read_table(spark, data_dir, "trade_history")
    counted = counted_rows(stage_landing(spark, data_dir, params.provider), params.system, params.excluded_provider)
    out = restated_versions(history, counted, scope=code_eq("src_system_cd", params.system))
    return out.select("rss_trade_id", "start_dt", "is_current_ind", "reason", "first_restated_dt")


def trades_missing_history(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Clean batch trades with no version of the system in history."""
    batch = clean_rows(read_table(spark, data_dir, "lake_landing"), params.system)
    known = read_table(spark, data_dir, "trade_history").where(code_eq("src_system_cd", params.system)).select(
        F.col("rss_trade_id").alias("rss_trade_sk")
    )
    per = batch.groupBy("rss_trade_sk").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("src_last_update_dt").alias("first_update_dt"),
        F.max("src_last_update_dt").alias("last_update_dt"),
    )
    return per.join(known, "rss_trade_sk", "left_anti")


def history_current_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades without exactly one current and one open version."""
    h = read_table(spark, data_dir, "trade_history").distinct()
    per = h.groupBy("src_system_cd", "rss_trade_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(F.coalesce(code_eq("is_current_ind", "Y"), F.lit(False))).alias("n_current"),
        F.count_if(F.col("end_dt").isNull()).alias("n_open"),
    )
    return per.where((F.col("n_current") != 1) | (F.col("n_open") != 1))


def history_version_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of versions of a trade whose validity intervals overlap.

    Output-sensitive: versions are positioned by start within their trade and
    each version's overlapping successors are found by binary search, so a
    trade with very many versions is never compared pair by pair.
    """
    h = (
        read_table(spark, data_dir, "trade_history")
        .where(F.col("start_dt").isNotNull())
        .select("src_system_cd", "rss_trade_id", "start_dt", "end_dt")
        .distinct()
    )
    pairs = overlapping_pairs(h, ["src_system_cd", "rss_trade_id"], "start_dt", "end_dt")
    return pairs.select("src_system_cd", "rss_trade_id", "start_dt_a", "end_dt_a", "start_dt_b", "end_dt_b")


_COUNTED = """(SELECT * FROM lake_landing WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN'
   AND (src_provider IS NULL OR rtrim(src_provider) <> 'HOLD'))"""

ROLLBACK_TRADE_HISTORY_SQL = f"""
SELECT h.* FROM trade_history h
WHERE NOT (rtrim(h.src_system_cd) = 'MAIN' AND h.start_dt IS NOT NULL AND EXISTS (
  SELECT 1 FROM {_COUNTED} b WHERE b.rss_trade_sk = h.rss_trade_id AND b.src_last_update_dt = h.start_dt))
  AND NOT (rtrim(h.src_system_cd) = 'MAIN' AND h.start_dt IS NOT NULL AND EXISTS (
  SELECT 1 FROM {_COUNTED} b WHERE b.rss_trade_sk = h.rss_trade_id AND b.src_last_update_dt < h.start_dt))
"""

HISTORY_INSERT_AFTER_ROLLBACK_SQL = f"""
WITH {MAPPED_CTE},
c AS (SELECT *, coalesce(src_trade_qty, 0)::DECIMAL(20,6) AS qty FROM mapped2 WHERE src_provider IS NULL OR rtrim(src_provider) <> 'HOLD'),
v AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY rss_trade_sk, src_last_update_dt ORDER BY extract_dt DESC,
  src_trade_dt DESC NULLS LAST, p_book_id DESC NULLS LAST, m_product_id DESC NULLS LAST, qty DESC, src_revenue_grid_amt DESC NULLS LAST) = 1),
f AS (SELECT rss_trade_sk AS t, min(src_last_update_dt) AS first_dt FROM c GROUP BY ALL),
h AS ({ROLLBACK_TRADE_HISTORY_SQL})
SELECT rss_trade_id, src_system_cd, start_dt, CASE WHEN t IS NULL THEN end_dt ELSE least(end_dt, first_dt) END AS end_dt, src_trade_dt,
  CASE WHEN t IS NULL THEN is_current_ind ELSE 'N' END AS is_current_ind, src_book_id, rss_product_id, src_trade_qty, src_revenue_grid_amt
FROM h LEFT JOIN f ON t = rss_trade_id AND rtrim(src_system_cd) = 'MAIN'
UNION ALL
SELECT rss_trade_sk, 'MAIN', src_last_update_dt, (SELECT min(w.src_last_update_dt) FROM v w WHERE w.rss_trade_sk = v.rss_trade_sk
    AND w.src_last_update_dt > v.src_last_update_dt), src_trade_dt,
  CASE WHEN EXISTS (SELECT 1 FROM v w WHERE w.rss_trade_sk = v.rss_trade_sk AND w.src_last_update_dt > v.src_last_update_dt) THEN 'N' ELSE 'Y' END,
  p_book_id, m_product_id, qty, src_revenue_grid_amt
FROM v
"""

RESTATED_HISTORY_VERSIONS_SQL = f"""
WITH b AS {_COUNTED}
SELECT h.rss_trade_id, h.start_dt, h.is_current_ind,
  CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.rss_trade_sk = h.rss_trade_id AND b.src_last_update_dt = h.start_dt)
       THEN 'same_time' ELSE 'later' END AS reason,
  (SELECT min(src_last_update_dt) FROM b WHERE b.rss_trade_sk = h.rss_trade_id) AS first_restated_dt
FROM trade_history h
WHERE rtrim(h.src_system_cd) = 'MAIN'
  AND EXISTS (SELECT 1 FROM b WHERE b.rss_trade_sk = h.rss_trade_id AND b.src_last_update_dt <= h.start_dt)
"""

TRADES_MISSING_HISTORY_SQL = """
SELECT rss_trade_sk, count(*) AS n_rows, min(src_last_update_dt) AS first_update_dt, max(src_last_update_dt) AS last_update_dt
FROM lake_landing l WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN'
  AND NOT EXISTS (SELECT 1 FROM trade_history h WHERE h.rss_trade_id = l.rss_trade_sk AND rtrim(h.src_system_cd) = 'MAIN')
GROUP BY rss_trade_sk
"""

HISTORY_CURRENT_ANOMALIES_SQL = """
SELECT src_system_cd, rss_trade_id, count(*) AS n_versions,
       count(*) FILTER (WHERE rtrim(is_current_ind) = 'Y') AS n_current, count(*) FILTER (WHERE end_dt IS NULL) AS n_open
FROM (SELECT DISTINCT * FROM trade_history) h GROUP BY ALL
HAVING count(*) FILTER (WHERE rtrim(is_current_ind) = 'Y') <> 1 OR count(*) FILTER (WHERE end_dt IS NULL) <> 1
"""

HISTORY_VERSION_OVERLAPS_SQL = """
WITH h AS (SELECT DISTINCT src_system_cd, rss_trade_id, start_dt, end_dt FROM trade_history WHERE start_dt IS NOT NULL)
SELECT DISTINCT a.src_system_cd, a.rss_trade_id, a.start_dt AS start_dt_a, a.end_dt AS end_dt_a,
       b.start_dt AS start_dt_b, b.end_dt AS end_dt_b
FROM h a JOIN h b ON a.src_system_cd = b.src_system_cd AND a.rss_trade_id = b.rss_trade_id
WHERE a.start_dt < b.start_dt AND (a.end_dt IS NULL OR a.end_dt > b.start_dt)
"""
