"""Backfill of the trade history from a landing that holds several days' batches.

The result is that of loading each day on its own, oldest first, but no day is loaded by
itself.  What later days do to a version depends on one value only: the trade's earliest
update time in them.  A version that starts at or after it would have been rolled back, any
other ends there at the latest.  So the history is read and written once, however many
days are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.batch import MAPPED_CTE, BatchInputs, processed
from ledgerloom.plans.history import ROLLBACK_TRADE_HISTORY_SQL, closed_history, history_rows, version_rows
from ledgerloom.plans.params import DEFAULT_PARAMS, LoadParams
from ledgerloom.sources.snapshots import new_run_dir, publish_run, write_snapshot
from ledgerloom.sources.tables import read_table, stage_landing


def remaining_versions(mapped: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """The versions of product-mapped landing rows that are left after the last day's load."""
    versions = version_rows(mapped, params, F.unix_date(F.to_date("extract_dt")).alias("day"))
    trade = Window.partitionBy("rss_trade_id")
    # Days run backwards, so that the window of later days grows row by row.
    later = F.min("start_dt").over(trade.orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, -1))
    following = F.lead("start_dt").over(Window.partitionBy("rss_trade_id", "day").orderBy("start_dt"))
    placed = versions.withColumn("later", later).withColumn("end_dt", F.least(following, "later"))
    return history_rows(placed.where("later IS NULL OR start_dt < later"), params)


def replayed_history(history: DataFrame, batch: DataFrame, mapped: DataFrame, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """History after every day of ``batch``, by date of ``extract_dt``; ``mapped`` is ``batch``
    after product mapping.  Replaying the same batch again changes nothing."""
    return closed_history(history, batch, params).unionByName(remaining_versions(mapped, params))


def replay_daily_loads(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Trade history as if each day of the landing had been loaded in turn, published once.
    A failed write ends the run with -30 and leaves the history as it was."""
    batch = stage_landing(spark, data_dir, params.provider)
    mapped = processed(batch, BatchInputs(spark, data_dir), params, "map")
    run_dir = new_run_dir(spark, "replayed_history")
    path = f"{run_dir}/trade_history"
    written = write_snapshot(replayed_history(read_table(spark, data_dir, "trade_history"), batch, mapped, params), path, code=-30)
    publish_run(spark, run_dir, {"trade_history": path})
    return written


REPLAY_DAILY_LOADS_SQL = f"""
WITH {MAPPED_CTE},
c AS (SELECT *, coalesce(src_trade_qty, 0)::DECIMAL(20,6) AS qty, extract_dt::DATE AS d FROM mapped2
      WHERE src_provider IS NULL OR rtrim(src_provider) <> 'HOLD'),
v AS (SELECT *, rss_trade_sk AS t, src_last_update_dt AS s FROM c
      QUALIFY row_number() OVER (PARTITION BY rss_trade_sk, d, src_last_update_dt ORDER BY extract_dt DESC,
        src_trade_dt DESC NULLS LAST, p_book_id DESC NULLS LAST, m_product_id DESC NULLS LAST, qty DESC, src_revenue_grid_amt DESC NULLS LAST) = 1),
w AS (SELECT v.*, (SELECT min(o.s) FROM v o WHERE o.t = v.t AND o.d > v.d) AS later,
      (SELECT min(o.s) FROM v o WHERE o.t = v.t AND o.d = v.d AND o.s > v.s) AS following FROM v),
f AS (SELECT t, min(s) AS first_dt FROM v GROUP BY ALL),
h AS ({ROLLBACK_TRADE_HISTORY_SQL})
SELECT rss_trade_id, src_system_cd, CASE WHEN t IS NULL THEN end_dt ELSE least(end_dt, first_dt) END AS end_dt, start_dt, src_trade_dt,
  CASE WHEN t IS NULL THEN is_current_ind ELSE 'N' END AS is_current_ind, src_book_id, rss_product_id, src_trade_qty, src_revenue_grid_amt
FROM h LEFT JOIN f ON t = rss_trade_id AND rtrim(src_system_cd) = 'MAIN'
UNION ALL
SELECT t, 'MAIN', least(following, later), s, src_trade_dt, CASE WHEN following IS NULL AND later IS NULL THEN 'Y' ELSE 'N' END,
  p_book_id, m_product_id, qty, src_revenue_grid_amt
FROM w WHERE later IS NULL OR s < later
"""
