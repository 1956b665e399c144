"""Incremental versions of the load's per-trade and per-source summaries.

Each query reads a table as a stream (in any order, split into any batches),
keeps its state in the checkpoint and returns the current result after
processing everything available.  All state is kept by built-in streaming
aggregations; the latest note of a trade is picked when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, code_ne_or_null, trimmed
from ledgerloom.operators.gates import ready_verdict
from ledgerloom.plans.params import DEFAULT_PARAMS
from ledgerloom.streaming.runner import read_stream, run_stream

_LATE_INTERVAL = "INTERVAL 24 HOURS"
#: Status of a cancelled trade.
CANCELLED = "CXL"


def _clean(df: DataFrame) -> DataFrame:
    return df.where(code_eq("error_cd", "0") & code_eq("src_system_cd", DEFAULT_PARAMS.system))


def latest_trade_version_stream(landing: DataFrame) -> DataFrame:
    return _clean(landing).groupBy("rss_trade_sk").agg(
        F.max("src_last_update_dt").alias("latest_update_dt"), F.count(F.lit(1)).alias("n_rows")
    )


def stream_latest_trade_version(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest clean version time and version count per trade, kept as rows arrive."""
    src = read_stream(spark, data_dir, "lake_landing", source_dir=source_dir, max_files_per_trigger=max_files_per_trigger)
    return run_stream(spark, latest_trade_version_stream(src), "stream_latest_trade_version", ["rss_trade_sk"], out_dir)


def restatement_floor_stream(landing: DataFrame) -> DataFrame:
    counted = _clean(landing).where(code_ne_or_null("src_provider", DEFAULT_PARAMS.excluded_provider))
    return counted.groupBy("rss_trade_sk").agg(
        F.min("src_last_update_dt").alias("floor_dt"), F.count(F.lit(1)).alias("n_rows")
    )


def stream_restatement_floor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Earliest restated version time per trade of the streamed batch."""
    src = read_stream(spark, data_dir, "lake_landing", source_dir=source_dir, max_files_per_trigger=max_files_per_trigger)
    return run_stream(spark, restatement_floor_stream(src), "stream_restatement_floor", ["rss_trade_sk"], out_dir)


def hourly_landing_counts_stream(landing: DataFrame) -> DataFrame:
    clean = code_eq("error_cd", "0") & code_eq("src_system_cd", DEFAULT_PARAMS.system)
    late = F.col("extract_dt") >= F.col("src_last_update_dt") + F.expr(_LATE_INTERVAL)
    agg = landing.groupBy(F.window("src_last_update_dt", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(clean, F.lit(False))).alias("n_clean"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
    )
    return agg.select(F.col("window.start").alias("window_start"), "n_rows", "n_clean", "n_late")


def stream_hourly_landing_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time hourly counts of versions, clean versions and late arrivals."""
    src = read_stream(spark, data_dir, "lake_landing", source_dir=source_dir, max_files_per_trigger=max_files_per_trigger)
    return run_stream(spark, hourly_landing_counts_stream(src), "stream_hourly_landing_counts", ["window_start"], out_dir)


def extract_readiness_stream(control: DataFrame) -> DataFrame:
    ready = F.coalesce(code_eq("status", "Y"), F.lit(False))
    per = control.groupBy(trimmed("source_system_code").alias("source_system_code")).agg(
        F.count_if(ready).alias("_n_ready"),
        F.max(F.struct(F.col("extract_id"), ready.alias("_ready"))).alias("_last"),
    )
    return ready_verdict(per)


def stream_extract_readiness(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The extract readiness gate re-evaluated as control rows arrive."""
    src = read_stream(spark, data_dir, "etl_control", source_dir=source_dir, max_files_per_trigger=max_files_per_trigger)
    return run_stream(spark, extract_readiness_stream(src), "stream_extract_readiness", ["source_system_code"], out_dir)


def exception_notes_stream(exceptions: DataFrame) -> DataFrame:
    """Every override note of each trade and time, with its number of rows."""
    q = exceptions.where(
        code_eq("src_system_cd", DEFAULT_PARAMS.system)
        & code_eq("exception_type", DEFAULT_PARAMS.exception_type)
        & F.col("src_last_update_dt").isNotNull()
        & (trimmed("note") != F.lit(""))
    )
    keys = [trimmed("src_trade_id").alias("src_trade_id"), F.col("src_last_update_dt"), trimmed("note").alias("note")]
    return q.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def stream_latest_exception_note(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each trade's latest override note as exceptions arrive; ties go to the smallest note."""
    src = read_stream(spark, data_dir, "trade_exception", source_dir=source_dir,
                      max_files_per_trigger=max_files_per_trigger)
    notes = run_stream(spark, exception_notes_stream(src), "stream_latest_exception_note",
                       ["src_trade_id", "src_last_update_dt", "note"], out_dir)
    tied = notes.groupBy("src_trade_id", F.col("src_last_update_dt").alias("latest_dt")).agg(
        F.min("note").alias("note"), F.count(F.lit(1)).alias("n_tied")
    )
    latest = tied.groupBy("src_trade_id").agg(F.max(F.struct("latest_dt", "note", "n_tied")).alias("_l"))
    return latest.select("src_trade_id", "_l.*")


def trade_state_stream(landing: DataFrame) -> DataFrame:
    """Each trade's latest counted version.  Of versions with the same update time the latest
    extracted counts, then the greatest book, quantity and status, NULLs lowest."""
    counted = _clean(landing).where(code_ne_or_null("src_provider", DEFAULT_PARAMS.excluded_provider))
    version = F.struct("src_last_update_dt", "extract_dt", trimmed("src_book_id").alias("src_book_id"), "src_trade_qty",
                       trimmed("src_trade_status_cd").alias("src_trade_status_cd"))
    return counted.groupBy("rss_trade_sk").agg(F.max(version).alias("latest"))


def stream_book_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       source_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live trades and their quantity in each book as trades arrive, are amended, change
    books or are cancelled.

    The stream keeps one version for each trade, so an amendment replaces what the trade
    counted for before, in whatever order the rows come.  The totals are taken from these when the result is read.
    """
    src = read_stream(spark, data_dir, "lake_landing", source_dir=source_dir, max_files_per_trigger=max_files_per_trigger)
    trades = run_stream(spark, trade_state_stream(src), "stream_book_totals", ["rss_trade_sk"], out_dir).select("latest.*")
    live = trades.where(code_ne_or_null("src_trade_status_cd", CANCELLED))
    quantity = F.coalesce("src_trade_qty", F.lit(0).cast("decimal(20,6)"))
    return live.groupBy("src_book_id").agg(F.count("*").alias("n_trades"), F.sum(quantity).alias("trade_qty"))


STREAM_BOOK_TOTALS_SQL = """
WITH latest AS (
  SELECT rtrim(src_book_id) AS b, src_trade_qty AS qty, rtrim(src_trade_status_cd) AS status FROM lake_landing
  WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN' AND (src_provider IS NULL OR rtrim(src_provider) <> 'HOLD')
  QUALIFY row_number() OVER (PARTITION BY rss_trade_sk ORDER BY src_last_update_dt DESC, extract_dt DESC, b DESC NULLS LAST,
    qty DESC NULLS LAST, status DESC NULLS LAST) = 1)
SELECT b AS src_book_id, count(*) AS n_trades, sum(coalesce(qty, 0))::DECIMAL(30,6) AS trade_qty
FROM latest WHERE status IS DISTINCT FROM 'CXL' GROUP BY b
"""

STREAM_LATEST_TRADE_VERSION_SQL = """
SELECT rss_trade_sk, max(src_last_update_dt) AS latest_update_dt, count(*) AS n_rows FROM lake_landing
WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN' GROUP BY rss_trade_sk
"""

STREAM_RESTATEMENT_FLOOR_SQL = """
SELECT rss_trade_sk, min(src_last_update_dt) AS floor_dt, count(*) AS n_rows FROM lake_landing
WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN' AND (src_provider IS NULL OR rtrim(src_provider) <> 'HOLD')
GROUP BY rss_trade_sk
"""

STREAM_HOURLY_LANDING_COUNTS_SQL = """
SELECT date_trunc('hour', src_last_update_dt) AS window_start, count(*) AS n_rows,
       count(*) FILTER (WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN') AS n_clean,
       count(*) FILTER (WHERE extract_dt >= src_last_update_dt + INTERVAL 24 HOUR) AS n_late
FROM lake_landing GROUP BY 1
"""

STREAM_LATEST_EXCEPTION_NOTE_SQL = """
WITH q AS (SELECT rtrim(src_trade_id) AS t, rtrim(note) AS n, src_last_update_dt AS ts FROM trade_exception
           WHERE rtrim(src_system_cd) = 'MAIN' AND rtrim(exception_type) = 'PRODUCT OVERRIDE'
             AND note IS NOT NULL AND rtrim(note) <> ''),
l AS (SELECT t, max(ts) AS latest_dt FROM q GROUP BY t)
SELECT l.t AS src_trade_id, l.latest_dt, min(q.n) AS note, count(DISTINCT q.n) AS n_tied
FROM l JOIN q ON q.t = l.t AND q.ts = l.latest_dt GROUP BY l.t, l.latest_dt
"""
