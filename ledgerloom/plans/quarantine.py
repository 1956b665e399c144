"""Landing rows that the load would drop or that point at nothing, set aside with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, trimmed
from ledgerloom.operators.lookup import join_lookup
from ledgerloom.sources.snapshots import new_run_dir, publish_run, write_snapshot
from ledgerloom.sources.tables import read_table


def with_reasons(landing: DataFrame, book: DataFrame, security: DataFrame, salesperson: DataFrame) -> DataFrame:
    """``landing`` with ``reasons``, all that speak against a row, in a fixed order; none for a clean one."""
    system = trimmed("src_system_cd")
    known = {
        "system": ([system], book, [system]),
        "book": ([trimmed("src_book_id"), system], book, [trimmed("src_book_id"), system]),
        "security": ([F.col("src_security_id")], security, [F.col("security_id")]),
        "salesperson": ([F.col("src_coverage_salesperson_id")], salesperson, [F.col("salesperson_id")]),
    }
    out = landing
    for name, (keys, table, listed) in known.items():
        names = [f"_key{i}" for i in range(len(keys))]
        members = table.select(*[c.alias(n) for c, n in zip(listed, names)]).distinct().withColumn(f"_has_{name}", F.lit(True))
        out = join_lookup(out, keys, members, names, table)
    faults = {
        "error_code": ~F.coalesce(code_eq("error_cd", "0"), F.lit(False)),
        **{name: F.col(f"_has_{name}").isNull() for name in known},
        "version_time": F.col("src_last_update_dt") < F.col("src_trade_dt").cast("timestamp_ntz"),
    }
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return out.select(*landing.columns, reasons.alias("reasons"))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the wide landing into the table ``quarantine``, with reasons, and the table ``batch``
    in the landing's own layout; both are published together.  Returns the quarantined rows."""
    landing, *dimensions = (read_table(spark, data_dir, t) for t in ("lake_landing", "book", "security", "salesperson"))
    judged, run_dir = with_reasons(landing, *dimensions), new_run_dir(spark, "quarantine")
    bad = write_snapshot(judged.where(F.size("reasons") > 0), f"{run_dir}/quarantine")
    write_snapshot(judged.where(F.size("reasons") == 0).drop("reasons"), f"{run_dir}/batch")
    publish_run(spark, run_dir, {t: f"{run_dir}/{t}" for t in ("quarantine", "batch")})
    return bad.select("rss_trade_sk", "src_trade_id", "src_system_cd", "src_last_update_dt", "message_id", "reasons")


QUARANTINE_ROWS_SQL = """
SELECT rss_trade_sk, src_trade_id, src_system_cd, src_last_update_dt, message_id, reasons
FROM (SELECT *, list_filter([
  CASE WHEN error_cd IS NULL OR rtrim(error_cd) <> '0' THEN 'error_code' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM book b WHERE rtrim(b.src_system_cd) = rtrim(l.src_system_cd)) THEN 'system' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM book b WHERE rtrim(b.src_system_cd) = rtrim(l.src_system_cd)
    AND rtrim(b.src_book_id) = rtrim(l.src_book_id)) THEN 'book' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM security s WHERE s.security_id = l.src_security_id) THEN 'security' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM salesperson p WHERE p.salesperson_id = l.src_coverage_salesperson_id) THEN 'salesperson' END,
  CASE WHEN src_last_update_dt < src_trade_dt THEN 'version_time' END], lambda x: x IS NOT NULL) AS reasons FROM lake_landing l)
WHERE len(reasons) > 0
"""
