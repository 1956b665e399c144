"""Data-quality reports over the landing, exceptions, cross-references and
rates, and the lookups they are built from.

All are aggregations with map-side partial aggregation, so a book or trade
holding a large share of the rows is combined inside each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import trimmed
from ledgerloom.functions.scalars import fixed_width_timestamp, hours_between, millis_between
from ledgerloom.operators.ids import assign_ids
from ledgerloom.operators.intervals import overlapping_pairs
from ledgerloom.operators.lookup import lookup_effective
from ledgerloom.plans.batch import clean_rows, dated_xref, latest_notes, plain_xref
from ledgerloom.plans.params import DEFAULT_PARAMS
from ledgerloom.sources.tables import read_table

_DAY_HOURS = 24.0


def row_fingerprint(df: DataFrame) -> list:
    """Two independent 64-bit hashes over every column and which of them are NULL
    (a 128-bit row fingerprint).  The hash functions skip NULLs, so without the
    flags a value could move between two columns unnoticed."""
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit("a"), *cols).alias("_fp1"), F.xxhash64(F.lit("b"), *cols).alias("_fp2")]


def landing_duplicate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade versions delivered more than once, exact copies or conflicting.

    Distinct rows are counted by a 128-bit fingerprint of all 32 columns, so
    only narrow keys are aggregated and shuffled, never the long free-text
    columns.  Two different rows of the same trade version would have to
    collide in both hashes to be counted as one.
    """
    lake = read_table(spark, data_dir, "lake_landing")
    per_row = lake.select("rss_trade_sk", "src_last_update_dt", *row_fingerprint(lake)).groupBy(
        "rss_trade_sk", "src_last_update_dt", "_fp1", "_fp2"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    per_version = per_row.groupBy("rss_trade_sk", "src_last_update_dt").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_version.where(F.col("n_rows") >= 2)


def late_landing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system and extract day: rows, rows a day or more late, largest lag in hours."""
    lake = read_table(spark, data_dir, "lake_landing")
    lag = hours_between("src_last_update_dt", "extract_dt")
    return lake.groupBy("src_system_cd", F.to_date("extract_dt").alias("extract_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag >= F.lit(_DAY_HOURS)).alias("n_late"),
        F.max(lag).alias("max_lag_hours"),
    )


def book_volume(lake: DataFrame) -> DataFrame:
    """(src_book_id, n_rows, n_trades) over all landing rows; NULL books form one group."""
    return lake.groupBy("src_book_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("rss_trade_sk").alias("n_trades")
    )


def rows_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact landing volume per book and its share of all rows."""
    lake = read_table(spark, data_dir, "lake_landing")
    total = lake.count()
    per = book_volume(lake)
    return per.withColumn("share", F.col("n_rows").cast("double") / F.lit(float(total) if total else None))


def fx_rate_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency pairs quoted more than once for a date, with the spread."""
    fx = read_table(spark, data_dir, "fx_rate")
    agg = fx.groupBy("from_currency_code", "to_currency_code", "fx_rate_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("fx_rate").alias("n_rates"),
        F.min("fx_rate").alias("min_rate"),
        F.max("fx_rate").alias("max_rate"),
        F.min("fx_rate_id").alias("min_rate_id"),
    )
    return agg.where(F.col("n_rows") >= 2)


def exception_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceptions pointing at no trade of either landing."""
    known = (
        read_table(spark, data_dir, "lake_landing").select(trimmed("src_trade_id").alias("src_trade_id"))
        .unionByName(read_table(spark, data_dir, "feed_landing").select(trimmed("src_trade_id").alias("src_trade_id")))
        .distinct()
    )
    exc = read_table(spark, data_dir, "trade_exception").withColumn("src_trade_id", trimmed("src_trade_id"))
    per = exc.groupBy("src_trade_id", "src_system_cd").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("exception_type").alias("n_types"),
        F.max("src_last_update_dt").alias("last_dt"),
    )
    return per.join(known, "src_trade_id", "left_anti")


def latest_exception_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest non-blank override notes of each trade (ties kept)."""
    return latest_notes(read_table(spark, data_dir, "trade_exception")).select(
        "src_trade_id", "note", "src_last_update_dt"
    )


def exception_note_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose latest override notes tie with different notes."""
    notes = latest_exception_note(spark, data_dir).withColumn("_n", trimmed("note"))
    per = notes.groupBy("src_trade_id").agg(
        F.countDistinct("_n").alias("n_notes"),
        F.min("_n").alias("min_note"),
        F.max("_n").alias("max_note"),
        F.max("src_last_update_dt").alias("latest_dt"),
    )
    return per.where(F.col("n_notes") >= 2)


def _batch_books(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = clean_rows(read_table(spark, data_dir, "lake_landing"), DEFAULT_PARAMS.system)
    return lake.select(trimmed("src_book_id").alias("src_book_id"), "src_trade_dt").where(
        F.col("src_book_id").isNotNull()
    )


def plain_xref_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch book's plain cross-reference product (smallest) and candidate count."""
    books = _batch_books(spark, data_dir).select("src_book_id").distinct()
    xref = plain_xref(read_table(spark, data_dir, "product_xref"), DEFAULT_PARAMS.system).select(
        trimmed("src_sys_product_id").alias("_k"), "rss_product_id"
    )
    per = xref.groupBy("_k").agg(F.min("rss_product_id").alias("rss_product_id"),
                                 F.countDistinct("rss_product_id").alias("_n"))
    out = books.join(per, F.col("src_book_id") == F.col("_k"), "left")
    return out.select("src_book_id", "rss_product_id", F.coalesce(F.col("_n"), F.lit(0)).alias("n_candidates"))


def dated_xref_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (batch book, trade date): the dated cross-reference product valid that day."""
    keys = _batch_books(spark, data_dir).distinct()
    xref = dated_xref(read_table(spark, data_dir, "product_xref"), DEFAULT_PARAMS.system).select(
        trimmed("src_sys_product_id").alias("_k"), "start_dt", "end_dt", "rss_product_id"
    ).withColumnRenamed("rss_product_id", "_p")
    out = lookup_effective(keys, F.col("src_book_id"), "src_trade_dt", xref, "_k", "start_dt", "end_dt", "_p",
                           "rss_product_id", "n_matches")
    return out.select("src_book_id", "src_trade_dt", "rss_product_id",
                      F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches"))


def dated_xref_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping dated intervals of the same source code, each pair once.

    Intervals are ordered by (start, end, product); each one's overlapping
    successors form one run in that order, found by binary search, so a code
    with very many intervals is never compared pair by pair.
    """
    x = (
        read_table(spark, data_dir, "product_xref")
        .where((trimmed("xref_kind") == "DATED") & F.col("start_dt").isNotNull() & F.col("end_dt").isNotNull()
               & (F.col("start_dt") < F.col("end_dt")))
        .select("src_system_cd", "src_sys_product_id", "start_dt", "end_dt", "rss_product_id")
        .distinct()
    )
    pairs = overlapping_pairs(x, ["src_system_cd", "src_sys_product_id"], "start_dt", "end_dt",
                              tie_break=["end_dt", "rss_product_id"])
    return pairs.select(
        "src_system_cd", "src_sys_product_id", "start_dt_a", "end_dt_a", F.col("rss_product_id_a").alias("product_a"),
        "start_dt_b", "end_dt_b", F.col("rss_product_id_b").alias("product_b"),
    )


def extract_lag_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing row: the version stamp as fixed-width text and the lag to its extract in ms."""
    lake = read_table(spark, data_dir, "lake_landing")
    return lake.select(
        "rss_trade_sk", "src_last_update_dt",
        fixed_width_timestamp("src_last_update_dt").alias("update_text"),
        millis_between("src_last_update_dt", "extract_dt").alias("lag_ms"),
    )


def assign_output_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 1..n over the landing in (trade, version time, message) order, NULLs first."""
    lake = read_table(spark, data_dir, "lake_landing").select("rss_trade_sk", "src_last_update_dt", "message_id")
    order = [F.col(c).asc_nulls_first() for c in lake.columns]
    return assign_ids(lake, order).select("id", "rss_trade_sk", "src_last_update_dt", "message_id")


LANDING_DUPLICATE_VERSIONS_SQL = """
SELECT rss_trade_sk, src_last_update_dt, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lake_landing d
          WHERE d.rss_trade_sk = l.rss_trade_sk AND d.src_last_update_dt IS NOT DISTINCT FROM l.src_last_update_dt)) AS n_distinct
FROM lake_landing l GROUP BY rss_trade_sk, src_last_update_dt HAVING count(*) >= 2
"""

LATE_LANDING_VERSIONS_SQL = """
SELECT src_system_cd, CAST(extract_dt AS DATE) AS extract_day, count(*) AS n_rows,
       count(*) FILTER (WHERE extract_dt >= src_last_update_dt + INTERVAL 24 HOUR) AS n_late,
       max(epoch_us(extract_dt) - epoch_us(src_last_update_dt)) / 3600000000.0 AS max_lag_hours
FROM lake_landing GROUP BY ALL
"""

ROWS_PER_BOOK_SQL = """
SELECT src_book_id, count(*) AS n_rows, count(DISTINCT rss_trade_sk) AS n_trades,
       count(*) / (SELECT count(*) FROM lake_landing)::DOUBLE AS share
FROM lake_landing GROUP BY src_book_id
"""

FX_RATE_DUPLICATES_SQL = """
SELECT from_currency_code, to_currency_code, fx_rate_date, count(*) AS n_rows, count(DISTINCT fx_rate) AS n_rates,
       min(fx_rate) AS min_rate, max(fx_rate) AS max_rate, min(fx_rate_id) AS min_rate_id
FROM fx_rate GROUP BY ALL HAVING count(*) >= 2
"""

EXCEPTION_ORPHANS_SQL = """
SELECT rtrim(src_trade_id) AS src_trade_id, src_system_cd, count(*) AS n_rows, count(DISTINCT exception_type) AS n_types,
       max(src_last_update_dt) AS last_dt
FROM trade_exception e
WHERE rtrim(src_trade_id) NOT IN (SELECT rtrim(src_trade_id) FROM lake_landing UNION SELECT rtrim(src_trade_id) FROM feed_landing)
GROUP BY 1, 2
"""

LATEST_EXCEPTION_NOTE_SQL = """
WITH q AS (SELECT rtrim(src_trade_id) AS src_trade_id, note, src_last_update_dt FROM trade_exception
           WHERE rtrim(src_system_cd) = 'MAIN' AND rtrim(exception_type) = 'PRODUCT OVERRIDE'
             AND note IS NOT NULL AND rtrim(note) <> '')
SELECT * FROM q WHERE src_last_update_dt = (SELECT max(src_last_update_dt) FROM q q2 WHERE q2.src_trade_id = q.src_trade_id)
"""

EXCEPTION_NOTE_TIES_SQL = f"""
SELECT src_trade_id, count(DISTINCT rtrim(note)) AS n_notes, min(rtrim(note)) AS min_note, max(rtrim(note)) AS max_note,
       max(src_last_update_dt) AS latest_dt
FROM ({LATEST_EXCEPTION_NOTE_SQL}) GROUP BY src_trade_id HAVING count(DISTINCT rtrim(note)) >= 2
"""

_BATCH_BOOKS = """(SELECT rtrim(src_book_id) AS src_book_id, src_trade_dt FROM lake_landing
   WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN' AND src_book_id IS NOT NULL)"""

PLAIN_XREF_LOOKUP_SQL = f"""
SELECT b.src_book_id,
  (SELECT min(rss_product_id) FROM product_xref x WHERE rtrim(x.xref_kind) = 'PLAIN' AND rtrim(x.src_system_cd) = 'MAIN'
     AND rtrim(x.src_sys_product_id) = b.src_book_id) AS rss_product_id,
  (SELECT count(DISTINCT rss_product_id) FROM product_xref x WHERE rtrim(x.xref_kind) = 'PLAIN' AND rtrim(x.src_system_cd) = 'MAIN'
     AND rtrim(x.src_sys_product_id) = b.src_book_id) AS n_candidates
FROM (SELECT DISTINCT src_book_id FROM {_BATCH_BOOKS}) b
"""

DATED_XREF_LOOKUP_SQL = f"""
SELECT b.src_book_id, b.src_trade_dt, min(x.rss_product_id) AS rss_product_id, count(x.rss_product_id) AS n_matches
FROM (SELECT DISTINCT * FROM {_BATCH_BOOKS}) b
LEFT JOIN product_xref x ON rtrim(x.xref_kind) = 'DATED' AND rtrim(x.src_system_cd) = 'MAIN'
  AND rtrim(x.src_sys_product_id) = b.src_book_id AND x.start_dt <= b.src_trade_dt AND b.src_trade_dt < x.end_dt
GROUP BY b.src_book_id, b.src_trade_dt
"""

DATED_XREF_OVERLAPS_SQL = """
WITH x AS (SELECT DISTINCT * FROM product_xref WHERE rtrim(xref_kind) = 'DATED' AND start_dt IS NOT NULL
           AND end_dt IS NOT NULL AND start_dt < end_dt)
SELECT DISTINCT a.src_system_cd, a.src_sys_product_id, a.start_dt AS start_dt_a, a.end_dt AS end_dt_a,
       a.rss_product_id AS product_a, b.start_dt AS start_dt_b, b.end_dt AS end_dt_b, b.rss_product_id AS product_b
FROM x a JOIN x b ON a.src_system_cd = b.src_system_cd AND a.src_sys_product_id = b.src_sys_product_id
WHERE a.start_dt < b.end_dt AND b.start_dt < a.end_dt
  AND (a.start_dt, a.end_dt, a.rss_product_id) < (b.start_dt, b.end_dt, b.rss_product_id)
"""

EXTRACT_LAG_MS_SQL = """
SELECT rss_trade_sk, src_last_update_dt, strftime(src_last_update_dt, '%Y-%m-%d %H:%M:%S.%g') AS update_text,
       (floor(epoch_us(extract_dt) / 1000) - floor(epoch_us(src_last_update_dt) / 1000))::BIGINT AS lag_ms
FROM lake_landing
"""
