"""Single-operator jobs over the warehouse tables.

Each function applies one building block of the load (a filter, an update,
a lookup, a gate, a scalar function) to the real tables, so the block can be
run, profiled and checked on its own.  The composite jobs in the other plan
modules are made of the same blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, code_in, trimmed
from ledgerloom.functions.scalars import concat_strict, null_default, to_decimal, varchar
from ledgerloom.operators.gates import gate_bool, gate_exists, gate_first_match
from ledgerloom.operators.history import delete_later, delete_matching
from ledgerloom.operators.lookup import flag_membership, match_wildcard, update_from_lookup, update_where_in
from ledgerloom.operators.relational import (
    append_rows,
    count_where,
    delete_where,
    distinct_rows,
    group_max,
    pick_one,
    scalar_extreme,
    union_distinct,
    update_where,
)
from ledgerloom.plans.batch import clean_rows, counted_rows, plain_xref
from ledgerloom.plans.channels import channel_lookups
from ledgerloom.plans.org import scope_books
from ledgerloom.plans.params import DEFAULT_PARAMS as P
from ledgerloom.sources.tables import read_table, scan_filtered as _scan, stage_landing


def _lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_landing")


def scan_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows of one system, three columns (filter and projection reach the scan)."""
    return _scan(_lake(spark, data_dir), ["rss_trade_sk", "src_trade_id", "src_book_id"], src_system_cd=P.system)


def conform_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow feed landing conformed to the wide landing layout."""
    return stage_landing(spark, data_dir, "FEED")


def landing_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both providers' landings in one frame (bag union, repeats kept)."""
    return append_rows(stage_landing(spark, data_dir, "DLAKE"), stage_landing(spark, data_dir, "FEED"))


def delete_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing without rows whose error code is set; a NULL code keeps the row."""
    lake = _lake(spark, data_dir)
    return delete_where(lake, trimmed("error_cd") != F.lit("0")).select("rss_trade_sk", "error_cd")


def tag_voice_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel set to the voice code where the comment starts with it; others unchanged."""
    lake = _lake(spark, data_dir).select("rss_trade_sk", "src_comment", "src_e_trade_ind")
    return update_where(lake, {"src_e_trade_ind": F.lit(P.voice_code)}, F.col("src_comment").startswith(P.voice_code))


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """History versions starting in 2024 or later that are open or end after they start."""
    h = read_table(spark, data_dir, "trade_history")
    cond = (F.col("start_dt") >= F.lit("2024-01-01").cast("timestamp_ntz")) & (
        F.col("end_dt").isNull() | (F.col("end_dt") > F.col("start_dt"))
    )
    return h.where(cond).select("rss_trade_id", "src_system_cd", "start_dt", "end_dt")


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a priced risk code whose book is not a suspense book (NULLs fail both tests)."""
    lake = _lake(spark, data_dir)
    keep = code_in("src_risk_cd", ["A", "AE", "SA"]) & ~code_in("src_book_id", P.suspense_books)
    return lake.where(keep).select("rss_trade_sk", "src_risk_cd", "src_book_id")


def filter_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments mentioning the voice code in any case without starting with it."""
    lake = _lake(spark, data_dir)
    cond = F.upper("src_comment").like(f"%{P.voice_code}%") & ~F.col("src_comment").like(f"{P.voice_code}%")
    return lake.where(cond).select("rss_trade_sk", "src_comment")


def filter_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-free rows of the system whose provider is not excluded (NULL passes)."""
    return counted_rows(_lake(spark, data_dir), P.system, P.excluded_provider).select(
        "rss_trade_sk", "src_provider", "src_last_update_dt"
    )


def case_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal entity by provider and the invalid-risk recode, first true arm wins."""
    lake = _lake(spark, data_dir)
    entity = F.when(F.coalesce(code_eq("src_provider", P.cpty_entity_provider), F.lit(False)),
                    F.col("src_cpty_legal_entity")).otherwise(F.col("src_legal_entity"))
    risk = F.when(
        F.coalesce(code_eq("src_risk_cd", "NR"), F.lit(False))
        & (F.col("src_trade_dt") >= F.lit(P.risk_recode_cutover))
        & F.coalesce(F.col("src_comment").startswith(P.risk_recode_prefix), F.lit(False)),
        F.lit("NR-INVALID"),
    ).otherwise(F.col("src_risk_cd"))
    return lake.select("rss_trade_sk", entity.alias("src_legal_entity"), risk.alias("src_risk_cd"))


def join_equi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with their transit unit (inner join; NULL transits never match)."""
    book = read_table(spark, data_dir, "book")
    org = read_table(spark, data_dir, "org_unit").select(F.col("unit_id").alias("transit_number"), "unit_nm", "parent_unit_id")
    return book.join(org, "transit_number", "inner").select("src_book_id", "src_system_cd", "transit_number", "unit_nm",
                                                           "parent_unit_id")


def _history_and_counted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    h = read_table(spark, data_dir, "trade_history").where(code_eq("src_system_cd", P.system))
    return h, counted_rows(_lake(spark, data_dir), P.system, P.excluded_provider)


def delete_same_time_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """System history without versions whose start equals an incoming update time."""
    h, b = _history_and_counted(spark, data_dir)
    return delete_matching(h, b, [("rss_trade_id", "rss_trade_sk")])


def delete_later_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """System history without versions starting after an incoming update time."""
    h, b = _history_and_counted(spark, data_dir)
    return delete_later(h, b, [("rss_trade_id", "rss_trade_sk")])


def tag_structured_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose book is in the structured scope get the structured product and type 'BDR'."""
    lake = clean_rows(_lake(spark, data_dir), P.system).select("rss_trade_sk", "src_book_id").withColumns(
        {"rss_product_id": F.lit(P.default_product_id).cast("bigint"), "mapping_type": F.lit(None).cast("string")}
    )
    scope = scope_books(read_table(spark, data_dir, "book"), read_table(spark, data_dir, "org_unit")).select(
        trimmed("src_book_id").alias("_b")
    )
    product = read_table(spark, data_dir, "product")
    sid = product.where(code_eq("product_nm", P.structured_product_name)).agg(F.min("rss_product_id")).first()[0]
    sets = {"rss_product_id": F.lit(sid).cast("bigint"), "mapping_type": F.lit("BDR")}
    return update_where_in(lake, trimmed("src_book_id"), scope, "_b", sets)


def map_plain_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows take the smallest plain cross-reference product of their book; others keep 1."""
    lake = clean_rows(_lake(spark, data_dir), P.system).select("rss_trade_sk", "src_book_id").withColumn(
        "rss_product_id", F.lit(P.default_product_id).cast("bigint")
    )
    xref = plain_xref(read_table(spark, data_dir, "product_xref"), P.system).select(
        trimmed("src_sys_product_id").alias("k"), "rss_product_id"
    ).withColumnRenamed("rss_product_id", "pid")
    return update_from_lookup(lake, [trimmed("src_book_id")], xref, ["k"], ["pid"], {"rss_product_id": "pid"})


def voice_wildcard_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each clean row matches the voice lookup (NULL flag there is a wildcard)."""
    lake = clean_rows(_lake(spark, data_dir), P.system).select("rss_trade_sk", "src_e_trade_ind", "is_processed_trade")
    voice = channel_lookups(read_table(spark, data_dir, "echannel")).where(F.col("category") == "V")
    return match_wildcard(lake, trimmed("src_e_trade_ind"), trimmed("is_processed_trade"), voice,
                          trimmed("src_e_trade_ind"), trimmed("processed_trade"), "voice_match")


def flag_exception_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landing row's trade has any exception (membership, never fan-out)."""
    lake = _lake(spark, data_dir).select("rss_trade_sk", "src_trade_id")
    exc = read_table(spark, data_dir, "trade_exception").select(trimmed("src_trade_id").alias("_t"))
    return flag_membership(lake, exc, trimmed("src_trade_id"), "_t", "has_exception")


def count_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global count of clean rows of the system (0 on an empty landing)."""
    lake = _lake(spark, data_dir)
    return count_where(lake, code_eq("error_cd", "0") & code_eq("src_system_cd", P.system), "n_rows")


def latest_control_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest extract id of the control source (NULL when it has none)."""
    control = read_table(spark, data_dir, "etl_control")
    return scalar_extreme(control, "extract_id", "max", code_eq("source_system_code", P.control_source))


def latest_exception_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest exception time per trade."""
    exc = read_table(spark, data_dir, "trade_exception").withColumn("src_trade_id", trimmed("src_trade_id"))
    return group_max(exc, ["src_trade_id"], "src_last_update_dt")


def book_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (book, currency) pairs of the landing."""
    return distinct_rows(_lake(spark, data_dir), ["src_book_id", "src_ccy_cd"])


def structured_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The structured product: smallest id among products of that name."""
    product = read_table(spark, data_dir, "product")
    return pick_one(product, "rss_product_id", code_eq("product_nm", P.structured_product_name))


def landing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (system, trade) of both landings (SQL UNION)."""
    a = read_table(spark, data_dir, "lake_landing").select("src_system_cd", "rss_trade_sk")
    b = read_table(spark, data_dir, "feed_landing").select("src_system_cd", "rss_trade_sk")
    return union_distinct(a, b)


def fn_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity defaulted to 0 and currency to the first non-NULL of instrument, trade, ''."""
    lake = _lake(spark, data_dir)
    return lake.select("rss_trade_sk",
                       null_default("src_trade_qty", F.lit(0).cast("decimal(20,6)")).alias("src_trade_qty"),
                       null_default("src_instrument_ccy", "src_ccy_cd", F.lit("")).alias("src_ccy_cd"))


def fn_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict concatenation (NULL if a part is NULL), right trim and upper case."""
    lake = _lake(spark, data_dir)
    return lake.select("rss_trade_sk",
                       concat_strict("src_system_cd", F.lit("|"), "src_book_id").alias("book_key"),
                       trimmed("src_book_id").alias("book_trimmed"),
                       F.upper("src_comment").alias("comment_upper"))


def fn_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width-limited text, integer and decimal casts."""
    lake = _lake(spark, data_dir)
    return lake.select("rss_trade_sk", varchar("src_comment", 20).alias("comment_20"),
                       F.col("src_num_dealers").cast("int").alias("num_dealers"),
                       to_decimal("src_trade_price_amt").alias("price"))


def gate_has_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean gate: the landing holds at least one clean row of the system."""
    lake = _lake(spark, data_dir)
    cond = F.count_if(F.coalesce(code_eq("error_cd", "0") & code_eq("src_system_cd", P.system), F.lit(False))) > 0
    return gate_bool(lake, cond, "has_clean_rows", -20)


def gate_ready_extract_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existence gate: the control source has a ready extract."""
    control = read_table(spark, data_dir, "etl_control")
    cond = code_eq("source_system_code", P.control_source) & code_eq("status", "Y")
    return gate_exists(control, cond, "ready_extract_exists", 0)


def gate_landing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree gate: the first true of empty / no clean rows / some errors, else 'clean'."""
    lake = _lake(spark, data_dir)
    clean = F.coalesce(code_eq("error_cd", "0") & code_eq("src_system_cd", P.system), F.lit(False))
    arms = [
        ("empty", F.count(F.lit(1)) == 0),
        ("no_clean_rows", F.count_if(clean) == 0),
        ("has_errors", F.count_if(~F.coalesce(code_eq("error_cd", "0"), F.lit(False))) > 0),
    ]
    return gate_first_match(lake, arms, "clean")


_MAIN = "rtrim(src_system_cd) = 'MAIN'"
_COUNTED = ("(SELECT * FROM lake_landing WHERE rtrim(error_cd) = '0' AND rtrim(src_system_cd) = 'MAIN' "
            "AND (src_provider IS NULL OR rtrim(src_provider) <> 'HOLD'))")

SCAN_FILTERED_SQL = f"SELECT rss_trade_sk, src_trade_id, src_book_id FROM lake_landing WHERE {_MAIN}"
DELETE_ERROR_ROWS_SQL = "SELECT rss_trade_sk, error_cd FROM lake_landing WHERE NOT coalesce(rtrim(error_cd) <> '0', false)"
TAG_VOICE_COMMENTS_SQL = """SELECT rss_trade_sk, src_comment,
  CASE WHEN starts_with(src_comment, 'VCE') THEN 'VCE' ELSE src_e_trade_ind END AS src_e_trade_ind FROM lake_landing"""
FILTER_COMPARE_SQL = """SELECT rss_trade_id, src_system_cd, start_dt, end_dt FROM trade_history
  WHERE start_dt >= TIMESTAMP '2024-01-01' AND (end_dt IS NULL OR end_dt > start_dt)"""
FILTER_IN_LIST_SQL = """SELECT rss_trade_sk, src_risk_cd, src_book_id FROM lake_landing
  WHERE rtrim(src_risk_cd) IN ('A', 'AE', 'SA') AND rtrim(src_book_id) NOT IN ('SUSP0001', 'SUSP0002', 'SUSP0003', 'SUSP0004')"""
FILTER_LIKE_SQL = "SELECT rss_trade_sk, src_comment FROM lake_landing WHERE upper(src_comment) LIKE '%VCE%' AND src_comment NOT LIKE 'VCE%'"
FILTER_CLEAN_ROWS_SQL = f"SELECT rss_trade_sk, src_provider, src_last_update_dt FROM {_COUNTED}"
CASE_RECODE_SQL = """SELECT rss_trade_sk,
  CASE WHEN rtrim(src_provider) = 'DLAKE' THEN src_cpty_legal_entity ELSE src_legal_entity END AS src_legal_entity,
  CASE WHEN rtrim(src_risk_cd) = 'NR' AND src_trade_dt >= DATE '2024-01-01' AND starts_with(src_comment, 'RVW')
       THEN 'NR-INVALID' ELSE src_risk_cd END AS src_risk_cd FROM lake_landing"""
JOIN_EQUI_SQL = """SELECT b.src_book_id, b.src_system_cd, b.transit_number, o.unit_nm, o.parent_unit_id
  FROM book b, org_unit o WHERE o.unit_id = b.transit_number"""
DELETE_SAME_TIME_VERSIONS_SQL = f"""SELECT * FROM trade_history h WHERE {_MAIN} AND NOT EXISTS (
  SELECT 1 FROM {_COUNTED} b WHERE b.rss_trade_sk = h.rss_trade_id AND b.src_last_update_dt = h.start_dt)"""
DELETE_LATER_VERSIONS_SQL = f"""SELECT * FROM trade_history h WHERE {_MAIN} AND NOT EXISTS (
  SELECT 1 FROM {_COUNTED} b WHERE b.rss_trade_sk = h.rss_trade_id AND b.src_last_update_dt < h.start_dt)"""
_SCOPE = """SELECT DISTINCT rtrim(b.src_book_id) FROM book b
WHERE rtrim(b.src_system_cd) = 'MAIN' AND NOT starts_with(b.src_book_id, 'ZZ')
  AND EXISTS (SELECT 1 FROM org_unit t JOIN org_unit m ON t.parent_unit_id = m.unit_id
              JOIN org_unit r ON m.parent_unit_id = r.unit_id
              WHERE t.unit_id = b.transit_number AND r.unit_id IN (71001, 71002, 71003) AND r.rollup_level = 7)"""
TAG_STRUCTURED_BOOKS_SQL = f"""SELECT rss_trade_sk, src_book_id,
  CASE WHEN rtrim(src_book_id) IN ({_SCOPE}) THEN (SELECT min(rss_product_id) FROM product
       WHERE rtrim(product_nm) = 'Structured Notes') ELSE 1 END::BIGINT AS rss_product_id,
  CASE WHEN rtrim(src_book_id) IN ({_SCOPE}) THEN 'BDR' END AS mapping_type
FROM lake_landing WHERE rtrim(error_cd) = '0' AND {_MAIN}"""
MAP_PLAIN_BOOKS_SQL = f"""SELECT rss_trade_sk, src_book_id, coalesce((SELECT min(x.rss_product_id) FROM product_xref x
  WHERE rtrim(x.xref_kind) = 'PLAIN' AND rtrim(x.src_system_cd) = 'MAIN' AND rtrim(x.src_sys_product_id) = rtrim(l.src_book_id)), 1)
  AS rss_product_id FROM lake_landing l WHERE rtrim(error_cd) = '0' AND {_MAIN}"""
VOICE_WILDCARD_MATCH_SQL = f"""
WITH c AS (SELECT * FROM echannel WHERE {_MAIN}),
e AS (SELECT * FROM c WHERE rtrim(e_trade_ind_category) IN ('Electronic (Sales)', 'Electronic (Trade Desk)')
      AND rtrim(src_e_trade_ind) NOT IN ('XDA', 'XDB')),
v AS (SELECT * FROM c WHERE rtrim(e_trade_ind_category) = 'Voice'),
vl AS (SELECT src_e_trade_ind, NULL::VARCHAR AS processed_trade FROM v
       UNION SELECT 'VCE', NULL WHERE NOT EXISTS (SELECT 1 FROM v WHERE rtrim(src_e_trade_ind) = 'VCE')
       UNION SELECT src_e_trade_ind, 'Y' FROM e WHERE rtrim(processed_trade) = 'Y')
SELECT rss_trade_sk, src_e_trade_ind, is_processed_trade,
  EXISTS (SELECT 1 FROM vl WHERE rtrim(vl.src_e_trade_ind) = rtrim(l.src_e_trade_ind)
          AND (vl.processed_trade IS NULL OR rtrim(vl.processed_trade) = rtrim(l.is_processed_trade))) AS voice_match
FROM lake_landing l WHERE rtrim(error_cd) = '0' AND {_MAIN}"""
FLAG_EXCEPTION_TRADES_SQL = """SELECT rss_trade_sk, src_trade_id,
  coalesce(rtrim(src_trade_id) IN (SELECT rtrim(src_trade_id) FROM trade_exception), false) AS has_exception FROM lake_landing"""
COUNT_CLEAN_ROWS_SQL = f"SELECT count(*) AS n_rows FROM lake_landing WHERE rtrim(error_cd) = '0' AND {_MAIN}"
LATEST_CONTROL_EXTRACT_SQL = "SELECT max(extract_id) AS extract_id FROM etl_control WHERE rtrim(source_system_code) = 'SRC01'"
LATEST_EXCEPTION_TIME_SQL = "SELECT rtrim(src_trade_id) AS src_trade_id, max(src_last_update_dt) AS src_last_update_dt FROM trade_exception GROUP BY 1"
BOOK_CURRENCIES_SQL = "SELECT DISTINCT src_book_id, src_ccy_cd FROM lake_landing"
STRUCTURED_PRODUCT_SQL = "SELECT min(rss_product_id) AS rss_product_id FROM product WHERE rtrim(product_nm) = 'Structured Notes'"
LANDING_TRADES_SQL = "SELECT src_system_cd, rss_trade_sk FROM lake_landing UNION SELECT src_system_cd, rss_trade_sk FROM feed_landing"
FN_NULL_DEFAULTS_SQL = """SELECT rss_trade_sk, coalesce(src_trade_qty, 0)::DECIMAL(20,6) AS src_trade_qty,
  coalesce(src_instrument_ccy, src_ccy_cd, '') AS src_ccy_cd FROM lake_landing"""
# Spark upper-cases with Java's full case mapping (sharp s becomes 'SS'); DuckDB
# maps it to the capital sharp s, so the SQL check spells that one mapping out.
FN_STRINGS_SQL = """SELECT rss_trade_sk, src_system_cd || '|' || src_book_id AS book_key, rtrim(src_book_id) AS book_trimmed,
  replace(upper(src_comment), chr(7838), 'SS') AS comment_upper FROM lake_landing"""
FN_CASTS_SQL = """SELECT rss_trade_sk, substr(src_comment, 1, 20) AS comment_20, src_num_dealers::INTEGER AS num_dealers,
  src_trade_price_amt::DECIMAL(20,6) AS price FROM lake_landing"""
GATE_HAS_CLEAN_ROWS_SQL = f"""SELECT 'has_clean_rows' AS gate, count(*) FILTER (WHERE rtrim(error_cd) = '0' AND {_MAIN}) > 0 AS passed,
  (CASE WHEN count(*) FILTER (WHERE rtrim(error_cd) = '0' AND {_MAIN}) > 0 THEN 0 ELSE -20 END)::INTEGER AS code FROM lake_landing"""
GATE_READY_EXTRACT_EXISTS_SQL = """SELECT 'ready_extract_exists' AS gate, count(*) > 0 AS passed, 0::INTEGER AS code
  FROM etl_control WHERE rtrim(source_system_code) = 'SRC01' AND rtrim(status) = 'Y'"""
GATE_LANDING_STATE_SQL = f"""SELECT CASE WHEN count(*) = 0 THEN 'empty'
  WHEN count(*) FILTER (WHERE rtrim(error_cd) = '0' AND {_MAIN}) = 0 THEN 'no_clean_rows'
  WHEN count(*) FILTER (WHERE error_cd IS NULL OR rtrim(error_cd) <> '0') > 0 THEN 'has_errors' ELSE 'clean' END AS outcome
FROM lake_landing"""
