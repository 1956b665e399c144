"""Warehouse facts and point-in-time positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, trimmed
from ledgerloom.operators.lookup import join_lookup
from ledgerloom.plans import controls
from ledgerloom.plans.batch import MAPPED_CTE, BatchInputs, processed
from ledgerloom.plans.load import LoadStopped
from ledgerloom.plans.params import DEFAULT_PARAMS, LoadParams
from ledgerloom.plans.pricing import RATES_CTE, UNKNOWN_CURRENCY, add_rates
from ledgerloom.sources.snapshots import new_run_dir, write_snapshot
from ledgerloom.sources.tables import read_table, stage_landing


def unknown_members(security: DataFrame, salesperson: DataFrame, product: DataFrame, fx_rate: DataFrame) -> dict[str, int]:
    """The smallest id of each dimension's unknown member.  If one is missing, the run stops with its code."""
    sentinel = (code_eq("from_currency_code", UNKNOWN_CURRENCY) & code_eq("to_currency_code", UNKNOWN_CURRENCY)
                & (F.col("fx_rate_date") == F.lit(controls.SENTINEL_DATE)) & F.col("fx_rate").isNotNull())
    wanted = {
        "security": (security, "security_id", code_eq("security_nm", "UNKNOWN"), -25),
        "product": (product, "rss_product_id", F.upper("product_nm").contains("UNKNOWN"), -50),
        "rate": (fx_rate, "fx_rate_id", sentinel, -60),
        "salesperson": (salesperson, "salesperson_id", code_eq("salesperson_nm", "UNKNOWN"), -80),
    }
    found = {}
    for name, (table, key, is_unknown, code) in wanted.items():
        found[name] = table.where(is_unknown).agg(F.min(key)).first()[0]
        if found[name] is None:
            raise LoadStopped(f"there is no unknown {name}", code)
    return found


def trade_facts(spark: SparkSession, data_dir: str, params: LoadParams = DEFAULT_PARAMS) -> DataFrame:
    """Facts of the batch whose keys all exist in their dimensions, written as a table.  A key
    that is missing or not listed becomes the unknown member; ``n_unknown`` counts those."""
    security, salesperson, product, fx_rate = (read_table(spark, data_dir, t) for t in ("security", "salesperson", "product", "fx_rate"))
    unknown = unknown_members(security, salesperson, product, fx_rate)
    facts = processed(stage_landing(spark, data_dir, params.provider), BatchInputs(spark, data_dir), params, "map")
    for table, key, source, name in (
        (security, "security_id", "src_security_id", "security"),
        (salesperson, "salesperson_id", "src_coverage_salesperson_id", "salesperson"),
        (product, "rss_product_id", "rss_product_id", "product"),
    ):
        listed = table.select(F.col(key).alias("_key"), F.col(key).alias("_listed")).distinct()
        facts = join_lookup(facts, [F.col(source)], listed, ["_key"], table)
        facts = facts.withColumn(key, F.coalesce("_listed", F.lit(unknown[name]).cast("bigint"))).drop("_listed")
    facts = add_rates(facts, fx_rate.unionByName(controls.identity_rate_rows(fx_rate, params)), params.identity_currencies)
    keys = {"security_id": "security", "salesperson_id": "salesperson", "rss_product_id": "product", "cad_rate_id": "rate", "usd_rate_id": "rate"}
    count = sum((F.col(key) == unknown[name]).cast("int") for key, name in keys.items())
    facts = facts.select(
        "rss_trade_sk", "src_last_update_dt", "src_trade_dt", *keys, count.alias("n_unknown"),
        F.coalesce("src_trade_qty", F.lit(0).cast("decimal(20,6)")).alias("src_trade_qty"),
        F.col("src_revenue_grid_amt").alias("revenue_grid_amt_orig"))
    return write_snapshot(facts, new_run_dir(spark, "trade_facts") + "/facts")


def positions(history: DataFrame) -> DataFrame:
    """Trades, quantity and revenue of each book and product at every start of a month.

    Of a trade's versions that stand on that day the latest started counts.  A version is
    repeated for the months in which it stands; trades are then reduced map-side, so neither a hot
    book nor a trade with many versions gathers in one task.
    """
    month = lambda c: F.trunc(c, "month")
    next_month = lambda c: F.when(F.date_trunc("month", c) == F.col(c), month(c)).otherwise(F.add_months(month(c), 1))
    last = history.agg(F.max("start_dt").alias("start_dt")).select(next_month("start_dt")).first()[0]
    until = F.least(month(F.col("end_dt") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(last).cast("date"))
    standing = history.withColumns({"_from": next_month("start_dt"), "_to": until}).where("_from <= _to")
    days = standing.select("*", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))).alias("as_of_dt"))
    row = F.struct("start_dt", F.struct(*history.columns).alias("row"))
    trades = days.groupBy("as_of_dt", trimmed("src_system_cd").alias("system"), "rss_trade_id").agg(F.max(row).alias("version"))
    zero = F.lit(0).cast("decimal(20,6)")
    return trades.select("as_of_dt", "system", "version.row.*").groupBy(
        "as_of_dt", F.col("system").alias("src_system_cd"), trimmed("src_book_id").alias("src_book_id"), "rss_product_id",
    ).agg(
        F.count("*").alias("n_trades"), F.sum(F.coalesce("src_trade_qty", zero)).alias("trade_qty"),
        F.sum(F.coalesce("src_revenue_grid_amt", zero)).alias("revenue_grid_amt"))


def monthly_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions at every start of a month over the whole trade history."""
    return positions(read_table(spark, data_dir, "trade_history"))


TRADE_FACTS_SQL = f"""
WITH {RATES_CTE}, {MAPPED_CTE.strip()},
u AS (SELECT (SELECT min(security_id) FROM security WHERE rtrim(security_nm) = 'UNKNOWN') AS us,
  (SELECT min(salesperson_id) FROM salesperson WHERE rtrim(salesperson_nm) = 'UNKNOWN') AS up,
  (SELECT min(rss_product_id) FROM product WHERE upper(product_nm) LIKE '%UNKNOWN%') AS ur, (SELECT id FROM unknown) AS ux),
f AS (SELECT m.*, ux, us, up, ur, cad, usd,
  CASE WHEN src_security_id IN (SELECT security_id FROM security) THEN src_security_id ELSE us END AS s,
  CASE WHEN src_coverage_salesperson_id IN (SELECT salesperson_id FROM salesperson) THEN src_coverage_salesperson_id ELSE up END AS p,
  CASE WHEN m_product_id IN (SELECT rss_product_id FROM product) THEN m_product_id ELSE ur END AS r
  FROM mapped2 m JOIN chosen ON ccy = p_ccy_cd AND dt = src_trade_dt, u)
SELECT rss_trade_sk, src_last_update_dt, src_trade_dt, s AS security_id, p AS salesperson_id, r AS rss_product_id,
  cad AS cad_rate_id, usd AS usd_rate_id,
  ((s = us)::INTEGER + (p = up)::INTEGER + (r = ur)::INTEGER + (cad = ux)::INTEGER + (usd = ux)::INTEGER)::INTEGER AS n_unknown,
  coalesce(src_trade_qty, 0)::DECIMAL(20,6) AS src_trade_qty, src_revenue_grid_amt AS revenue_grid_amt_orig
FROM f
"""

MONTHLY_POSITIONS_SQL = """
WITH days AS (
  SELECT d::DATE AS as_of_dt FROM (SELECT unnest(generate_series(date_trunc('month', min(start_dt)), max(start_dt) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS d
    FROM trade_history)
  WHERE d >= (SELECT min(start_dt) FROM trade_history) AND d < (SELECT max(start_dt) FROM trade_history) + INTERVAL 1 MONTH),
v AS (SELECT as_of_dt, h.* FROM days JOIN trade_history h ON start_dt <= as_of_dt AND (end_dt IS NULL OR as_of_dt < end_dt)
  QUALIFY row_number() OVER (PARTITION BY as_of_dt, rtrim(src_system_cd), rss_trade_id ORDER BY start_dt DESC, src_system_cd DESC,
    end_dt DESC NULLS LAST, src_trade_dt DESC NULLS LAST, is_current_ind DESC NULLS LAST, src_book_id DESC NULLS LAST,
    rss_product_id DESC NULLS LAST, src_trade_qty DESC NULLS LAST, src_revenue_grid_amt DESC NULLS LAST) = 1)
SELECT as_of_dt, rtrim(src_system_cd) AS src_system_cd, rtrim(src_book_id) AS src_book_id, rss_product_id, count(*) AS n_trades,
  sum(coalesce(src_trade_qty, 0))::DECIMAL(30,6) AS trade_qty, sum(coalesce(src_revenue_grid_amt, 0))::DECIMAL(30,6) AS revenue_grid_amt
FROM v GROUP BY ALL
"""
