"""Compare what the load would write from two landing providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import trimmed
from ledgerloom.plans.batch import SHAPE_OUTPUT_WITHOUT_ID_SQL, BatchInputs, processed, warehouse_rows
from ledgerloom.plans.load import STAGE_LANDING_BATCH_SQL
from ledgerloom.sources.tables import stage_landing

#: Compared output columns by the name of their flag.
COMPARED = {
    "book": "src_book_id", "product": "rss_product_id", "ccy": "src_ccy_cd", "category": "trade_ind_category",
    "qty": "src_trade_qty", "revenue": "revenue_grid_amt_orig",
}


def compare_outputs(lake: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per trade of either frame: where it occurs and which columns differ in its
    latest version there.

    A column differs when its sets of values differ; NULL is a value, trailing blanks
    are ignored.  Each value is first reduced to the latest time it was seen in either
    frame, so a trade with very many rows is never gathered whole.
    """
    both = lake.withColumn("_lake", F.lit(True)).unionByName(feed.withColumn("_lake", F.lit(False)))
    times = [F.max(F.when(F.col("_lake"), F.col("src_last_update_dt"))), F.max(F.when(~F.col("_lake"), F.col("src_last_update_dt")))]
    latest = both.groupBy("rss_trade_sk").agg(times[0].alias("lake_update_dt"), times[1].alias("feed_update_dt"))
    cells = F.array(*[F.struct(F.lit(flag).alias("flag"), trimmed(F.col(c).cast("string")).alias("value"))
                      for flag, c in COMPARED.items()])
    seen = both.select(F.col("rss_trade_sk").alias("_t"), "src_last_update_dt", "_lake", F.explode(cells).alias("_cell")).groupBy(
        "_t", "_cell").agg(times[0].alias("_lake_dt"), times[1].alias("_feed_dt"))
    in_lake = F.coalesce(F.col("_lake_dt") == F.col("lake_update_dt"), F.lit(False))
    in_feed = F.coalesce(F.col("_feed_dt") == F.col("feed_update_dt"), F.lit(False))
    shared = F.col("lake_update_dt").isNotNull() & F.col("feed_update_dt").isNotNull()
    flags = latest.join(seen, F.col("rss_trade_sk").eqNullSafe(F.col("_t"))).groupBy(
        "rss_trade_sk", "lake_update_dt", "feed_update_dt"
    ).agg(*[F.bool_or((F.col("_cell.flag") == flag) & (in_lake != in_feed)).alias(f"{flag}_differs") for flag in COMPARED])
    names = [f"{flag}_differs" for flag in COMPARED]
    status = (F.when(F.col("feed_update_dt").isNull(), "lake_only").when(F.col("lake_update_dt").isNull(), "feed_only")
              .when(F.greatest(*names), "different").otherwise("same"))
    return flags.select("rss_trade_sk", status.alias("status"), "lake_update_dt", "feed_update_dt",
                        *[F.when(shared, F.col(n)).alias(n) for n in names])


def compare_provider_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trade, whether the load would write the same from either provider's landing."""
    inputs = BatchInputs(spark, data_dir)
    lake, feed = (warehouse_rows(processed(stage_landing(spark, data_dir, p), inputs)) for p in ("DLAKE", "FEED"))
    return compare_outputs(lake, feed)


# Reference SQL (DuckDB): the sets of latest values are built and compared whole.
_SETS = ", ".join(
    f"list_sort(list(DISTINCT coalesce('=' || rtrim({c}::VARCHAR), 'none'))) AS {flag}" for flag, c in COMPARED.items())
_LATEST = f"""SELECT rss_trade_sk, src_last_update_dt AS dt, {_SETS} FROM {{rows}} r
  WHERE src_last_update_dt = (SELECT max(x.src_last_update_dt) FROM {{rows}} x WHERE x.rss_trade_sk = r.rss_trade_sk) GROUP BY ALL"""
_DIFFERS = {flag: f"CASE WHEN a.dt IS NOT NULL AND b.dt IS NOT NULL THEN a.{flag} <> b.{flag} END" for flag in COMPARED}

COMPARE_PROVIDER_LOADS_SQL = f"""
WITH lake AS ({SHAPE_OUTPUT_WITHOUT_ID_SQL}),
conformed AS ({STAGE_LANDING_BATCH_SQL}),
feed AS ({SHAPE_OUTPUT_WITHOUT_ID_SQL.replace("lake_landing", "conformed")}),
a AS ({_LATEST.format(rows="lake")}), b AS ({_LATEST.format(rows="feed")})
SELECT coalesce(a.rss_trade_sk, b.rss_trade_sk) AS rss_trade_sk,
  CASE WHEN b.dt IS NULL THEN 'lake_only' WHEN a.dt IS NULL THEN 'feed_only'
       WHEN {" OR ".join(_DIFFERS.values())} THEN 'different' ELSE 'same' END AS status,
  a.dt AS lake_update_dt, b.dt AS feed_update_dt, {", ".join(f"{sql} AS {flag}_differs" for flag, sql in _DIFFERS.items())}
FROM a FULL JOIN b ON a.rss_trade_sk = b.rss_trade_sk
"""
