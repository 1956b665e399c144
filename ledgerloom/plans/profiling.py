"""Cheap profiles of the landing: approximate distinct trades per book,
approximate lag quantiles, heavy-hitter books and a reproducible sample.

These run on every batch, so they use mergeable sketches (HyperLogLog++,
quantile summaries) that combine map-side and never move a group's rows
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.scalars import epoch_micros
from ledgerloom.sources.tables import read_table

#: Binary logarithm of the sketch size: exact up to 16,384 distinct trades, about 1% off above.
DISTINCT_LOG_SIZE = 14
#: Rank accuracy of the quantile sketch: error at most n / accuracy ranks.
QUANTILE_ACCURACY = 10_000
#: Share of rows above which a book is a heavy hitter (between 4% and 5%).
HEAVY_SHARE = 0.045
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_distinct_trades_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trades per book from one theta sketch each, in one
    scan; books below the sketch's size are counted exactly."""
    lake = read_table(spark, data_dir, "lake_landing").select("src_book_id", "rss_trade_sk")
    sketch = lake.groupBy("src_book_id").agg(F.theta_sketch_agg("rss_trade_sk", DISTINCT_LOG_SIZE).alias("_s"))
    return sketch.select("src_book_id", F.theta_sketch_estimate("_s").cast("double").alias("n_trades_est"))


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of extract lag in seconds per delivered system code."""
    lake = read_table(spark, data_dir, "lake_landing")
    lag = ((epoch_micros("extract_dt") - epoch_micros("src_last_update_dt")).cast("double") / F.lit(1e6)).alias("lag")
    q = lake.select("src_system_cd", lag).groupBy("src_system_cd").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("src_system_cd", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def heavy_hitter_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books holding at least ~4.5% of landing rows, with their row counts.

    The per-book count is a partial aggregation (each task pre-counts its
    books), so the dominant book costs one row per task in the shuffle.
    """
    lake = read_table(spark, data_dir, "lake_landing").select("src_book_id")
    n = lake.count()
    per = lake.where(F.col("src_book_id").isNotNull()).groupBy("src_book_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return per.where(F.col("est_rows") >= F.lit(HEAVY_SHARE * n))


def sample_landing_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% sample of landing rows, chosen by a seeded hash of each row's file and
    position in it, so that it does not depend on how the files are split."""
    place = F.xxhash64(F.lit(SAMPLE_SEED), "_metadata.file_name", "_metadata.row_index")
    lake = read_table(spark, data_dir, "lake_landing").where(F.pmod(place, F.lit(1_000_000)) < SAMPLE_FRACTION * 1_000_000)
    return lake.select("rss_trade_sk", "src_system_cd", "src_last_update_dt", "message_id")
