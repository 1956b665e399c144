"""Trade-channel lookups and classification.

Two lookups keyed by (channel, processed-trade flag) classify a trade as
voice ('V'), electronic ('E') or unclassified (' ').  A NULL flag in the voice
lookup is a wildcard.  The lookups come from the channel reference table, so
they are tiny; they are folded to one row per channel before the join so a
trade row can never be repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.codes import code_eq, code_in, trimmed
from ledgerloom.operators.lookup import bounded_broadcast
from ledgerloom.plans.params import DEFAULT_PARAMS
from ledgerloom.sources.tables import read_table

#: Channel categories that count as electronic.
ELECTRONIC_CATEGORIES = ("Electronic (Sales)", "Electronic (Trade Desk)")


def channel_lookups(
    echannel: DataFrame,
    system: str = DEFAULT_PARAMS.system,
    excluded: Sequence[str] = DEFAULT_PARAMS.excluded_channels,
    fallback: str = DEFAULT_PARAMS.fallback_voice_channel,
) -> DataFrame:
    """Distinct (category, src_e_trade_ind, processed_trade) rows of both lookups."""
    ch = echannel.where(code_eq("src_system_cd", system))
    electronic = ch.where(code_in("e_trade_ind_category", ELECTRONIC_CATEGORIES) & ~code_in("src_e_trade_ind", excluded))
    voice = ch.where(code_eq("e_trade_ind_category", "Voice"))

    def rows(df: DataFrame, category: str, flag: str | None) -> DataFrame:
        return df.select(F.lit(category).alias("category"), "src_e_trade_ind",
                         F.lit(flag).cast("string").alias("processed_trade"))

    spark = echannel.sparkSession
    fallback_row = spark.createDataFrame([(fallback,)], "src_e_trade_ind string").join(
        voice.select(trimmed("src_e_trade_ind").alias("_v")), F.col("src_e_trade_ind") == F.col("_v"), "left_anti"
    )
    parts = [
        rows(voice, "V", None),
        rows(fallback_row, "V", None),
        rows(electronic.where(code_eq("processed_trade", "Y")), "V", "Y"),
        rows(electronic, "E", "N"),
        rows(electronic.where(code_eq("processed_trade", "N")), "E", "Y"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def classify(batch: DataFrame, lookups: DataFrame, channel: str = "src_e_trade_ind",
             flag: str = "is_processed_trade", out: str = "trade_ind_category",
             channel_table: DataFrame | None = None) -> DataFrame:
    """Set ``out`` to 'E' when an electronic row has the channel and flag, else
    'V' when a voice row has the channel and a NULL or equal flag, else ' '.

    ``channel_table`` is the table the lookups were built from; it bounds their
    size (each of its rows yields at most three lookup rows, plus the fallback)."""
    cat, f = F.col("category"), trimmed("processed_trade")
    per_channel = lookups.groupBy(trimmed("src_e_trade_ind").alias("_ck")).agg(
        F.collect_set(F.when(cat == "E", f)).alias("_e_flags"),
        F.collect_set(F.when(cat == "V", f)).alias("_v_flags"),
        F.bool_or((cat == "V") & F.col("processed_trade").isNull()).alias("_v_any"),
    )
    if channel_table is not None:
        small = bounded_broadcast(per_channel, bound_by=channel_table, rows_per_source_row=4)
    else:
        small = bounded_broadcast(per_channel, bound_by=lookups)
    joined = batch.join(small, trimmed(channel) == F.col("_ck"), "left")
    row_flag = trimmed(flag)
    is_e = F.coalesce(F.array_contains("_e_flags", row_flag), F.lit(False))
    is_v = F.coalesce(F.col("_v_any"), F.lit(False)) | F.coalesce(F.array_contains("_v_flags", row_flag), F.lit(False))
    label = F.when(is_e, F.lit("E")).when(is_v, F.lit("V")).otherwise(F.lit(" "))
    return joined.withColumn(out, label).drop("_ck", "_e_flags", "_v_flags", "_v_any")


def build_channel_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The voice and electronic lookups of the standard run."""
    return channel_lookups(read_table(spark, data_dir, "echannel"))


def channel_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels present in both lookups (the electronic one wins for them)."""
    lk = build_channel_lookups(spark, data_dir).select(
        "category", trimmed("src_e_trade_ind").alias("src_e_trade_ind"), "processed_trade"
    ).distinct()
    agg = lk.groupBy("src_e_trade_ind").agg(
        F.count_if(F.col("category") == "V").alias("n_voice"),
        F.count_if(F.col("category") == "E").alias("n_electronic"),
    )
    return agg.where((F.col("n_voice") > 0) & (F.col("n_electronic") > 0))


BUILD_CHANNEL_LOOKUPS_SQL = """
WITH c AS (SELECT * FROM echannel WHERE rtrim(src_system_cd) = 'MAIN'),
e AS (SELECT * FROM c WHERE rtrim(e_trade_ind_category) IN ('Electronic (Sales)', 'Electronic (Trade Desk)')
      AND rtrim(src_e_trade_ind) NOT IN ('XDA', 'XDB')),
v AS (SELECT * FROM c WHERE rtrim(e_trade_ind_category) = 'Voice')
SELECT 'V' AS category, src_e_trade_ind, NULL::VARCHAR AS processed_trade FROM v
UNION SELECT 'V', 'VCE', NULL WHERE NOT EXISTS (SELECT 1 FROM v WHERE rtrim(src_e_trade_ind) = 'VCE')
UNION SELECT 'V', src_e_trade_ind, 'Y' FROM e WHERE rtrim(processed_trade) = 'Y'
UNION SELECT 'E', src_e_trade_ind, 'N' FROM e
UNION SELECT 'E', src_e_trade_ind, 'Y' FROM e WHERE rtrim(processed_trade) = 'N'
"""

CHANNEL_LOOKUP_CONFLICTS_SQL = f"""
WITH l AS (SELECT DISTINCT category, rtrim(src_e_trade_ind) AS ch, processed_trade FROM ({BUILD_CHANNEL_LOOKUPS_SQL}))
SELECT ch AS src_e_trade_ind, count(*) FILTER (WHERE category = 'V') AS n_voice,
       count(*) FILTER (WHERE category = 'E') AS n_electronic
FROM l GROUP BY ch HAVING n_voice > 0 AND n_electronic > 0
"""
