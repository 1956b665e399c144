"""Cases that ordinary data rarely shows: values that move between nullable
columns, sessions outside UTC, other file splits, keys with trailing blanks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.scalars import fixed_width_timestamp, millis_between
from ledgerloom.operators.lookup import lookup_effective
from ledgerloom.plans import batch, load, profiling, quality
from ledgerloom.sources.tables import read_table


def test_a_value_in_another_column_is_another_row(spark, sf_dir, tmp_path):
    row = read_table(spark, sf_dir, "lake_landing").limit(1)
    first = row.withColumns({"src_ccy_cd": F.lit("USD"), "src_instrument_ccy": F.lit(None).cast("string")})
    second = row.withColumns({"src_ccy_cd": F.lit(None).cast("string"), "src_instrument_ccy": F.lit("USD")})
    first.union(second).union(second).write.parquet(f"{tmp_path}/lake_landing.parquet")
    found = quality.landing_duplicate_versions(spark, str(tmp_path)).first()
    assert (found["n_rows"], found["n_distinct"]) == (3, 2)


def test_stamps_ignore_the_session_time_zone(spark):
    stamps = [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 2, 30, 0, 7999)), (dt.datetime(1900, 1, 1), None)]
    df = spark.createDataFrame(stamps, "a timestamp_ntz, b timestamp_ntz").select(fixed_width_timestamp("b").alias("t"), millis_between("a", "b").alias("ms"))
    try:
        for zone in ("America/New_York", "UTC"):  # clocks there skip from 02:00 to 03:00 on that day
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in df.collect()] == [("2024-03-10 02:30:00.007", 3_600_007), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sample_does_not_depend_on_file_splits(spark, sf_dir):
    found = []
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, profiling.sample_landing_by_system(spark, sf_dir).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]


def test_rows_without_an_override_do_not_share_a_join_key(spark, sf_dir):
    plan = batch.prepare_batch(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan


def test_empty_output_table_fits_every_loaded_row(spark, sf_dir):
    table = batch.empty_output(spark, sf_dir)
    assert table.count() == 0 and table.columns == batch.OUTPUT_TABLE_COLUMNS
    assert set(batch.shape_output(spark, sf_dir).dtypes) <= set(table.dtypes)


def test_empty_batch_stops_staging(spark, sf_dir, tmp_path):
    read_table(spark, sf_dir, "feed_landing").limit(0).write.parquet(f"{tmp_path}/feed_landing.parquet")
    with pytest.raises(load.LoadStopped) as stopped:
        load.stage_landing_batch(spark, str(tmp_path))
    assert stopped.value.code == -20


def test_a_code_with_very_many_intervals(spark):
    starts = spark.range(100_000).select(F.lit("K").alias("k"), "id", F.date_add(F.lit(dt.date(1900, 1, 1)), (F.col("id") % 40_000).cast("int")).alias("s"))
    lookup = starts.withColumn("e", F.date_add("s", 1000))
    days = spark.createDataFrame([("K", dt.date(1950, 1, 1)), ("K", dt.date(2020, 1, 1)), ("L", dt.date(1950, 1, 1))], "key string, at date")
    got = lookup_effective(days, F.col("key"), "at", lookup, "k", "s", "e", "id", "best", "n").collect()
    want = {(r["key"], r["at"]): (r["m"], r["n"] or None) for r in days.join(
        lookup, (F.col("key") == F.col("k")) & (F.col("s") <= F.col("at")) & (F.col("at") < F.col("e")), "left"
    ).groupBy("key", "at").agg(F.min("id").alias("m"), F.count("id").alias("n")).collect()}
    assert {(r["key"], r["at"]): (r["best"], r["n"]) for r in got} == want
