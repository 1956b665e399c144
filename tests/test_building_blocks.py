"""Single-operator jobs against reference SQL, and the NULL rules of updates and deletes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.relational import delete_where, update_where
from ledgerloom.plans import building_blocks as bb
from tests.compare import assert_same_bag

NAMES = [
    "scan_filtered", "delete_error_rows", "tag_voice_comments", "filter_compare", "filter_in_list", "filter_like",
    "filter_clean_rows", "case_recode", "join_equi", "delete_same_time_versions", "delete_later_versions",
    "tag_structured_books", "map_plain_books", "voice_wildcard_match", "flag_exception_trades", "count_clean_rows",
    "latest_control_extract", "latest_exception_time", "book_currencies", "structured_product", "landing_trades",
    "fn_null_defaults", "fn_strings", "fn_casts", "gate_has_clean_rows", "gate_ready_extract_exists",
    "gate_landing_state",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_dir, duck, name):
    sql = getattr(bb, name.upper() + "_SQL")
    assert assert_same_bag(getattr(bb, name)(spark, sf_dir), duck, sql) > 0


def test_landing_union_keeps_every_row(spark, sf_dir):
    lake = spark.read.parquet(f"{sf_dir}/lake_landing.parquet").count()
    feed = spark.read.parquet(f"{sf_dir}/feed_landing.parquet").count()
    assert bb.landing_union(spark, sf_dir).count() == lake + feed


def test_null_predicate_keeps_and_does_not_update(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k int, v string")
    kept = delete_where(df, F.col("v") == "a").orderBy("k").collect()
    assert [r.k for r in kept] == [2, 3]
    upd = update_where(df, {"v": F.lit("z")}, F.col("v") == "b").orderBy("k").collect()
    assert [r.v for r in upd] == ["a", None, "z"]
    assert update_where(df, {"v": F.lit("z")}, F.col("v") == "b").count() == 3
