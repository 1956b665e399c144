"""Lookups too large to broadcast, joined to facts with a dominant key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import lookup
from ledgerloom.operators.lookup import flag_membership, update_from_lookup, update_where_in
from ledgerloom.operators.skew import dominant_keys, join_skewed


@pytest.fixture
def facts(spark):
    """Made-up trades: one book has half of them, a tenth has none, the others 100 books."""
    book = F.expr("CASE WHEN id % 2 = 0 THEN 'HOT' WHEN id % 10 = 1 THEN NULL ELSE concat('B', id % 101) END")
    return spark.range(20_000, numPartitions=8).select("id", book.alias("book"), F.lit(0).cast("long").alias("pid"))


@pytest.fixture
def books(spark):
    rows = [("HOT", 7), ("HOT", 9), (None, 1)] + [(f"B{i}", 100 + i) for i in range(0, 101, 2)]
    return spark.createDataFrame(rows, "key string, prod long")


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_MAX_ESTIMATE", 0)
    monkeypatch.setattr(lookup, "bounded_broadcast", lambda table, **_: table)
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_few_keys_can_be_dominant(facts):
    assert [r[0] for r in dominant_keys(facts, [F.col("book")], 4).collect()] == ["HOT"]
    assert dominant_keys(facts, [F.col("book")], 400).count() <= 400
    assert dominant_keys(facts.limit(0), [F.col("book")]).count() == 0


def test_no_task_holds_the_dominant_book(facts, books, no_broadcast):
    one = books.where("key IS NOT NULL").groupBy("key").agg(F.min("prod").alias("prod"))
    joined = join_skewed(facts, [F.col("book")], one, ["key"])
    assert joined.columns == ["id", "book", "pid", "prod"]
    per_task = joined.where("book = 'HOT'").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in per_task) == 10_000 and max(r[1] for r in per_task) < 2_000


def test_same_results_as_with_a_broadcast(facts, books, spark, request):
    def results():
        yield update_from_lookup(facts, [F.col("book")], books, ["key"], ["prod"], {"pid": "prod"}, matched="hit")
        yield flag_membership(facts, books, F.col("book"), "key", "known")
        yield update_where_in(facts, F.col("book"), books, "key", {"pid": F.lit(5).cast("long")}, F.col("id") > 50)

    plain = [(df.columns, sorted(map(str, df.collect()))) for df in results()]
    request.getfixturevalue("no_broadcast")
    assert [(df.columns, sorted(map(str, df.collect()))) for df in results()] == plain
