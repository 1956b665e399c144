"""Rollback of versioned trade history.

A reloaded batch restates trade versions.  Every history version that starts
at or after the earliest restated version time of its trade is removed, so the
batch can be inserted again without overlap.  Rather than two deletes (equal
start, later start), each a pass over history, it is one anti join against
the per-trade floor, which is a partial aggregation and therefore skew-proof
on the batch side.  Versions of trades that the batch does not hold, or from before its
first restatement, cannot be removed.  A bit table of the batch's trades finds most of them,
and they are not shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.membership import membership_table, split_by_membership


def restatement_floor(batch: DataFrame, key: str = "rss_trade_sk", ts: str = "src_last_update_dt") -> DataFrame:
    """(key, floor_dt, n_rows): earliest restated version time per trade."""
    return batch.groupBy(key).agg(F.min(ts).alias("floor_dt"), F.count(F.lit(1)).alias("n_rows"))


def _join_cond(history_key: str, key: str, start: str, op: str, scope: Column | None) -> Column:
    cond = F.col(history_key) == F.col(f"_b_{key}")
    if op == "ge":
        cond = cond & (F.col(start) >= F.col("_b_floor"))
    elif op == "eq":
        cond = cond & (F.col(start) == F.col("_b_floor"))
    else:
        cond = cond & (F.col(start) > F.col("_b_floor"))
    return cond if scope is None else cond & scope


def possibly_restated(
    history: DataFrame, floor: DataFrame, history_key: str, key: str, start: str, scope: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The versions that ``floor`` (key, floor_dt) may remove, and those it cannot."""
    keys = [F.col(key).cast(history.schema[history_key].dataType)]
    return split_by_membership(history, membership_table(floor, keys, F.col("floor_dt")), [F.col(history_key)], F.col(start), scope)


def rollback_history(
    history: DataFrame,
    batch: DataFrame,
    history_key: str = "rss_trade_id",
    key: str = "rss_trade_sk",
    start: str = "start_dt",
    ts: str = "src_last_update_dt",
    scope: Column | None = None,
) -> DataFrame:
    """History rows that remain after removing, for each batch trade, every
    version with ``start >= min(batch ts)``.

    ``scope`` limits which history rows may be removed (for instance one
    system); rows outside it, rows with a NULL start and trades absent from the
    batch stay.  Idempotent: a second run finds nothing more to remove.
    """
    floor = restatement_floor(batch, key, ts)
    possible, untouched = possibly_restated(history, floor, history_key, key, start, scope)
    floor = floor.select(F.col(key).alias(f"_b_{key}"), F.col("floor_dt").alias("_b_floor"))
    return untouched.unionByName(possible.join(floor, _join_cond(history_key, key, start, "ge", scope), "left_anti"))


def _delete(history: DataFrame, times: DataFrame, keys: Sequence[tuple[str, str]], cond: Column, start: str) -> DataFrame:
    """Remove the versions that meet ``cond`` with a row of ``times`` of the same keys."""
    by = [F.col(f"_b_{bk}").cast(history.schema[hk].dataType) for hk, bk in keys]
    possible, untouched = split_by_membership(history, membership_table(times, by, F.col("_b_ts")), [F.col(hk) for hk, _ in keys], F.col(start))
    for hk, bk in keys:
        cond = cond & (F.col(hk) == F.col(f"_b_{bk}"))
    return untouched.unionByName(possible.join(times, cond, "left_anti"))


def delete_matching(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[tuple[str, str]],
    start: str = "start_dt",
    ts: str = "src_last_update_dt",
) -> DataFrame:
    """Delete by equi-join: versions whose start equals an incoming update time."""
    b = batch.select(*[F.col(bk).alias(f"_b_{bk}") for _, bk in keys], F.col(ts).alias("_b_ts")).distinct()
    return _delete(history, b, keys, F.col(start) == F.col("_b_ts"), start)


def delete_later(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[tuple[str, str]],
    start: str = "start_dt",
    ts: str = "src_last_update_dt",
) -> DataFrame:
    """Delete by equi + theta join: versions starting after an incoming update
    time of the same trade (only the earliest time per trade matters)."""
    bkeys = [bk for _, bk in keys]
    b = batch.groupBy(*bkeys).agg(F.min(ts).alias("_b_ts"))
    b = b.select(*[F.col(bk).alias(f"_b_{bk}") for bk in bkeys], "_b_ts")
    return _delete(history, b, keys, F.col(start) > F.col("_b_ts"), start)


def restated_versions(
    history: DataFrame,
    batch: DataFrame,
    history_key: str = "rss_trade_id",
    key: str = "rss_trade_sk",
    start: str = "start_dt",
    ts: str = "src_last_update_dt",
    scope: Column | None = None,
) -> DataFrame:
    """The history rows :func:`rollback_history` removes, with ``reason``
    ('same_time' when a batch row of the trade has exactly the version's start,
    else 'later') and ``first_restated_dt`` (the trade's floor)."""
    floor = restatement_floor(batch, key, ts)
    history, _ = possibly_restated(history, floor, history_key, key, start, scope)
    floor = floor.select(F.col(key).alias(f"_b_{key}"), F.col("floor_dt").alias("_b_floor"))
    removed = history.join(floor, _join_cond(history_key, key, start, "ge", scope), "inner")
    times = batch.select(F.col(key).alias("_t_key"), F.col(ts).alias("_t_ts")).distinct().withColumn("_t_hit", F.lit(True))
    tagged = removed.join(times, (F.col(history_key) == F.col("_t_key")) & (F.col(start) == F.col("_t_ts")), "left")
    return tagged.withColumn(
        "reason", F.when(F.col("_t_hit"), F.lit("same_time")).otherwise(F.lit("later"))
    ).withColumn("first_restated_dt", F.col("_b_floor")).drop("_t_key", "_t_ts", "_t_hit", f"_b_{key}", "_b_floor")
