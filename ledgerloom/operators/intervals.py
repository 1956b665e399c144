"""Overlapping interval pairs within a key, without comparing all pairs.

A self join on the key compares every pair of a key's intervals, so a key
holding a large share of the rows costs quadratic work in one group even when
few intervals overlap.  Here the work is proportional to ``n log n`` plus the
number of pairs reported:

1. every interval gets its position in (key, start) order, from a range
   sort that splits a dominant key over many tasks;
2. for each interval ``a`` the later intervals starting before ``a.end`` form
   one run of positions ``[lo, hi)``; ``lo`` follows from the positions of
   equal starts, ``hi`` is found by binary search, each step an equi-join on
   (key, position), which is unique and so never skewed;
3. the run is exploded and joined back on (key, position).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ids import assign_ids
from ledgerloom.sources.snapshots import new_run_dir, write_snapshot

#: Binary-search steps between snapshots of the search state.
CUT_EVERY = 4


def overlapping_pairs(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tie_break: Sequence[str] | None = None
) -> DataFrame:
    """Pairs (a, b) of distinct rows of ``df`` with equal ``keys`` whose
    intervals overlap, each pair once.

    Without ``tie_break``: ``a.start < b.start`` and ``a.end`` NULL (open) or
    ``a.end > b.start``; equal starts are not paired.  With ``tie_break``
    (further columns, e.g. end and a value): ``a`` precedes ``b`` in
    (start, *tie_break) order and ``b.start < a.end``, so rows with equal
    starts pair too (intervals must then be non-empty).

    ``df`` holds distinct rows with non-NULL ``start``.  Output columns: the
    keys, then ``<col>_a`` and ``<col>_b`` for ``start``, ``end`` and the
    tie-break columns.
    """
    keys = list(keys)
    extra = [c for c in (tie_break or []) if c != end]
    carried = [start, end, *extra]
    spark = df.sparkSession
    run = new_run_dir(spark, "interval_pairs")
    order = [F.col(k) for k in keys] + [F.col(start)] + [F.col(c) for c in (tie_break or [])]
    ranked = assign_ids(df.select(*keys, *carried), order, id_col="_gid")
    per_key = ranked.groupBy(*keys).agg(F.min("_gid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # ``ranked`` reads a written snapshot, so positions are stable across recomputation
    pos = ranked.join(per_key, keys, "inner").withColumn("_pos", F.col("_gid") - F.col("_first")).drop("_gid", "_first")
    if tie_break:
        a = pos.withColumn("_lo", F.col("_pos") + 1)
    else:
        lo = pos.groupBy(*keys, start).agg((F.max("_pos") + 1).alias("_lo"))
        a = pos.join(lo, keys + [start], "inner")
    a = a.withColumns({"_lo_s": F.col("_lo"), "_hi_s": F.col("_n")})
    starts = pos.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_pos").alias("_b_pos"),
                        F.col(start).alias("_b_start"))
    max_n = per_key.agg(F.max("_n")).first()[0] or 0
    steps = math.ceil(math.log2(max_n + 1)) if max_n else 0
    for i in range(steps):
        probe = F.when(F.col(end).isNotNull() & (F.col("_lo_s") < F.col("_hi_s")),
                       F.floor((F.col("_lo_s") + F.col("_hi_s")) / 2).cast("bigint"))
        a = a.withColumn("_mid", probe)
        cond = [F.col(k) == F.col(f"_b_{k}") for k in keys] + [F.col("_mid") == F.col("_b_pos")]
        j = a.join(starts, cond, "left")
        before_end = F.coalesce(F.col("_b_start") < F.col(end), F.lit(False))
        searching = F.col("_mid").isNotNull()
        a = j.withColumns(
            {
                "_lo_s": F.when(searching & before_end, F.col("_mid") + 1).otherwise(F.col("_lo_s")),
                "_hi_s": F.when(searching & ~before_end, F.col("_mid")).otherwise(F.col("_hi_s")),
            }
        ).drop("_mid", *[f"_b_{k}" for k in keys], "_b_pos", "_b_start")
        if i % CUT_EVERY == CUT_EVERY - 1 and i < steps - 1:
            a = write_snapshot(a, f"{run}/search_{i}")  # keep the plan a few joins deep
    hi = F.when(F.col(end).isNull(), F.col("_n")).otherwise(F.col("_lo_s"))
    ranges = a.withColumn("_hi", hi).where(F.col("_hi") > F.col("_lo"))
    exploded = ranges.select(*keys, *[F.col(c).alias(f"{c}_a") for c in carried],
                             F.explode(F.sequence(F.col("_lo"), F.col("_hi") - 1)).alias("_p"))
    b = pos.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_pos").alias("_b_pos"),
                   *[F.col(c).alias(f"{c}_b") for c in carried])
    cond = [F.col(k) == F.col(f"_b_{k}") for k in keys] + [F.col("_p") == F.col("_b_pos")]
    return exploded.join(b, cond, "inner").select(*keys, *[f"{c}_a" for c in carried], *[f"{c}_b" for c in carried])
