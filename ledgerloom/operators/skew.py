"""Joins with a large lookup where a few keys hold much of the fact rows.

A shuffled join brings all rows of a key into one task, so a book with a third of the
trades makes one task do a third of the work.  Keys above a share of the rows are found by
a partial count.  There are at most as many of them as the share allows, so their lookup rows are
broadcast, and the fact rows that have them are dealt over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.snapshots import new_run_dir, write_snapshot

#: A key is dominant with more than one row in so many; at most so many keys can be.
DOMINANT = 500


def dominant_keys(df: DataFrame, keys: Sequence[Column], dominant: int = DOMINANT) -> DataFrame:
    """``_k0, _k1, ...``: the keys that more than one row in ``dominant`` has.  Written before use,
    since it is read twice."""
    counts = df.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.count("*").alias("_n"))
    counts = write_snapshot(counts.where(reduce(and_, (F.col(f"_k{i}").isNotNull() for i in range(len(keys))))),
                            new_run_dir(df.sparkSession, "dominant_keys") + "/counts")
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") * dominant > total).drop("_n")


def join_skewed(df: DataFrame, keys: Sequence[Column], lookup: DataFrame, right_keys: Sequence[str], dominant: int = DOMINANT) -> DataFrame:
    """``df`` left joined to ``lookup``, which has one row for each key, without one task
    for a dominant key.  The lookup's other columns are added; NULL keys match nothing.

    ``df`` is read once more to count its keys.
    """
    values = [c for c in lookup.columns if c not in right_keys]
    names = [f"_k{i}" for i in range(len(keys))]
    lookup = lookup.select(*[F.col(c).alias(n) for c, n in zip(right_keys, names)], F.struct(F.lit(True).alias("_hit"), *values).alias("_found"))
    hot = dominant_keys(df, keys, dominant).join(lookup, names, "left")
    hot = hot.select(*[F.col(n).alias(f"_hot{n}") for n in names], F.col("_found").alias("_hot_found"), F.lit(True).alias("_hot"))
    marked = df.withColumns(dict(zip((f"_own{n}" for n in names), keys)))
    marked = marked.join(F.broadcast(hot), reduce(and_, (F.col(f"_own{n}") == F.col(f"_hot{n}") for n in names)), "left")
    # Rows that need no lookup any more get a number of their own, which no lookup row has.
    settled = reduce(lambda a, b: a | b, (F.col(f"_own{n}").isNull() for n in names), F.col("_hot").isNotNull())
    marked = marked.withColumn("_deal", F.when(settled, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).bitwiseOR(F.lit(1))).otherwise(F.lit(0).cast("long")))
    cold = reduce(and_, (F.col(f"_own{n}") == F.col(n) for n in names), F.col("_deal") == F.col("_zero"))
    joined = marked.join(lookup.withColumn("_zero", F.lit(0).cast("long")), cold, "left")
    found = F.coalesce("_hot_found", "_found")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], *[found[c].alias(c) for c in values])
