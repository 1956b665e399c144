"""Intermediate tables and connected components shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.snapshots import new_run_dir, write_snapshot


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Later steps read the same rows even if an executor is lost, and work that
    several steps need is done once.
    """
    return write_snapshot(df, new_run_dir(df.sparkSession, job))


def shield(df: DataFrame, *needed: str) -> tuple[DataFrame, list]:
    """Rename every column except ``needed``, so that an operator's own columns
    cannot clash with them; the list selects the original columns again."""
    names = {c: c if c in needed else f"_own{i}" for i, c in enumerate(df.columns)}
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), [F.col(n).alias(c) for c, n in names.items()]


def bit_table(hashes: DataFrame, slots: int) -> np.ndarray:
    """A table of ``slots`` bits (a multiple of 64) with the bit of every value in the
    column ``h`` set.  Its size is fixed, so it may be broadcast; a fuller table only
    lets more values through.  :func:`in_table` looks values up."""
    slot = F.pmod("h", F.lit(slots))
    rows = hashes.select(slot.alias("s")).groupBy(F.shiftright("s", 6).alias("i")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(s & 63 AS INT))")).alias("w")).toPandas()
    table = np.zeros(slots // 64, np.int64)
    table[rows["i"].to_numpy(np.int64)] = rows["w"]
    return table.view(np.uint64)


def in_table(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Whether the bit of each unsigned value is set."""
    s = h.view(np.int64) % (64 * len(table))
    return ((table[s >> 6] >> (s & 63).astype(np.uint64)) & np.uint64(1)).astype(bool)


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connected components of a task's own links: each linked value other than
    the smallest of its component, and that smallest value."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        was = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == was).all():
            break
    found = root != np.arange(len(nodes))
    return nodes[found], nodes[root[found]]


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of the links ``(a long, b long)``: one row
    ``(node, component)`` for every linked node, its component being the
    smallest node in it.

    This is union-find in bulk steps.  Every node hands the smallest node it
    knows first to its larger and then to its smaller neighbours, which halves
    the depth of the trees, until every node hangs on its root.  Each step is
    written to the shared work folder, so a lost executor costs one step.  A node
    with very many neighbours is a skewed join key, which Spark splits.
    """
    edges = save(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), job)
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = save(small.union(least).distinct(), job)
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
