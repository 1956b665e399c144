"""Dense identity columns.

A warehouse identity column numbers inserted rows 1..n without gaps.  A
global ``row_number()`` window would pull every row into one task, and
``monotonically_increasing_id`` alone leaves gaps between partitions.  The
rows are numbered in two passes instead: each partition's rows are counted,
the counts (one per partition, so their size is bounded by the partition
count, not by the data) are turned into offsets, and each row adds its
position inside its partition to its partition's offset.

A written table needs no second write: :func:`number_rows` counts the rows of its files
and adds each row's place in its file to the file's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.snapshots import new_run_dir, write_snapshot


def assign_ids(
    df: DataFrame,
    order: Sequence[Column] | None = None,
    id_col: str = "id",
    start: int = 1,
    seed: int = 20240701,
) -> DataFrame:
    """Add ``id_col`` numbering every row ``start..start+n-1``.

    With ``order`` the ids follow it (a range-partitioned sort); rows equal in
    every order column are interchangeable, and a seeded random tie-breaker
    lets the range partitioner split a heavily repeated key over several tasks.
    Without ``order`` the rows are written once and numbered as they are read back.

    The numbered positions are written as a Parquet snapshot in the shared
    work folder before the offsets are computed, so both passes read the same
    rows even if a task is retried or an executor is lost.
    """
    spark = df.sparkSession
    if not order:
        return number_rows(write_snapshot(df, new_run_dir(spark, "dense_ids") + "/rows"), id_col, start)
    src = df.orderBy(*order, F.rand(seed))
    numbered = src.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    pos = write_snapshot(numbered, new_run_dir(spark, "dense_ids") + "/positions")
    counts = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = pos.join(F.broadcast(offsets), "_pid", "inner")
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    ident = (F.lit(start).cast("bigint") + F.col("_off") + position).alias(id_col)
    return numbered.select(ident, *[F.col(c) for c in df.columns])


def number_rows(table: DataFrame, id_col: str = "id", start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering the rows of a written Parquet table ``start..start+n-1``.

    ``table`` is a table as read, or some of its partitions; a filter that keeps a part of a
    file would leave gaps.  The ids follow the files, so every read gives the same
    ones.  Counting reads no columns, and what is broadcast is one row for each file.
    """
    place = {"_file": F.col("_metadata.file_path"), "_place": F.col("_metadata.row_index")}
    sizes = table.select(place["_file"].alias("_file")).groupBy("_file").agg(F.count("*").alias("_n"))
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = table.select("*", *[c.alias(n) for n, c in place.items()]).join(F.broadcast(offsets), "_file")
    ident = (F.lit(start).cast("bigint") + F.col("_before") + F.col("_place")).alias(id_col)
    return placed.select(ident, *[F.col(f"`{c}`") for c in table.columns if c != id_col])
