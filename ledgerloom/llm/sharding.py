"""Shards that follow a Hilbert curve through several metadata dimensions.

Rows near each other on the curve are near in every dimension, so each shard
covers a small box of the metadata space and a reader that filters on any of
the dimensions can skip most shards by their minimum and maximum.

1. Each dimension is quantised into ``2**bits`` steps at its own quantiles,
   computed over all rows.
2. The steps become one position on the curve.
3. Rows are sorted by that position (a range-partitioned sort, so a dominant
   value is spread over tasks) and numbered without gaps.
4. The numbered run is cut into shards whose row counts differ by one at most.

Everything is DataFrame and SQL functions.  Null values form the lowest step of
their dimension; repeated rows keep a place each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.shared import save
from ledgerloom.operators.ids import assign_ids
from ledgerloom.sources.tables import read_table


def with_curve(df: DataFrame, axes: Sequence[str], bits: int, name: str = "curve") -> DataFrame:
    """Add the Hilbert-curve position of the cell given by the integer columns
    ``axes``, each below ``2**bits``.  The columns ``axes`` are used up.

    This is the transposed form of the curve: every bit level either flips the
    lower bits of the first axis or swaps them with another axis, then the axes
    become one Gray-coded number.
    """
    n = len(axes)
    if not 1 <= n * bits <= 62:
        raise ValueError("dimensions times bits must lie between 1 and 62")
    first = F.col(axes[0])
    for q in range(bits - 1, 0, -1):
        low = F.lit((1 << q) - 1)
        for axis in axes:
            own = F.col(axis)
            hit = own.bitwiseAND(F.lit(1 << q)) != 0
            swap = first.bitwiseXOR(own).bitwiseAND(low)
            turned = {axes[0]: F.when(hit, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))}
            if axis != axes[0]:
                turned[axis] = F.when(hit, own).otherwise(own.bitwiseXOR(swap))
            df = df.withColumns(turned)
    for before, axis in zip(axes, axes[1:]):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    flip = F.lit(0)
    for q in range(bits - 1, 0, -1):
        flip = flip.bitwiseXOR(F.when(F.col(axes[-1]).bitwiseAND(F.lit(1 << q)) != 0, (1 << q) - 1).otherwise(0))
    df = df.withColumn("_flip", flip)
    bit = [
        F.shiftleft(F.shiftright(F.col(axis).bitwiseXOR(F.col("_flip")), q).bitwiseAND(F.lit(1)).cast("long"), q * n + n - 1 - i)
        for i, axis in enumerate(axes)
        for q in range(bits)
    ]
    return df.withColumn(name, sum(bit[1:], bit[0])).drop("_flip", *axes)


def _ordinal(df: DataFrame, name: str) -> Column:
    """A value as something to compare with the cuts: text as it is, anything else as a number."""
    kind = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(kind, T.DateType):
        return F.datediff(col, F.lit("1970-01-01")).cast("double")
    return col if isinstance(kind, T.StringType) else col.cast("double")


def text_cuts(df: DataFrame, name: str, steps: int) -> list[str]:
    """Values that divide the rows into ``steps`` parts of about equal size, in order of the whole text.

    Rows are counted by value first, so a dominant value is one row of the sort.  Its
    sorted parts are summed, which gives each value the number of rows up to it.
    """
    counts = df.select(F.col(f"`{name}`").alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    ranked = save(counts.orderBy("value").withColumn("part", F.spark_partition_id()), "text_values")
    sums = ranked.groupBy("part").agg(F.sum("n").alias("rows"))  # one row for each task of the sort
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = ranked.join(F.broadcast(sums), "part").withColumn("upto", upto)
    ends = placed.where(F.expr(f"upto * {steps} div total > (upto - n) * {steps} div total AND upto < total"))
    return sorted((row["value"] for row in ends.select("value").collect()), key=str.encode)  # fewer than ``steps``


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str] = (), bits: int = 4) -> DataFrame:
    """Add ``curve`` (position on the curve), ``shard`` (from 0) and ``slot``
    (place in the shard, from 0) to the rows of ``df``.

    Rows of one curve position follow each other by ``dimensions`` and then
    ``ties``.  Columns of ``df`` with those three names are replaced.
    """
    df = df.drop("curve", "shard", "slot")
    steps = [(k + 1) / 2**bits for k in range(2**bits - 1)]
    texts = {d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)}
    numbers = [F.percentile_approx(_ordinal(df, d), steps, 10_000).alias(f"c{i}") for i, d in enumerate(dimensions) if d not in texts]
    found = df.agg(F.count("*"), *numbers).first()
    axes = {}
    for i, d in enumerate(dimensions):
        cuts = text_cuts(df, d, 2**bits) if d in texts else sorted(set(found[f"c{i}"] or []))
        axes[f"_axis{i}"] = sum((F.coalesce(_ordinal(df, d) > F.lit(c), F.lit(False)).cast("int") for c in cuts), F.lit(0))
    placed = with_curve(df.withColumns(axes), list(axes), bits)
    ranked = assign_ids(placed, [F.col(c) for c in ("curve", *(f"`{x}`" for x in (*dimensions, *ties)))], id_col="_rank", start=0)
    rows = ranked.count()
    return ranked.withColumn("shard", F.expr(f"_rank * {shards} div {max(rows, 1)}").cast("int")).withColumn(
        "slot", F.expr(f"_rank - (shard * {rows}L + {shards - 1}) div {shards}")
    ).drop("_rank")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each in curve order, to the new folder ``path``."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 shards along language, source and size.

    ``size`` is the text's UTF-8 bytes plus 8, ``text_crc32`` the checksum of
    the text (0 if null).  Shards hold equal numbers of rows, one more or less.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        "lang",
        "source",
    )
    placed = hilbert_shards(docs, ["lang", "source", "size"], 24, ties=["text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "curve",
    )
