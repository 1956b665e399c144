"""A table of bits that tells which rows can have a match in another table.

A batch touches few of the trades in history, yet a join of both would shuffle and sort all
of history.  The keys of the batch are hashed into a bit table of fixed size, which is
small enough to broadcast whatever the batch holds.  Rows whose bit is not set have
no match and skip the join; of the others a few have none either, which the join finds.
With more keys than bits the table only lets more rows through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table; it is broadcast as one row for every 64 of them.
SLOTS = 1 << 25


def _slot(keys: Sequence[Column], slots: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots))


def membership_table(keys: DataFrame, by: Sequence[Column], since: Column | None = None, slots: int = SLOTS) -> DataFrame:
    """The bit table of the keys ``by``, with the earliest ``since`` of the keys that share
    a row.  Rows with a NULL key set no bit."""
    filled = F.lit(True)
    for key in by:
        filled = filled & key.isNotNull()
    bits = keys.where(filled).select(_slot(by, slots).alias("s"), (F.lit(None).cast("timestamp_ntz") if since is None else since).alias("t"))
    return bits.groupBy(F.shiftright("s", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(s & 63 AS INT))")).alias("_bits"), F.min("t").alias("_since"))


def split_by_membership(
    df: DataFrame, table: DataFrame, by: Sequence[Column], at: Column | None = None, scope: Column | None = None, slots: int = SLOTS,
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that can match a key of ``table``, and those that cannot.

    ``by`` needs the types of the table's keys.  With ``at`` a row can only match if that is not
    before the table's ``since``, with ``scope`` only if that is true.  Together both parts
    are ``df``, each row once; ``df`` is read for each of them, but not shuffled.
    """
    marked = df.withColumn("_slot", _slot(by, slots))
    marked = marked.join(F.broadcast(table), F.shiftright("_slot", 6) == F.col("_word"), "left")
    possible = F.expr("shiftright(_bits, CAST(_slot & 63 AS INT)) & 1") == 1
    for key in by:
        possible = possible & key.isNotNull()
    if at is not None:
        possible = possible & (at >= F.col("_since"))
    if scope is not None:
        possible = possible & scope
    possible = F.coalesce(possible, F.lit(False))
    return tuple(marked.where(c).select(*[F.col(f"`{n}`") for n in df.columns]) for c in (possible, ~possible))
