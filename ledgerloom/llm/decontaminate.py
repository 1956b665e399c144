"""Benchmark passages in training documents, found by winnowing.

Both sides are cut into words.  Of every ``span - gram + 1`` neighbouring
``gram``-word runs the one with the smallest hash is kept as a fingerprint, so
any ``span`` words that a document shares with an item leave the same fingerprint
on both sides.  Fingerprints are joined, and each hit is extended word by word to
both sides; it counts if at least ``span`` words in a row agree.  An item with
fewer words than ``span`` must occur as a whole.

Documents are read once.  A bit table of fixed size that holds the items'
fingerprints drops nearly all document fingerprints before the join; if the
benchmark is large it merely drops fewer.

Null texts have no words.  Repeated documents are reported each, repeated items
once.  Items without an ``item_id`` cause hits but are not listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shared import save, shield
from ledgerloom.llm.texts import ALNUM, SMALL_BLOCK_BYTES, Words, grams, map_texts, mix, within
from ledgerloom.sources.tables import read_table

SPAN, GRAM = 10, 5
#: Slots of the bit table.
SLOTS = 1 << 22
_HIT = "array<struct<mark: bigint, at: bigint, size: int, around: array<bigint>>>"


def winnow(h: np.ndarray, first: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept ``gram``-word runs of every text."""
    g = grams(h, gram)
    width = span - gram + 1
    windows = within(first, span)
    if not len(windows):
        return windows, g[:0]
    low = g[windows]
    for j in range(1, width):
        low = np.minimum(low, g[windows + j])
    kept = np.zeros(len(g), bool)
    for j in range(width):
        kept[windows[g[windows + j] == low] + j] = True
    at = np.flatnonzero(kept)
    return at, g[at]


def _whole(h: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs of ``size`` words, different from those of other sizes."""
    return mix(grams(h, size) + np.uint64(size))


def _marks(texts: list[bytes | None], short: list[int] | None, sieve: np.ndarray | None, span: int, gram: int) -> dict:
    """Fingerprints of each text.

    Items (``short`` is None) of fewer than ``span`` words give one mark for the
    whole; documents give marks for all runs of the lengths in ``short``.
    """
    w = Words(texts, lower=True, table=ALNUM)
    h, of = w.hashes(), w.text_of()
    at, mark = winnow(h, w.first, span, gram)
    parts = [(at, mark, np.zeros(len(at), np.int64))]
    for size in range(1, span) if short is None else short:
        at = w.first[:-1][w.count == size] if short is None else within(w.first, size)
        parts.append((at, _whole(h, size)[at], np.full(len(at), size)))
    at, mark, size = (np.concatenate(x) for x in zip(*parts))
    if sieve is not None:
        slot = (mark % np.uint64(SLOTS)).astype(np.int64)
        near = np.flatnonzero((sieve[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1))
        at, mark, size = at[near], mark[near], size[near]
    order = np.argsort(at, kind="stable")
    at, mark, size = at[order], mark[order], size[order]

    reach = span - gram
    near = [-j for j in range(1, reach + 1)] + [gram + j for j in range(reach)]
    place = at[:, None] + np.array(near, np.int64)[None, :]
    text = of[at] if len(at) else at
    inside = (place >= w.first[text][:, None]) & (place < w.first[text + 1][:, None])
    around = np.where(inside, h[np.clip(place, 0, max(0, len(h) - 1))] if len(h) else np.uint64(0), np.uint64(0))
    hits = pa.StructArray.from_arrays(
        [
            pa.array(mark.view(np.int64)),
            pa.array(at - w.first[text]),
            pa.array(size.astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(near), pa.int32()), pa.array(around.view(np.int64).ravel())),
        ],
        ["mark", "at", "size", "around"],
    )
    cut = np.searchsorted(at, w.first).astype(np.int32)
    return {"n_words": w.count, "marks": pa.ListArray.from_arrays(pa.array(cut), hits)}


def _agreeing(mine: str, theirs: str, places: range) -> Column:
    """How many neighbouring words agree, from the nearest outwards."""
    out = F.lit(len(places))
    for i, j in reversed(list(enumerate(places))):
        same = (F.col(mine)[j] == F.col(theirs)[j]) & (F.col(mine)[j] != 0)
        out = F.when(~same, i).otherwise(out)
    return out


def shared_passages(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """All documents as ``(row, doc_id, n_words)``, and the passages they share
    with items as ``(row, item_id, start, end)`` in words of the document."""
    items = save(
        map_texts(items.select("item_id", "text"), lambda block, texts: {"item_id": block.column("item_id").cast("string")} | _marks(texts, None, None, span, gram), f"item_id string, n_words long, marks {_HIT}", block_bytes=SMALL_BLOCK_BYTES),
        "benchmark_marks",
    ).select("item_id", F.explode("marks").alias("m")).select("item_id", "m.*").distinct()
    short = [r[0] for r in items.where("size > 0").select("size").distinct().collect()]
    slot = F.expr(f"CAST(CAST(mark AS DECIMAL(20,0)) + IF(mark < 0, 18446744073709551616BD, 0BD) AS DECIMAL(20,0)) % {SLOTS}").cast("long")
    bits = items.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("i")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("b"))
    sieve = np.zeros(SLOTS // 64, np.uint64)
    for i, b in bits.collect():  # at most SLOTS / 64 rows
        sieve[i] = np.int64(b).view(np.uint64)

    marked = save(
        map_texts(docs.select("doc_id", "text"), lambda block, texts: {"doc_id": block.column("doc_id")} | _marks(texts, short, sieve, span, gram), f"doc_id long, n_words long, marks {_HIT}", block_bytes=SMALL_BLOCK_BYTES).withColumn("row", F.monotonically_increasing_id()),
        "document_marks",
    )
    reach = span - gram
    theirs = items.select("item_id", "mark", "size", F.col("around").alias("theirs"))
    hits = marked.select("row", F.explode("marks").alias("m")).select("row", "m.*").join(theirs, ["mark", "size"])
    left, right = _agreeing("around", "theirs", range(reach)), _agreeing("around", "theirs", range(reach, 2 * reach))
    start = F.when(F.col("size") > 0, F.col("at")).otherwise(F.col("at") - left)
    end = F.when(F.col("size") > 0, F.col("at") + F.col("size")).otherwise(F.col("at") + gram + right)
    found = hits.select("row", "item_id", "size", start.alias("start"), end.alias("end"))
    found = found.where((F.col("size") > 0) | (F.col("end") - F.col("start") >= span))
    return marked.select("row", "doc_id", "n_words"), found.select("row", "item_id", "start", "end")


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Per document: its words, the words inside shared passages, and the items they come from."""
    rows, passages = shared_passages(docs, items, span, gram)
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], a["to"]))).alias("n"),
            F.greatest(a["to"], x["end"]).alias("to"),
        ),
        lambda a: a["n"],
    )
    hit = passages.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return rows.join(hit, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by benchmark passages of 10 or more words."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without benchmark passages, with their columns unchanged.
    Documents without a ``doc_id`` stay."""
    plain, original = shield(docs, "doc_id", "text")
    hit = contamination(plain, read_table(spark, data_dir, "benchmark")).where("n_hit > 0").select("doc_id").distinct()
    return plain.join(hit, "doc_id", "left_anti").select(*original)
