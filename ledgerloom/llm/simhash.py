"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the document's word shingles.  Documents whose fingerprints differ in
few bits are linked, and links form groups.

All pairs within the distance are found exactly without comparing all pairs.  A
vantage-point tree splits the fingerprints by their distance from a chosen
one: inside a radius or outside.  By the triangle inequality, a fingerprint
outside can only have partners inside if its own distance exceeds the radius by
no more than the link distance.  Such boundary fingerprints visit the inner side
as guests as well.  The top of the tree is learned from a bounded sample and
deals all fingerprints to shards; each shard goes on splitting until comparing
everything left is cheap.  The sample only balances the shards; it never decides
which pairs are found.

Equal fingerprints are one entry, so thousands of copies cost no more than one.
Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shared import components, save, shield, stars
from ledgerloom.llm.texts import Words, map_texts
from ledgerloom.sources.tables import read_table

SEED = 42
#: Sampled fingerprints that shape the top of the tree, and how few of them may form a shard.
SAMPLE, LEAST = 50_000, 25
#: Fingerprints a shard should hold; comparisons that are made without splitting further.
SHARD, DIRECT = 4_000, 1 << 18
#: Bytes of text that are fingerprinted at once; the bits of all their shingles take about thirty times as much memory.
STEP_BYTES = 1 << 19


def fingerprints(texts: list[bytes | None], words: int = 3) -> np.ndarray:
    """SimHash of each text over shingles of ``words`` lower-case words joined by
    blanks; a text with fewer words is one shingle."""
    size = np.cumsum([len(t or b"") for t in texts], dtype=np.int64)
    steps = np.flatnonzero(np.diff(size // STEP_BYTES, prepend=-1)).tolist() + [len(texts)]
    return np.concatenate([np.zeros(0, np.uint64), *(_fingerprints(texts[a:b], words) for a, b in pairwise(steps))])


def _fingerprints(texts: list[bytes | None], words: int) -> np.ndarray:
    w = Words(texts, lower=True)
    keep = np.zeros(len(w.data) + 1, np.int8)
    keep[w.start] += 1
    keep[w.end] -= 1
    inside = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
    plain = np.where(inside, w.data, np.uint8(32))
    inside[w.end] = True  # one blank behind every word
    place = np.cumsum(inside) - 1
    plain = plain[inside].tobytes()
    start, end = place[w.start], place[w.end]

    n = np.where(w.count >= words, w.count - words + 1, np.minimum(w.count, 1))
    of = np.repeat(np.arange(len(texts)), n)
    head = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + w.first[of]
    tail = np.minimum(head + words, w.first[of + 1]) - 1
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(plain[a:b], SEED) for a, b in zip(start[head].tolist(), end[tail].tolist())), np.uint64, len(of))

    bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    some = np.flatnonzero(n)
    set_in = np.zeros((len(texts), 64), np.int64)
    if len(some):
        set_in[some] = np.add.reduceat(bits, (np.cumsum(n) - n)[some], axis=0, dtype=np.int32)
    return np.packbits(set_in * 2 > n[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x ^ y).astype(np.int16)


def _split(sample: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that divide the sample, as evenly as a few tries allow."""
    best = None
    for point in rng.choice(sample, min(6, len(sample)), replace=False):
        d = _distance(sample, point)
        for radius in {int(np.median(d)), int(np.median(d)) - 1}:
            inner = np.count_nonzero(d <= radius)
            if 0 < inner < len(d):
                crossing = np.count_nonzero(np.abs(d - radius) <= 2)
                cost = abs(2 * inner - len(d)) + crossing
                if best is None or cost < best[0]:
                    best = (cost, point, radius)
    return best and best[1:]


def _sides(fp: np.ndarray, guest: np.ndarray, point: np.uint64, radius: int, reach: int):
    """(rows, guest flags) of the inner and of the outer side."""
    d = _distance(fp, point)
    inner = np.where(guest, d <= radius + reach, d <= radius)
    visits = ~guest & (d > radius) & (d <= radius + reach)
    outer = np.where(guest, d + reach > radius, d > radius)
    a, b = np.flatnonzero(inner | visits), np.flatnonzero(outer)
    return (a, guest[a] | visits[a]), (b, guest[b])


def grow_tree(sample: np.ndarray, least: int, seed: int = 7) -> list:
    """The top of the tree as nested ``[point, radius, inner, outer]``; shards are their numbers."""
    rng, shards = np.random.default_rng(seed), iter(range(len(sample) + 1))

    def grow(part: np.ndarray):
        cut = _split(part, rng) if len(part) >= 2 * least else None
        if cut is None:
            return next(shards)
        near = _distance(part, cut[0]) <= cut[1]
        return [*cut, grow(part[near]), grow(part[~near])]

    return grow(sample)


def deal(tree, fp: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, rows, guest flags) for all shards that the fingerprints belong to or visit."""
    todo = [(tree, np.arange(len(fp)), np.zeros(len(fp), bool))]
    while todo:
        node, rows, guest = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, guest
            continue
        for child, (at, flags) in zip(node[2:], _sides(fp[rows], guest, node[0], node[1], reach)):
            todo.append((child, rows[at], flags))


def close_pairs(fp: np.ndarray, guest: np.ndarray, reach: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of distinct fingerprints within ``reach`` bits of which one at least is no guest."""
    rng, found = np.random.default_rng(seed), [(fp[:0], fp[:0])]
    todo = [(fp, guest)]
    while todo:
        fp, guest = todo.pop()
        home = fp[~guest]
        cut = _split(home[:: max(1, len(home) // 512)], rng) if len(home) * len(fp) > DIRECT else None
        if cut:
            todo += [(fp[at], flags) for at, flags in _sides(fp, guest, *cut, reach)]
            continue
        for i in range(0, len(home), rows := max(1, DIRECT * 4 // max(1, len(fp)))):
            a, b = np.nonzero(np.bitwise_count(home[i : i + rows, None] ^ fp[None, :]) <= reach)
            a, b = home[i + a], fp[b]
            found.append((a[a != b], b[a != b]))
    return tuple(np.concatenate(x) for x in zip(*found))


def link_fingerprints(distinct: DataFrame, reach: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints ``fp`` within ``reach`` bits, directly or by steps."""
    n = distinct.count()
    sample = distinct.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    tree = grow_tree(sample, max(LEAST, SHARD * len(sample) // max(1, n)))

    def route(batches):
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False)
            for shard, rows, guest in deal(tree, fp.view(np.uint64), reach):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard)), pa.array(fp[rows]), pa.array(guest)], ["shard", "fp", "guest"])

    def search(group: pa.Table) -> pa.Table:
        fp = group.column("fp").to_numpy().view(np.uint64)
        a, b = stars(*close_pairs(fp, group.column("guest").to_numpy(), reach))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("fp").mapInArrow(route, "shard long, fp long, guest boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, reach: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) for every row: the smallest ``doc_id`` that can
    be reached over links of at most ``reach`` differing bits."""
    marked = save(
        map_texts(docs.select("doc_id", "text"), lambda block, texts: {"doc_id": block.column("doc_id"), "fp": fingerprints(texts, words).view(np.int64)}, "doc_id long, fp long"),
        "simhash",
    )
    distinct = save(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash_distinct")
    groups = components(link_fingerprints(distinct, reach), "simhash_links")
    linked = distinct.join(groups, distinct.fp == groups.node).select("fp", "component", "least")
    lowest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = linked.join(lowest, "component").select("fp", "component_id")
    named = distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "least").alias("component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document: shingles of 3 words, links at 2 bits or fewer."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=3, reach=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, with its columns unchanged:
    the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are one document and stay or go together; rows
    without a ``doc_id`` stay.
    """
    plain, original = shield(docs, "doc_id", "text")
    rest = near_duplicates(plain).where("doc_id != component_id").select("doc_id").distinct()
    return plain.join(rest, "doc_id", "left_anti").select(*original)
