"""Fuzzy line deduplication over a whole corpus.

Lines are compared without case and outer white space, as sets of shingles of
eight bytes.  Two lines are near-copies if the Jaccard similarity of their sets is
at least 0.8.

1. Each distinct line gets a MinHash signature: one minimum for each of 30 bins of
   shingle hashes, empty bins borrowing from their neighbours.
2. Three minima form a band, and ten bands bring lines of similarity 0.8 together
   in at least one band with a chance of 99.9 %, closer ones more surely.
3. Within a band, every line is paired with the two lines at the ends of its hash
   order, so a band of any size gives pairs in proportion to its lines.
4. Candidate pairs are verified by their exact Jaccard similarity, and links become
   components by distributed union-find.
5. Lines of one band that are still in different components are compared with each
   other, in blocks spread over tasks, so no link within a band is lost.  Near-copies,
   which make bands large, are in one component by then and are not compared among themselves.
6. The first line of each component stays: the one in the document with the smallest
   ``doc_id``.

Null texts stay null, lines without a word stay where they are, and a document may
end up empty.  Rows that share ``doc_id`` and text are one document.  Rows without a
``doc_id`` stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared import components, save, shield, stars
from ledgerloom.llm.texts import Words, hash_spans, map_texts, mix
from ledgerloom.sources.tables import read_table

SHINGLE = 8
BANDS, ROWS = 10, 3
SIMILARITY = 0.8
#: Bits of the table of candidate lines; a fuller table only lets more lines through to the join.
SLOTS = 1 << 26
#: Lines and bytes that a block should hold when lines of one band are compared.
BLOCK_LINES, BLOCK_BYTES = 1_000, 4 << 20
#: Shingles of longer lines are not remembered.
SHORT = 4096
#: Entries of the table of lines and shingles that is filled at once.
CELLS = 1 << 22
#: A shingle is common if one line in so many has it.
COMMON = 8
#: Bytes of lines whose shingles are hashed at once, few enough for a processor's cache.
CACHED = 1 << 15


class Lines:
    """The lines with a word of a block of texts, trimmed and in lower case."""

    def __init__(self, texts: list[bytes | None]):
        w = Words(texts, lower=True)
        self.data = w.data
        breaks = np.flatnonzero(w.data[: w.text_start[-1]] == 10)
        begin, end = np.concatenate([[0], breaks[:-1] + 1]), breaks
        a, b = np.searchsorted(w.start, begin), np.searchsorted(w.start, end)
        full = np.flatnonzero(a < b)
        self.start, self.end = w.start[a[full]], w.end[b[full] - 1]
        self.text = np.searchsorted(w.text_start, begin[full], "right") - 1
        self.number = full - np.searchsorted(begin, w.text_start[:-1])[self.text]
        self.hash = hash_spans(self.data, self.start, self.end)


def _numbers(data) -> np.ndarray:
    """The eight bytes from every position on, as one number each."""
    return np.ndarray(len(data) - SHINGLE + 1, "<u8", data, strides=(1,))


def _windows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(line index, shingle) of all shingles of lines in the order of ``data``; shingles of eight bytes are numbers."""
    n = end - start - SHINGLE + 1
    of = np.repeat(np.arange(len(n)), n)
    at = np.repeat(start - start[0] - np.cumsum(n) + n, n)
    at += np.arange(len(of))
    return of, _numbers(data[start[0] : end[-1]]).copy()[at]


def band_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The keys of all bands of lines that have at least one shingle."""
    bins = BANDS * ROWS
    none = np.uint64(2**64 - 1)
    low = np.full((len(start), bins), none)
    steps = np.flatnonzero(np.diff(np.cumsum(end - start) // CACHED, prepend=-1)).tolist() + [len(start)]
    for a, b in zip(steps, steps[1:]):
        of, shingle = _windows(data, start[a:b], end[a:b])
        h = mix(shingle)
        place = (h - h // np.uint64(bins) * np.uint64(bins)).view(np.int64)  # faster than h % bins
        np.minimum.at(low[a:b].reshape(-1), of * bins + place, h)
    filled, step = low.copy(), 0
    line, place = np.nonzero(low == none)
    while len(line):
        step += 1
        lent = low[line, (place + step) % bins]
        filled[line, place] = np.where(lent == none, none, mix(lent + np.uint64(step)))
        line, place = line[lent == none], place[lent == none]
    key = np.zeros((len(start), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        key = mix(key + filled[:, r::ROWS])
    return key


def _take_once(h: np.ndarray) -> np.ndarray:
    return np.unique(h, return_index=True)[1]


def _shingles(line: bytes) -> np.ndarray:
    """The sorted distinct shingles of a line."""
    ranked = np.sort(_numbers(line))
    return ranked[np.append(True, ranked[1:] != ranked[:-1])]


_remembered = lru_cache(maxsize=4096)(_shingles)


def _shingle_sets(lines: Iterable[bytes]) -> list[np.ndarray]:
    return [(_remembered if len(x) <= SHORT else _shingles)(x) for x in lines]


def similarities(lines: list[bytes], rows: np.ndarray | None = None) -> np.ndarray:
    """Exact Jaccard similarity of the shingle sets of the lines at ``rows`` (by default all) and of every line.

    Common shingles are counted by a matrix product; they are few, however many lines there
    are.  The lines of each rarer one are paired, and those of a single line are skipped.
    """
    rows = np.arange(len(lines)) if rows is None else rows
    sets = _shingle_sets(lines)
    size = np.array([len(x) for x in sets])
    at, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    of = np.repeat(np.arange(len(lines)), size)
    common = (count > 1) & (count * COMMON >= len(lines))
    shared = np.zeros((len(rows), len(lines)))

    some = common[at]
    column, line = (np.cumsum(common) - 1)[at[some]], of[some]
    order = np.argsort(column, kind="stable")
    column, line = column[order], line[order]
    total = np.count_nonzero(common)
    step = max(1, min(total, CELLS // len(lines)))
    for begin in range(0, total, step):
        a, b = np.searchsorted(column, (begin, begin + step))
        holds = np.zeros((len(lines), step), np.float32)
        holds[line[a:b], column[a:b] - begin] = 1
        shared += holds[rows] @ holds.T

    some = ((count > 1) & ~common)[at]
    if some.any():
        order = np.argsort(at[some], kind="stable")
        column, line = at[some][order], of[some][order]
        row = np.full(len(lines), -1)
        row[rows] = np.arange(len(rows))
        asked = np.flatnonzero(row[line] >= 0)
        first, n = np.searchsorted(column, column[asked]), count[column[asked]]
        steps = np.flatnonzero(np.diff(np.cumsum(n) // CELLS, prepend=-1)).tolist() + [len(asked)]
        for a, b in zip(steps, steps[1:]):
            other = np.repeat(first[a:b] - np.cumsum(n[a:b]) + n[a:b], n[a:b])
            other += np.arange(len(other))
            cell = np.repeat(row[line[asked[a:b]]] * len(lines), n[a:b]) + line[other]
            shared += np.bincount(cell, minlength=shared.size).reshape(shared.shape)
    shared[np.arange(len(rows)), rows] = size[rows]
    return shared / (size[rows, None] + size[None, :] - shared)


def similarity(a: bytes, b: bytes) -> float:
    """Exact Jaccard similarity of two lines' shingle sets."""
    x, y = _shingle_sets((a, b))
    shared = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
    return shared / (len(x) + len(y) - shared)


def _survey(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
    """The place of every line, with the bands of each distinct line of the block."""
    x = Lines(texts)
    at = _take_once(x.hash)
    at = np.sort(at[x.end[at] - x.start[at] >= SHINGLE])
    size = np.zeros(len(x.hash) + 1, np.int32)
    size[at + 1] = BANDS
    keys = pa.array(band_keys(x.data, x.start[at], x.end[at]).view(np.int64).ravel())
    return {
        "doc_id": block.column("doc_id").take(pa.array(x.text)),
        "number": x.number,
        "h": x.hash.view(np.int64),
        "bands": pa.ListArray.from_arrays(pa.array(np.cumsum(size, dtype=np.int32)), keys),
    }


def group_bounds(rows: pa.RecordBatch, key: list[str]) -> list[int]:
    """Where the groups of sorted rows begin, and the number of rows."""
    columns = [rows.column(k).to_numpy() for k in key]
    return [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1).tolist(), len(rows)]


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str], size: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew: rows with equal keys stay together, in pieces of about ``size`` bytes or one group."""
    rest: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        bounds = group_bounds(batch, key)
        if rest and all(rest[-1].column(k)[-1] == batch.column(k)[0] for k in key):
            bounds = bounds[1:]  # its first group began before
        at = 0
        for cut in bounds[:-1]:
            if sum(b.nbytes for b in rest) + batch.slice(at, cut - at).nbytes >= size:
                yield pa.concat_batches([*rest, batch.slice(at, cut - at)])
                rest, at = [], cut
        rest.append(batch.slice(at))
    if rest:
        yield pa.concat_batches(rest)


def link_within_bands(members: DataFrame, lines: DataFrame, groups: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Verified links between lines ``(band, h)`` of one band that ``groups``
    ``(node, component)`` does not connect yet.

    The lines of a band's largest component are linked already, so only the other
    lines are compared, with each other and with these.  Both kinds are dealt into
    blocks, and every two blocks meet in one task, so no task holds a whole band
    however large it is.
    """
    parts = members.join(groups, F.col("h") == F.col("node"), "left").select("band", "h", F.coalesce("component", "h").alias("part"))
    parts = save(parts.join(lines.select("h", F.octet_length("line").alias("size")), "h"), "line_parts")
    sizes = parts.groupBy("band", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    several = sizes.groupBy("band").agg(F.max(F.struct("n", "part", "size")).alias("top"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    several = several.where("n > top.n").select(
        "band",
        F.col("top.part").alias("top"),
        F.ceil(F.greatest((F.col("n") - F.col("top.n")) / BLOCK_LINES, (F.col("size") - F.col("top.size")) / BLOCK_BYTES)).alias("blocks"),
        F.ceil(F.greatest(F.col("top.n") / BLOCK_LINES, F.col("top.size") / BLOCK_BYTES)).alias("top_blocks"),
    )
    dealt = parts.drop("size").join(several, "band").withColumn("open", F.col("part") != F.col("top"))
    slot = F.pmod(F.xxhash64("h"), F.when(F.col("open"), F.col("blocks")).otherwise(F.col("top_blocks")))
    # Blocks of the largest component are numbered after the others, but its first one joins each of those (-1).
    own = F.when(F.col("open"), slot).when(slot > 0, F.col("blocks") - 1 + slot).otherwise(-1)
    last = F.col("blocks") - 1 + F.when(F.col("open"), F.col("top_blocks") - 1).otherwise(0)
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))).join(lines, "h")

    def compare(task: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        h, part, own, is_open = (task.column(c).to_numpy(zero_copy_only=False) for c in ("h", "part", "own", "open"))
        rows = np.flatnonzero(is_open)
        meet = (part[rows, None] < part[None, :]) | ~is_open[None, :]
        if task["i"][0] != task["j"][0]:  # lines of one block meet where it is alone
            meet &= own[rows, None] != own[None, :]
        if not meet.any():
            return h[:0], h[:0]
        i, j = np.nonzero(meet & (similarities(task.column("line").to_pylist(), rows) >= least))
        return h[rows[i]], h[j]

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in whole_groups(batches, key, BLOCK_BYTES):
            a, b = stars(*map(np.concatenate, zip(*(compare(some.slice(x, y - x)) for x, y in pairwise(group_bounds(some, key))))))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    key = ["band", "i", "j"]
    pair = [F.when(F.col("own") < 0, F.col("other")).otherwise(F.least("own", "other")).alias("i"), F.greatest("own", "other").alias("j")]
    met = dealt.select("band", *pair, "h", "part", "own", "open", "line").repartition(*key).sortWithinPartitions(*key)
    return met.mapInArrow(compare_all, "a long, b long")  # most bands are small, so one call handles many


def group_lines(docs: DataFrame, places: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(node, component)`` for the hashes of all lines that have a near-copy."""
    spark = docs.sparkSession
    bands = places.select("h", F.explode("bands").alias("band"))
    band = Window.partitionBy("band")
    members = bands.select("band", "h", F.min("h").over(band).alias("low"), F.max("h").over(band).alias("high"))
    members = save(members.where("low < high").distinct(), "line_bands")
    pairs = members.select("h", F.explode(F.array("low", "high")).alias("other")).where("h != other")
    pairs = save(pairs.select(F.least("h", "other").alias("a"), F.greatest("h", "other").alias("b")).distinct(), "line_pairs")

    slot = F.pmod(F.col("h"), F.lit(SLOTS))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("h")).select(slot.alias("s")).groupBy(F.shiftright("s", 6).alias("i"))
    rows = wanted.agg(F.bit_or(F.expr("shiftleft(1L, CAST(s & 63 AS INT))")).alias("w")).toPandas()  # at most SLOTS / 64 rows
    sieve = np.zeros(SLOTS // 64, np.int64)
    sieve[rows["i"].to_numpy(np.int64)] = rows["w"]
    shared = spark.sparkContext.broadcast(sieve.view(np.uint64))

    def pick(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
        x = Lines(texts)
        at = _take_once(x.hash)
        s = x.hash[at].view(np.int64) % SLOTS
        at = at[((shared.value[s >> 6] >> (s & 63).astype(np.uint64)) & np.uint64(1)).astype(bool) & (x.end[at] - x.start[at] >= SHINGLE)]
        raw = x.data.tobytes()
        return {"h": x.hash[at].view(np.int64), "line": [raw[a:b] for a, b in zip(x.start[at].tolist(), x.end[at].tolist())]}

    lines = map_texts(docs.select("text"), pick, "h long, line binary").groupBy("h").agg(F.first("line").alias("line"))
    lines = save(lines, "candidate_lines")
    both = pairs.join(lines.select(F.col("h").alias("a"), F.col("line").alias("x")), "a").join(lines.select(F.col("h").alias("b"), F.col("line").alias("y")), "b")

    def verify(batches):
        for batch in batches:
            same = [similarity(x, y) >= least for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    groups = components(both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"), "line_links")
    inner = members.where("h != low AND h != high").select("band", "h")  # the ends have met every line
    more = link_within_bands(inner, lines, groups, least)
    return components(groups.toDF("a", "b").union(more), "line_links")


def repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, drop): the lines ``{number, h}`` of each document that are copies
    or near-copies of an earlier line."""
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    places = save(map_texts(docs, _survey, "doc_id long, number int, h long, bands array<long>"), "line_places")
    groups = group_lines(docs, places, least)
    found = places.select("doc_id", "number", "h")
    found = save(found.join(groups, found.h == groups.node, "left").select("doc_id", "number", "h", F.coalesce("component", "h").alias("line")), "line_groups")
    first = found.groupBy("line").agg(F.min(F.struct("doc_id", "number", "h")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(first.select("line", "first"), "line").where(F.struct("doc_id", "number", "h") != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("number", "h")).alias("drop"))


def drop_repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the columns
    ``n_lines`` and ``n_dropped``."""
    docs = docs.drop("n_lines", "n_dropped", "drop")
    marked = docs.join(repeated_lines(docs, least), "doc_id", "left").select(*[F.col(f"`{c}`") for c in docs.columns], "drop")

    def cut(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
        x = Lines(texts)
        drops = block.column("drop").to_pylist()
        listed = [set() if d is None else {(r["number"], r["h"]) for r in d} for d in drops]
        out, gone = list(texts), np.zeros(len(texts), int)
        hashes, numbers = x.hash.view(np.int64), x.number
        bounds = np.searchsorted(x.text, np.arange(len(texts) + 1))
        for i in (i for i, d in enumerate(listed) if d):
            span = range(bounds[i], bounds[i + 1])
            away = {int(numbers[k]) for k in span if (int(numbers[k]), int(hashes[k])) in listed[i]}
            gone[i] = len(away)
            out[i] = b"\n".join(line for k, line in enumerate(texts[i].split(b"\n")) if k not in away)
        return {"cleaned": pa.array(out, pa.binary()).cast(pa.string()), "n_lines": np.diff(bounds), "n_dropped": gone}

    done = map_texts(marked, cut, "cleaned string, n_lines long, n_dropped long", keep=True)
    return done.select(*[F.col("cleaned").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns], "n_lines", "n_dropped")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with each repeated or nearly repeated line kept once in the corpus."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def keep_first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without their repeated lines; ``n_chars`` follows the text."""
    plain, original = shield(docs, "doc_id", "text")
    out = drop_repeated_lines(plain).select(*original)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
