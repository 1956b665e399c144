"""Periodic runs of words inside a document, and texts that keep each run's first period.

A run is a stretch of words that repeats itself with a smallest period ``q`` at least
twice, is at least ``LEAST`` words long and cannot be extended.  Runs are found among the
maximal pairs of a text, the equal stretches that differ in the word before and the
word behind:

1. Only words inside stretches of six words that occur twice in the text can belong to a run
   of 12 words, so the other words are left out first.
2. A suffix array (by prefix doubling) and the common prefixes of its neighbours give
   the tree of LCP intervals, whose nodes are the repeated stretches of a text.
3. The tree is walked bottom-up.  Every node holds the places of its stretch in order,
   each with its class, the word to its left.  Where children join, places that
   become neighbours are compared: a pair of one class could be extended to the left and
   is skipped, any other pair is maximal.
4. A maximal pair whose distance is at most its length is a run from the first place to
   the end of the second, so nothing needs to be extended.

A run's two places are always neighbours in their node, because a place between them would
mean a smaller period.  Smaller children are sorted into the largest one, so a text of
``n`` words costs about ``n log n`` steps, also if it is one word repeated.

Null and empty texts have no words.  Rows with equal ``doc_id`` are handled each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import Words, grams, map_texts, mix, repeated, within

#: Words of the shortest run, and the shortest repeated stretch that such a run has.
LEAST = 12
STRETCH = LEAST // 2


def _covered(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions of the words in repeated stretches of :data:`STRETCH` words."""
    at = within(first, STRETCH)
    at = at[repeated(grams(h, STRETCH)[at])]
    change = np.bincount(at, minlength=len(h) + STRETCH) - np.bincount(at + STRETCH, minlength=len(h) + STRETCH)
    return np.flatnonzero(np.cumsum(change)[: len(h)])


def suffix_order(symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the common prefix of each with the one before it.

    Suffixes end behind their last symbol, and equal ones do not exist.
    """
    n = len(symbol)
    ranks, size = [np.unique(symbol, return_inverse=True)[1].astype(np.int32)], 1
    while ranks[-1].max() < n - 1:
        ahead = np.zeros(n, np.int64)
        ahead[: n - size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * np.int64(n + 1) + ahead, return_inverse=True)[1].astype(np.int32))
        size *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for rank in ranks[-2::-1]:
        size //= 2
        same = (a < n) & (b < n)
        same[same] = rank[a[same]] == rank[b[same]]
        shared[1:][same] += size
        a[same] += size
        b[same] += size
    return order, shared


def maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(place, next place, length)`` of the stretches that are repeated no farther away
    than their length and cannot be extended; ``left`` is the class of each place."""
    waiting: list[tuple[int, list[list[int]]]] = []  # open intervals: length, places of each child
    for place, length in zip(order, [*shared[1:], 0]):
        child = [place]
        while waiting and waiting[-1][0] > length:
            size, children = waiting.pop()
            child = yield from _join([*children, child], size, left)
        if waiting and waiting[-1][0] == length:
            waiting[-1][1].append(child)
        elif length >= STRETCH:
            waiting.append((length, [child]))


def _join(children: list[list[int]], size: int, left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Give the pairs of an interval, and return the places of all its children in order."""
    children.sort(key=len)
    places = children.pop()
    owner = {p: i for i, c in enumerate(children) for p in c}
    if 8 * len(owner) < len(places):
        for p in owner:
            insort(places, p)
        near = {i + side for p in owner for i in (bisect_left(places, p),) for side in (-1, 0)}
        pairs = [(places[i], places[i + 1]) for i in near if 0 <= i < len(places) - 1]
    else:
        places = sorted([*places, *owner])
        pairs = zip(places, places[1:])
    for p, q in pairs:
        if q - p <= size and left[p] != left[q] and owner.get(p) != owner.get(q):
            yield p, q, size
    return places


def find_runs(w: Words) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all runs in a block of texts, in this order;
    starts are word numbers in the text."""
    text = w.text_of()
    h = mix(w.hashes() + text.astype(np.uint64))  # equal words of two texts differ
    at = _covered(h, w.first)
    runs = np.zeros((0, 4), np.int64)
    if len(at):
        # A mark of its own behind each stretch ends the common prefixes there.
        ends = np.flatnonzero(np.append((np.diff(at) > 1) | (np.diff(text[at]) > 0), True)) + 1
        symbol = np.insert(np.unique(h[at], return_inverse=True)[1], ends, len(at) + np.arange(len(ends)))
        source = np.insert(at, ends, 0)
        left = np.where(np.isin(source, w.first), 0, h[source - 1])
        order, shared = suffix_order(symbol)
        found = list(maximal_pairs(order.tolist(), shared.tolist(), left.tolist()))
        p, q, size = np.array(found, np.int64).reshape(-1, 3).T
        start, period = source[p], source[q] - source[p]
        runs = np.stack([text[start], start - w.first[text[start]], size + period, period], axis=1)
        runs = runs[runs[:, 2] >= LEAST]
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    # A multiple of the smallest period gives the same stretch again.
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (the start, length and period of each run in words) and
    ``collapsed``: the text's words joined by single blanks, without those that a run
    repeats after its first period."""

    def collapse(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
        w = Words(texts)
        runs = find_runs(w)
        bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        out = []
        for i, text in enumerate(texts):
            words = (text or b"").split()
            if bounds[i] < bounds[i + 1]:
                keep = np.ones(len(words), bool)
                for _, start, length, period in runs[bounds[i] : bounds[i + 1]].tolist():
                    keep[start + period : start + length] = False
                words = compress(words, keep.tolist())
            out.append(b" ".join(words))
        rows = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        return {
            "doc_id": block.column("doc_id"),
            "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
            "collapsed": pa.array(out, pa.binary()).cast(pa.string()),
        }

    return map_texts(docs.select("doc_id", "text"), collapse, "doc_id long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def summarise_runs(docs: DataFrame) -> DataFrame:
    """For every document the number of runs, its longest run (the first of equal ones) with
    its exponent in thousandths, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = collapse_runs(docs).withColumn("best", best).withColumns({c: F.col(f"best.col{i}") for i, c in ((2, "s"), (3, "p"))})
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("s")).alias("start"),
        F.col("best.length"),
        (-F.col("p")).alias("period"),
        F.expr("1000 * best.length DIV -p").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
