"""Vectorised text handling inside Spark tasks.

Python operators receive Arrow batches.  :func:`text_blocks` cuts a batch into
blocks of a few megabytes (a longer text forms a block of its own), so a
task's memory does not depend on the batch size, and :class:`Words` finds and
hashes all words of a block with numpy instead of word by word.

Texts are handled as UTF-8 bytes.  ASCII white space and ASCII letters never
occur inside a multi-byte character, so splitting and lower-casing bytes gives
the same words as doing it on characters.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Text bytes handled at once.
BLOCK_BYTES = 4 << 20
#: The same where the arrays for a block take over thirty times its size.
SMALL_BLOCK_BYTES = 1 << 20

#: Longer words are hashed one by one instead of in steps of eight bytes.
LONG_WORD = 256

_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of lower-case alphanumeric words; all non-ASCII characters count.
ALNUM = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))

_K1, _K2, _K3 = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _K2
    h = (h ^ (h >> np.uint64(27))) * _K3
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``.

    ``data`` needs 16 spare bytes behind the last span and a length divisible
    by eight.
    """
    words = data.view("<u8")
    size = end - start
    h = size.astype(np.uint64) * _K1
    at = np.flatnonzero(size <= LONG_WORD) if size.size and size.max() > LONG_WORD else slice(None)
    step, left = start[at], size[at]
    while step.size:
        q, shift = step >> 3, ((step & 7) << 3).astype(np.uint64)
        block = (words[q] >> shift) | ((words[q + 1] << np.uint64(1)) << (np.uint64(63) - shift))
        short = left < 8
        block[short] &= (np.uint64(1) << (left[short] << 3).astype(np.uint64)) - np.uint64(1)
        h[at] = mix((h[at] ^ block) + _K1)
        more = np.flatnonzero(left > 8)
        if not more.size:
            break
        at = more if isinstance(at, slice) else at[more]
        step, left = step[more] + 8, left[more] - 8
    raw = None
    for i in np.flatnonzero(size > LONG_WORD):
        raw = memoryview(data) if raw is None else raw
        h[i] = xxhash.xxh3_64_intdigest(raw[start[i] : end[i]])
    return h


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: list[bytes | None], lower: bool = False, table: np.ndarray = NOT_SPACE):
        joined = b"\n".join(t or b"" for t in texts)
        if lower:
            joined = joined.lower()
        size = np.fromiter((len(t or b"") for t in texts), np.int64, len(texts))
        self.text_start = np.concatenate([[0], np.cumsum(size + 1)])
        self.data = np.frombuffer(joined + b"\n" * (24 - len(joined) % 8), np.uint8)
        inside = table[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.concatenate([[0], edges])
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.text_start)

    @property
    def count(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)


def grams(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive values of ``h``."""
    out = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for j in range(n):
        out = mix(out + h[j : len(h) - n + 1 + j] + _K1)
    return out


def within(first: np.ndarray, n: int) -> np.ndarray:
    """Start positions of the runs of ``n`` words that stay inside one text."""
    ok = np.ones(max(0, int(first[-1]) - n + 1), bool)
    for j in range(1, n):
        cut = first[1:-1] - j
        ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return np.flatnonzero(ok)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each of the ranges ``first[i]:first[i + 1]``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def text_blocks(batch: pa.RecordBatch, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch into blocks of at most ``block_bytes`` of text."""
    texts = batch.column(column).cast(pa.large_binary())
    ends = np.cumsum(np.fromiter((0 if n is None else n for n in pa.compute.binary_length(texts).to_pylist()), np.int64, len(texts)))
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + block_bytes, "right")))
        yield batch.slice(at, stop - at), texts.slice(at, stop - at).to_pylist()
        at = stop


def map_texts(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch, list[bytes | None]], dict],
    schema: str,
    column: str = "text",
    keep: bool = False,
    combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``fn`` to every block of texts; it returns the columns of ``schema``
    as a dictionary (lists, numpy or Arrow arrays).

    With ``keep`` the rows of ``df`` stay and get the new columns, so ``fn``
    returns one value for each text.  ``combine`` may merge the rows of a task's
    blocks before they leave the task.
    """
    made = df.sparkSession.createDataFrame([], schema).schema
    kept = df.columns if keep else []
    fields = T.StructType([*(df.schema[c] for c in kept), *made])

    def made_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)
        for batch in batches:
            for block, texts in text_blocks(batch, column, block_bytes):
                cols = {c: block.column(c) for c in kept} | fn(block, texts)
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c := cols[f.name], pa.Array) else pa.array(c, f.type) for f in arrow],
                    schema=arrow,
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return combine(made_rows(batches))

    return df.mapInArrow(run, fields)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each value occurs at least twice in ``keys``."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
