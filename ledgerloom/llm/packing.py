"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Documents are tokenised whole; only documents longer than a sequence are cut,
into full pieces and a rest.  Pieces go into sequences by best fit, longest
first, in bulk-synchronous rounds:

1. Pieces are range-sorted by length, free gaps by size.
2. One round takes all pieces of one length and sweeps over the gaps from the
   smallest that fits upwards (the successors of that length).
3. Where pieces compete for gaps of one size, their rank in the sort decides.
   What finds no gap opens new sequences.
4. The gaps that took a piece shrink, and the next round takes the next length.

Pieces of equal length are interchangeable, and so are gaps of equal size.  The
rounds therefore run on runs of equal lengths and gaps.  Their number depends on
the capacity, not on the number of documents, and no rows move between rounds.
Every piece then takes its place by its rank, in one distributed sort.

Null and empty texts are one token, the end mark.  Repeated documents are
packed each.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.shared import save
from ledgerloom.llm.texts import Words, map_texts
from ledgerloom.operators.ids import assign_ids
from ledgerloom.sources.tables import read_table

CAPACITY, END = 4096, 1
#: Distinct words a worker remembers before it starts anew.
MEMORY = 1_000_000


_LETTER = (np.arange(256) | 32 >= 97) & (np.arange(256) | 32 <= 122) & (np.arange(256) < 128)
_STOP = np.isin(np.arange(256), [ord("."), ord(",")])


class WordEncoder:
    """Token ids of texts for a lower-casing tokeniser that treats white space as
    a word end and marks the last token of every word with ``</w>``.

    Such a tokeniser gives a word the same ids wherever it stands, so each
    distinct word is encoded once and then looked up.  A full stop or comma behind
    a letter begins a word of its own.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum())), size

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words; those of letters only go to the tokeniser many at a time."""
        pure = [i for i, w in enumerate(words) if w.isalpha()]
        ids, _ = self._encode([" ".join(words[i] for i in pure[at : at + 500]) for at in range(0, len(pure), 500)])
        last = np.flatnonzero(self.closes[ids])
        if len(last) != len(pure):  # lower-casing has split one of them
            pure, ids, last = [], ids[:0], last[:0]
        rest = np.ones(len(words), bool)
        rest[pure] = False
        rest = np.flatnonzero(rest)
        more, size = self._encode([words[i] for i in rest])
        size = np.concatenate([np.diff(last, prepend=-1), size])
        keys = np.concatenate([self.known, keys[pure], keys[rest]])
        order = np.argsort(keys, kind="stable")
        self.known = keys[order]
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, ids, more])

    def encode(self, texts: list[bytes | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end`` behind each text, and where each text begins."""
        marked = any(t and b"<|" in t for t in texts)  # special tokens are found as they are written
        w = Words(texts, lower=not marked)
        stops = np.flatnonzero(_LETTER[w.data[:-1]] & _STOP[w.data[1:]]) + 1
        w.start, w.end = (np.sort(np.concatenate([x, stops]), kind="stable") for x in (w.start, w.end))
        w.first = np.searchsorted(w.start, w.text_start)
        distinct, first, word = np.unique(w.hashes(), return_index=True, return_inverse=True)
        if len(self.known) > MEMORY:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != distinct[~new]
        if new.any():
            data, spot = w.data.tobytes(), first[new]
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(w.start[spot].tolist(), w.end[spot].tolist())])
            at = np.searchsorted(self.known, distinct)
        entry = at[word]
        size = self.size[entry]
        place = np.cumsum(size) - size  # among the words' ids
        total = np.concatenate([[0], np.cumsum(size)])[w.first]
        begin = total + np.arange(len(total))  # one end mark behind each text before
        source = np.repeat(self.start[entry] - place, size)
        source += np.arange(len(source))
        out = np.full(begin[-1], end, np.uint32)
        inside = np.ones(len(out), bool)
        inside[begin[1:] - 1] = False
        out[inside] = self.ids[source]
        return out, begin


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END, keep_ids: bool = False) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` ids:
    ``(doc_id, piece, start, length, ids_crc32)`` and, if wanted, the ``ids``.

    ``tokenizer`` is the path of a tokeniser definition; it is read once and
    sent to the workers.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def cut(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
        ids, begin = _encoder(definition).encode(texts, end)
        size = np.diff(begin)
        n = -(-size // capacity)
        of = np.repeat(np.arange(len(texts)), n)
        piece = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        start = piece * capacity
        length = np.minimum(size[of] - start, capacity)
        raw, at = memoryview(ids.astype("<u4", copy=False)), begin[of] + start
        out = {
            "doc_id": block.column("doc_id").take(pa.array(of)),
            "piece": piece,
            "start": start,
            "length": length,
            "ids_crc32": [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())],
        }
        if keep_ids:
            out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view(np.int32)))
        return out

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return map_texts(docs.select("doc_id", "text"), cut, schema)


def best_fit(counts: Mapping[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Place ``counts[length]`` pieces of each length, longest first.

    Returns runs of pieces in that order: the rank at which each run begins, the
    sequence of its first piece (each next piece goes to the next sequence), the
    place in those sequences; and the number of sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free ids -> runs of (first sequence, how many)
    sizes: list[int] = []  # the keys of gaps, sorted
    runs: list[tuple[int, int, int]] = []
    rank = opened = 0

    def give(free: int, run: tuple[int, int]) -> None:
        if free and free not in gaps:
            insort(sizes, free)
        if free:
            gaps.setdefault(free, []).append(run)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            i = bisect_left(sizes, length)
            if i == len(sizes):
                n = -(-left // (capacity // length))
                give(capacity, (opened, n))
                opened += n
                continue
            free = sizes[i]
            first, n = gaps[free].pop()
            taken = min(n, left)
            if taken < n:
                gaps[free].append((first + taken, n - taken))
            elif not gaps[free]:
                del gaps[free], sizes[i]
            runs.append((rank, first, capacity - free))
            rank, left = rank + taken, left - taken
            give(free - length, (first, taken))
    begin, first, place = np.array(runs, np.int64).reshape(-1, 3).T
    return begin, first, place, opened


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``."""
    pieces = save(pieces.drop("sequence_id", "offset"), "token_pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    begin, first, place, _ = best_fit(counts, capacity)
    ranked = assign_ids(pieces, [F.col("length").desc()], id_col="_rank", start=0)

    def seat(batches):
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            run = np.searchsorted(begin, rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(first[run] + rank - begin[run]), pa.array(place[run])],
                [*batch.schema.names[1:], "sequence_id", "offset"],
            )

    return ranked.mapInArrow(seat, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_frame(docs: DataFrame) -> DataFrame:
    """Pack documents with the lower-case word tokeniser in the folder ``TOKENIZER_DIR``."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids."""
    return pack_frame(read_table(spark, data_dir, "documents"))


def pack_rest(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents that earlier stages kept."""
    return pack_frame(docs)
