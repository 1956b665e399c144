"""Language-model scores from a log-frequency Bloom filter.

Training documents are counted once per n-gram order.  Every n-gram that occurs at
least twice is kept, at any corpus size; longer n-grams are only counted where their
parts were kept, which loses none.  The filter stores each kept n-gram under levels
1, 2, 3, ..., one more for each doubling of its count.  It grows with the corpus, so
it is split by hash into slices of bounded size.  Spark tasks build them, and they
are broadcast one by one and probed one after another.

A count is read back by probing level after level until one is missing.  The
probability of a token mixes the relative frequencies of the n-grams that end in
it, each order weighted by the share of training text that its kept n-grams cover,
down to a unigram estimate that also covers unseen tokens.

Next to this the exact add-one unigram score is given.  Counts of frequent words,
each at least ``1 / keep`` of all tokens and so at most ``keep``, are broadcast; all
other words are joined.

Null texts are empty: one token, the end mark.  Repeated rows are scored each.
With no training rows every token is unseen.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shared import save
from ledgerloom.llm.texts import Words, map_texts, mix, sums
from ledgerloom.sources.tables import read_table

ORDER, KEEP = 3, 1_000_000
BITS_PER_ENTRY, PROBES = 16, 5
#: Occurrences from which an n-gram is kept, and kept n-grams in a slice of the filter.
LEAST, SLICE = 2, 2_000_000
#: Slices of each order that a task keeps in memory; it loads others when it needs them.
HELD = 8
#: The token behind every text.
END = np.uint64(0x5EED)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words with an end mark behind each text, and where texts begin."""
    w = Words(texts, lower=True)
    first = w.first + np.arange(len(w.first))
    out = np.full(first[-1], END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[first[1:] - 1] = False
    out[inside] = w.hashes()
    return out, first


def longer(h: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams ending at each token, from those of one word less;
    the first ``n - 1`` tokens of the array have none."""
    return mix(h[:-1] + _STEP + words[n - 1 :]) if len(h) else h


@dataclass
class Filter:
    """A Bloom filter of (n-gram, level) pairs.  All bits of a pair lie in one 64-bit word, so
    a membership probe reads memory once."""

    bits: np.ndarray = field(default_factory=lambda: np.zeros(8, np.uint8))
    least: float = 1.0

    def __post_init__(self) -> None:
        self.words = self.bits.view(np.uint64)

    def probe(self, h: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The word of each pair, and its bits there."""
        key = mix(h + np.uint64(level * int(_STEP) % 2**64))
        word = (key >> np.uint64(32)) * np.uint64(len(self.words)) >> np.uint64(32)
        mask = np.zeros(len(h), np.uint64)
        for i in range(PROBES):
            mask |= np.uint64(1) << (key >> np.uint64(6 * i) & np.uint64(63))
        return word.view(np.int64), mask

    def add(self, h: np.ndarray, count: np.ndarray) -> None:
        level, top = 1, count / self.least
        while len(h):
            np.bitwise_or.at(self.words, *self.probe(h, level))
            more = top >= 2.0**level
            h, top, level = h[more], top[more], level + 1

    def holds(self, h: np.ndarray, level: int = 1) -> np.ndarray:
        word, mask = self.probe(h, level)
        return self.words[word] & mask == mask

    def count(self, h: np.ndarray) -> np.ndarray:
        """Estimated counts: 0 or the middle of the doubling that the true count lies in."""
        found, at, level = np.zeros(len(h)), np.arange(len(h)), 1
        while len(at):
            at = at[self.holds(h[at], level)]
            found[at] = self.least * 2 ** (level - 0.5)
            level += 1
        return found


@dataclass
class Slices:
    """The filter of one order: n-gram ``h`` is in slice ``h`` modulo their number."""

    bits: list[Broadcast] = field(default_factory=list)

    def _each(self, h: np.ndarray, look: Callable[[Filter, np.ndarray], np.ndarray], found: np.ndarray) -> np.ndarray:
        of = h % np.uint64(len(self.bits)) if len(self.bits) > 1 else np.zeros(len(h), np.uint64)
        for i, part in enumerate(self.bits):
            at = np.flatnonzero(of == i)
            if len(at):
                found[at] = look(Filter(np.frombuffer(part.value, np.uint8), LEAST), h[at])
                if i >= HELD and getattr(part, "_path", None):
                    vars(part).pop("_value", None)  # read again from its file next time
        return found

    def holds(self, h: np.ndarray) -> np.ndarray:
        """Whether each n-gram was kept."""
        return self._each(h, Filter.holds, np.zeros(len(h), bool))

    def count(self, h: np.ndarray) -> np.ndarray:
        h, back = np.unique(h, return_inverse=True)
        return self._each(h, Filter.count, np.zeros(len(h)))[back]


def _slices(kept: DataFrame, many: int, entries: int, size: int) -> Slices:
    """Build the filter of the n-grams ``(h, c)`` in Spark tasks, one for each slice."""
    parts = math.ceil(many / size)
    room = 8 * max(8, entries * BITS_PER_ENTRY // 64 // max(1, parts))

    def build(table: pa.Table) -> pa.Table:
        f = Filter(np.zeros(room, np.uint8), LEAST)
        for part in table.select(["h", "c"]).to_batches(max_chunksize=1 << 17):  # a few MB at a time
            f.add(part.column("h").to_numpy().view(np.uint64), part.column("c").to_numpy().astype(float))
        return pa.table({"slice": table["slice"][:1], "bits": pa.array([f.bits.tobytes()], pa.binary())})

    # The remainder of the unsigned value, as in ``Slices.count``.
    of = F.pmod(F.pmod("h", F.lit(parts)) + F.when(F.col("h") < 0, 2**64 % max(1, parts)).otherwise(0), F.lit(parts)).cast("int")
    built = save(kept.select(of.alias("slice"), "h", "c").groupBy("slice").applyInArrow(build, "slice int, bits binary"), "ngram_filter")
    send = kept.sparkSession.sparkContext.broadcast
    sent = {row["slice"]: send(bytes(row["bits"])) for row in built.toLocalIterator()} if parts else {}
    return Slices([sent[i] if i in sent else send(bytes(64)) for i in range(parts)])


@dataclass
class Model:
    """Token total and vocabulary, words that are not kept, exact counts of frequent
    words, and the filter of each order with the share of training tokens it covers."""

    total: int = 0
    distinct: int = 0
    single: int = 0
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    filters: list[Slices] = field(default_factory=list)
    covered: list[float] = field(default_factory=list)

    def log10(self, h: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of every token of the texts."""
        seen = self.filters[0].count(h) if self.filters else np.zeros(len(h))
        share = self.covered[0] if self.covered else 0.0
        unseen = max(1, self.single) + 1
        p = np.where(seen > 0, share * seen / max(1, self.total), (1 - share + 1 / (self.total + 1)) / unseen)
        position = np.arange(len(h)) - np.repeat(first[:-1], np.diff(first))
        gram, before = h, seen
        for n in range(2, len(self.covered) + 1):
            gram = longer(gram, h, n)
            at = np.flatnonzero((before[:-1] > 0) & (before[1:] > 0) & (position[n - 1 :] >= n - 1))
            here = np.zeros(len(gram))
            here[at] = self.filters[n - 1].count(gram[at])
            weight = self.covered[n - 1]
            ratio = np.divide(here, before[:-1], out=np.zeros(len(here)), where=before[:-1] > 0)
            known = before[:-1] > 0
            tail = p[n - 1 :]
            tail[known] = weight * np.minimum(1, ratio[known]) + (1 - weight) * tail[known]
            before = here
        return np.log10(np.minimum(p, 1))


def _tally(h: np.ndarray) -> dict:
    h, n = np.unique(h, return_counts=True)
    return {"h": h.view(np.int64), "n": n}


def train(docs: DataFrame, order: int = ORDER, keep: int = KEEP, size: int = SLICE) -> tuple[Model, DataFrame]:
    """The model of the texts in ``docs``, and the exact counts ``(h, c)`` of all words."""
    spark, model = docs.sparkSession, Model()
    words = save(map_texts(docs.select("text"), lambda block, texts: _tally(tokens(texts)[0]), "h long, n long").groupBy("h").agg(F.sum("n").alias("c")), "word_counts")
    model.total, model.distinct = (x or 0 for x in words.agg(F.sum("c"), F.count("*")).first())
    known = words.where(F.col("c") >= max(LEAST, math.ceil(model.total / keep))).toPandas()  # at most ``keep`` rows
    h, c = known["h"].to_numpy(np.int64).view(np.uint64), known["c"].to_numpy(np.int64)
    by = np.argsort(h)
    model.words, model.counts = h[by], c[by]
    kept = words.where(F.col("c") >= LEAST)
    for n in range(1, order + 1):
        levels = F.floor(F.log2(F.col("c") / LEAST)) + 1
        many, entries, covered = (x or 0 for x in kept.agg(F.count("*"), F.sum(levels), F.sum("c")).first())
        model.filters.append(_slices(kept, many, entries, size))
        model.covered.append(covered / max(1, model.total))
        if n == 1:
            model.single = model.distinct - many
        if n == order or not many:
            break
        shared = model.filters[-1]

        def candidates(block, texts, n=n + 1, shared=shared):
            word, first = tokens(texts)
            gram = word
            position = np.arange(len(word)) - np.repeat(first[:-1], np.diff(first))
            for k in range(2, n):
                gram = longer(gram, word, k)
            seen = np.zeros(len(gram), bool)
            inside = np.flatnonzero(position[n - 2 :] >= n - 2)
            seen[inside] = shared.holds(gram[inside])
            full = np.flatnonzero(seen[:-1] & seen[1:] & (position[n - 1 :] >= n - 1))
            return _tally(longer(gram, word, n)[full])

        counts = map_texts(docs.select("text"), candidates, "h long, n long").groupBy("h").agg(F.sum("n").alias("c"))
        kept = save(counts.where(F.col("c") >= LEAST), "ngram_counts")
    return model, words


def score(docs: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    """Add token counts and both scores to ``(doc_id, held_out, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.counts))
    light = replace(model, words=model.words[:0], counts=model.counts[:0])

    def rate(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
        words, counts = shared.value
        h, first = tokens(texts)
        distinct, at = np.unique(h, return_inverse=True)
        place = np.minimum(np.searchsorted(words, distinct), max(0, len(words) - 1))
        c = np.where(words[place] == distinct, counts[place], 0) if len(words) else np.zeros(len(distinct), np.int64)
        count = c[at]
        rare = np.flatnonzero(count == 0)
        of = np.repeat(np.arange(len(texts)), np.diff(first))[rare]
        pairs = np.unique(of * len(distinct) + at[rare], return_counts=True)
        text, word = np.divmod(pairs[0], max(1, len(distinct)))
        entries = pa.StructArray.from_arrays([pa.array(distinct[word].view(np.int64)), pa.array(pairs[1].astype(np.int32))], ["h", "n"])
        return {
            "doc_id": block.column("doc_id"),
            "held_out": block.column("held_out"),
            "n_tokens": np.diff(first),
            "known": sums(count > 0, first),
            "logs": sums(np.log10(count + 1), first),
            "score": sums(light.log10(h, first), first),
            "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), entries),
        }

    schema = "doc_id long, held_out boolean, n_tokens long, known long, logs double, score double, rare array<struct<h: bigint, n: int>>"
    rated = save(map_texts(docs, rate, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = rated.select("row", F.explode("rare").alias("r")).select("row", "r.h", "r.n").join(words, "h")
    rare = rare.groupBy("row").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rest"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return rated.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + zero("more")).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("logs") + zero("rest") - F.col("n_tokens") * math.log10(model.total + model.distinct + 1)).alias("base_score"),
        "score",
    )


def _held_out() -> Column:
    """Every seventh document by checksum of its id; rows without an id are trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", _held_out().alias("held_out"), "text")
    return score(docs, *train(docs.where("NOT held_out")))
