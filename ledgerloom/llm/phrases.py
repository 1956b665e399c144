"""Phrases of two to five words that occur together more often than by chance.

Phrases are counted for each language and never cross a line end or one of the signs
``. , ; : ! ?``.  Frequent ones are found by partitioning:

1. The texts are dealt into ``k`` shards.  A phrase with ``least`` occurrences has at
   least ``least / k`` in one of them, so each shard is mined completely at that support:
   phrases grow word by word while both of their shorter parts stay frequent.
2. The frequent phrases of all shards are united.  What they did not report in a shard
   is below its support there, which rules out some more.
3. All candidates are counted exactly in the whole corpus.  A table of bits of fixed size
   tells the tasks which phrases to count.

This is done for words and pairs first, and then for longer phrases made of frequent
pairs.  With more than ``least`` shards the local support is one, and the frequent pairs
alone limit the longer phrases that are compared.

Scores are exact integers.  Null texts are empty, and a null language is ``und``.  Repeated
rows count each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.shared import bit_table, in_table, save
from ledgerloom.llm.texts import Words, map_texts, mix, text_blocks
from ledgerloom.sources.tables import read_table

LONGEST = 5
#: Occurrences of a frequent phrase, and the phrases reported for each language.
LEAST, BEST = 100, 2000
#: Bytes of text in a shard, which a task mines in memory, and shards of a smaller corpus.
SHARD_BYTES, SHARDS = 48 << 20, 20
#: Bits of the table of candidates.
SLOTS = 1 << 27
#: Rows of counts that a task gathers before it adds them up.
GATHERED = 1 << 19

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, [*b".,;:!?", *range(10, 14)])
_WORD = ~(_BREAK | np.isin(_BYTES, [9, 32]))


class Pieces:
    """The words of a block of texts with hashes that differ between languages;
    ``new`` marks words that do not continue the phrase before them."""

    def __init__(self, block: pa.RecordBatch, texts: list[bytes | None]):
        self.words = w = Words(texts, lower=True, table=_WORD)
        self.langs = block.column("lang").to_pylist()
        salts = {x: xxhash.xxh3_64_intdigest(x) for x in set(self.langs)}
        self.hash = mix(w.hashes() + np.repeat(np.array([salts[x] for x in self.langs], np.uint64), w.count))
        breaks = np.searchsorted(np.flatnonzero(_BREAK[w.data]), w.start)
        self.new = np.append(True, breaks[1:] != breaks[:-1])[: len(breaks)]


def grow(h: np.ndarray, new: np.ndarray, keep: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> None:
    """Give ``keep`` the places and hashes of all phrases of one word, then of two and so
    on; a phrase is only made if ``keep`` has kept both of its shorter parts."""
    at, g = np.arange(len(h)), mix(h + np.uint64(1))
    for n in range(1, LONGEST + 1):
        if n > 1:
            kept = np.zeros(len(h) + 1, bool)
            kept[at] = True
            grows = kept[at + 1]
            grows[grows] = ~new[at[grows] + n - 1]
            at = at[grows]
            g = mix(g[grows] + h[at + n - 1] + np.uint64(n))
        kept = keep(n, at, g)
        at, g = at[kept], g[kept]


def mine_shard(h: np.ndarray, new: np.ndarray, sizes: tuple[int, ...], least: int, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of all phrases with the given numbers of words that occur
    ``least`` times in a shard; shorter ones are looked up in the table ``known``."""
    found = [(h[:0], np.zeros(0, np.int64))]

    def keep(n: int, at: np.ndarray, g: np.ndarray) -> np.ndarray:
        if n < sizes[0]:
            return in_table(known, g)
        if n > sizes[-1]:
            return np.zeros(len(g), bool)
        ranked = np.sort(g)
        head = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(g)])
        count = np.diff(np.append(head, len(g)))
        often = count >= least
        found.append((ranked[head[often]], count[often]))
        if least == 1 or not often.any():
            return np.full(len(g), often.any())
        frequent = found[-1][0]
        return frequent[np.minimum(np.searchsorted(frequent, g), len(frequent) - 1)] == g

    grow(h, new, keep)
    hashes, counts = zip(*found)
    return np.concatenate(hashes), np.concatenate(counts)


def candidates(texts: DataFrame, shards: int, sizes: tuple[int, ...], least: int, known: np.ndarray | None) -> DataFrame:
    """``h``: the hashes of all phrases that can have ``least`` occurrences in the corpus."""
    support = -(-least // shards)
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(p.hash, p.new) for batch in batches for block in text_blocks(batch) for p in (Pieces(*block),)]
        if parts:
            h, new = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            found, count = mine_shard(h, new, sizes, support, shared.value)
            for i in range(0, len(found), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(found[i : i + (1 << 16)].view(np.int64)), pa.array(count[i : i + (1 << 16)])], ["h", "n"])

    local = texts.repartition(shards).mapInArrow(mine, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"), F.count("*").alias("reports"))
    return local.where(F.col("n") + (shards - F.col("reports")) * (support - 1) >= least).select("h")


def add_up(batches: Iterator[pa.RecordBatch], gathered: int = GATHERED) -> Iterator[pa.RecordBatch]:
    """Add up the counts ``(lang, phrase, n)`` of a task's blocks, so that a phrase leaves the
    task once; if too many differ to be held, they leave in several parts."""
    parts, rows = [], 0

    def total() -> pa.Table:
        sums = pa.Table.from_batches(parts).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])

    for batch in batches:
        parts.append(batch)
        rows += len(batch)
        if rows >= gathered:
            sums = total()
            parts, rows = sums.to_batches(), len(sums)
            if rows > gathered // 2:
                yield from parts
                parts, rows = [], 0
    if parts:
        yield from total().to_batches(max_chunksize=1 << 16)


def count_phrases(texts: DataFrame, wanted: np.ndarray, sizes: tuple[int, ...], known: np.ndarray | None) -> DataFrame:
    """``(lang, phrase, n)``: exact counts of the phrases in the table ``wanted``; the empty
    phrase counts all words."""
    spark = texts.sparkSession.sparkContext
    shared, before = spark.broadcast(wanted), spark.broadcast(known)

    def count(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
        p = Pieces(block, texts)
        w, data = p.words, p.words.data.tobytes()
        langs, phrases, counts = list(p.langs), [b""] * len(texts), [w.count]

        def keep(n: int, at: np.ndarray, g: np.ndarray) -> np.ndarray:
            if n < sizes[0]:
                return in_table(before.value, g)
            kept = in_table(shared.value, g) if n <= sizes[-1] else np.zeros(len(g), bool)
            _, first, count = np.unique(g[kept], return_index=True, return_counts=True)
            first = at[kept][first]
            langs.extend(p.langs[i] for i in np.searchsorted(w.first, first, "right") - 1)
            spans = zip(w.start[first].tolist(), w.end[first + n - 1].tolist())
            phrases.extend(data[a:b] if n == 1 else b" ".join(data[a:b].split()) for a, b in spans)
            counts.append(count)
            return kept

        grow(p.hash, p.new, keep)
        return {"lang": langs, "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": np.concatenate(counts)}

    return map_texts(texts, count, "lang string, phrase string, n long", combine=add_up).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases of one to five words with at least ``least``
    occurrences in their language; the empty phrase has the number of all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(SHARDS, size // shard_bytes + 1)
    found, known = [], None
    for sizes in ((1, 2), (3, 4, 5)):
        wanted = bit_table(candidates(texts, shards, sizes, least, known), SLOTS)
        counts = count_phrases(texts, wanted, sizes, known)
        found.append(save(counts.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrase_counts"))
        known = wanted
    return found[0].union(found[1].where("phrase != ''"))


def score_phrases(counts: DataFrame) -> DataFrame:
    """Cut every frequent phrase where its parts explain it best, and drop phrases that only
    occur inside a longer one: ``(lang, phrase, a, l, r, n, score)``."""
    words = F.split("phrase", " ")
    phrases = counts.where("phrase LIKE '% %'").withColumnRenamed("n", "a")
    part = lambda begin, size: F.array_join(F.slice(words, begin, size), " ")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size(words)).alias("rest"))
    cut = cut.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    cut = cut.join(counts.where("phrase = ''").select("lang", "n"), "lang")
    whole = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"1000 * {whole('a')} * {whole('n')} DIV ({whole('l')} * {whole('r')})").alias("score")
    best = cut.select("lang", "phrase", "a", "n", F.struct(score, "k", "l", "r").alias("cut")).groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    # Counts never grow with a phrase, so a word more on either side decides.
    longer = phrases.where(F.size(words) > 2).select("lang", "a", F.explode(F.array(part(F.lit(1), F.size(words) - 1), part(F.lit(2), F.size(words)))).alias("phrase"))
    return best.join(longer, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``best`` phrases of each language by score, count and alphabet."""
    scored = score_phrases(frequent_phrases(docs, least, shard_bytes))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
