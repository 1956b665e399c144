"""Byte-pair encoding and decoding of whole texts in batched merge rounds.

1. The distinct words of a block of texts are looked up; only new ones are encoded.
2. The symbols of all new words lie in one flat array.  In every round each pair of
   neighbours is looked up by binary search in the sorted pair keys of the tokeniser.
   A pair merges if no pair within reach has a lower rank: a token spans at most
   ``reach`` symbols, so nothing farther away can take part in the same token.  Short
   words thus merge their lowest pair in each round, and long ones merge in many places.
3. The ids of the words are gathered into the ids of each text, and decoding joins the
   names of the tokens by blanks.

This fits tokenisers that cut texts at white space at least and mark the last symbol of a word
by a suffix.  Their own rules for letter case and for cutting apply to words that
are not plain ASCII.  Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerloom.llm.texts import Words, map_texts
from ledgerloom.sources.tables import read_table

#: Ids that a worker remembers for words it has seen before it starts anew.
MEMORY = 4_000_000
NEVER = np.iinfo(np.int64).max

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_STOP = np.isin(_BYTES, [ord("."), ord(",")])


class Merges:
    """The merge rules of a tokeniser as sorted arrays."""

    def __init__(self, vocabulary: dict[str, int], rules: list, suffix: str):
        rules = [r if isinstance(r, list) else r.split(" ") for r in rules]
        left, right, joined = (np.array([vocabulary[t] for t in ts], np.int64) for ts in (*zip(*rules), ["".join(r) for r in rules]))
        key = left << 32 | right
        order = np.argsort(key)
        self.key, self.rank, self.joined = key[order], order, joined[order]
        self.reach = max(len(t.removesuffix(suffix)) for t in vocabulary)
        # Which visible characters stand for the 256 bytes is the library's rule for byte-level tokens.
        shown = {b: c for c in pre_tokenizers.ByteLevel.alphabet() for b in [_byte_of(c)]}
        self.inner = np.array([vocabulary[shown[b]] for b in range(256)], np.int64)
        self.last = np.array([vocabulary[shown[b] + suffix] for b in range(256)], np.int64)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        ids, word = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for some, lowest in ((size <= self.reach, self._lowest_in_word), (size > self.reach, self._lowest_in_reach)):
            some = np.flatnonzero(some & (size > 0))
            symbol, at = self._merge([words[i] for i in some], size[some], lowest)
            ids.append(symbol)
            word.append(some[at])
        ids, word = np.concatenate(ids), np.concatenate(word)
        return ids[np.argsort(word, kind="stable")].astype(np.uint32), np.bincount(word, minlength=len(words))

    def _merge(self, words: list[bytes], size: np.ndarray, lowest: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Merge in rounds until no pair is left; returns the symbols and their words."""
        data = np.frombuffer(b"".join(words), np.uint8)
        symbol, word = self.inner[data], np.repeat(np.arange(len(words)), size)
        last = np.cumsum(size) - 1
        symbol[last] = self.last[data[last]]
        rank, joined = self._ranks(symbol, word, np.arange(len(symbol)))
        out, done = [symbol[:0]], [word[:0]]
        while len(symbol):
            merged = self._alternate((rank == lowest(rank, word)) & (rank < NEVER), rank, word)
            symbol[merged] = joined[merged]
            changed = np.zeros(len(symbol), bool)  # pairs with a merged symbol
            changed[merged] = True
            changed[merged[merged > 0] - 1] = True
            active = np.zeros(len(words), bool)
            active[word[merged]] = True
            stays = active[word]
            keep = np.ones(len(symbol), bool)
            keep[merged + 1] = False
            changed[merged[~keep[merged - 1]] - 2] = True  # the symbol before was merged as well
            out.append(symbol[~stays])
            done.append(word[~stays])
            keep &= stays
            symbol, word, rank, joined, changed = (x[keep] for x in (symbol, word, rank, joined, changed))
            at = np.flatnonzero(changed)
            rank[at], joined[at] = self._ranks(symbol, word, at)
        return np.concatenate(out), np.concatenate(done)

    @staticmethod
    def _lowest_in_word(rank: np.ndarray, word: np.ndarray) -> np.ndarray:
        new = np.append(True, word[1:] != word[:-1])
        return np.minimum.reduceat(rank, np.flatnonzero(new))[np.cumsum(new) - 1]

    def _lowest_in_reach(self, rank: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The lowest rank among all pairs of the word that can share a token with a pair."""
        low = rank.copy()
        for step in (1 << i for i in range((self.reach - 1).bit_length())):
            near = word[step:] == word[:-step]
            ahead, behind = np.where(near, low[step:], NEVER), np.where(near, low[:-step], NEVER)
            np.minimum(low[:-step], ahead, out=low[:-step])
            np.minimum(low[step:], behind, out=low[step:])
        return low

    def _ranks(self, symbol: np.ndarray, word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that begin at the places ``first``."""
        after = np.minimum(first + 1, len(symbol) - 1)
        key = symbol[first] << 32 | symbol[after]
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        known = (self.key[at] == key) & (word[first] == word[after]) & (after > first)
        return np.where(known, self.rank[at], NEVER), self.joined[at]

    @staticmethod
    def _alternate(take: np.ndarray, rank: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Every second of the pairs that overlap with one another, from the left.  They have one
        rank, and wait if a lower pair beside them still decides where they begin."""
        at = np.flatnonzero(take)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (word[at[1:]] != word[at[:-1]])
        head = np.flatnonzero(new)
        size = np.diff(np.append(head, len(at)))
        first = at[head]
        settled = (first == 0) | (rank[first - 1] != rank[first]) | (word[first - 1] != word[first])
        return at[np.repeat(settled, size) & ((np.arange(len(at)) - np.repeat(head, size)) % 2 == 0)]


def _byte_of(shown: str) -> int:
    """The byte that a visible character of a byte-level token stands for."""
    return _HIDDEN[ord(shown) - 256] if ord(shown) >= 256 else ord(shown)


#: Bytes without a visible character of their own, in order; they are shown as the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]


class Codec:
    """Ids of texts and texts of ids for the tokeniser of a definition file."""

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model = rules["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.marked = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())
        self.forget()

    def forget(self) -> None:
        self.slot: dict[int, int] = {}
        self.ids, self.start, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _cut(self, word: str) -> list[bytes]:
        """The parts of a word that are encoded each for itself."""
        if _LATIN(word):
            return [word.lower().encode()]
        if word.isascii():
            return [p.encode() for p in _PARTS.findall(word.lower())]
        plain = self.tokenizer.normalizer.normalize_str(word)
        return [plain[a:b].encode() for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        parts, owner, fixed = [], [], {}
        for i, word in enumerate(words):
            for piece in self.marked.split(word) if "<|" in word else (word,):
                if piece in self.special:
                    fixed[len(parts)] = self.special[piece]
                    parts.append(b" ")
                    owner.append(i)
                elif piece:
                    cut = self._cut(piece)
                    parts += cut
                    owner += [i] * len(cut)
        ids, size = self.merges.encode(parts)
        begin = np.cumsum(size) - size
        for part, special in fixed.items():
            ids[begin[part]] = special
        total = np.bincount(np.array(owner, np.int64), size, len(words)).astype(np.int64)
        self.slot |= zip(hashes, range(len(self.slot), len(self.slot) + len(hashes)))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(total) - total])
        self.size = np.concatenate([self.size, total])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the bounds of each text's ids."""
        w = Words(texts)
        stops = np.flatnonzero(_LETTER[w.data[:-1]] & _STOP[w.data[1:]]) + 1  # these always begin a part
        start, end = (np.sort(np.concatenate([x, stops]), kind="stable") for x in (w.start, w.end))
        w.start, w.end = start, end
        distinct, first, word = np.unique(w.hashes(), return_index=True, return_inverse=True)
        if len(self.ids) > MEMORY:
            self.forget()
        keys = distinct.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.slot]
        if new:
            data, spot = w.data.tobytes(), first[new]
            self._learn([keys[i] for i in new], [data[a:b].decode() for a, b in zip(start[spot].tolist(), end[spot].tolist())])
        entry = np.array([self.slot[k] for k in keys], np.int64)[word]
        size = self.size[entry]
        total = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(self.start[entry] - total[:-1], size)
        source += np.arange(len(source))
        return self.ids[source], total[np.searchsorted(start, w.text_start)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts of the ids between each two bounds."""
        return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), self.names.take(pa.array(ids))), pa.scalar(" ", pa.large_string()))


#: Parts of a lower-case ASCII word: contracted endings, letters, single digits, other signs.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

#: Letters that have one composed form and one lower-case letter each.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


@lru_cache(maxsize=1)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _definition(tokenizer: str) -> str:
    with open(tokenizer, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids as little-endian unsigned 32-bit
    numbers; with ``decoded`` also the text that the ids decode to.

    ``tokenizer`` is the path of a definition file, read once and sent to the workers.
    """
    definition = _definition(tokenizer)

    def run(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
        codec = _codec(definition)
        ids, bounds = codec.encode(texts)
        raw = ids.astype("<u4", copy=False).tobytes()
        out = {"doc_id": block.column("doc_id"), "ids": [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]}
        return out | ({"decoded": codec.decode(ids, bounds)} if decoded else {})

    return map_texts(docs.select("doc_id", "text"), run, "doc_id long, ids binary" + ", decoded string" * decoded)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of its ``ids``; null ids give an empty text."""
    definition = _definition(tokenizer)

    def run(block: pa.RecordBatch, ids: list[bytes | None]) -> dict:
        ids = [x or b"" for x in ids]
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
        return {"decoded": _codec(definition).decode(np.frombuffer(b"".join(ids), "<u4"), bounds)}

    return map_texts(encoded.drop("decoded"), run, "decoded string", column="ids", keep=True)


def fingerprint_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text.

    The tokeniser is the lower-case word tokeniser in the folder ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, data_dir, "documents")
    done = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decoded=True)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
