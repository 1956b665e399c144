from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from ledgerloom.llm.packing import WordEncoder, best_fit, pack, pack_documents, pack_frame, sequences, token_pieces

TEXTS = [None, "", " \n", "It's A test, isn't it? 42", "É é  x<|endoftext|>y  ΑΣ Σ", "don't<|startoftext|> ok", "İstanbul, a.b,c.\" Don'T. é, x.y.Z", "<|STARTOFTEXT|>", "x" * 700, "word " * 9000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(tokenizer, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_equal_the_tokenizers(tokenizer, duck):
    texts = TEXTS + [r[0] for r in duck.sql("SELECT text FROM documents ORDER BY doc_id LIMIT 60").fetchall()]
    with open(tokenizer, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for part in (texts, texts[::-1]):
        ids, begin = encoder.encode([t if t is None else t.encode() for t in part], 1)
        for i, t in enumerate(part):
            assert ids[begin[i] : begin[i + 1]].tolist() == plain_ids(tokenizer, t)


def plain_best_fit(lengths, capacity):
    free = []
    for x in sorted(lengths, reverse=True):
        fits = [f for f in free if f >= x]
        free.append(capacity - x) if not fits else free.__setitem__(free.index(min(fits)), min(fits) - x)
    return len(free)


def test_rounds_equal_best_fit_one_by_one():
    rng = random.Random(2)
    for capacity in (1, 7, 50, 200):
        lengths = [min(capacity, rng.randrange(1, capacity + 1) // rng.choice([1, 3]) + 1) for _ in range(400)]
        counts = {x: lengths.count(x) for x in set(lengths)}
        begin, first, place, n = best_fit(counts, capacity)
        assert n == plain_best_fit(lengths, capacity)
        filled = np.zeros((n, capacity), int)
        for rank, x in enumerate(sorted(lengths, reverse=True)):
            run = np.searchsorted(begin, rank, "right") - 1
            filled[first[run] + rank - begin[run], place[run] : place[run] + x] += 1
        assert filled.max() == 1 and (np.diff(filled, axis=1) <= 0).all()


def test_round_trip(spark, tokenizer, docs):
    packed = pack(token_pieces(docs(*TEXTS), tokenizer, keep_ids=True)).cache()
    whole = {r["sequence_id"]: r["ids"] for r in sequences(packed).collect()}
    assert all(len(x) <= 4096 for x in whole.values())
    back = {}
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids = whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"] and len(back.setdefault(r["doc_id"], [])) == r["start"]
        back[r["doc_id"]] += ids
    assert back == {i: plain_ids(tokenizer, t) for i, t in enumerate(TEXTS)}


def test_documents_fill_sequences(spark, sf_dir):
    rows = pack_documents(spark, sf_dir).collect()
    n, total = len({r["sequence_id"] for r in rows}), sum(r["length"] for r in rows)
    assert n <= -(-total // 4096) * 1.02 + 1


def test_empty_repeated_and_clashing(spark, docs):
    table = docs("a b", None).selectExpr("*", "'own' AS length", "1 AS sequence_id")
    assert pack_frame(table.limit(0)).count() == 0
    assert sorted(r["doc_id"] for r in pack_frame(table.union(table)).collect()) == [0, 0, 1, 1]
