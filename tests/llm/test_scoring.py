from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.scoring import Filter, score, score_documents, tokens, train


def plain_tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain_scores(rows):
    c = Counter(t for _, held, text in rows if not held for t in plain_tokens(text))
    total, distinct = sum(c.values()), len(c)
    return {
        d: (len(x := plain_tokens(text)), sum(c[t] > 0 for t in x), total, sum(math.log10((c[t] + 1) / (total + distinct + 1)) for t in x))
        for d, _, text in rows
    }


def test_filter_returns_counts_within_a_doubling():
    rng = np.random.default_rng(1)
    h, c = rng.integers(0, 1 << 64, 5000, dtype=np.uint64), np.exp(rng.random(5000) * 8) * 3
    f = Filter(np.zeros(5000 * 16, np.uint8), 3)
    f.add(h, c)
    found = f.count(h)
    assert (found >= c / 1.5).all() and np.mean(found <= c * 1.5) > 0.98
    assert np.mean(f.count(rng.integers(0, 1 << 64, 5000, dtype=np.uint64)) == 0) > 0.98


def test_documents_equal_plain_counts_and_beat_them_held_out(spark, sf_dir, duck):
    rows = [(d, zlib.crc32(str(d).encode()) % 7 == 2, t) for d, t in duck.sql("SELECT doc_id, text FROM documents").fetchall()]
    want, got = plain_scores(rows), score_documents(spark, sf_dir).collect()
    assert {r["doc_id"]: r["held_out"] for r in got} == {d: held for d, held, _ in rows}
    for r in got:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[r["doc_id"]][:3]
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][3])
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_rare_words_are_joined_and_probabilities_add_up(spark):
    texts = [None, "", "a b a b c", "a b q", "A B a b z z"]
    docs = spark.createDataFrame([(i, i == 3, t) for i, t in enumerate(texts)], "doc_id long, held_out boolean, text string")
    model, words = train(docs.where("NOT held_out"), keep=4)
    assert len(model.words) < words.count()
    want = plain_scores([(i, i == 3, t) for i, t in enumerate(texts)])
    for r in score(docs, model, words).collect():
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[r["doc_id"]][:3]
        assert r["base_score"] == pytest.approx(want[r["doc_id"]][3]) and r["score"] < 0


def test_probabilities_of_the_next_word_add_up(spark):
    text = "a b a c a b a b c a b d " * 50
    model, _ = train(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    h, first = tokens([f"b a {w}".encode() for w in "abcd"] + [b"b a"])
    assert 0.5 < sum(10.0 ** model.log10(h, first)[[2, 6, 10, 14, 18]]) < 1.5  # counts are known within a doubling


def test_rare_phrases_are_known_in_a_large_corpus_and_in_many_slices(spark):
    docs = spark.createDataFrame([(1, "a b c d " * 500), (2, "p q r"), (3, "p q r")], "doc_id long, text string")
    h, first = tokens([b"p q r", b"a b c d a b"])
    one, many = (train(docs, keep=4, size=size)[0] for size in (100, 1))
    assert [len(f.bits) for f in one.filters] == [1, 1, 1] and len(many.filters[0].bits) == 8
    assert one.log10(h, first)[2] > math.log10(0.5)
    assert np.allclose(one.log10(h, first), many.log10(h, first), atol=0.5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, True, "x")], "doc_id long, held_out boolean, text string")
    model, words = train(docs.where("NOT held_out"))
    assert score(docs, model, words).first()["n_known"] == 0
    assert score(docs.limit(0), model, words).count() == 0
