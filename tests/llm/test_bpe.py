from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.bpe import Codec, decode_ids, encode_texts, fingerprint_tokens

TEXTS = [None, "", " \n", "It's A test, isn't it? 42", "É é  x<|endoftext|>y  ΑΣ Σ", "don't<|startoftext|> ok", "İstanbul, a.b,c.\" Don'T. é, x.y.Z",
         "<|STARTOFTEXT|> </w>", "a" * 5001 + "b" + "a" * 700, "ba" + "a" * 99, "a　b\x85c\x1cd", "日本語 🙏🙏", "word " * 9000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    with open(path, encoding="utf-8") as f:
        return Codec(f.read())


def check(codec, library, texts):
    ids, bounds = codec.encode([t if t is None else t.encode() for t in texts])
    back = codec.decode(ids, bounds).to_pylist()
    for i, want in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == want.ids, texts[i][:80]
        assert back[i] == library.decode(want.ids, skip_special_tokens=False)


def test_odd_and_random_texts_equal_the_library(codec, library):
    rng = random.Random(5)
    parts = ["'s", "'LL", "x", "<|endoftext|>", "<|", "9", "é", "́", " ", ".", ",", "Σ", "İ", "　", "ﬁ", "the", "ing", "aaa", "=="]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    made += ["".join(chr(rng.randrange(1, 0x2FFF)) for _ in range(40)) for _ in range(400)]
    made += ["".join(rng.choice("abcdefghinorst") for _ in range(2000)) for _ in range(40)]
    check(codec, library, TEXTS + made)


def test_documents_equal_the_library(codec, library, duck):
    texts = [r[0] for r in duck.sql("SELECT text FROM documents ORDER BY doc_id LIMIT 400").fetchall()]
    check(codec, library, texts)
    codec.forget()
    check(codec, library, texts[::-1])


def test_text_above_the_block_size(codec, library):
    check(codec, library, ["Ünder the tree, it's 5 o'clock. " * 160_000])


def test_frames(spark, docs, path, library):
    table = docs(*TEXTS).selectExpr("*", "'own' AS ids", "'own' AS decoded")
    table = table.union(table)
    encoded = encode_texts(table, path)
    rows = decode_ids(encoded, path).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        want = library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)
    assert decode_ids(encode_texts(table.limit(0), path), path).count() == 0


def test_fingerprints(spark, sf_dir, duck, library):
    rows = {r["doc_id"]: r for r in fingerprint_tokens(spark, sf_dir).collect()}
    texts = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    assert len(rows) == len(texts)
    for doc, text in texts[::7]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(ids, skip_special_tokens=False)
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
        assert (rows[doc]["n_tokens"], rows[doc]["ids_sha256"], rows[doc]["decoded_sha256"]) == want
