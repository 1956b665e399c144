from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm.phrases import add_up, collocations, count_phrases, frequent_phrases, mine_collocations, score_phrases


def plain(rows, least, best):
    """All phrases counted one by one."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                count.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    found = {}
    often = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    inside = {(lang, *q[i:j]) for (lang, *q), a in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and often[(lang, *q[i:j])] <= a}
    for (lang, *p), a in often.items():
        if (lang, *p) not in inside:
            cuts = [(1000 * a * total[lang] // (count[(lang, *p[:k])] * count[(lang, *p[k:])]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), count[(lang, *p[:k])], count[(lang, *p[k:])]))
    return [(lang, i, p.decode(), -a, left, right, total[lang], -s) for lang, rows in found.items() for i, (s, a, p, left, right) in enumerate(sorted(rows)[:best], 1)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["the", "The", "of", "new", "york", "city", "é", "straße", "x\x1cy", "ÀB", "　"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". ", " new york city hall "]) for _ in range(rng.randrange(80))) for _ in range(150)]
    return [(rng.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", None), ("en", ""), (None, " .,"), ("fr", "only here")]


@pytest.mark.parametrize("shard_bytes", [1 << 30, 3000, 60])
def test_equals_counting_one_by_one(spark, rows, shard_bytes):
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = [tuple(r) for r in collocations(docs, least=7, best=40, shard_bytes=shard_bytes).collect()]
    want = plain(rows, 7, 40)
    assert len(want) > 60 and sorted(got) == sorted(want)


def test_repeated_rows_and_no_rows(spark, rows):
    docs = spark.createDataFrame(rows * 2, "lang string, text string")
    assert sorted(map(tuple, collocations(docs, 14, 40).collect())) == sorted(plain(rows * 2, 14, 40))
    assert collocations(docs.limit(0)).count() == 0


def test_products_beyond_64_bits(spark):
    big = 3_000_000_000_000_000
    counts = spark.createDataFrame([("en", "", 90 * big), ("en", "a", 7 * big), ("en", "b", 11 * big), ("en", "a b", big)], "lang string, phrase string, n long")
    assert [r["score"] for r in score_phrases(counts).collect()] == [1000 * big * 90 * big // (77 * big * big)]


def test_text_above_the_block_size(spark):
    text = "one two three, " * 400_000
    counts = {r["phrase"]: r["n"] for r in frequent_phrases(spark.createDataFrame([("en", text)], "lang string, text string")).collect()}
    assert counts == {"": 1_200_000} | dict.fromkeys(["one", "two", "three", "one two", "two three", "one two three"], 400_000)


def test_a_task_sends_each_phrase_once(spark, docs, monkeypatch):
    sent = []
    texts = docs(*["red fox " * 400_000] * 4).select("lang", "text").coalesce(1)  # a block of its own each
    frame = type(texts)
    group = frame.groupBy
    monkeypatch.setattr(frame, "groupBy", lambda df, *by: (sent.append(df.count()), group(df, *by))[1])
    every = np.full(16, 2**64 - 1, np.uint64)
    found = {r["phrase"]: r["n"] for r in count_phrases(texts, every, (1, 2), every).collect()}
    assert found == {"": 3_200_000, "red": 1_600_000, "fox": 1_600_000, "red fox": 1_600_000, "fox red": 1_599_996}
    assert sent == [5]


def test_counts_that_do_not_fit_leave_in_parts():
    rng = random.Random(3)
    rows = [(rng.choice(["en", "de"]), f"p{rng.randrange(60)}", rng.randrange(1, 9)) for _ in range(900)]
    batches = [pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows[i : i + 30]))), ["lang", "phrase", "n"]) for i in range(0, 900, 30)]
    for gathered in (50, 200, 10_000):
        total = Counter()
        for batch in add_up(iter(batches), gathered):
            for r in batch.to_pylist():
                total[r["lang"], r["phrase"]] += r["n"]
        assert total == sum((Counter({(lang, p): n}) for lang, p, n in rows), Counter())
    assert list(add_up(iter([]))) == []


def test_documents(spark, sf_dir, duck):
    got = [tuple(r) for r in mine_collocations(spark, sf_dir).collect()]
    assert sorted(got) == sorted(plain(duck.sql("SELECT lang, text FROM documents").fetchall(), 100, 2000))
