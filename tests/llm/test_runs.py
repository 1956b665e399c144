from __future__ import annotations

import hashlib
import random
import time

import pytest

from ledgerloom.llm.runs import collapse_runs, find_runs, summarise_runs
from ledgerloom.llm.texts import Words


def plain_runs(words):
    """Every stretch that keeps a period and cannot be extended, checked word by word."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j - i + q >= 12:
                found.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapsed(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts(rng, n):
    for _ in range(n):
        words = []
        while len(words) < rng.choice([5, 40, 120]):
            part = [rng.choice("abcd"[: rng.choice([1, 2, 4])]) for _ in range(rng.choice([1, 2, 3, 7, 15]))]
            words += part * rng.choice([1, 1, 2, 3, 9]) + part[: rng.randrange(len(part))]
        yield words


def test_random_texts_equal_brute_force():
    texts = list(made_texts(random.Random(3), 1500))
    rows = find_runs(Words([" ".join(t).encode() for t in texts])).tolist()
    found = {}
    for text, *run in rows:
        found.setdefault(text, []).append(tuple(run))
    for i, words in enumerate(texts):
        want = plain_runs(words)
        assert sorted(found.get(i, [])) == want, words
    assert len(rows) > 1000


def test_order_of_a_texts_runs():
    words = list("abababababab") + ["x"] + list("cdecdecdecdecde")
    assert find_runs(Words([b"", " ".join(words).encode()])).tolist() == [[1, 0, 12, 2], [1, 13, 15, 3]]


@pytest.mark.parametrize("text, want", [
    ("x " * 700_000, [[0, 0, 700_000, 1]]),
    (" ".join(map(str, range(150_000))) + " x" + " ".join(map(str, range(1, 150_000))), []),
    ("again and again we say this line number %d of all\n" * 60_000 % tuple(range(60_000)), []),
])
def test_long_texts_take_little_time(text, want):
    begin = time.time()
    assert find_runs(Words([text.encode()])).tolist() == want
    assert time.time() - begin < 60


def test_frames(spark, docs):
    texts = [None, "", " \n\t", "one two", "Go go " + "la di da " * 5 + "end", "é ü " * 8, "a b " * 6]
    table = docs(*texts).selectExpr("*", "'own' AS runs", "'own' AS start")
    rows = {r["doc_id"]: r for r in collapse_runs(table).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == want
        assert rows[i]["collapsed"] == collapsed(words, want)
    short = {r["doc_id"]: r.asDict() for r in summarise_runs(table.union(table)).collect()}
    assert summarise_runs(table.union(table)).count() == 2 * len(texts) and summarise_runs(table.limit(0)).count() == 0
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert short[4] == {
        "doc_id": 4, "n_runs": 1, "start": 2, "length": 15, "period": 3, "exponent_milli": 5000,
        "runs_sha256": digest("2,15,3\n"), "collapsed_sha256": digest("Go go la di da end"),
    }
    assert short[0]["n_runs"] == 0 and short[0]["length"] is None and short[0]["runs_sha256"] == digest("")
