from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import xxhash

from ledgerloom.llm import simhash
from ledgerloom.llm.shared import components
from ledgerloom.llm.simhash import close_pairs, deal, fingerprints, grow_tree, keep_one_of_each, near_duplicates


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    votes = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b, n in votes.items() if 2 * n > len(shingles))


def plain_groups(ids, fps, reach=2):
    low = list(range(len(fps)))
    find = lambda i: i if low[i] == i else find(low[i])
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= reach:
                a, b = sorted((find(i), find(j)))
                low[b] = a
    least = {}
    for i, d in enumerate(ids):
        least[find(i)] = min(d, least.get(find(i), d))
    return [least[find(i)] for i in range(len(fps))]


TEXTS = [None, "", "  \n", "One", "one", "one two", "One  two\tthree", "one two three", "a b c d a b c", "Éa É b\nc  d", "ÉA É b c d"]


def test_fingerprints_equal_a_plain_count():
    rng = random.Random(1)
    texts = TEXTS + [" ".join(rng.choice("abcdeFGé") * rng.randrange(1, 9) for _ in range(rng.randrange(40))) for _ in range(100)]
    got = fingerprints([t if t is None else t.encode() for t in texts])
    assert [int(x) for x in got] == [plain_fingerprint(t) for t in texts]


def clustered(n, rng):
    """Random fingerprints, and clusters whose members differ in few bits."""
    hubs = rng.integers(0, 1 << 64, 12, dtype=np.uint64)
    out = list(rng.integers(0, 1 << 64, n // 2, dtype=np.uint64))
    for _ in range(n // 2):
        x = rng.choice(hubs)
        for b in rng.integers(0, 64, rng.integers(0, 5)):
            x ^= np.uint64(1) << np.uint64(b)
        out.append(x)
    return np.unique(np.array(out, np.uint64))


def test_tree_finds_every_close_pair(monkeypatch):
    monkeypatch.setattr(simhash, "DIRECT", 400)
    fp = clustered(1500, np.random.default_rng(5))
    want = {(int(a), int(b)) for i, a in enumerate(fp) for b in fp[i + 1 :][np.bitwise_count(fp[i + 1 :] ^ a) <= 2]}
    assert len(want) > 500
    got = set()
    tree = grow_tree(fp[::3], 20)
    assert isinstance(tree, list)
    for _, rows, guest in deal(tree, fp, 2):
        a, b = close_pairs(fp[rows], guest, 2)
        got |= {(min(int(x), int(y)), max(int(x), int(y))) for x, y in zip(a, b)}
    assert got == want


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (201, 200), (200, 201), (202, 201)]
    out = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), "test_links").collect()))
    assert out == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200, 202: 200}
    assert components(spark.createDataFrame([], "a long, b long"), "test_links").count() == 0


def test_groups_equal_brute_force(spark, sf_dir, duck, docs):
    rows = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    ids, fps = [r[0] for r in rows], [plain_fingerprint(r[1]) for r in rows]
    want = dict(zip(ids, plain_groups(ids, fps)))
    from ledgerloom.llm.simhash import group_near_duplicates

    got = group_near_duplicates(spark, sf_dir).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == dict(zip(ids, fps))


def test_one_of_each_group_stays(spark, docs):
    table = docs("a b c d e f", "A b c  d e f", None, "", "quite another text than these").selectExpr("*", "'own' AS fp", "1 AS component_id")
    out = keep_one_of_each(spark, table, "")
    assert out.columns == table.columns and sorted(r["doc_id"] for r in out.collect()) == [0, 2, 4]
    assert keep_one_of_each(spark, table.limit(0), "").count() == 0
    assert near_duplicates(table.union(table)).count() == 10


def test_memory_does_not_grow_with_the_texts_fingerprinted():
    texts = [b"some words of a text that is repeated " * 40] * 2500
    tracemalloc.start()
    found = fingerprints(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 2500 and set(found.tolist()) == set(fingerprints(texts[:1]).tolist())
    assert peak < 100 << 20
