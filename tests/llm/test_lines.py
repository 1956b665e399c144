from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import lines as line_dedup
from ledgerloom.llm.lines import clean_documents, drop_repeated_lines, keep_first_lines, link_within_bands, similarities, similarity, whole_groups
from ledgerloom.llm.shared import components


def plain_similarity(a, b):
    s = [{x[i : i + 8] for i in range(len(x) - 7)} for x in (a, b)]
    return len(s[0] & s[1]) / len(s[0] | s[1])


def sentence(rng, n=40):
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(5)) for _ in range(n))


@pytest.mark.parametrize("cells", [1 << 22, 64])
def test_similarities_of_many_lines_are_exact(monkeypatch, cells):
    monkeypatch.setattr(line_dedup, "CELLS", cells)
    rng = random.Random(4)
    base = sentence(rng).encode()
    texts = [base[: rng.randrange(8, len(base))] + sentence(rng, 2).encode() for _ in range(9)]
    assert similarities(texts).tolist() == [[plain_similarity(a, b) for b in texts] for a in texts]


def test_similarity_is_exact():
    rng = random.Random(3)
    for _ in range(50):
        a = sentence(rng).encode()
        b = a[: rng.randrange(8, len(a))] + sentence(rng, 3).encode()
        assert similarity(a, b) == plain_similarity(a, b)


def test_near_copies_go_and_others_stay(spark, docs):
    rng = random.Random(5)
    lines = [sentence(rng) for _ in range(60)]
    near = [x[:100] + "Z" + x[101:] for x in lines]
    far = [" ".join(w if i % 3 else w[::-1] for i, w in enumerate(x.split())) for x in lines]
    assert all(plain_similarity(a.encode(), b.lower().encode()) > 0.9 for a, b in zip(lines, near))
    assert all(plain_similarity(a.encode(), b.encode()) < 0.7 for a, b in zip(lines, far))
    table = docs(*[f"{a}\n\nshort{i}\n  {b.upper()} \n{c}\nlast" for i, (a, b, c) in enumerate(zip(lines, near, far))])
    out = {r["doc_id"]: r for r in drop_repeated_lines(table).collect()}
    for i, (a, c) in enumerate(zip(lines, far)):
        assert out[i]["text"] == f"{a}\n\nshort{i}\n{c}" + "\nlast" * (i == 0)
        assert (out[i]["n_lines"], out[i]["n_dropped"]) == (5, 1 if i == 0 else 2)


def test_large_group_of_near_copies_keeps_one_line(spark, docs):
    rng = random.Random(6)
    base = sentence(rng, 60)
    variants = [base[:p] + "Q" + base[p + 1 :] for p in (rng.randrange(300) for _ in range(250))]
    out = [r["text"] for r in drop_repeated_lines(docs(*variants)).collect()]
    assert sum(bool(t) for t in out) == 1


@pytest.mark.parametrize("block", [1000, 3])
def test_every_link_within_a_band_is_found(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    rng = random.Random(8)
    texts = [x[:p] + "#" * (p > 0) + x[p + 1 :] for x in (sentence(rng, 20) for _ in range(12)) for p in (0, 30, 60)]
    lines = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "h long, line binary")
    members = lines.selectExpr("7L AS band", "h").union(lines.where("h < 2").selectExpr("8L", "h"))
    known = spark.createDataFrame([(0, 0), (1, 0)], "node long, component long")
    got = components(link_within_bands(members, lines, known).union(known), "test_links").collect()
    assert {r["node"]: r["component"] for r in got} == {i: i - i % 3 for i in range(36)}


@pytest.mark.parametrize("block", [1000, 4])
def test_lines_outside_a_large_component_meet_all_of_it(spark, monkeypatch, block):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block)
    rng = random.Random(9)
    steps = [sentence(rng, 30)]  # a made-up chain: each line is close to its neighbours only
    for i in range(24):
        steps.append(steps[-1][: i * 7] + "#" + steps[-1][i * 7 + 1 :])
    texts = [*steps, steps[-1] + "!", steps[0] + "?", *[sentence(rng, 30) for _ in range(9)]]
    lines = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "h long, line binary")
    known = spark.createDataFrame([(i, 0) for i in range(25)], "node long, component long")
    links = link_within_bands(lines.selectExpr("7L AS band", "h"), lines, known)
    got = {r["node"]: r["component"] for r in components(links.union(known), "test_links").collect()}
    assert got == {i: 0 for i in range(27)}


def test_odd_rows(spark, docs):
    table = docs("same line here\nb", None, "", " \n ", "SAME line here").selectExpr("*", "'own' AS drop", "7 AS n_lines")
    out = keep_first_lines(spark, table, "")
    assert out.columns == table.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {0: "same line here\nb", 1: None, 2: "", 3: " \n ", 4: ""}
    assert keep_first_lines(spark, table.limit(0), "").count() == 0
    assert sorted(r["text"] or "" for r in keep_first_lines(spark, table.union(table), "").collect()).count("same line here\nb") == 2


def test_documents_table(spark, sf_dir, duck):
    n, lines = duck.sql("SELECT count(*), count(DISTINCT lower(trim(line))) FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents) WHERE trim(line) != ''").fetchall()[0]
    got = clean_documents(spark, sf_dir).collect()
    assert sum(r["n_lines"] for r in got) == n
    assert 0 < sum(r["n_lines"] - r["n_dropped"] for r in got) <= lines


def test_groups_stay_whole_across_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 4, 5, 5]
    rows = pa.RecordBatch.from_pydict({"k": keys, "n": list(range(10))})
    for step in (1, 2, 3, 10):
        for size in (1, 50, 1000):
            out = list(whole_groups((rows.slice(i, step) for i in range(0, 10, step)), ["k"], size))
            assert [n for b in out for n in b["n"].to_pylist()] == list(range(10))
            assert all(a["k"][-1] != b["k"][0] for a, b in zip(out, out[1:]))
            assert len(out) == (5 if size == 1 else 1 if size == 1000 else len(out))


def test_unlike_lines_of_a_large_band_are_compared_fast():
    rng = random.Random(10)
    texts = [sentence(rng, 30).encode() for _ in range(1500)]
    texts[7] = texts[3] + b"!"
    similarities(texts[:2])
    began = time.process_time()
    found = similarities(texts)
    assert time.process_time() - began < 3
    assert found[3, 7] == plain_similarity(texts[3], texts[7]) and found[7, 8] == plain_similarity(texts[7], texts[8])
