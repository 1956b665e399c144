from __future__ import annotations

import hashlib
import random
import re

from ledgerloom.llm.decontaminate import check_documents, contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_check(docs, items, span=10):
    """Every window of every item against every position of every document."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - span + 1)) if w else ():
            windows.setdefault(tuple(w[i : i + span]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if items_here := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= items_here
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out)


def test_random_texts_equal_brute_force(spark):
    rng = random.Random(8)
    text = lambda n, kinds: " ".join(rng.choice("abcdefghijk"[:kinds]) + rng.choice(["", "", "É"]) for _ in range(n))
    items = [(i, text(rng.choice([12, 15, 40]), 11)) for i in range(30)] + [(50, "Zz yy"), (51, "zz"), (52, ""), (53, None), (0, text(9, 11) + " qq")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "a ZZ, yy!")]
    for i in range(4, 120):
        parts = [text(rng.randrange(30), 11)]
        for _ in range(rng.randrange(3)):
            w = words(rng.choice(items)[1])
            a = rng.randrange(len(w) + 1)
            parts += [" ".join(w[a : a + rng.randrange(6, 25)]).upper(), text(rng.randrange(4), 11)]
        docs.append((i, "-".join(parts)))
    docs.append((200, "a a a a " * 40))
    items.append((60, "a " * 25))
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_check(docs, items)


def test_documents_table(spark, sf_dir, duck):
    docs, items = duck.sql("SELECT doc_id, text FROM documents").fetchall(), duck.sql("SELECT item_id, text FROM benchmark").fetchall()
    got = check_documents(spark, sf_dir).collect()
    want = plain_check(docs, items)
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got) == want
    assert any(r["contaminated"] for r in got)
    assert all(r["items_sha256"] == hashlib.sha256(",".join(r["items"]).encode()).hexdigest() for r in got)


def test_clean_documents_stay(spark, tmp_path, docs):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs(f"so {passage} then", None, "", passage[:-4]).selectExpr("*", "'own' AS items", "0 AS row")
    out = drop_contaminated(spark, table, str(tmp_path))
    assert out.columns == table.columns and sorted(r["doc_id"] for r in out.collect()) == [1, 2, 3]
    assert drop_contaminated(spark, table.limit(0), str(tmp_path)).count() == 0
