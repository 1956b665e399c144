from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerloom.llm import quality
from ledgerloom.llm.quality import choose_cutoff, fit_quality, judge, keep_good, rate_documents, risk_is_limited, surface

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The base columns, word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(again),
        "n_lines": len(lines),
    }


def test_counts_equal_a_plain_count():
    rng = random.Random(4)
    parts = ["a", "bé", "CC", "#x", "$$", "\n", " ", "\t", "\x0b", "œuf", "|", "long" * 90, " ", "b", "\n\n"]
    texts = [None, "", " ", "\n", "a", "a a a a", "x\ny\nx\n x"] + [
        "".join(rng.choice(parts) + rng.choice([" ", "", "\n"]) for _ in range(rng.randrange(60))) for _ in range(200)
    ]
    got = surface([t if t is None else t.encode() for t in texts])
    for i, t in enumerate(texts):
        assert {k: int(got[k][i]) for k in counted("")} == counted(t), repr(t)


def test_risk_bound_is_exact():
    # no loss among n documents proves a limit exactly when (1 - limit)**n is small enough
    assert risk_is_limited(0, 299, 0.01, 0.05) and not risk_is_limited(0, 298, 0.01, 0.05)
    assert not risk_is_limited(1, 299, 0.01, 0.05)


def test_cutoff_stops_before_good_documents_are_lost():
    good, bad = np.zeros(20, int), np.zeros(20, int)
    good[:5], bad[4:12] = 400, 50
    assert choose_cutoff(good, bad, 0.01, 0.01) == 5
    assert choose_cutoff(good[:5] * 0 + 1, bad[:5], 0.01, 0.01) is None


def corpus(spark, n=3000, seed=3):
    """Made-up documents: ordinary ones, ones of symbols, and ones with words that only insulting texts use."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    rows, labels = [], []
    for i in range(n):
        text, kind = [rng.choice(words) for _ in range(80)], i % 5
        if kind == 0:
            text = [w + "###" for w in text]
        elif kind == 1:
            text[rng.randrange(80)] = rng.choice(["zzfool", "zzrogue"])
        rows.append((i, " ".join(text), "en" if i % 3 else None, "own"))
        labels.append((i, int(kind != 0), int(kind == 1)))
    return (
        spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_learned_rules_catch_bad_documents_and_keep_good_ones(spark):
    docs, labels = corpus(spark)
    model = fit_quality(docs, labels, limit=0.02)
    kept = {r["doc_id"]: r["kept"] for r in judge(docs, model).collect()}
    assert {r for _, r in model.cutoffs} == {"", "en"}
    assert np.mean([kept[i] for i in kept if i % 5 > 1]) > 0.98
    assert np.mean([kept[i] for i in kept if i % 5 == 0]) < 0.02
    assert np.mean([kept[i] for i in kept if i % 5 == 1]) < 0.02


def test_filter_keeps_columns_and_odd_rows_are_defined(spark, tmp_path):
    docs, labels = corpus(spark, 60)
    labels.unionByName(labels).selectExpr("doc_id", "IF(doc_id % 2 = 0, NULL, quality) AS quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    odd = spark.createDataFrame([(None, None, None, "own"), (1, "", "en", None)], docs.schema)
    out = keep_good(spark, docs.union(odd).union(docs), str(tmp_path))
    assert out.columns == docs.columns
    assert out.count() == 120 and out.select("n_words").distinct().collect() == [("own",)]
    assert keep_good(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_documents_table(spark, sf_dir, duck):
    got = rate_documents(spark, sf_dir).collect()
    assert len(got) == duck.sql("SELECT count(*) FROM documents").fetchall()[0][0]
    assert all(r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]) for r in got)
    assert quality.RULES == ("junk", "toxic")


def test_signals_take_little_memory(docs, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(9999)}" for _ in range(1000)) for _ in range(700)]  # about 4 MB
    table, tasks = docs("").select("doc_id", "text"), []
    monkeypatch.setattr(type(table), "mapInArrow", lambda df, fn, schema: tasks.append(fn))
    quality.with_signals(table, quality.QualityModel(np.zeros(0, np.uint64), np.zeros(0)))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(700)), "text": texts})
    tracemalloc.start()
    try:
        assert sum(len(b) for b in tasks[0](iter([batch]))) == 700
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
