from __future__ import annotations

from ledgerloom.llm.language import classify, fit_languages, identify_languages


def test_held_out_accuracy(spark, sf_dir, duck):
    lang = dict(duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    got = identify_languages(spark, sf_dir).collect()
    assert len(got) == len(lang)
    held = [r for r in got if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != "und"]
    assert len(held) > 100 and sum(r["lang_pred"] == lang[r["doc_id"]] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_odd_texts_and_far_texts(spark, docs):
    train = docs(*[(f"the house and the garden {i} of the man", "en", "") for i in range(40)], *[(f"das haus und der garten {i} des mannes", "de", "") for i in range(40)], ("x", None, ""), (None, "en", ""))
    model = fit_languages(train)
    assert set(model.languages) == {"de", "en"}
    rows = [(1, "The garden of the house"), (2, "der mann und das haus"), (3, None), (4, ""), (5, "12 — 3!"), (6, "ξένη γλώσσα"), (1, "The garden of the house")]
    got = sorted(map(tuple, classify(spark.createDataFrame(rows, "score long, text string").withColumnRenamed("score", "doc_id"), model).drop("text", "score").collect()))
    assert [g[:2] for g in got] == [(1, "en"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), got[-1][:2]]
    assert got[-1][1] in ("de", "en") and got[-1][2]


def test_nothing_to_learn(spark, docs):
    table = docs("some text")
    assert classify(table, fit_languages(table.limit(0))).first()["lang_pred"] == "und"
    assert classify(table.limit(0), fit_languages(table)).count() == 0
