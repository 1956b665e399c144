from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.llm.sharding import hilbert_shards, shard_documents, text_cuts, with_curve


def test_curve_visits_every_cell_once_in_unit_steps(spark):
    for n, bits in ((2, 3), (3, 2)):
        cells = spark.range(1 << (n * bits)).select(
            *[F.shiftright("id", i * bits).bitwiseAND(F.lit((1 << bits) - 1)).cast("int").alias(a) for i, a in enumerate("xyz"[:n])]
        )
        kept = cells.withColumns({f"k{a}": F.col(a) for a in "xyz"[:n]})
        path = sorted((r["curve"], *[r[f"k{a}"] for a in "xyz"[:n]]) for r in with_curve(kept, list("xyz"[:n]), bits).collect())
        assert [p[0] for p in path] == list(range(1 << (n * bits)))
        assert all(sum(abs(u - v) for u, v in zip(a[1:], b[1:])) == 1 for a, b in zip(path, path[1:]))


def test_rows_stay_whole_and_even_with_nulls_repeats_and_clashing_names(spark):
    rows = [(i % 90, None if i % 7 == 0 else "src0" if i % 3 else f"s{i}", i % 5 or None, "x") for i in range(101)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int, shard string")
    out = hilbert_shards(df, ["source", "size"], 4, ties=["doc_id"]).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(r[0] for r in rows)
    slots = {s: sorted(r["slot"] for r in out if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert {len(v) for v in slots.values()} == {25, 26}


def test_text_steps_hold_equal_shares_of_rows_by_the_whole_text(spark):
    same = "https://example.org/a/"  # made-up addresses that differ after 22 characters only
    values = [f"{same}{i:03d}é" for i in range(160)] + [f"{same}500"] * 100 + [None] * 9
    df = spark.createDataFrame([(v,) for v in values], "a string").repartition(5)
    plain = sorted(v for v in values if v)
    want = sorted({plain[-(-k * len(plain) // 16) - 1] for k in range(1, 16)} - {plain[-1]})
    assert text_cuts(df, "a", 16) == want and len(want) > 8
    out = hilbert_shards(df, ["a"], 2, bits=4)
    assert out.select("curve").distinct().count() == len(want) + 1


def test_empty_table(spark):
    df = spark.createDataFrame([], "a string, b long")
    assert hilbert_shards(df, ["a", "b"], 3).collect() == []


def test_documents(spark, sf_dir, duck):
    out = shard_documents(spark, sf_dir)
    got = sorted((r["doc_id"], r["size"]) for r in out.collect())
    assert got == duck.sql("SELECT doc_id, octet_length(encode(coalesce(text, ''))) + 8 FROM documents ORDER BY 1").fetchall()
    plan = out._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
