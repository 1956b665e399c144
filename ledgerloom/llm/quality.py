"""Quality rules whose cutoffs keep the loss of good documents below a limit.

Each document gets two scores.  ``junk`` says how far its worst surface signal
(symbols, repeated words, repeated lines, capitals, words without letters)
exceeds what good documents show.  ``toxic`` adds up the weights of words and
word beginnings that labelled toxic documents use far more often.  A rule
rejects the documents of a language whose score reaches a cutoff.

The cutoffs are risk-controlled.  For every rule and language, cutoffs are
tested from the most lenient to the strictest on labelled documents that played
no part in learning the scores.  A cutoff passes while the exact binomial bound
on the share of good documents it rejects stays below ``limit``; the first
failure ends the sequence, so testing many cutoffs costs no confidence, and the
confidence is divided over all rules and languages.  With probability
``confidence`` every rule then holds its limit in every language.  Among the
cutoffs that passed, the one that best separates bad from good is used.  A
language with too few labelled documents to prove anything gets no cutoff.

Null texts have no words and so fail the base rule.  Null languages form a
stratum of their own.  Labels that are null or belong to no document are not
used.  Repeated rows are judged alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shared import save, shield
from ledgerloom.llm.texts import ALNUM, SMALL_BLOCK_BYTES, Words, grams, hash_spans, map_texts, mix, repeated, sums, within
from ledgerloom.sources.tables import read_table

SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_bare long, toxic double"
RATES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "bare": ("n_bare", "n_words"),
}
RULES = ("junk", "toxic")
#: Scores are compared on this many steps, eight for each doubling.
STEPS = 96
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_STEM = 5


@dataclass
class QualityModel:
    """Learned weights of word hashes, scales of the signals, and cutoffs."""

    lexicon: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scales: dict[str, float] = field(default_factory=dict)
    cutoffs: dict[tuple[str, str], int] = field(default_factory=dict)


def _features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of all lower-case words and word beginnings."""
    w = Words(texts, lower=True, table=ALNUM)
    stem = np.flatnonzero(w.end - w.start > _STEM)
    of = w.text_of()
    return (
        np.concatenate([of, of[stem]]),
        np.concatenate([w.hashes(), hash_spans(w.data, w.start[stem], w.start[stem] + _STEM)]),
    )


def _toxicity(texts: list[bytes | None], lexicon: np.ndarray, weights: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    out = np.zeros(len(texts))
    if not len(lexicon):
        return out
    of, h = _features(texts)
    near = np.flatnonzero(sieve[(h & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(lexicon, h[near]), len(lexicon) - 1)
    hit = lexicon[at] == h[near]
    pairs = np.unique(np.stack([of[near][hit], at[hit]]), axis=1)
    np.add.at(out, pairs[0], weights[pairs[1]])
    return out


def surface(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """Counts over white-space words, three-word windows and lines of whole texts."""
    w = Words(texts)
    n = len(texts)
    inside = np.zeros(len(w.data) + 1, np.int8)
    inside[w.start] += 1
    inside[w.end] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    byte_sum = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.minimum(w.text_start, len(w.data))])
    alnum = np.concatenate([[0], np.cumsum(ALNUM[w.data] | _CAPITALS[w.data])])

    starts = within(w.first, 3)
    of = w.text_of()
    salt = mix(np.arange(n, dtype=np.uint64))
    again = starts[repeated(grams(w.hashes(), 3)[starts] ^ salt[of[starts]])]
    covered = np.zeros(len(w.start), bool)
    for j in range(3):
        covered[again + j] = True

    breaks = np.flatnonzero(w.data[: w.text_start[-1] - 1] == 10) if n else np.zeros(0, np.int64)
    begin, end = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [max(0, w.text_start[-1] - 1)]])
    full = np.searchsorted(w.start, begin) < np.searchsorted(w.start, end)
    begin, end = begin[full], end[full]
    line_of = np.searchsorted(w.text_start, begin, "right") - 1
    lines = np.bincount(line_of, minlength=n)
    distinct = np.unique(np.stack([line_of.astype(np.uint64), hash_spans(w.data, begin, end)]), axis=1)[0]
    return {
        "n_words": w.count,
        "word_chars": byte_sum(inside & ((w.data & 0xC0) != 0x80)),
        "n_symbols": byte_sum(_SYMBOLS[w.data]),
        "n_dup_lines": lines - np.bincount(distinct.astype(np.int64), minlength=n),
        "n_repeat_words": sums(covered, w.first),
        "n_lines": lines,
        "n_capitals": byte_sum(_CAPITALS[w.data]),
        "n_bare": sums(alnum[w.end] == alnum[w.start], w.first),
    }


def with_signals(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the surface counts and the toxicity score, replacing columns of those names."""
    lexicon, weights = model.lexicon, model.weights
    sieve = np.zeros(1 << 16, bool)
    sieve[(lexicon & np.uint64(0xFFFF)).astype(np.int64)] = True
    names = {f.split()[0] for f in SIGNALS.split(", ")}
    return map_texts(
        docs.drop(*names),
        lambda block, texts: surface(texts) | {"toxic": _toxicity(texts, lexicon, weights, sieve)},
        SIGNALS,
        keep=True,
        block_bytes=SMALL_BLOCK_BYTES,
    )


def _rate(name: str) -> Column:
    part, whole = RATES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _step(rule: str, model: QualityModel) -> Column:
    score = F.greatest(*[_rate(n) / F.lit(s) for n, s in model.scales.items()]) if rule == "junk" else F.col("toxic")
    return F.least(F.floor(F.log2(1 + score) * 8), F.lit(STEPS - 1)).cast("int")


def _stratum(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def learn_lexicon(docs: DataFrame, sample: DataFrame, min_share: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights of features that toxic documents use significantly more.

    A feature must occur in at least ``min_share`` of the sample's toxic
    documents, so the lexicon has at most (features of a mean document) /
    ``min_share`` entries however large the corpus is.
    """

    def count(block, texts):
        of, h = _features(texts)
        toxic = block.column("_bad").to_numpy(zero_copy_only=False).astype(bool)[of]
        pairs = np.unique(np.stack([h, (of.astype(np.uint64) << np.uint64(1)) | toxic.astype(np.uint64)]), axis=1)
        h, first = np.unique(pairs[0], return_index=True)
        cut = np.append(first, pairs.shape[1])
        bad = sums((pairs[1] & np.uint64(1)).astype(np.int64), cut)
        return {"h": h.view(np.int64), "bad": bad, "good": np.diff(cut) - bad}

    totals = sample.agg(F.sum("_bad"), F.sum(1 - F.col("_bad"))).first()
    n_bad, n_good = totals[0] or 0, totals[1] or 0
    if not n_bad or not n_good:
        return np.zeros(0, np.uint64), np.zeros(0)
    labelled = docs.join(F.broadcast(sample), "doc_id").select("text", "_bad")
    counts = map_texts(labelled, count, "h long, bad long, good long").groupBy("h").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    share = n_bad / (n_bad + n_good)
    both = F.col("bad") + F.col("good")
    surprise = 2 * (
        F.col("bad") * F.log(F.col("bad") / (both * share))
        + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - share)))).otherwise(0)
    )
    weight = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((F.col("good") + 0.5) / (n_good + 1))
    found = (
        counts.where((F.col("bad") >= max(3, min_share * n_bad)) & (weight > 2))
        .where(surprise > 25)
        .select("h", weight.alias("w"))
        .toPandas()
        .sort_values("h", key=lambda s: s.to_numpy().view(np.uint64))
    )
    return found["h"].to_numpy(np.int64).view(np.uint64), found["w"].to_numpy(float)


def risk_is_limited(rejected: int, n: int, limit: float, doubt: float) -> bool:
    """Whether the exact binomial upper bound on the rejection rate, at
    confidence ``1 - doubt``, lies at or below ``limit``."""
    if rejected >= n * limit:
        return False
    log = lambda k: (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(limit) + (n - k) * math.log1p(-limit)
    )
    return math.fsum(math.exp(log(k)) for k in range(rejected + 1)) <= doubt


def choose_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, doubt: float) -> int | None:
    """The best cutoff among those proven safe; ``good`` and ``bad`` count the
    labelled documents at each score step."""
    n, n_bad, best = int(good.sum()), max(1, int(bad.sum())), None
    for cut in range(len(good) - 1, 0, -1):
        lost = int(good[cut:].sum())
        if not risk_is_limited(lost, n, limit, doubt):
            break
        gain = bad[cut:].sum() / n_bad - lost / (n * limit)
        if gain > 0 and (best is None or gain > best[0]):
            best = (gain, cut)
    return best and best[1]


def fit_quality(
    docs: DataFrame, labels: DataFrame, limit: float = 0.01, confidence: float = 0.95, fit_rows: int = 8000, stratum: str = "lang"
) -> QualityModel:
    """Learn the scores on at most ``fit_rows`` labelled documents and the
    cutoffs on all labelled documents of the other half."""
    side = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("_quality"), F.max("toxic").alias("_toxic")
    )
    fit = labels.where(side == 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    fit = docs.sparkSession.createDataFrame(fit.toPandas().astype("int64"), "doc_id long, _quality long, _toxic long")
    model = QualityModel()
    model.lexicon, model.weights = learn_lexicon(docs, fit.select("doc_id", F.col("_toxic").alias("_bad")))

    narrow = docs.select("doc_id", _stratum(stratum).alias("_stratum"), "text")
    scored = with_signals(narrow, model).drop("text").join(labels, "doc_id")
    good = (F.col("_quality") == 1) & (F.col("_toxic") == 0)
    scored = scored.withColumns({f"_r_{n}": _rate(n) for n in RATES}).withColumn("_side", side)
    scored = save(scored, "quality_signals")
    usual = scored.where(good & (F.col("_side") == 0)).agg(
        *[F.percentile_approx(f"_r_{n}", 0.99, 10_000).alias(n) for n in RATES]
    ).first()
    model.scales = {n: max(0.02, usual[n] or 0) for n in RATES}

    held = scored.where(F.col("_side") == 1)
    least = math.log(1 / (1 - confidence)) / limit
    tallies: dict[tuple[str, str], np.ndarray] = {}
    strata = held.groupBy("_stratum").agg(F.count_if(good).alias("n")).where(F.col("n") >= least).select("_stratum")
    for rule in RULES:
        bad = (F.col("_quality") == 0) if rule == "junk" else (F.col("_toxic") == 1)
        rows = (
            held.join(strata, "_stratum")
            .groupBy("_stratum", _step(rule, model).alias("step"))
            .agg(F.count_if(good).alias("good"), F.count_if(bad).alias("bad"))
        )
        for r in rows.collect():  # languages with enough labels times score steps
            tallies.setdefault((rule, r["_stratum"]), np.zeros((2, STEPS), np.int64))[:, r["step"]] = r["good"], r["bad"]
    for key, (kept, lost) in tallies.items():
        cut = choose_cutoff(kept, lost, limit, (1 - confidence) / len(tallies))
        if cut:
            model.cutoffs[key] = cut
    return model


def judge(docs: DataFrame, model: QualityModel, stratum: str = "lang") -> DataFrame:
    """Add signals, ``base_failed``, ``failed_rules`` and ``kept`` to the rows of ``docs``."""
    out = with_signals(docs.drop("base_failed", "failed_rules", "kept"), model)
    failed = []
    for rule in RULES:
        cuts = [(s, c) for (r, s), c in sorted(model.cutoffs.items()) if r == rule]
        over = [(_stratum(stratum) == s) & (_step(rule, model) >= c) for s, c in cuts]
        failed.append(F.when(_any(over), F.lit(rule)))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*failed))}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: word, symbol and repetition counts, the base rule
    and the learned rules' verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return judge(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass all quality rules, with their columns unchanged."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    plain, original = shield(docs, "doc_id", "text", "lang")
    return judge(plain, model).where("kept").select(*original)
