"""Language identification by nearest centroid.

A text becomes a vector of its three-byte letter sequences, weighted by how few
documents use them (TF-IDF) and scaled to length one.  Each language has several
centroids, found by clustering, because one language holds several kinds of text.
A text gets the language of the centroid with the greatest cosine.  It is marked
as rejected if it lies farther from that centroid than nearly all texts the
centroid was made from.

Document frequencies cover all training documents.  The centroids are fitted on
about ``fit_rows`` training documents of each language.

Texts that are null or have no letter are ``und`` with score 0, and so is every
text if nothing could be learned.  Repeated rows are classified alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.texts import Words, map_texts
from ledgerloom.sources.tables import read_table

SIZE = 2048
UNKNOWN = "und"
#: Texts whose vectors are held at once.
ROWS = 1024
_BYTE = np.arange(256)
_LETTERS = (_BYTE >= 128) | ((_BYTE >= 97) & (_BYTE <= 122))


def _counts(texts: list[bytes | None]) -> np.ndarray:
    """How often each text uses each hashed three-byte sequence of its letters;
    everything between words is one blank."""
    w = Words(texts, lower=True, table=_LETTERS)
    code = np.where(_LETTERS[w.data], w.data, 32).astype(np.uint32)
    h = (code[:-2] * np.uint32(961) + code[1:-1]) * np.uint32(961) + code[2:]
    h = ((h * np.uint32(2654435761)) >> np.uint32(21)).astype(np.int64)
    at = np.flatnonzero(code[1:-1] != 32)
    text = np.searchsorted(w.text_start, at + 1, "right") - 1
    inside = text < len(texts)
    return np.bincount(text[inside] * SIZE + h[at[inside]], minlength=len(texts) * SIZE).reshape(-1, SIZE)


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and any(c.isalpha() for c in text.decode())


@dataclass
class Centroids:
    idf: np.ndarray = field(default_factory=lambda: np.ones(SIZE, np.float32))
    centers: np.ndarray = field(default_factory=lambda: np.zeros((0, SIZE), np.float32))
    languages: list[str] = field(default_factory=list)
    farthest: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def vectors(self, texts: list[bytes | None]) -> np.ndarray:
        v = np.log1p(_counts(texts)).astype(np.float32) * self.idf
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def cluster(v: np.ndarray, k: int, seed: int = 11, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors by cosine, and the cosine that 99 % of each one's members reach."""
    rng = np.random.default_rng(seed)
    centers = v[rng.choice(len(v), min(k, len(v)), replace=False)]
    for _ in range(steps):
        near = np.argmax(v @ centers.T, axis=1)
        used = np.unique(near)
        centers = np.stack([v[near == i].sum(axis=0) for i in used])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    close = v @ centers.T
    near = np.argmax(close, axis=1)
    return centers, np.array([np.quantile(close[near == i, i], 0.01) if (near == i).any() else 1.0 for i in range(len(centers))])


def fit_languages(docs: DataFrame, fit_rows: int = 500, k: int = 4) -> Centroids:
    """Learn from ``(doc_id, text, lang)``; rows without a language are not used."""
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    model = Centroids()

    def frequencies(block, texts):
        total = sum((_counts(texts[i : i + ROWS]) > 0).sum(axis=0) for i in range(0, len(texts), ROWS))
        return {"bin": np.arange(SIZE), "n": total}

    used = map_texts(docs.select("text"), frequencies, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    sizes = {r[0]: r[1] for r in docs.groupBy("lang").count().collect()}  # one row for each language
    if not sizes:
        return model
    df = np.zeros(SIZE)
    df[used["bin"]] = used["n"]
    model.idf = np.log((1 + sum(sizes.values())) / (1 + df)).astype(np.float32) + 0.01

    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1e6
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, fit_rows / n)).otherwise(share)
    vectors = lambda block, texts: {
        "lang": block.column("lang"),
        "v": [v.astype(np.float16).tobytes() for i in range(0, len(texts), ROWS) for v in model.vectors(texts[i : i + ROWS])],
    }
    sample = map_texts(docs.where(part < share), vectors, "lang string, v binary").toPandas()  # about fit_rows for each language
    centers, far = [], []
    for lang, rows in sorted(sample.groupby("lang")):
        c, f = cluster(np.stack([np.frombuffer(v, np.float16) for v in rows["v"]]).astype(np.float32), k)
        centers.append(c)
        far.append(f)
        model.languages += [lang] * len(c)
    if centers:
        model.centers, model.farthest = np.concatenate(centers), np.concatenate(far)
    return model


def classify(docs: DataFrame, model: Centroids) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine) and ``rejected`` to the rows of ``docs``."""

    def nearest(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
        score, at = np.zeros(len(texts)), np.zeros(len(texts), int)
        for i in range(0, len(texts), ROWS) if len(model.centers) else ():
            close = model.vectors(texts[i : i + ROWS]) @ model.centers.T
            at[i : i + ROWS] = np.argmax(close, axis=1)
            score[i : i + ROWS] = np.clip(np.max(close, axis=1), 0, 1)
        known = np.array([bool(len(model.centers)) and _has_letter(t) for t in texts], bool)
        score[~known] = 0
        return {
            "lang_pred": [model.languages[i] if ok else UNKNOWN for i, ok in zip(at, known)],
            "score": score,
            "rejected": ~known | (score < model.farthest[at] if len(model.centers) else True),
        }

    return map_texts(docs.drop("lang_pred", "score", "rejected"), nearest, "lang_pred string, score double, rejected boolean", keep=True)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of
    them (by checksum of the id); the rest is held out."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held.alias("held_out"), "text", "lang")
    model = fit_languages(docs.where("NOT held_out"))
    return classify(docs.select("doc_id", "held_out", "text"), model).drop("text")
