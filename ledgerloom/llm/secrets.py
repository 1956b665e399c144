"""Secrets in documents, with multipart credentials linked by position.

Strong spans are reported wherever they stand: values assigned to a password,
secret, token or key; access identifiers; long hexadecimal strings.

Other parts of a credential are too common to report alone: account names,
service endpoints, and strings that merely look random.  They are reported when
complementary parts lie close together.  All parts become intervals widened to
their scope, and an interval join within the document looks for a partner of
another role: a random-looking string needs an identifier or an endpoint, and an
identifier or endpoint needs a secret.  The join key is the document and a stretch
of text; spans of one kind do not overlap, so a stretch holds few of them however
long the document is.

Null texts are empty.  Positions count code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.shared import save
from ledgerloom.llm.texts import map_texts
from ledgerloom.sources.tables import read_table

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_NAME = re.compile(rb"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.IGNORECASE)
_ENDPOINT = re.compile(rb"""\b(?:https?|jdbc:[a-z]+|s3|ftp|postgres(?:ql)?|mysql|mongodb)://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+(?::[0-9]+)?""", re.IGNORECASE)
_RANDOM = re.compile(rb"[A-Za-z0-9+/_-]{20,}={0,2}")

#: Strong kinds in the order in which spans at one position are listed, then weak ones.
KINDS = ("assign", "access", "hex", "name", "endpoint", "random")
STRONG = KINDS[:3]
#: Which role each kind plays in a credential.
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "name": "identifier", "endpoint": "endpoint"}
#: How many characters apart the parts of one credential may lie.
SCOPE = 200


def _looks_random(s: bytes) -> bool:
    """Upper and lower case and digits in turns, unlike words, paths or numbers."""
    kinds = [c for c in re.sub(rb"[^A-Za-z0-9]", b"", s).decode()]
    kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in kinds]
    return len(set(kind)) == 3 and 3 * sum(a != b for a, b in zip(kind, kind[1:])) >= len(kind)


def find_parts(text: bytes) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all strong and weak parts, in bytes."""
    # every assignment holds ':' or '=', so texts without either skip those searches
    if b":" in text or b"=" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                yield "assign", *m.span()
        for m in _NAME.finditer(text):
            yield "name", *m.span()
        for m in _ENDPOINT.finditer(text):
            yield "endpoint", *m.span()
    for m in _ACCESS.finditer(text):
        if len(m[0]) >= 20:
            yield "access", *m.span()
    for m in _HEX.finditer(text):
        yield "hex", *m.span()
    for m in _RANDOM.finditer(text):
        if _looks_random(m[0]):
            yield "random", *m.span()


def _scan(block: pa.RecordBatch, texts: list[bytes | None]) -> dict:
    found = []
    for text in texts:
        parts = sorted(find_parts(text or b""), key=lambda p: p[1])
        if parts and not text.isascii():
            at = chars = 0
            place = {}
            for b in sorted({x for p in parts for x in p[1:]}):
                chars += len(text[at:b].decode())
                at = b
                place[b] = chars
            parts = [(k, place[a], place[b]) for k, a, b in parts]
        found.append([{"kind": KINDS.index(k), "start": a, "end": b} for k, a, b in parts])
    return {"doc_id": block.column("doc_id"), "parts": found}


def _role(kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), kind + 1)


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts ``(row, kind, start, end)`` that have a complementary part in scope."""
    stretch = lambda at: F.floor(at / scope).cast("long")
    strong = F.col("kind") < len(STRONG)
    ends = F.sequence(stretch(F.greatest(F.col("start") - scope, F.lit(0))), stretch(F.col("end") + scope))
    weak = parts.where(~strong).select("*", _role(F.col("kind")).alias("role"), F.explode(ends).alias("stretch")).alias("w")
    other = parts.select(
        "row",
        _role(F.col("kind")).alias("role"),
        "start",
        "end",
        F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end")))).alias("stretch"),
    ).alias("o")
    near = (F.col("o.start") < F.col("w.end") + scope) & (F.col("o.end") > F.col("w.start") - scope)
    apart = (F.col("o.end") <= F.col("w.start")) | (F.col("o.start") >= F.col("w.end"))
    fits = (F.col("w.role") != F.col("o.role")) & ((F.col("w.role") == "secret") | (F.col("o.role") == "secret"))
    same = (F.col("w.row") == F.col("o.row")) & (F.col("w.stretch") == F.col("o.stretch"))
    return weak.join(other, same & near & apart & fits, "left_semi").select("row", "kind", "start", "end").distinct()


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(doc_id, spans): the reported spans ``(start, kind, end)`` of every document in text order."""
    scanned = save(
        map_texts(docs.select("doc_id", "text"), _scan, "doc_id long, parts array<struct<kind: int, start: long, end: long>>").withColumn("row", F.monotonically_increasing_id()),
        "secret_parts",
    )
    parts = scanned.select("row", F.explode("parts").alias("p")).select("row", "p.*")
    linked = link_parts(parts, scope).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    strong = F.transform(F.filter("parts", lambda p: p["kind"] < len(STRONG)), lambda p: F.struct(p["start"], p["kind"], p["end"]))
    none = F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")
    both = F.concat(F.coalesce(strong.cast("array<struct<start: bigint, kind: int, end: bigint>>"), none), F.coalesce("linked", none))
    return scanned.join(linked, "row", "left").select("doc_id", F.array_sort(both).alias("spans"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, a checksum of
    their spans, and all reported spans as ``kind:start:end``."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    strong = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(number, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
