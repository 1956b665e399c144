"""Small hand-built tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts (or (text, lang, source) tuples)."""

    def build(*texts, **extra):
        rows = [(i, *(t if isinstance(t, tuple) else (t, "en", "web"))) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
            "*", "CAST(length(text) AS BIGINT) AS n_chars"
        )

    return build
