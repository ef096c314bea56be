"""Builds small tables of documents."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, source string, hash string, n_chars bigint"


def make_docs(spark, texts):
    """Documents numbered from 1; pairs give an identifier of their own."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame([(i, t, "web", "h", len(t or "")) for i, t in rows], SCHEMA)
