"""Rearranged texts against a plain cut by lines, and back to the original."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F
from small_documents import make_docs

from siteledger.llm.fill_in_middle import fill_in_middle, restore


def plain_cut(doc_id, text, rearranged, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rearranged:
        return len(lines), "plain", None, None, text
    a, b = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if draws[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_lines_and_can_be_restored(spark, odd_texts):
    rng = random.Random(1)
    texts = odd_texts + ["".join(rng.choices("ab🙂$1\\\r\n\n", k=rng.randint(1, 60))) for _ in range(300)]
    texts += ["a\n<M>b", "<P", "\n" * 50_000, "x" * 200_000 + "\n\n"]
    docs = make_docs(spark, texts).withColumn("draws", F.lit(1)).withColumn("row", F.lit("r")).withColumn("infilling", F.lit(0))
    for share in ((100, 50), (40, 10)):
        found = fill_in_middle(docs, rearranged=share[0], suffix_first=share[1])
        assert sorted(found.columns) == sorted(docs.columns)
        rows = found.withColumn("back", restore(F.col("infilling.text"), F.col("infilling.form"))).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert tuple(row.infilling) == plain_cut(row.doc_id, row.text, *share)
            assert (row.back, row.draws, row.row) == (row.text or "", 1, "r")
        assert {row.infilling.form for row in rows} == {"plain", "psm", "spm"}


def test_an_empty_table_stays_empty(spark):
    assert fill_in_middle(make_docs(spark, [])).count() == 0
