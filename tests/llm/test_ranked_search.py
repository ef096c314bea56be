"""The best documents for each item against a score worked out for every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from small_documents import make_docs

from siteledger.llm.ranked_search import rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def all_scores(docs, items, best):
    held = [(i, terms_of(t)) for i, t in docs if terms_of(t)]
    words = sum(sum(c.values()) for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    out = []
    for item, asked in items.items():
        scores = []
        for doc_id, terms in held:
            m = 25 + 75 * sum(terms.values()) * len(held) // words
            score = sum(times * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * m)) for t, times in asked.items() if t in terms)
            if score:
                scores.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts(odd_texts):
    """Texts over few words with very uneven frequencies, so that long lists, ties and repeats occur."""
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(400)]
    weights = [1 / (n + 1) for n in range(400)]
    out = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 80))) for _ in range(1500)]
    return odd_texts + out + out[:40]


@pytest.mark.parametrize("block_bytes,pass_bytes,best", [(16 << 20, 1 << 20, 10), (20_000, 300, 3), (1, 1 << 20, 10)])
def test_every_item_gets_its_best_documents(spark, texts, block_bytes, pass_bytes, best):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices(texts[-200:], k=1)[0].split()[:rng.randint(1, 20)])) for n in range(40)]
    rows += [(50, "w0 w0 W0, w1!"), (51, None), (52, "?"), (53, "nowhere"), (54, "w399 w0"), (54, "w399 w0"), (55, "w3"),
             (55, "w4 w3"), (None, "Zürich 東京")]
    asked = {}
    for item, text in set(rows):
        asked[item] = asked.get(item, Counter()) + terms_of(text)
    docs = make_docs(spark, texts).repartition(3)
    got = rank_documents(docs, spark.createDataFrame(rows, "item_id int, text string"), best=best,
                         block_bytes=block_bytes, pass_bytes=pass_bytes)
    assert dict(got.dtypes) == {"item_id": "int", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    wanted = all_scores([(r.doc_id, r.text) for r in docs.collect()], asked, best)
    assert sorted(map(tuple, got.collect()), key=str) == wanted


def test_empty_tables_give_no_rows(spark):
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert rank_documents(make_docs(spark, []), items).count() == 0
    assert rank_documents(make_docs(spark, ["b"]), items.limit(0)).count() == 0
    assert rank_documents(make_docs(spark, [None, "?"]), items).count() == 0
