"""What the classifier sees of a text, and how well it judges texts it hasn't learned from."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from small_documents import make_docs

from siteledger.llm.quality_classifier import RUNS, count_features, fit_quality, score_quality


def plain_features(text):
    words = (text or "").replace("\n", " \n ").split(" ") + ["\n"]
    words = [w for w in words if w]
    spaced = f" {' '.join(words)} "
    runs = [spaced[i:i + n] for n in RUNS for i in range(len(spaced) - n + 1) if " " not in spaced[i + 1:i + n - 1]]
    # A pair of equal words is one feature, whatever the word.
    pairs = [("pair", a, b) if a != b else "again" for a, b in zip(words, words[1:])]
    return Counter(words + runs + pairs)


def test_features_are_words_pairs_and_runs_of_characters(odd_texts):
    for text in ["a", "ab abc  ab", "so so so\nso", "Zürich 東京 🙂", None, "", *[t for t in odd_texts if isinstance(t, str)][:6]]:
        wanted = plain_features(text)
        buckets, counts = count_features(text)
        assert counts.sum() == wanted.total()
        assert len(wanted) * 0.98 <= len(buckets) <= len(wanted)  # hashing puts few together


def test_short_and_long_texts_are_counted_alike(words):
    line, times = words(100), 200
    once, often = (dict(zip(*count_features(text))) for text in (line, "\n".join([line] * times)))
    more = [count - times * once.get(bucket, 0) for bucket, count in often.items()]
    # Between the lines, each line end makes a pair with the next word.
    assert [m for m in more if m] == [times - 1] and once.keys() <= often.keys()


def test_unseen_texts_are_told_apart(spark, words):
    def texts(first, n):
        return [(first + i, words(60) if i % 3 else " ".join(f"{w}***" for w in words(60).split())) for i in range(n)]

    def with_label(docs):
        return docs.withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int"))

    model = fit_quality(with_label(make_docs(spark, texts(0, 300))))
    found = score_quality(with_label(make_docs(spark, texts(3000, 150))), model).collect()
    assert sum((row.quality_score >= 0.5) == row.quality for row in found) >= 0.98 * len(found)


def test_odd_rows_get_a_score(spark, odd_texts):
    docs = make_docs(spark, odd_texts).withColumn("quality_score", F.lit("old"))
    without_labels = fit_quality(docs.withColumn("quality", F.lit(None).cast("int")))
    assert {row.quality_score for row in score_quality(docs, without_labels).collect()} == {0.5}
    model = fit_quality(docs.withColumn("quality", F.lit(1)))
    rows = score_quality(docs, model).collect()
    assert len(rows) == len(odd_texts) and all(0 <= row.quality_score <= 1 for row in rows)
    assert len({row.quality_score for row in rows if not row.text}) == 1
    assert score_quality(make_docs(spark, []), model).count() == 0
