"""Score texts for quality with learned subword vectors.

Every word, pair of words and short run of characters has a vector, found by
hashing.  A text is the mean of its vectors, from which a softmax layer tells
the label.  Vectors and layer are learned together by stochastic gradient
descent on labelled texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.workers import share, ship_package
from siteledger.sources.tables import scan_table

#: Labelled documents the model is fitted on, at most.
FIT_DOCUMENTS = 5_000

#: Lengths of the character runs; a word's first and last run include the space beside it.
RUNS = (2, 3, 4)

#: Vectors (as a power of two) and numbers in each, passes over the labelled texts, and the first step size.
BUCKET_BITS, WIDTH, EPOCHS, RATE = 17, 12, 5, 4.0

#: Documents scoring this much are taken as good.
GOOD_FROM = 0.5

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)

#: Characters hashed at a time.
_PART = 1 << 20


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _hash_part(spaced: str) -> np.ndarray:
    """Buckets of the words, runs and pairs in a text that begins and ends with a space and has no two in a row."""
    codes = np.frombuffer(spaced.encode("utf-32-le"), np.uint32)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * _powers(_BASE, len(codes) - 1))])
    back = _powers(_BACK, len(codes))
    space = np.flatnonzero(codes == 0x20)
    begin, end = space[:-1] + 1, space[1:]
    words = (total[end] - total[begin]) * back[begin]
    # Pairs of words hash by their difference, so that any word said twice in a row gives the same bucket.
    found = [words, words[1:] - words[:-1]]
    inner = np.cumsum(codes == 0x20)  # spaces up to and including each place
    for size in RUNS:
        places = len(codes) - size + 1
        runs = (total[size:] - total[:-size]) * back[:places]
        # A run may begin or end with a space, but not reach past it, nor be a word that is counted already.
        found.append(runs[inner[size - 2:size - 2 + places] == inner[:places]])
    hashes = np.concatenate(found)
    hashes ^= hashes >> np.uint64(29)
    return (hashes * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def count_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of a text and how often each occurs.  The end of a line counts as a word."""
    words = (text or "").replace("\n", " \n ").split(" ") + ["\n"]
    spaced = " ".join(filter(None, words))
    if len(spaced) * len(RUNS) < 1 << BUCKET_BITS:  # sorting a few buckets is quicker than going through all
        return np.unique(_hash_part(f" {spaced} "), return_counts=True)
    counts, at = np.zeros(1 << BUCKET_BITS, np.int64), 0
    while at < len(spaced):
        end = spaced.find(" ", at + _PART)
        end = len(spaced) if end < 0 else end
        counts += np.bincount(_hash_part(f" {spaced[at:end].strip(' ')} "), minlength=1 << BUCKET_BITS)
        at = end + 1
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class TextClassifier:
    """A vector for each bucket, and the softmax layer with one row for each of two labels."""

    vectors: np.ndarray
    layer: np.ndarray

    def scorer(self) -> np.ndarray:
        """What one occurrence of each bucket adds to the margin of label 1 over label 0."""
        return self.vectors @ (self.layer[1] - self.layer[0])


def probability(margin: np.ndarray) -> np.ndarray:
    """The softmax of two labels, of which one leads by ``margin``."""
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_classifier(texts: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], epochs: int = EPOCHS,
                   rate: float = RATE, seed: int = 1) -> TextClassifier:
    """Learn from the buckets and counts of labelled texts, one text at a time in random order."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    layer = np.zeros((2, WIDTH), np.float32)
    shares = [(counts / counts.sum()).astype(np.float32) for _, counts in texts]
    steps, step = max(1, epochs * len(texts)), 0
    for _ in range(epochs):
        for n in rng.permutation(len(texts)):
            buckets, share_of = texts[n][0], shares[n]
            own = vectors[buckets]
            mean = share_of @ own
            scores = np.exp(layer @ mean - (layer @ mean).max())
            error = scores / scores.sum()
            error[labels[n]] -= 1
            pace = rate * (1 - step / steps)
            vectors[buckets] = own - np.outer(share_of, pace * (error @ layer))
            layer -= pace * np.outer(error, mean)
            step += 1
    return TextClassifier(vectors, layer)


def fit_quality(labelled: DataFrame, text: str = "text", quality: str = "quality") -> TextClassifier:
    """Fit on labelled rows, all of which are gathered; rows without a label are ignored.

    Without any labelled row every text scores a half.
    """
    ship_package(labelled.sparkSession)

    @F.pandas_udf("buckets array<int>, counts array<int>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_features(t) for t in texts], columns=["buckets", "counts"])

    rows = labelled.filter(F.col(quality).isNotNull()).select(
        F.col(quality).cast("int").alias("label"), features(F.col(text).cast("string")).alias("found")) \
        .select("label", "found.*").toArrow()
    found = zip(rows["buckets"], rows["counts"])
    return fit_classifier([(buckets.values.to_numpy(), counts.values.to_numpy()) for buckets, counts in found],
                          rows["label"].to_pylist())


def score_quality(docs: DataFrame, model: TextClassifier, text: str = "text", output: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good.

    Every row is scored by itself.  NULL and empty texts consist of one line
    end and are scored by that.  A column called ``output`` is replaced.
    """
    shared = share(docs.sparkSession, model.scorer())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = (count_features(t) for t in texts)
        return pd.Series(probability(np.array([counts @ shared.value[buckets] / counts.sum() for buckets, counts in found])))

    return docs.withColumn(output, score(F.col(text).cast("string")))


def _held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: one of three folds by the identifier's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(spark: SparkSession, folder: str, fit_documents: int = FIT_DOCUMENTS) -> TextClassifier:
    """Fit on at most ``fit_documents`` labelled documents outside the held-out fold, chosen by hash."""
    labels = scan_table(spark, folder, "labels").filter(F.col("quality").isNotNull() & ~_held_out("doc_id"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents).select("doc_id", "quality")
    return fit_quality(scan_table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model fitted on the data set's labels."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    found = score_quality(docs, fit_on_labels(spark, folder), output="score")
    return found.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
