"""Find toxic passages and score documents for toxicity.

Every word gets the log-odds of standing in a toxic document, from labelled
documents and Dirichlet priors: a word's prior is what its stem shows, a
stem's prior the share of toxic documents.  A toll per word makes ordinary
text score below zero, so the maximal-scoring segments of a text are its
toxic passages; one linear scan finds them all.  Their scores are set against
those that clean text of the same length reaches by chance: the best scores of
clean texts follow an extreme-value law, whose rate other labelled texts give.
The evidence of all significant passages together becomes a probability by a
logistic curve.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.workers import share
from siteledger.sources.tables import scan_table

#: Labelled documents the model is fitted on, at most.
FIT_DOCUMENTS = 100_000

#: How many passages of a clean text may count as toxic by chance, on average.
CHANCE = 0.05

#: Characters in a stem; observations a prior counts for; what each word costs a segment.
STEM_CHARS, PRIOR_WEIGHT, TOLL = 5, 8.0, 0.5

#: Documents scoring this much are taken as toxic.
TOXIC_FROM = 0.3

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class _Weights(dict):
    """A word's log-odds less the toll; words not listed take their stem's."""

    def __missing__(self, word: str) -> float:
        return self.get(word[:STEM_CHARS] + "*", -TOLL)


@dataclass
class ToxicityModel:
    """Word and stem weights, the law of chance scores, and the logistic curve."""

    weights: dict[str, float]
    decay: float
    curve: tuple[float, float] = (0.0, 1.0)
    rate: float = 1.0  # passages that clean text has by chance, per word and at a score of zero
    chance: float = CHANCE

    def __post_init__(self):
        self.weights = _Weights(self.weights)

    def passages(self, words: Sequence[str]) -> list[tuple[int, int, float]]:
        """First word, word after the last, and evidence of every significant passage."""
        chance = math.log(self.rate * (len(words) + 1) / self.chance)
        found = ((a, b, self.decay * s - chance) for a, b, s in self._segments(words))
        return [(a, b, evidence) for a, b, evidence in found if evidence > 0]

    def _segments(self, words: Sequence[str]) -> list[tuple[int, int, float]]:
        return maximal_segments(np.fromiter(map(self.weights.__getitem__, words), np.float64, len(words)))

    def peak(self, words: Sequence[str]) -> float:
        """The best score of a text set against its length, as the extreme-value law takes it."""
        return self.decay * max((s for _, _, s in self._segments(words)), default=0.0) - math.log(len(words) + 1)

    def evidence(self, words: Sequence[str]) -> float:
        """The evidence of all significant passages together."""
        return sum(evidence for _, _, evidence in self.passages(words))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        base, slope = self.curve
        return 1 / (1 + np.exp(-(base + slope * np.log1p(evidence))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as first index, index after the last, and score.

    One pass over the positive scores: each begins a candidate, which absorbs
    earlier ones as long as their start lies lower and their end not higher
    than its own.  A candidate remembers the last one that starts lower than
    itself, so looking back never passes the same candidates twice.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, running total before and after, last lower start
    for at in np.flatnonzero(scores > 0).tolist():
        begin, end, low, high = at, at + 1, total[at], total[at + 1]
        lower = len(kept) - 1
        while True:
            while lower >= 0 and kept[lower][2] >= low:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][3] >= high:
                break
            begin, _, low, _, next_lower = kept[lower]
            del kept[lower:]
            lower = next_lower
        kept.append((begin, end, low, high, lower))
    return [(begin, end, float(high - low)) for begin, end, low, high, _ in kept]


def _words(text: str | Column) -> Column:
    """Lower-case words of a text column."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SEPARATORS), lambda w: w != "")


def _chance_decay(weights: np.ndarray, share: np.ndarray) -> float:
    """The rate at which chance scores thin out: where the mean of exp(rate * score) over clean words is one."""
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (share * np.exp(np.minimum(rate * weights, 700))).sum() + (1 - share.sum()) * math.exp(-rate * TOLL)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return max(low, 1e-3)


def _curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Base and slope of the logistic curve over log evidence, by Newton's method with a small ridge."""
    x = np.stack([np.ones(len(evidence)), np.log1p(evidence)], axis=1)
    at = np.array([-2.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * at)
        at = at + np.clip(step, -2, 2)
    return float(at[0]), float(max(at[1], 1e-3))


def fit_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", chance: float = CHANCE) -> ToxicityModel:
    """Fit the model on labelled documents; rows without a label are ignored.

    Half of the documents give the word weights, the other half the logistic
    curve, so the curve sees words as new documents bring them.  Without toxic
    or without clean rows every document scores zero evidence.
    """
    rows = labelled.filter(F.col(toxic).isNotNull()).select(
        F.col(toxic).cast("int").alias("toxic"), _words(text).alias("words"),
        (F.pmod(F.xxhash64(text), F.lit(2)) == 0).alias("for_curve"))
    learn = rows.filter("not for_curve").select("toxic", "words")
    size = learn.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.sum(F.size("words")).alias("words")).first()
    n, positive, total = size.n, size.toxic or 0, size.words or 0
    if not 0 < positive < n:
        return ToxicityModel({}, 1.0, (-5.0, 1e-3), chance)
    base = positive / n
    seen = learn.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
    words = seen.groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
    stem = F.concat(F.substring("word", 1, STEM_CHARS), F.lit("*"))
    stems = words.groupBy(stem.alias("stem")).agg(F.sum("n").alias("stem_n"), F.sum("k").alias("stem_k"))

    def share(k: Column | str, n: Column | str, prior: Column) -> Column:
        return (F.col(k) + PRIOR_WEIGHT * prior) / (F.col(n) + PRIOR_WEIGHT)

    def weight(p: Column) -> Column:
        return F.log(p / (1 - p)) - math.log(base / (1 - base)) - TOLL

    by_stem = share("stem_k", "stem_n", F.lit(base))
    terms = (words.filter("k > 0").join(stems.filter("stem_k > 0"), stem == F.col("stem"))
             .select(F.col("word").alias("term"), weight(share("k", "n", by_stem)).alias("weight"),
                     (F.col("n") - F.col("k")).alias("clean"))
             .union(stems.select("stem", weight(by_stem), F.col("stem_n") - F.col("stem_k"))))
    top = terms.filter("weight > 0").collect()  # no more than the labelled documents hold
    whole = [r for r in top if not r.term.endswith("*")]
    decay = _chance_decay(np.array([r.weight for r in whole]), np.array([(r.clean + 0.5) / total for r in whole]))
    model = ToxicityModel({r.term: r.weight for r in top}, decay, chance=chance)
    # Best scores of clean texts follow Gumbel's law with a known decay, so one mean gives its rate.
    peaks = _measure(rows.filter("for_curve and toxic = 0"), model, ToxicityModel.peak)
    spread = peaks.agg(F.avg(F.exp(-F.col("measure")))).first()[0]
    model.rate = 1 / spread if spread else 1.0
    marks = _measure(rows.filter("for_curve"), model, ToxicityModel.evidence).toPandas()
    if marks["toxic"].nunique() == 2:
        model.curve = _curve(marks["measure"].to_numpy(float), marks["toxic"].to_numpy(float))
    return model


def _measure(rows: DataFrame, model: ToxicityModel, of: Callable[[ToxicityModel, list[str]], float]) -> DataFrame:
    """Label and some measure of each text."""
    shared = share(rows.sparkSession, model)

    @F.pandas_udf("double")
    def measure(words: pd.Series) -> pd.Series:
        return pd.Series([of(shared.value, w.split()) for w in words], dtype="float64")

    return rows.select("toxic", measure(F.array_join("words", " ")).alias("measure"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add a struct column with the ``score`` (0 to 1) and the toxic passages as word ranges.

    ``firsts`` and ``afters`` give each passage's first word and the one after
    its last, the strongest passage first.  Every row is scored by itself; NULL and empty texts have no
    passages and the lowest score.  A column called ``output`` is replaced.
    """
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("score double, firsts array<int>, afters array<int>")
    def score(words: pd.Series) -> pd.DataFrame:
        found = [sorted(shared.value.passages(w.split()), key=lambda passage: -passage[2]) for w in words]
        evidence = np.array([sum(e for _, _, e in rows) for rows in found], float)
        return pd.DataFrame({"score": shared.value.probability(evidence),
                             "firsts": [[a for a, _, _ in rows] for rows in found],
                             "afters": [[b for _, b, _ in rows] for rows in found]})

    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), _SEPARATORS, " ")
    return docs.withColumn(output, score(spaced))


def _fold(doc_id: str) -> Column:
    """Which of four folds a document belongs to; a NULL identifier belongs to the first."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4, F.lit(0))


def fit_on_labels(spark: SparkSession, folder: str, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit on at most ``fit_documents`` labelled documents outside the held-out fold, chosen by hash."""
    labels = scan_table(spark, folder, "labels").filter(F.col("toxic").isNotNull() & (_fold("doc_id") != 2))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents).select("doc_id", "toxic")
    return fit_toxicity(scan_table(spark, folder, "documents").select("doc_id", "text")
                        .join(F.broadcast(chosen), "doc_id"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with its number of toxic passages."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    found = score_toxicity(docs, fit_on_labels(spark, folder))
    return found.select("doc_id", (_fold("doc_id") == 2).alias("held_out"), "toxicity.score",
                        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                        F.size("toxicity.firsts").alias("n_passages"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that do not score as toxic, with their columns unchanged."""
    found = score_toxicity(docs, fit_on_labels(spark, folder), output="_toxicity")
    return found.filter(F.col("_toxicity.score") < TOXIC_FROM).select(*[F.col(f"`{c}`") for c in docs.columns])
