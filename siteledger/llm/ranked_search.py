"""Find the documents that match each of many questions best, by their words.

Documents are searched in blocks.  In a block each question's short posting
lists are summed into accumulators first.  These then act as one more list
beside the long ones, and all are read together in document order: stretches
of documents whose highest possible score can't reach the best found so far
are skipped, and their postings never looked at.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.llm.text_bytes import PLAIN_WORDS, utf8
from siteledger.llm.workers import share
from siteledger.sources.tables import scan_table

#: Documents returned for each question.
BEST = 10

#: Documents in a stretch, and stretches read before the score to beat is set anew.
STRETCH, STEP = 64, 16

#: Text in a block of documents, and text of questions answered in one pass over the documents, in bytes.
BLOCK_BYTES, PASS_BYTES = 16 << 20, 1 << 20

_PART = 1 << 20


@dataclass
class Questions:
    """Questions as numbered terms with their repeats, and what the collection says about the terms."""

    ids: list[str | None]
    terms: list[dict[int, int]]
    vocabulary: dict[bytes, int]
    documents: int = 0
    words: int = 0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def weigh(self, documents: int, words: int, holding: dict[int, int]) -> None:
        """Set the terms' weights by the number of documents that hold them."""
        self.documents, self.words = documents, words
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(term, 0) + 1)))
                                 for term in range(len(self.vocabulary))], np.int64)


def term_numbers(text: bytes, vocabulary: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """Number of words in a text, and the numbers of those that are in the vocabulary."""
    spaced, size, found, at = text.translate(PLAIN_WORDS), 0, [np.zeros(0, np.int64)], 0
    while at < len(spaced):  # part by part, so that a very long text never becomes one list of words
        end = spaced.find(b" ", at + _PART)
        words = spaced[at:end if end >= 0 else None].split()
        numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        found.append(numbers[numbers >= 0])
        size += len(words)
        at = end if end >= 0 else len(spaced)
    return size, np.concatenate(found)


class Block:
    """Posting lists of some documents, ordered by identifier, for the terms of the questions."""

    def __init__(self, ids: list[int], sizes: list[int], found: list[np.ndarray], questions: Questions):
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        self.ids = np.array(ids, np.int64)[order]
        # Whole numbers of any size: the product outgrows 64 bits for long texts in large collections.
        length = np.array([8 * (25 + 75 * sizes[n] * questions.documents // questions.words) for n in order], np.int64)
        keys, times = np.unique(np.concatenate([found[n] * len(ids) + place for place, n in enumerate(order)]),
                                return_counts=True)
        term, self.places = np.divmod(keys, len(ids))
        self.parts = 1_000_000_000 * times // (1000 * times + length[self.places])
        self.begins = np.searchsorted(term, np.arange(len(questions.vocabulary) + 1))
        # Lists with more postings than there are stretches are long: they get their highest part in each stretch.
        stretches = -(-len(ids) // STRETCH)
        self.row = np.full(len(questions.vocabulary), -1)
        long = np.flatnonzero(np.diff(self.begins) > stretches)
        self.row[long] = np.arange(len(long))
        edges = np.arange(stretches + 1) * STRETCH
        self.starts = np.array([self.begins[t] + np.searchsorted(self.places[self.begins[t]:self.begins[t + 1]], edges)
                                for t in long], np.int64).reshape(len(long), stretches + 1)
        self.peaks = np.zeros((len(long), stretches), np.int64)
        held = self.starts[:, 1:] > self.starts[:, :-1]
        if held.any():
            ends = np.stack([self.starts[:, :-1][held], self.starts[:, 1:][held]], axis=1).ravel()
            self.peaks[held] = np.maximum.reduceat(np.append(self.parts, 0), ends)[::2]

    def accumulate(self, terms: list[int], weights: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and summed scores of all documents on the given lists."""
        spans = [slice(self.begins[t], self.begins[t + 1]) for t in terms]
        places = np.concatenate([self.places[s] for s in spans])
        scores = np.concatenate([self.parts[s] * w for s, w in zip(spans, weights)])
        order = np.argsort(places, kind="stable")
        places, scores = places[order], scores[order]
        heads = np.flatnonzero(np.diff(places, prepend=-1))
        return places[heads], np.add.reduceat(scores, heads) if len(heads) else scores

    def search(self, terms: dict[int, int], weights: np.ndarray, best: Best) -> None:
        """Offer every document that may be among the best for a question."""
        here = [t for t in terms if self.begins[t + 1] > self.begins[t] and weights[t]]
        if not here:
            return
        short = [t for t in here if self.row[t] < 0]
        places, sums = self.accumulate(short, [weights[t] * terms[t] for t in short]) if short else (_NONE, _NONE)
        rows = self.row[[t for t in here if self.row[t] >= 0]].astype(np.int64)
        factor = np.array([weights[t] * terms[t] for t in here if self.row[t] >= 0], np.int64)
        within = places // STRETCH
        bound = factor @ self.peaks[rows]
        heads = np.flatnonzero(np.diff(within, prepend=-1))
        if len(heads):
            bound[within[heads]] += np.maximum.reduceat(sums, heads)
        # The best accumulators show what the documents to return reach at least.
        least = np.partition(sums, -best.size)[-best.size] if len(sums) >= best.size else 1
        at = 0
        while True:
            read = at + np.flatnonzero(bound[at:] >= max(least, best.least))[:STEP]
            if not len(read):
                return
            scores = np.zeros((len(read), STRETCH), np.int64)
            slot = np.full(len(bound), -1)
            slot[read] = np.arange(len(read))
            mine = slot[within] >= 0
            scores[slot[within[mine]], places[mine] % STRETCH] = sums[mine]
            begin, count = self.starts[rows][:, read], np.diff(self.starts[rows], axis=1)[:, read]
            size = count.ravel()
            postings = np.repeat(begin.ravel() - np.cumsum(size) + size, size) + np.arange(size.sum())
            stretch, offset = np.divmod(self.places[postings], STRETCH)
            np.add.at(scores, (slot[stretch], offset), self.parts[postings] * np.repeat(factor, count.sum(1)))
            stretch, offset = np.nonzero(scores >= max(least, best.least))
            best.offer(self.ids[read[stretch] * STRETCH + offset], scores[stretch, offset])
            at = int(read[-1]) + 1


_NONE = np.zeros(0, np.int64)


class Best:
    """The best documents found so far for one question: higher scores first, then smaller identifiers."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores, self.least = size, _NONE, _NONE, 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[:self.size]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


def _passes(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[Questions]:
    """The questions in groups of about ``most`` bytes of text, fetched one partition at a time."""
    rows = items.select(F.col(item_id).cast("string").alias("id"), utf8(text).alias("text")).distinct().orderBy("id")
    ids, terms, vocabulary, size = [], [], {}, 0
    for item, same in groupby(rows.toLocalIterator(), key=lambda row: row.id):
        words = Counter(word for row in same for word in row.text.translate(PLAIN_WORDS).split())
        ids.append(item)
        terms.append({vocabulary.setdefault(word, len(vocabulary)): n for word, n in words.items()})
        size += sum(map(len, words))
        if size >= most:
            yield Questions(ids, terms, vocabulary)
            ids, terms, vocabulary, size = [], [], {}, 0
    if ids:
        yield Questions(ids, terms, vocabulary)


def _count(texts: DataFrame, questions: Questions) -> None:
    """Count documents and words of the collection and the documents that hold each term."""
    shared = share(texts.sparkSession, questions)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value.vocabulary
        holding = np.zeros(len(vocabulary) + 2, np.int64)  # the last two: documents and words
        for batch in batches:
            for text in batch["text"]:
                size, found = term_numbers(text, vocabulary)
                holding[np.unique(found)] += 1
                holding[-2:] += (size > 0, size)
        seen = np.flatnonzero(holding)
        yield pd.DataFrame({"term": seen, "n": holding[seen]})

    totals = texts.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row.term: row.n for row in totals.collect()}
    size = len(questions.vocabulary)
    questions.weigh(counts.get(size, 0), counts.get(size + 1, 0), counts)


def _search(texts: DataFrame, questions: Questions, best: int, block_bytes: int) -> DataFrame:
    shared = share(texts.sparkSession, questions)

    def blocks(batches: Iterator[pd.DataFrame], asked: Questions) -> Iterator[Block]:
        ids, sizes, found, held = [], [], [], 0
        for batch in batches:
            for row_id, text in zip(batch["id"], batch["text"]):
                size, terms = term_numbers(text, asked.vocabulary)
                if len(terms):
                    ids.append(row_id)
                    sizes.append(size)
                    found.append(terms)
                    held += len(text)
                if held >= block_bytes:
                    yield Block(ids, sizes, found, asked)
                    ids, sizes, found, held = [], [], [], 0
        if ids:
            yield Block(ids, sizes, found, asked)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        tops = [Best(best) for _ in asked.ids]
        for block in blocks(batches, asked):
            for terms, top in zip(asked.terms, tops):
                block.search(terms, asked.weights, top)
        for item, top in zip(asked.ids, tops):
            yield pd.DataFrame({"item": pd.Series([item] * len(top.ids), dtype=object), "id": top.ids, "score": top.scores})

    return texts.mapInPandas(search, "item string, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", best: int = BEST,
                   pass_bytes: int = PASS_BYTES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` documents for each item: the item's identifier, ``rank`` (from 1), the document's and ``score``.

    Words are compared without regard to the case of A-Z.  Rare words count for
    more, repeats in a document for less each time, and words in long documents
    for less.  Equal scores are ranked by ascending identifier (a whole number);
    a missing identifier comes last.  Documents that share no word with an item
    are never returned, so items without words have no rows.  Equal rows of
    items count once; items that share an identifier are one item with the
    words of all.  Documents that share an identifier are ranked each by itself.
    NULL texts have no words.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(last)).alias("id"), utf8(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item string, id long, score long")
    for questions in _passes(items, item_id, item_text, pass_bytes):
        _count(texts, questions)
        if questions.words:
            found = found.union(_search(texts, questions, best, block_bytes))
    # Every task has at most the best of its own documents left, so few rows of an item meet here.
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= best).select(
        F.col("item").cast(items.schema[item_id].dataType).alias(item_id), "rank",
        F.nullif("id", F.lit(last)).cast(docs.schema[doc_id].dataType).alias(doc_id), "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents nearest in wording to each benchmark item."""
    return rank_documents(scan_table(spark, folder, "documents"), scan_table(spark, folder, "benchmark"))
