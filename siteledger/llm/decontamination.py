"""Find benchmark questions and answers inside documents.

All word windows of the benchmark items go into one Aho-Corasick automaton.
A document is normalised once and scanned once; every word inside an
occurrence of a window counts as hit, and hits are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.text_bytes import PLAIN_WORDS, char_offsets, utf8, word_bounds
from siteledger.llm.workers import share
from siteledger.session import materialize
from siteledger.sources.tables import scan_table

#: Consecutive words of an item that make an occurrence; shorter items count whole.
WINDOW_WORDS = 10

#: Item text held in one automaton, in bytes.  A larger benchmark is searched in
#: several passes, so that neither a worker nor the driver holds more than this.
PASS_BYTES = 4 << 20

_HITS = ("n_words long, n_hit long, items array<string>, first_words array<int>, after_words array<int>, "
         "starts array<int>, ends array<int>")
_FIELDS = [field.split()[0] for field in _HITS.split(", ")]


def windows(text: bytes, size: int) -> set[bytes]:
    """The item's word windows, each with a space before and after every word."""
    words = text.translate(PLAIN_WORDS).split()
    return {b" " + b" ".join(words[i:i + size]) + b" "
            for i in range(max(1, len(words) - size + 1)) if words}


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, bytes], ...], size: int) -> ahocorasick.Automaton:
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for window in windows(text, size):
            owners.setdefault(window, set()).add(item)
    found = ahocorasick.Automaton()
    for window, ids in owners.items():
        found.add_word(window.decode("latin-1"), (window.count(b" ") - 1, ids))
    if owners:
        found.make_automaton()
    return found


def find_hits(text: bytes, automaton: ahocorasick.Automaton, items: Sequence[str] = (),
              first: Sequence[int] = (), after: Sequence[int] = ()) -> tuple:
    """What one text holds: see the fields of :func:`find_benchmark_text`.

    ``items``, ``first`` and ``after`` are an earlier pass's finds, which the result includes.
    """
    spaced = text.translate(PLAIN_WORDS)
    words = spaced.split()
    joined = b" " + b" ".join(words) + b" "
    found = list(automaton.iter(joined.decode("latin-1"))) if len(automaton) else []
    if not found and not len(first):
        return len(words), 0, [], [], [], [], []
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    end = np.searchsorted(gaps, np.array([at for at, _ in found], np.int64))
    begin = end - np.array([size for _, (size, _) in found], np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.concatenate([begin, np.array(first, np.int64)]), 1)
    np.add.at(change, np.concatenate([end, np.array(after, np.int64)]), -1)
    hit = np.concatenate([[0], np.cumsum(change)[:-1] > 0, [0]]).astype(np.int8)
    first, after = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    starts, ends = word_bounds(spaced)
    return (len(words), int(hit.sum()), sorted(set(items).union(*(ids for _, (_, ids) in found))), first, after,
            char_offsets(text, starts[first]), char_offsets(text, ends[after - 1]))


def _passes(items: DataFrame, item_id: str, text: str, most: int) -> Iterator[tuple[tuple[str, bytes], ...]]:
    """The items in groups of at most ``most`` bytes (or one larger item), fetched one partition at a time."""
    group: list[tuple[str, bytes]] = []
    size = 0
    rows = items.select(F.col(item_id).cast("string").alias("id"), utf8(text).alias("text"))
    for row in rows.filter("id is not null").toLocalIterator():
        if group and size + len(row.text) > most:
            yield tuple(group)
            group, size = [], 0
        group.append((row.id, bytes(row.text)))
        size += len(row.text)
    yield tuple(group)


def _scanner(items: Broadcast, window_words: int):
    @F.pandas_udf(_HITS)
    def scan(*columns: pd.Series) -> pd.DataFrame:
        automaton = _automaton(items.value, window_words)
        return pd.DataFrame([find_hits(text, automaton, *earlier) for text, *earlier in zip(*columns)],
                            columns=_FIELDS)
    return scan


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window_words: int = WINDOW_WORDS,
                        pass_bytes: int = PASS_BYTES, output: str = "benchmark_hits") -> DataFrame:
    """Add one struct column: what each document holds of the benchmark items.

    ``output`` has ``n_words``, ``n_hit`` (words inside an occurrence), ``items``
    (identifiers found, sorted as strings), the hit passages as word ranges
    (``first_words`` to before ``after_words``) and as character offsets of the
    original text (``starts``, ``ends``).

    Every row is judged by itself, so repeated rows get equal results.  NULL
    and empty texts have no words.  Items without an identifier or words are
    left out; items that share an identifier count as one.  A column already
    called ``output`` is replaced, all others are kept.
    """
    out = docs
    for number, group in enumerate(_passes(items, item_id, item_text, pass_bytes)):
        if number:  # one automaton at a time: the earlier pass ends before the next begins
            out = materialize(out, "benchmark_hits")
        earlier = [F.col(output)[k] for k in ("items", "first_words", "after_words")] if number else []
        scan = _scanner(share(docs.sparkSession, group), window_words)
        out = out.withColumn(output, scan(utf8(text), *earlier))
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words and items of the benchmark it holds."""
    found = find_benchmark_text(scan_table(spark, folder, "documents"), scan_table(spark, folder, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
        F.arrays_zip(hits["starts"].alias("start"), hits["ends"].alias("end")).alias("passages"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no passage of the benchmark, with their columns unchanged."""
    found = find_benchmark_text(docs, scan_table(spark, folder, "benchmark"), output="_benchmark_hits")
    return found.filter(F.col("_benchmark_hits.n_hit") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
