"""Keep one of each group of lines that are equal or nearly so, over all documents.

Lines are compared as sets of character shingles.  MinHash signatures put
similar lines into a common band.  Lines in a band are checked against the one
that leads it by their exact Jaccard similarity.  Lines that no leader links to
the others are then checked against all lines of their bands.  The links make
components, of which the first line stays.

Signatures and exact similarities are worked out with numpy in Spark's tasks;
everything else is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.llm.workers import ship_package
from siteledger.operators.components import connected_components
from siteledger.session import materialize
from siteledger.sources.tables import scan_table

#: Characters in a shingle, and the part of their shingles that similar lines share.
SHINGLE_CHARS, SIMILARITY = 5, 0.8

#: Bands of a signature and the values in each: of lines just similar enough, three in 1,000 share no band.
BANDS, BAND_ROWS = 15, 5

#: Of the 64 bits that mark a signature, those in which similar lines differ at most; 6 are usual.
MARKS_APART = 16

#: Orders in which a band's leader is chosen.
LEADERS = 3

#: Turns in which shingles are dealt to the values of a signature before the rest is filled one by one.
_TURNS = 4

_VALUES = BANDS * BAND_ROWS
_OPEN = np.uint64((1 << 64) - 1)
_PART = 1 << 18  # characters hashed together
_SHORT = 2000  # characters; longer lines are hashed alone


def _mix(hashes: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    mixed = (hashes + np.asarray(salt, np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def shingle_hashes(text: str) -> np.ndarray:
    """A hash of the shingle at each character; for a very long text, the different ones in any order."""
    if len(text) > 2 * _PART:
        parts = (text[at:at + _PART + SHINGLE_CHARS - 1] for at in range(0, len(text) - SHINGLE_CHARS + 1, _PART))
        return np.unique(np.concatenate([np.unique(shingle_hashes(part)) for part in parts]))
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = max(0, len(codes) - SHINGLE_CHARS + 1)
    hashes = np.zeros(size, np.uint64)
    for n in range(SHINGLE_CHARS):
        hashes = hashes * np.uint64(0x100000001B3) + codes[n:n + size]
    return _mix(hashes, 0)


def signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bands (one row per line) and marks of lines that have a shingle each.

    Each shingle is hashed once and dealt to one of the values, which keeps the
    smallest.  Values that got none take part in further turns, and what is
    still open then gets the smallest of all shingles in an order of its own.
    However a value comes about, two lines agree in it as often as they share
    shingles.
    """
    found = [shingle_hashes(line) for line in lines] if len(lines) == 1 else _hash_together(lines)
    size = np.array([len(h) for h in found])
    hashes, owner = np.concatenate(found), np.repeat(np.arange(len(lines)), size)
    values = np.full(len(lines) * _VALUES, _OPEN)
    for turn in range(_TURNS):
        short = (values == _OPEN).reshape(-1, _VALUES).any(1)
        if not short.any():
            break
        use = slice(None) if short.all() else short[owner]
        mixed = _mix(hashes[use], turn + 1)
        dealt = np.full(len(values), _OPEN)
        np.minimum.at(dealt, owner[use] * _VALUES + ((mixed >> np.uint64(32)) * np.uint64(_VALUES) >> np.uint64(32)).astype(np.int64), mixed)
        values = np.where(values == _OPEN, dealt, values)
    still = np.flatnonzero(values == _OPEN)
    if len(still):
        line, place = np.divmod(still, _VALUES)
        begin = np.cumsum(size[line]) - size[line]
        each = np.arange(size[line].sum()) + np.repeat((np.cumsum(size) - size)[line] - begin, size[line])
        values[still] = np.minimum.reduceat(_mix(hashes[each], np.repeat(place + _TURNS + 1, size[line])), begin)
    values = values.reshape(-1, BANDS, BAND_ROWS)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
    for n in range(BAND_ROWS):
        bands = _mix(bands * np.uint64(31) + values[:, :, n], n)
    marks = np.zeros(len(lines), np.uint64)
    for value in values.reshape(-1, _VALUES)[:, :64].T:
        marks = marks << np.uint64(1) | value & np.uint64(1)
    return bands.view(np.int64), marks.view(np.int64)


def _hash_together(lines: list[str]) -> list[np.ndarray]:
    """The shingle hashes of each line, worked out over all lines at once."""
    hashes = shingle_hashes("".join(lines))
    ends = np.cumsum([len(line) for line in lines])
    return [hashes[end - len(line):end - SHINGLE_CHARS + 1] for end, line in zip(ends.tolist(), lines)]


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every band of every line that is long enough; a task names a line again only after many others."""
    seen: set[int] = set()
    keys, lines, held = [], [], 0

    def signed() -> pd.DataFrame:
        bands, marks = signatures(lines)
        return pd.DataFrame({"band": bands.ravel(), "hash": np.repeat(np.array(keys, np.uint64).view(np.int64), BANDS),
                             "marks": np.repeat(marks, BANDS)})

    for batch in batches:
        for text in batch["text"]:
            for line in (text or "").split("\n"):
                if len(line) < SHINGLE_CHARS or not line.strip(" \t\x0b\f\r"):
                    continue
                key = xxhash.xxh64_intdigest(line.encode(), 42)  # as xxhash64() gives it
                if key in seen:
                    continue
                seen.add(key)
                if held and held + len(line) > _PART:
                    yield signed()
                    keys, lines, held = [], [], 0
                keys.append(key)
                lines.append(line)
                held += len(line)
            if len(seen) > 4 * _PART:
                seen.clear()
    if lines:
        yield signed()


def _shingle_sets(lines: Iterable[str]) -> dict[str, np.ndarray]:
    """The different shingle hashes of each line, in order; short lines are hashed together."""
    sets: dict[str, np.ndarray] = {}
    group, held = [], 0
    for line in [*dict.fromkeys(lines), None]:
        if group and (line is None or held + len(line) > _PART):
            for member, hashes in zip(group, _hash_together(group)):
                hashes.sort()
                new = np.ones(len(hashes), bool)
                np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
                sets[member] = hashes[new]
            group, held = [], 0
        if line is not None:
            group.append(line)
            held += len(line)
    return sets


def are_similar(a: Sequence[str], b: Sequence[str], similarity: float) -> list[bool]:
    """Whether the lines of each pair share that part of their shingles; all lines have some.

    Most pairs are told apart by counting how many shingles of one line have a
    place in a table that marks those of the other.  That count is never too
    low, so only pairs that reach the number needed are compared exactly.
    """
    sets = _shingle_sets(line for line in (*a, *b) if len(line) < _SHORT)
    table, marked, marks = np.zeros(1 << 16, bool), None, np.zeros(0, np.uint16)
    found = []
    for one, other in zip(a, b):
        x, y = (sets[line] if len(line) < _SHORT else np.unique(shingle_hashes(line)) for line in (one, other))
        least = similarity / (1 + similarity) * (len(x) + len(y)) - 1e-6
        if min(len(x), len(y)) < least:
            found.append(False)
            continue
        if marked != other:
            table[marks] = False
            marked, marks = other, y.astype(np.uint16)
            table[marks] = True
        if np.count_nonzero(table[x.astype(np.uint16)]) < least:
            found.append(False)
            continue
        merged = np.concatenate((x, y))
        merged.sort()
        both = np.count_nonzero(merged[1:] == merged[:-1])
        found.append(both / (len(merged) - both) >= similarity)
    return found


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every line that isn't blank, with its document, number and hash."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("print"),
                       F.posexplode(F.split(text, "\n")).alias("line_no", "line")) \
        .filter(F.col("line").rlike(r"\S")).withColumn("hash", F.xxhash64("line"))


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``hash`` and ``first``) whose lines are similar; ``texts`` has each line once, by its hash."""
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(are_similar(a.tolist(), b.tolist(), similarity), dtype="bool")

    pairs = materialize(pairs.distinct(), "line_pairs")
    with_texts = pairs.join(texts.toDF("hash", "a"), "hash").join(texts.toDF("first", "b"), "first")
    return materialize(with_texts.filter(similar("a", "b")).select("hash", "first"), "line_links")


def _groups(docs: DataFrame, text: str, lines: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``root``, the smallest hash of its group, for every line that joins a group but its root."""
    def alike(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MARKS_APART

    members = docs.select(F.col(text).cast("string").alias("text")).mapInPandas(_sign, "band long, hash long, marks long")
    # One shuffle brings a band together; most lines are alone in theirs and go no further.  Which line of a
    # band leads it differs by band, so that lines unlike one leader meet others.
    in_band = Window.partitionBy("band").orderBy(F.xxhash64("hash", F.pmod("band", F.lit(LEADERS))), "hash")
    compared = materialize(members.select(
        "*", F.first("hash").over(in_band).alias("first"), F.first("marks").over(in_band).alias("first_marks"),
        F.lag("hash").over(in_band).alias("before")).filter("hash <> first and hash <> before").drop("before"), "line_bands")
    named = compared.select("hash").union(compared.select("first")).distinct()
    texts = materialize(lines.select("hash", "line").join(named, "hash", "left_semi").dropDuplicates(["hash"]),
                        "candidate_lines")
    to_first = connected_components(_similar(
        compared.filter(alike("marks", "first_marks")).select("hash", "first"), texts, similarity), "hash", "first")

    def with_group(rows: DataFrame, line: str, group: str) -> DataFrame:
        return rows.join(to_first.toDF(line, group), line, "left").withColumn(group, F.coalesce(group, line))

    # Lines that no leader links to their band's main group may be like any other line of the band.
    grouped = materialize(with_group(with_group(compared, "hash", "group"), "first", "main").select(
        "band", "hash", "marks", "group", (F.col("group") != F.col("main")).alias("apart")), "line_bands")
    others = grouped.toDF("band", "other", "other_marks", "other_group", "other_apart")
    pairs = grouped.filter("apart").join(others, "band").filter(
        (F.col("group") != F.col("other_group")) & (~F.col("other_apart") | (F.col("hash") > F.col("other"))) & alike("marks", "other_marks"))
    among_others = _similar(pairs.select(F.greatest("hash", "other").alias("hash"), F.least("hash", "other").alias("first")),
                            texts, similarity)
    return connected_components(to_first.toDF("hash", "first").union(among_others), "hash", "first")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """The lines to drop, as ``doc_id``, ``print`` (hash of the text) and ``line_no`` (from 0).

    Lines end at line feeds.  Of each component of similar lines the one in the
    document with the smallest identifier stays, and there the first; a missing
    identifier comes before others.  Blank lines are never dropped.  Lines
    shorter than a shingle are similar only to equal ones.  Rows equal in
    identifier and text are one document and lose the same lines.
    """
    ship_package(docs.sparkSession)
    lines = _lines(docs, doc_id, text)
    roots = _groups(docs, text, lines, similarity).withColumnRenamed("node", "hash")
    places = lines.select("doc_id", "print", "line_no", "hash").distinct()
    places = places.join(roots, "hash", "left").withColumn("hash", F.coalesce("root", "hash"))
    places = materialize(places.select("doc_id", "print", "line_no", "hash"), "line_groups")
    place = F.struct("doc_id", "print", "line_no")
    kept = places.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    return places.join(kept, "hash").filter(place != F.col("kept")).select("doc_id", "print", "line_no")


def _by_document(dropped: DataFrame) -> DataFrame:
    return dropped.groupBy("doc_id", "print").agg(F.sort_array(F.collect_list("line_no")).alias("dropped"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document that loses any, the numbers of the lines that repeat or resemble an earlier one."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    return _by_document(repeated_lines(docs)).select(
        "doc_id", F.size("dropped").cast("long").alias("n_dropped"), F.col("dropped").alias("dropped_lines"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        length: str | None = "n_chars") -> DataFrame:
    """The documents without their repeated lines; ``length`` names a column that holds the text's length, if any.

    All rows and columns stay; a document of which no line is left has an empty
    text, and NULL texts stay NULL.
    """
    dropped = _by_document(repeated_lines(docs, doc_id, text))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"), F.xxhash64(text).alias("row_print"),
                       F.split(text, "\n").alias("lines"))
    joined = rows.join(dropped, F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_print") == F.col("print")), "left")
    kept = F.array_join(F.filter("lines", lambda line, n: ~F.array_contains("dropped", n)), "\n")
    changed = {text: F.when(F.col("dropped").isNull(), F.col("row")[text]).otherwise(kept)}
    if length in docs.columns:
        changed[length] = F.length(changed[text]).cast(docs.schema[length].dataType)
    return joined.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])
