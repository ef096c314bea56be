"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints at most two bits apart differ by at most one bit in one of their
two halves.  The halves' Hamming-code words serve as anchors: every half lies
within one bit of an anchor (the code's covering radius), and the half of a
linked fingerprint within two.  So each distinct fingerprint is sent to all
anchors within two bits of either half, and fingerprints are compared only
where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.components import connected_components
from siteledger.llm.text_bytes import LOWER_ASCII, utf8
from siteledger.llm.workers import ship_package
from siteledger.session import materialize
from siteledger.sources.tables import scan_table

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS, MAX_BITS = 3, 2

_SEED = 42

#: Bits of a half that take part in its anchor: the length of the Hamming code.
_CODE_BITS = 31


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in
                       zip(starts, ends[min(shingle_words, len(words)) - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a very long text
        chunk = hashes[part:part + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(chunk).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def anchors(half: np.ndarray) -> np.ndarray:
    """All Hamming-code words within two bits of each value: one row per value, repeats where there are fewer."""
    position = np.arange(1, _CODE_BITS + 1)
    syndrome = np.zeros(len(half), np.int64)
    for bit in position:
        syndrome ^= np.where(half >> (bit - 1) & 1, bit, 0)
    # The value itself is a code word, or flipping one bit gives one and flipping any
    # of 15 pairs of bits whose positions combine to the syndrome gives the others.
    one = np.where(syndrome > 0, half ^ (1 << np.maximum(syndrome - 1, 0)), half)
    second = position[None, :] ^ syndrome[:, None]
    flip = (1 << (position - 1))[None, :] ^ (1 << np.maximum(second - 1, 0))
    pair = (syndrome[:, None] > 0) & (second > position[None, :])
    return np.concatenate([one[:, None], np.where(pair, half[:, None] ^ flip, one[:, None])], axis=1)


def _meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint with the anchors it is sent to."""
    for batch in batches:
        value = batch["fingerprint"].to_numpy(np.int64)
        for side in (0, 1):
            near = np.sort(anchors(value >> (32 * side) & ((1 << _CODE_BITS) - 1)), axis=1)
            new = np.diff(near, axis=1, prepend=-1) != 0
            row, column = np.nonzero(new)
            yield pd.DataFrame({"anchor": near[row, column] << 1 | side, "fingerprint": value[row]})


def links_at_anchors(anchor: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join fingerprints at the same anchor into the groups that their bit distances make.

    Rows are sorted by anchor.  Each row is compared with those 1, 2, ...
    places further on while any anchor reaches that far; of the pairs found,
    only those that join two groups are returned.
    """
    group = np.arange(len(value))
    found: list[np.ndarray] = []
    alive = np.arange(len(value) - 1)
    step = 1
    while len(alive):
        alive = alive[alive + step < len(value)]
        alive = alive[anchor[alive] == anchor[alive + step]]
        near = alive[np.bitwise_count((value[alive] ^ value[alive + step]).view(np.uint64)) <= max_bits]
        near = near[group[near] != group[near + step]]
        if len(near):
            found.append(np.stack([near, near + step]))
            group = _joined(group, near, near + step)
        step += 1
    pairs = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return value[pairs[0]], value[pairs[1]]


def _joined(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Group labels after joining the groups of each pair; a label is the group's smallest row."""
    while True:
        a, b = group[left], group[right]
        if (a == b).all():
            return group
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _compare(max_bits: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches arrive sorted by anchor; an anchor that a batch cuts is finished with the next."""
        rest = pd.DataFrame({"anchor": np.empty(0, np.int64), "fingerprint": np.empty(0, np.int64)})
        for batch in batches:
            rest = pd.concat([rest, batch], ignore_index=True)
            whole = int(np.searchsorted(rest["anchor"], rest["anchor"].iloc[-1])) if len(rest) else 0
            yield _linked(rest[:whole], max_bits)
            rest = rest[whole:]
        yield _linked(rest, max_bits)
    return compare


def _linked(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    left, right = links_at_anchors(rows["anchor"].to_numpy(np.int64), rows["fingerprint"].to_numpy(np.int64), max_bits)
    return pd.DataFrame({"a": left, "b": right})


def _grouped(docs: DataFrame, key: Column, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``key`` and ``fingerprint`` of every document, with the smallest key of its group as ``first``."""
    if not 0 <= max_bits <= 2:
        raise ValueError("anchors cover distances of 0 to 2 bits")

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    ship_package(docs.sparkSession)
    marked = materialize(docs.select(key.alias("key"), simhash(utf8(text)).alias("fingerprint")), "fingerprints")
    values = marked.groupBy("fingerprint").agg(F.min("key").alias("first"))
    links = (values.select("fingerprint").mapInPandas(_meetings, "anchor long, fingerprint long")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_compare(max_bits), "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = values.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("first"))
    return marked.join(named.select("fingerprint", "component").join(smallest, "component"), "fingerprint").select(
        "key", "fingerprint", "first")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest identifier among the documents that can be
    reached over links of at most ``max_bits`` (0 to 2) bits.  Copies share a
    fingerprint and are linked without being paired.  Texts without words have
    fingerprint zero and are linked like others.  Repeated rows stay; a row with
    a NULL identifier takes the smallest known one of its group, if any.
    """
    return _grouped(docs, F.col(doc_id), text, shingle_words, max_bits).select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with its columns unchanged.

    The one with the smallest identifier stays (a missing one comes first); of
    several rows with that identifier and text, any one.
    """
    key = F.struct(F.col(doc_id), F.xxhash64(text))
    kept = _grouped(docs, key, text, shingle_words, max_bits).filter("key = first").select(
        F.col("key").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(kept, "_key").dropDuplicates(["_key"]).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of a data set."""
    return near_duplicate_groups(scan_table(spark, folder, "documents"))
