"""Remove passages that repeat text of an earlier document, byte for byte.

Every string of 50 bytes is sent to where its anchor belongs: the 16 bytes in
it with the smallest hash.  Equal strings have equal anchors, so they meet
there, and neighbouring strings mostly share one and travel as one fragment.
Where they meet, strings whose anchor stands in one document only are unique.
Of the others each different fragment is put in suffix order once, by
deep-shallow sorting, however many documents hold it.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.text_bytes import utf8
from siteledger.llm.workers import ship_package
from siteledger.session import materialize
from siteledger.sources.tables import scan_table

#: Bytes of a string that must repeat, and of the anchor in it.
SPAN, ANCHOR = 50, 16

#: Bytes to which strings are sorted eight at a time; blind tries order what is still equal then.
SHALLOW = 32

#: Longest stretch of one text whose anchors are looked for at a time, in bytes.
_PART = 4 << 20

#: Text whose fragments are packed together, and text sorted at a time.  Larger packs compress better.
_PACKED, _SORTED = 12 << 20, 4 << 20

_PLACE_BITS = 23
_NONE = np.empty(0, np.int64)


def _eights(text: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Eight bytes from each position on (all positions, or those given) as one big-endian number."""
    if at is not None:
        return np.lib.stride_tricks.sliding_window_view(text, 8)[at].copy().view(">u8").ravel().astype(np.uint64)
    size = len(text) - 7
    out = np.zeros(size, np.uint64)
    for n in range(8):
        out[n::8] = np.frombuffer(text, ">u8", (size - n + 7) // 8, n) if n < size else 0
    return out


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    codes = _eights(text)
    mixed = codes[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ codes[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def _fragments(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor hash of each run of strings that share an anchor."""
    hashes = _anchor_hashes(text)
    width = SPAN - ANCHOR + 1
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first counts
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    place = (least & low).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return first, np.diff(first, append=len(place)), hashes[place[first]]


def string_groups(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the strings of ``SPAN`` bytes at the given positions, and where groups of equal ones begin.

    A multikey sort takes eight bytes as one key and goes on only within
    groups still equal.  Past ``SHALLOW`` bytes each group becomes a blind
    trie: a node skips the bytes all its strings share and branches on the
    first at which they differ.  All groups take each step together.
    """
    order, heads = np.arange(len(at)), np.array([True] + [False] * (len(at) - 1))[:len(at)]

    def split(rows: np.ndarray, keys: np.ndarray) -> None:
        """Sort rows of the order by key within their groups, and part groups where keys change."""
        group = np.cumsum(heads)[rows]
        by = np.lexsort((keys, group))
        order[rows] = order[rows][by]
        keys = keys[by]
        heads[rows[1:]] |= (keys[1:] != keys[:-1]) & (group[1:] == group[:-1])

    def unsettled() -> np.ndarray:
        """Rows whose group has other members."""
        alone = heads & np.append(heads[1:], True)
        return np.flatnonzero(~alone)

    for depth in range(0, SHALLOW, 8):
        rows = unsettled()
        if len(rows):
            split(rows, _eights(text, at[order[rows]] + depth))
    rows = unsettled()
    while len(rows):
        rest = np.lib.stride_tricks.sliding_window_view(text, SPAN - SHALLOW)[at[order[rows]] + SHALLOW]
        begins = np.flatnonzero(heads[rows])
        sizes = np.diff(begins, append=len(rows))
        differs = rest != np.repeat(rest[begins], sizes, axis=0)
        branch = np.where(differs.any(1), differs.argmax(1), SPAN)
        node = np.repeat(np.minimum.reduceat(branch, begins), sizes)
        mixed = np.flatnonzero(node < SPAN)  # groups without a differing byte hold one string many times
        rows, keys = rows[mixed], rest[mixed, node[mixed]]
        if len(rows):
            split(rows, keys)
            alone = heads[rows] & np.append(heads, True)[rows + 1]
            rows = rows[~alone]
    return order, np.flatnonzero(heads)


def _pack(*arrays: np.ndarray | bytes) -> bytes:
    return zstandard.compress(pickle.dumps(arrays, 5), 3)


def _unpack(packed: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(packed))


def _send(buckets: int):
    """Pack the fragments of each part of the text by the bucket of their anchor."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_copy: dict[int, int] = {}
        ids, prints, texts, size = [], [], [], 0
        for batch in batches:
            for row_id, text in zip(batch["id"], batch["text"]):
                whole = xxhash.xxh64_intdigest(text, 42)  # as xxhash64() gives it
                mark = np.array([whole], np.uint64).view(np.int64)[0]
                if len(text) >= SPAN and first_copy.setdefault(whole, row_id) < row_id:
                    # An earlier copy in this task has all of its strings: nothing to look up.
                    yield pd.DataFrame({"bucket": [whole % buckets], "fragments": [None], "id": [row_id],
                                        "print": [mark], "range": [len(text)]})
                    continue
                first_copy[whole] = row_id
                for start in range(0, len(text) - SPAN + 1, _PART):
                    ids.append((row_id, mark, start))
                    texts.append(text[start:start + _PART + SPAN - 1])
                    size += len(texts[-1])
                    if size >= _PACKED:
                        yield _by_bucket(ids, texts, buckets)
                        ids, texts, size = [], [], 0
        if texts:
            yield _by_bucket(ids, texts, buckets)
    return send


def _by_bucket(ids: list, texts: list[bytes], buckets: int) -> pd.DataFrame:
    text = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    found = [(np.full(len(first), n, np.int32), first.astype(np.int32), count.astype(np.uint8), keys) for n, t in enumerate(texts)
             for first, count, keys in [_fragments(np.frombuffer(t, np.uint8))]]
    owner, first, count, keys = (np.concatenate(column) for column in zip(*found))
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    documents = np.array(ids, np.int64).reshape(-1, 3)
    rows = []
    for part in np.split(order, cuts):
        size = count[part].astype(np.int64) + SPAN - 1
        ends = np.cumsum(size)
        source = np.repeat(begins[owner[part]] + first[part] - (ends - size), size) + np.arange(ends[-1])
        held, place = np.unique(owner[part], return_inverse=True)
        rows.append((int(bucket[part[0]]), _pack(documents[held], place.astype(np.uint16 if len(held) < 65536 else np.int32),
                                                first[part], count[part],
                                                text[source].tobytes())))
    out = pd.DataFrame(rows, columns=["bucket", "fragments"])
    return out.assign(id=0, print=0, range=0)


def _meet(batch: pd.DataFrame) -> pd.DataFrame:
    """Ranges of the documents in one bucket that an earlier document holds too."""
    done = batch[batch["fragments"].isna()][["id", "print", "range"]]
    sent = [f for f in batch["fragments"] if f is not None]
    keys, owners = [], []
    for packed in sent:
        documents, place, _, count, raw = _unpack(packed)
        keys.append(_fragment_keys(np.frombuffer(raw, np.uint8), count))
        owners.append(documents[place, 0])
    if not sent:
        return done
    shared = _shared_keys(np.concatenate(keys), np.concatenate(owners))
    numbers: dict[bytes, int] = {}  # every different fragment once, however many documents hold it
    kept = []
    for packed, own in zip(sent, keys):
        documents, place, first, count, raw = _unpack(packed)
        end = np.cumsum(count.astype(np.int64) + SPAN - 1)
        use = np.flatnonzero(_is_in(own, shared))
        begin = end[use] - count[use] - SPAN + 1
        number = [numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(begin.tolist(), end[use].tolist())]
        kept.append((documents[place[use]], first[use].astype(np.int64), np.array(number, np.int64), own[use]))
    documents, first, number, own = (np.concatenate(column) for column in zip(*kept))
    if not len(own):
        return done
    first += documents[:, 2]
    pieces = list(numbers)
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    earliest = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(earliest, number, documents[:, 0])
    key = np.empty(len(pieces), np.uint64)
    key[number] = own
    piece, begin, end = _earlier_elsewhere(pieces, size, key, earliest)
    # A later copy repeats the whole fragment; in the first one only strings count that other fragments hold.
    again = documents[:, 0] > earliest[number]
    copies, firsts = np.flatnonzero(again), np.flatnonzero(~again)
    found = np.searchsorted(piece, number[firsts])
    times = np.searchsorted(piece, number[firsts], "right") - found
    which = np.repeat(found - np.cumsum(times) + times, times) + np.arange(times.sum())
    firsts = np.repeat(firsts, times)
    begin = np.concatenate([first[copies], first[firsts] + begin[which]])
    end = np.concatenate([first[copies] + size[number[copies]], first[firsts] + end[which]])
    return pd.concat([done, _ranges(documents[np.concatenate([copies, firsts])], begin, end)], ignore_index=True)


def _ranges(documents: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """One row per range, with begin and end in one number: no text is longer than 32 bits can say."""
    return pd.DataFrame({"id": documents[:, 0], "print": documents[:, 1], "range": begin << 32 | end})


def _is_in(keys: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which keys are among the given sorted ones."""
    if not len(some):
        return np.zeros(len(keys), bool)
    return some[np.minimum(np.searchsorted(some, keys), len(some) - 1)] == keys


def _fragment_keys(text: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The anchor hash of each fragment: the smallest of those that all of its strings hold."""
    size = count.astype(np.int64) + SPAN - 1
    begin = np.cumsum(size) - size
    hashes = np.append(_anchor_hashes(text), np.zeros(ANCHOR, np.uint64))
    low = np.uint64((1 << _PLACE_BITS) - 1)
    # An anchor that all strings share lies between the last one's start and the first one's end.
    bounds = np.stack([begin + count - 1, begin + SPAN - ANCHOR + 1], axis=1).ravel()
    least = np.minimum.reduceat(hashes & ~low, bounds)[::2]
    return least


def _shared_keys(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Keys that stand in more than one document."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[heads][np.minimum.reduceat(owners, heads) < np.maximum.reduceat(owners, heads)]


def _earlier_elsewhere(pieces: list[bytes], size: np.ndarray, key: np.ndarray,
                       earliest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of different fragments that an earlier document holds in another fragment, by fragment.

    ``earliest`` is the first document with each fragment.  Only fragments with
    the same anchor can share strings, so one that is alone with its anchor is
    left out.
    """
    order = np.argsort(key, kind="stable")
    heads = np.append(True, key[order][1:] != key[order][:-1])
    order = order[~(heads & np.append(heads[1:], True))]
    found, at = [(_NONE, _NONE, _NONE)], 0
    ends, keys = np.cumsum(size[order]), key[order]
    while at < len(order):  # whole anchors at a time, about _SORTED bytes of text
        upto = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SORTED))
        upto = int(np.searchsorted(keys, keys[min(max(upto, at), len(order) - 1)], "right"))
        part = order[at:upto]
        number, begin, end = _later_strings(earliest[part], size[part], [pieces[n] for n in part.tolist()])
        found.append((part[number], begin, end))
        at = upto
    piece, begin, end = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(piece, kind="stable")
    return piece[order], begin[order], end[order]


def _later_strings(earliest: np.ndarray, size: np.ndarray, pieces: list[bytes]) -> tuple:
    """Ranges covered by strings that also stand in a fragment of an earlier document."""
    text = np.frombuffer(b"".join([*pieces, bytes(8)]), np.uint8)
    strings = size - SPAN + 1
    fragment = np.repeat(np.arange(len(size)), strings)
    within = np.arange(len(fragment)) - np.repeat(np.cumsum(strings) - strings, strings)
    order, heads = string_groups(text, (np.cumsum(size) - size)[fragment] + within)
    ids = earliest[fragment]
    least = np.empty(len(ids), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], heads), np.diff(heads, append=len(ids)))
    later = np.flatnonzero(least < ids)
    if not len(later):
        return _NONE, _NONE, _NONE
    breaks = np.flatnonzero((np.diff(later) != 1) | (np.diff(fragment[later]) != 0))
    begins, ends = later[np.append(0, breaks + 1)], later[np.append(breaks, len(later) - 1)]
    return fragment[begins], within[begins], within[ends] + SPAN


def merge_ranges(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal ranges that the given ones cover or touch."""
    if not len(ranges):
        return _NONE, _NONE
    begin, end = ranges >> 32, ranges & 0xFFFFFFFF
    order = np.argsort(begin)
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    apart = np.flatnonzero(begin[1:] > reach[:-1])
    return begin[np.append(0, apart + 1)], reach[np.append(apart, len(reach) - 1)]


def repeated_ranges(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    output: str = "repeats") -> DataFrame:
    """Add a struct column with the byte ranges of each text that repeat an earlier document.

    ``begins`` and ``ends`` are the maximal ranges of the UTF-8 text covered by
    strings of ``SPAN`` bytes that also begin in a document with a smaller
    identifier.  All strings are judged on the texts as given.  Rows with the
    same identifier don't count as earlier than each other; rows without one
    count as the last.  NULL, empty and shorter texts have no ranges.  A column
    called ``output`` is replaced.
    """
    ship_package(docs.sparkSession)
    keyed = (docs.drop(output).withColumn("_id", F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)))
             .withColumn("_print", F.xxhash64(utf8(text))))
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (keyed.select(F.col("_id").alias("id"), utf8(text).alias("text"))
              .mapInPandas(_send(buckets), "bucket long, fragments binary, id long, print long, range long")
              .groupBy("bucket").applyInPandas(_meet, "id long, print long, range long"))

    @F.pandas_udf("begins array<long>, ends array<long>")
    def merge(lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([merge_ranges(ranges) for ranges in lists], columns=["begins", "ends"])

    # Stored, so that the fragments can be let go before the texts are joined.
    by_text = materialize(ranges.groupBy("id", "print").agg(F.collect_list("range").alias("ranges")).select(
        F.col("id").alias("_id"), F.col("print").alias("_print"), merge("ranges").alias(output)), "repeated_ranges")
    return keyed.join(by_text, ["_id", "_print"], "left").drop("_id", "_print")


def without_ranges(text: bytes, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """The text less the given ranges."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)]))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats earlier documents, and a digest of the rest."""
    ship_package(spark)

    @F.pandas_udf("string")
    def digest(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(text if a is None else without_ranges(text, a, b)).hexdigest()
                          for text, a, b in zip(texts, begins, ends)])

    found = repeated_ranges(scan_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate(F.zip_with("repeats.ends", "repeats.begins", lambda b, a: b - a), F.lit(0).cast("long"),
                          lambda total, size: total + size)
    return found.select(
        "doc_id", F.octet_length(utf8("text")).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("repeats.begins"), F.lit(0)).cast("long").alias("n_spans"),
        digest(utf8("text"), "repeats.begins", "repeats.ends").alias("kept_sha256"))
