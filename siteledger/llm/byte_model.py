"""Score documents with a byte-level language model: prediction by partial matching.

The model is a trie of byte contexts of up to five bytes.  A byte is predicted
in the longest context that was seen with it; each longer context adds the
cost of an escape, estimated from how many different bytes followed it, and
takes its own bytes out of the choice below.  Texts end with an end symbol,
so the probabilities of all texts add up to one.

Every string of the training texts counts, however rare.  What a string of six
bytes costs depends on the contexts that end in its fourth and fifth byte and
on a short table of pairs, so the trie is built in parts, one for each group of
such pairs.  Workers hold the costs of the most frequent strings; those of all
others are joined to the texts that hold them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.text_bytes import LOWER_ASCII, utf8
from siteledger.llm.workers import share, ship_package
from siteledger.session import materialize
from siteledger.sources.tables import scan_table

#: Longest string in the trie: five bytes of context and the byte that follows.
DEPTH = 6

#: Frequent strings whose costs are sent to every worker, at most; those of other strings are joined.
FREQUENT_STRINGS = 1 << 21

#: Frequent words whose counts are sent to every worker; those of other words are joined.
FREQUENT_WORDS = 1 << 18

# Bytes that UTF-8 never holds mark what stands before a text and after it.
_BEFORE, _END = b"\xfe", b"\xff"

#: Bytes handled at a time.
_PART = 1 << 20


def strings_of(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For parts of the texts in turn: the string of ``DEPTH`` bytes that ends at each byte, and where texts begin.

    Each text is followed by the end symbol; starts are positions in the part.
    """
    pad = _BEFORE * (DEPTH - 1)
    group: list[bytes] = []
    size = 0
    for number, text in enumerate(texts):
        group.append(pad + text + _END)
        size += len(group[-1])
        if size >= _PART or number == len(texts) - 1:
            stream = np.frombuffer(b"".join(group), np.uint8)
            starts = np.concatenate([[0], np.cumsum([len(g) for g in group])[:-1]])
            yield stream, starts
            group, size = [], 0


def _codes(stream: np.ndarray) -> np.ndarray:
    """The last ``DEPTH`` bytes at every position from ``DEPTH - 1`` on, as one number."""
    size = len(stream) - DEPTH + 1
    code = np.zeros(size, np.int64)
    for n in range(DEPTH):
        code = code << 8 | stream[n:n + size]
    return code


class _Index:
    """Finds the row of a key in a list of distinct keys, by hashing with open addressing."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(4, int(2 * len(keys)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._rows = np.full(1 << bits, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        slot = self._slot(keys)
        while len(left):
            free = self._rows[slot] < 0
            self._rows[slot[free]] = left[free]
            missed = self._rows[slot] != left
            left, slot = left[missed], slot[missed] + 1 & self._mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rows of the keys, -1 where there is none."""
        slot = self._slot(keys)
        rows = self._rows[slot]
        left = np.flatnonzero(rows >= 0)
        left = left[self.keys[rows[left]] != keys[left]]
        while len(left):
            slot[left] = slot[left] + 1 & self._mask
            rows[left] = self._rows[slot[left]]
            left = left[rows[left] >= 0]
            left = left[self.keys[rows[left]] != keys[left]]
        return rows


def _with_starts(depth: int, keys: np.ndarray, counts: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The counted strings and the one that stands before each text: nothing but start marks."""
    if not texts:
        return keys, counts
    return np.append(keys, int.from_bytes(_BEFORE * depth, "big")), np.append(counts, texts)


class ByteModel:
    """Code lengths of bytes from counts of strings.

    ``counts`` gives, for each depth from 1 to ``DEPTH``, the strings as numbers
    and how often each was seen; ``total`` is the number of bytes seen.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], total: int):
        texts = int(counts[0][1][counts[0][0] == _END[0]].sum())
        counts = [_with_starts(depth, *rows, texts) for depth, rows in enumerate(counts, 1)]
        self._found = [_Index(np.ascontiguousarray(keys, np.int64)) for keys, _ in counts]
        counts = [np.asarray(n, np.float64) for _, n in counts]
        # Of every context (the empty one first): how often seen, its different next bytes, their occurrences.
        seen, kinds, kept = [np.array([float(total)])], [], []
        self._context = []  # the context of every string, as a row one depth up
        for depth, index in enumerate(self._found):
            above = self._found[depth - 1].find(index.keys >> 8) if depth else np.zeros(len(index.keys), np.int64)
            above[index.keys & 255 == _BEFORE[0]] = -1  # only ever a context, never a byte to predict
            rows, known = (len(seen[depth]), above >= 0)
            kinds.append(np.bincount(above[known], minlength=rows).astype(float))
            kept.append(np.bincount(above[known], counts[depth][known], minlength=rows))
            self._context.append(above)
            seen[depth] = np.maximum(seen[depth], kept[depth])
            seen.append(counts[depth])
        kinds.append(np.zeros(len(seen[-1])))
        self._log_count = [np.log10(n - 0.5) for n in counts]
        self._first, self._below = [], []  # log of the total and of the escape: entered first, or from one depth below
        for depth in range(DEPTH):
            # Each kind of next byte gives half an occurrence to the escape.
            whole = np.maximum(seen[depth], 1)
            escape = np.maximum(seen[depth] - kept[depth] + kinds[depth] / 2, 1e-9)
            self._first.append((np.log10(whole), np.log10(escape / whole)))
            if depth == DEPTH - 1:
                break
            longer = self._found[depth].keys
            shorter = (self._found[depth - 1].find(longer & (1 << 8 * depth) - 1) if depth
                       else np.zeros(len(longer), np.int64))
            # What the longer context has already offered is out of the choice in the shorter one.
            taken = np.zeros(len(longer))
            strings, above = self._found[depth + 1].keys, self._context[depth + 1]
            same = self._found[depth].find(strings & (1 << 8 * (depth + 1)) - 1)
            known = (above >= 0) & (same >= 0)
            np.add.at(taken, above[known], counts[depth][same[known]])
            new = np.maximum(kinds[depth][shorter] - kinds[depth + 1], 0)
            whole = np.maximum(seen[depth][shorter] - taken, 1e-9)
            escape = np.clip(seen[depth][shorter] - kept[depth][shorter] + new / 2, 1e-9, whole)
            self._below.append((np.log10(whole), np.log10(escape / whole)))
        self._other = -np.log10(max(1.0, 257 - kinds[0][0]))
        top = self._context[-1]
        first = np.append(self._first[-1][0], 0)
        self._direct = np.append(self._log_count[-1] - first[top], 0)
        # A last entry answers for rows that were not found.
        self._kinds = [np.append(n, 0) for n in kinds]
        self._log_count = [np.append(n, 0) for n in self._log_count]
        self._first = [tuple(np.append(n, 0) for n in pair) for pair in self._first]
        self._below = [tuple(np.append(n, 0) for n in pair) for pair in self._below]

    def log10_bytes(self, code: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each string after the ones before it."""
        row = self._found[-1].find(code)
        out = self._direct[row]
        left = np.flatnonzero(row < 0)
        code = code[left]
        cost = np.zeros(len(left))
        longer = np.full(len(left), -1, np.int64)  # row of the context one byte longer, if it was seen
        for depth in range(DEPTH - 1, -1, -1):
            if not len(left):
                return out
            context = (self._found[depth - 1].find(code >> 8 & (1 << 8 * depth) - 1).astype(np.int64) if depth
                       else np.zeros(len(left), np.int64))
            usable = (context >= 0) & (self._kinds[depth][context] > 0)
            whole, escape = self._first[depth][0][context], self._first[depth][1][context]
            if depth < DEPTH - 1:
                entered = longer >= 0
                whole = np.where(entered, self._below[depth][0][longer], whole)
                escape = np.where(entered, self._below[depth][1][longer], escape)
            row = self._found[depth].find(code & (1 << 8 * (depth + 1)) - 1)
            hit = usable & (row >= 0)
            out[left[hit]] = cost[hit] + self._log_count[depth][row[hit]] - whole[hit]
            cost += np.where(usable, escape, 0)
            stay = ~hit
            left, code, cost, longer = left[stay], code[stay], cost[stay], np.where(usable, context, -1)[stay]
        out[left] = cost + self._other
        return out

    def log10_texts(self, texts: Sequence[bytes]) -> np.ndarray:
        """The log10 probability of each text."""
        parts = [np.empty(0)]
        for stream, starts in strings_of(texts):
            score = np.zeros(len(stream))
            for at in range(0, len(stream) - DEPTH + 1, _PART):
                here = stream[at:at + _PART + DEPTH - 1]
                score[at + DEPTH - 1:at + len(here)] = self.log10_bytes(_codes(here))
            score[stream == _BEFORE[0]] = 0
            parts.append(np.add.reduceat(score, starts))
        return np.concatenate(parts)


def _word_keys(words: Sequence[bytes]) -> np.ndarray:
    """64-bit hashes that stand for words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


#: Stands for the end of a text among the words; no word holds a space.
_END_WORD = b" "


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each string and each word stands in a batch of texts."""
    for batch in batches:
        for training, rows in batch.groupby("training"):
            texts = [text.translate(LOWER_ASCII) for text in rows["text"]]
            if training:
                words = Counter({_END_WORD: len(texts)})
                for text in texts:
                    words.update(text.split())
                yield _counted(True, _word_keys(list(words)), np.array(list(words.values())), True)
            kept, counts = np.empty(0, np.int64), np.empty(0, np.int64)
            for stream, _ in strings_of(texts):
                code = _codes(stream)
                new, n = np.unique(code[stream[DEPTH - 1:] != _BEFORE[0]], return_counts=True)
                kept, counts = _add_up(np.concatenate([kept, new]), np.concatenate([counts, n]))
            yield _counted(False, kept, counts, training)


def _counted(is_word: bool, keys: np.ndarray, uses: np.ndarray, training: bool) -> pd.DataFrame:
    return pd.DataFrame({"is_word": is_word, "key": keys, "n": uses if training else 0, "uses": uses})


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    kept, place = np.unique(keys, return_inverse=True)
    return kept, np.bincount(place, counts, minlength=len(kept)).astype(np.int64)


def count_corpus(docs: DataFrame, text: str = "text", training: Column | None = None) -> DataFrame:
    """Counts of the words of the training texts and of the strings of all texts.

    The columns are ``is_word``, ``key``, ``n`` (occurrences in training texts)
    and ``uses`` (in all texts).  Without ``training`` all texts are for training.
    """
    ship_package(docs.sparkSession)
    chosen = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    counts = docs.select(utf8(text).alias("text"), chosen.alias("training")).mapInPandas(
        _count, "is_word boolean, key long, n long, uses long")
    return counts.groupBy("is_word", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _ends(keys: np.ndarray, counts: np.ndarray, depths: Iterable[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each depth, the last bytes of the strings and how often they were seen."""
    return [_add_up(keys & (1 << 8 * depth) - 1, counts) for depth in depths]


def _with_contexts(depth: int, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last ``depth`` bytes of some strings, and as many before their last byte, with how often they were seen.

    A context is seen as often as all that follows it.
    """
    [(ends, seen)] = _ends(keys, counts, [depth])
    if depth == DEPTH:
        return ends, seen
    [(contexts, followed)] = _ends(keys >> 8, counts, [depth])
    new = (contexts & 255 != _BEFORE[0]) & ~np.isin(contexts, ends)
    return np.append(ends, contexts[new]), np.append(seen, followed[new])


def fit_byte_model(counts: DataFrame) -> ByteModel:
    """One model of all strings in a table of :func:`count_corpus`, for texts whose strings fit into memory."""
    strings = counts.filter("not is_word and n > 0").select("key", "n").toArrow()
    keys, n = (strings[name].to_numpy() for name in ("key", "n"))
    return ByteModel(_ends(keys, n, range(1, DEPTH + 1)), int(n.sum()))


def string_costs(counts: DataFrame) -> DataFrame:
    """The log10 probability of the last byte of every counted string: ``key``, ``uses`` and ``log``.

    Strings meet by the two bytes before their last one.  All longer contexts
    of a string end in these, so each group has all it needs but the counts of
    single bytes and of pairs, of which there are 65,536 at most.
    """
    spark = counts.sparkSession
    strings = counts.filter("not is_word")
    pairs = (strings.filter("n > 0").groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair"))
             .agg(F.sum("n").alias("n")).toArrow())
    pairs, seen = pairs["pair"].to_numpy(), pairs["n"].to_numpy()
    shared = share(spark, (_ends(pairs, seen, (1, 2)), int(seen.sum())))

    def cost(rows: pd.DataFrame) -> pd.DataFrame:
        short, total = shared.value
        keys, n = rows["key"].to_numpy(), rows["n"].to_numpy()
        long = [_with_contexts(depth, keys[n > 0], n[n > 0]) for depth in range(3, DEPTH + 1)]
        model = ByteModel(short + long, total)
        return pd.DataFrame({"key": keys, "uses": rows["uses"], "log": model.log10_bytes(keys)})

    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    return (strings.select("key", "n", "uses", (before % groups).alias("group"))
            .groupBy("group").applyInPandas(cost, "key long, uses long, log double"))


def _least_uses(costs: DataFrame, strings: int) -> int:
    """A number of uses that at most so many strings reach."""
    steps = costs.groupBy(F.floor(8 * F.log2("uses")).alias("step")).agg(
        F.count("*").alias("strings"), F.max("uses").alias("most"))
    room = strings
    for row in sorted(steps.collect(), key=lambda row: -row.step):
        if row.strings > room:
            return row.most + 1
        room -= row.strings
    return 0


def _look_up(texts: Sequence[bytes], index: _Index, logs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Of each text, the sum over the strings in the index, and the strings that are not in it."""
    sums, missed = [np.empty(0)], []
    for stream, starts in strings_of(texts):
        score, places, codes = np.zeros(len(stream)), [], []
        for at in range(0, len(stream) - DEPTH + 1, _PART):
            here = stream[at:at + _PART + DEPTH - 1]
            code = _codes(here)
            row = index.find(code)
            score[at + DEPTH - 1:at + len(here)] = logs[row]
            other = np.flatnonzero((row < 0) & (here[DEPTH - 1:] != _BEFORE[0]))
            places.append(other + at + DEPTH - 1)
            codes.append(code[other])
        sums.append(np.add.reduceat(score, starts))
        missed += np.split(np.concatenate(codes), np.searchsorted(np.concatenate(places), starts[1:]))
    return np.concatenate(sums), missed


def score_texts(docs: DataFrame, training: Column, text: str = "text", output: str = "language_model") -> DataFrame:
    """Score every text by a byte model learned from the rows that ``training`` selects.

    Adds a struct column with ``score`` (log10 probability of the text by the
    byte model), and for comparison ``base_score`` of a model of single words
    with ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``train_tokens``, and drops the text.  The end of a text counts as a token.  NULL texts are
    empty.  Repeated rows are learned from and scored each.  A column called
    ``output`` is replaced.
    """
    spark = docs.sparkSession
    counts = materialize(count_corpus(docs, text, training), "corpus_counts")
    costs = materialize(string_costs(counts), "string_costs")
    least = _least_uses(costs, FREQUENT_STRINGS)
    listed = costs.filter(F.col("uses") >= least).select("key", "log").toArrow()
    words = counts.filter("is_word").select("key", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    below = float(np.log10(size.tokens + 0.1 * (size.kinds + 1)))
    shared = share(spark, (_Index(listed["key"].to_numpy()), np.append(listed["log"].to_numpy(), 0),
                           _Index(frequent["key"].to_numpy()), np.log10(frequent["n"].to_numpy() + 0.1) - below))

    @F.pandas_udf("score double, n_tokens long, n_known long, base_score double, rare array<long>, strings array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        index, costs, known, logs = shared.value
        texts = [text.translate(LOWER_ASCII) for text in texts]
        rows = []
        for value, strings, text in zip(*_look_up(texts, index, costs), texts):
            keys = _word_keys([*text.split(), _END_WORD])
            row = known.find(keys)
            hit = row >= 0
            rows.append((value, len(keys), int(hit.sum()), float(logs[row[hit]].sum()), keys[~hit], strings))
        return pd.DataFrame(rows, columns=["score", "n_tokens", "n_known", "base_score", "rare", "strings"])

    marked = materialize(docs.withColumn("_row", F.monotonically_increasing_id())
                         .withColumn("_scored", score(utf8(text))).drop(text, output), "scored_texts")
    scored = F.col("_scored")
    looked_up = (marked.select("_row", F.lit(True).alias("is_word"), F.explode(scored["rare"]).alias("key"))
                 .unionAll(marked.select("_row", F.lit(False), F.explode(scored["strings"]))))
    values = (words.select(F.lit(True).alias("is_word"), "key", (F.log10(F.col("n") + 0.1) - below).alias("log"))
              .unionAll(costs.filter(F.col("uses") < least).select(F.lit(False), "key", "log")))
    is_word = F.col("is_word")
    rare = looked_up.join(values, ["is_word", "key"]).groupBy("_row").agg(
        F.count_if(is_word).alias("_known"), F.sum(F.when(is_word, F.col("log"))).alias("_logs"),
        F.sum(F.when(~is_word, F.col("log"))).alias("_costs"))
    known, logs, costs = F.coalesce("_known", F.lit(0)), F.coalesce("_logs", F.lit(0.0)), F.coalesce("_costs", F.lit(0.0))
    unseen = (F.size(scored["rare"]) - known) * (-1.0 - below)
    return marked.join(rare, "_row", "left").withColumn(output, F.struct(
        (scored["score"] + costs).alias("score"), (scored["base_score"] + logs + unseen).alias("base_score"),
        scored["n_tokens"].alias("n_tokens"), (scored["n_known"] + known).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"))).drop("_row", "_scored", "_known", "_logs", "_costs")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a model learned from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "language_model.*")
