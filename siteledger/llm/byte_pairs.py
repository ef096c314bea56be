"""Byte-level BPE encoding and decoding in linear time.

A sequence of tokens is the BPE encoding of its bytes exactly when every
token is its own encoding and no two neighbours would have merged across
their border.  So a piece is encoded by taking the longest vocabulary match
at each position (found by an Aho-Corasick automaton over Latin-1 text) and
going back to shorter ones where neighbours don't fit; the answer for a pair
of tokens is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.text_bytes import utf8
from siteledger.llm.workers import share
from siteledger.sources.tables import scan_table

#: Cuts a text into contractions, words, numbers, symbols and white space; tokens never cross a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Answers kept in memory per encoder, for pieces and for token pairs; beyond it they are worked out again.
REMEMBERED = 200_000


class _Remembered(dict):
    """Answers of a function, forgotten all at once when there are too many."""

    def __init__(self, answer: Callable):
        super().__init__()
        self._answer = answer

    def __missing__(self, key):
        value = self._answer(key)
        if len(self) >= REMEMBERED:
            self.clear()
        if not isinstance(key, str) or len(key) <= 32:
            self[key] = value
        return value


class BytePairEncoder:
    """Encodes text by the merge ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = regex.compile(pattern)
        self._matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._matches.add_word(token.decode("latin-1"), rank)
        self._matches.make_automaton()
        self._most = max(map(len, ranks))
        self._edges: dict[int, tuple[list, list]] = {}
        self._fits = _Remembered(self._stay_apart)
        self._shorter = _Remembered(self._next_shorter)
        self._known = _Remembered(lambda piece: tuple(self.encode_piece(piece.encode())))

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge forms the token."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                raise ValueError(f"no merges lead to token {token!r}")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, rank: int) -> tuple[list, list]:
        """What stands at the token's left and right end while it is merged.

        Each list runs from the single byte to the whole token, as pairs of the
        part and the rank at which it is merged into the next (infinity for the
        whole token).
        """
        if rank not in self._edges:
            token = self.tokens[rank]
            left, right = ([], []) if len(token) == 1 else (
                [(part, rank if until == math.inf else until) for part, until in self._edge(self.ranks[half])[side]]
                for side, half in enumerate(self._halves(token)))
            self._edges[rank] = ([*left, (token, math.inf)], [*right, (token, math.inf)])
        return self._edges[rank]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens stay apart when their bytes are encoded together."""
        first, second = pair
        ends, begins = self._edge(first)[1], self._edge(second)[0]
        i = j = 0
        while True:
            (left, left_until), (right, right_until) = ends[i], begins[j]
            across = self.ranks.get(left + right, math.inf)
            # Of merges with equal rank the leftmost comes first: the first token's own, then the one across.
            if across < left_until and across <= right_until and across < math.inf:
                return False
            if left_until == right_until == math.inf:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1

    def _next_shorter(self, rank: int) -> int | None:
        """The longest token that the given one begins with, other than itself."""
        token = self.tokens[rank]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _longest(self, text: str) -> int:
        """The longest token that the text begins with."""
        return next(self._matches.iter_long(text))[1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, size = piece.decode("latin-1"), len(piece)
        path: list[int] = []
        dead = set()  # positions from which no way leads on
        at, token = 0, self._longest(text[:self._most])
        while at < size:
            end = at + len(self.tokens[token])
            if end not in dead and (not path or self._fits[path[-1], token]):
                path.append(token)
                at = end
                token = self._longest(text[at:at + self._most]) if at < size else None
                continue
            token = self._shorter[token]
            while token is None:
                dead.add(at)
                token = path.pop()
                at -= len(self.tokens[token])
                token = self._shorter[token]
        return path

    def encode(self, text: str) -> array:
        """Token ids of a text; strings of special tokens are ordinary text."""
        return array("I", list(chain.from_iterable(map(self._known.__getitem__, self._pieces.findall(text)))))

    def decode(self, ids: array) -> bytes:
        """The bytes the token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Merge ranks from a file of lines holding a token in Base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def _encoder(lines: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(lines), pattern)


@lru_cache(maxsize=1)
def _tokens(lines: bytes) -> dict[int, bytes]:
    """The bytes of each token id."""
    return {rank: token for token, rank in read_ranks(lines).items()}


def _rank_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def multilingual_ranks(tokenizers: str | None) -> str:
    """Path of the multilingual rank file in a folder of tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN,
                 output: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array column.

    Each row is encoded by itself; NULL and empty texts get an empty array.  A
    column already called ``output`` is replaced.  ``rank_file`` is read once on
    the driver (about a megabyte) and sent to the workers.
    """
    shared = share(docs.sparkSession, _rank_file(rank_file))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = _encoder(shared.value, pattern)
        return pd.Series([encoder.encode(t) for t in texts])

    return docs.withColumn(output, encode(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(docs: DataFrame, rank_file: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes of each array of token ids as a binary column; NULL ids give no bytes."""
    shared = share(docs.sparkSession, _rank_file(rank_file))

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        tokens = _tokens(shared.value)
        return pd.Series([b"".join(map(tokens.__getitem__, row)) for row in rows])

    return docs.withColumn(output, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def tokenised_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document of a data set: token count and digests of its ids and of the bytes they decode to."""
    shared = share(spark, _rank_file(multilingual_ranks(tokenizers)))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(shared.value, SPLIT_PATTERN)
        rows: Iterator[array] = map(encoder.encode, texts)
        return pd.DataFrame(
            [(len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest())
             for ids in rows], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = scan_table(spark, folder, "documents")
    return docs.select("doc_id", digest(F.coalesce(F.col("text"), F.lit(""))).alias("_d")).select("doc_id", "_d.*")


def tokenise(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The documents with ``token_ids`` in place of their text, and whether these decode to the same text.

    One worker does both, so that only one encoder is in memory per task.  NULL
    and empty texts have no tokens; whether a NULL text is decoded to is NULL.
    """
    shared = share(docs.sparkSession, _rank_file(multilingual_ranks(tokenizers)))

    @F.pandas_udf("token_ids array<int>, decodes boolean")
    def encode(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(shared.value, SPLIT_PATTERN)
        ids = [encoder.encode(text or "") for text in texts]
        return pd.DataFrame({"token_ids": ids, "decodes": [None if text is None else encoder.decode(row) == text.encode()
                                                           for text, row in zip(texts, ids)]})

    kept = [name for name in docs.columns if name not in ("text", "token_ids", "decodes_to_text")]
    rows = docs.select(F.struct(*kept).alias("row"), encode(F.col("text").cast("string")).alias("found"))
    return rows.select(*[F.col("row")[name].alias(name) for name in kept], F.col("found.token_ids").alias("token_ids"),
                       F.col("found.decodes").alias("decodes_to_text"))
