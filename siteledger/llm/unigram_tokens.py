"""Count a text's tokens under a unigram vocabulary, without building them.

An Aho-Corasick automaton lists every vocabulary piece in a word and the spaces
before it.  Dynamic programming over the characters then keeps only the best
score and its number of pieces.  Where no piece goes on from a word into the
space after it, each word is settled by itself, with all spaces before it, and
remembered; under other vocabularies a text is settled as a whole.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.workers import share
from siteledger.sources.tables import scan_table

#: Stands for a space at the start of a word.
SPACE = "▁"

_SPACES_AND_WORD = re.compile(" +[^ ]*")

#: How much worse an unknown character scores than the worst piece.
UNKNOWN_PENALTY = 10.0

#: Words whose count a worker keeps; beyond it they are counted again.
REMEMBERED = 400_000


class PieceCounter(dict):
    """Number of tokens of each word, worked out when first asked for.

    A word follows one space; further spaces before it are part of the key.

    Of equally good ways to a character, the one whose last piece begins first
    wins.  Unknown characters in a row make one token, or one per UTF-8 byte if
    the vocabulary has all byte pieces (``<0x00>`` to ``<0xFF>``).
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        byte_pieces = {f"<0x{b:02X}>" for b in range(256)}
        self._bytes = byte_pieces <= scores.keys()
        if self._bytes:  # they stand for bytes; a text that spells one out has other pieces
            scores = {piece: score for piece, score in scores.items() if piece not in byte_pieces}
        self._letters = {piece for piece in scores if len(piece) == 1}
        self._words_apart = SPACE in scores and not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores)
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            if piece:
                self._pieces.add_word(piece, (len(piece), score))
        if len(self._pieces):
            self._pieces.make_automaton()

    def __missing__(self, word: str) -> int:
        count = self._count(SPACE + word.replace(" ", SPACE))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 32:
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        matches = self._pieces.iter(word) if len(self._pieces) else ()  # at each end, longest first
        if not self._letters.issuperset(word):
            unknown = [(at, (1, None)) for at, char in enumerate(word) if char not in self._letters]
            matches = sorted([*matches, *unknown], key=lambda match: (match[0], -match[1][0]))
        best, tokens = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        last, after_unknown = -1, set()
        for end, (size, score) in matches:
            start, here = end + 1 - size, end + 1
            total = best[start] + (self._unknown if score is None else score)
            if end == last and total <= best[here]:
                continue
            last, best[here] = end, total
            tokens[here] = tokens[start] + 1
            if score is None:
                after_unknown.add(here)
                if self._bytes:
                    tokens[here] += len(word[end].encode("utf-8", "surrogatepass")) - 1
                elif start in after_unknown:
                    tokens[here] -= 1
        return tokens[-1]

    def count(self, text: str) -> int:
        """Tokens of a text, which begins with a space mark in any case; the empty text has none."""
        if not text:
            return 0
        text = " " + text.removeprefix(" ")
        if not self._words_apart:
            return self._count(text.replace(" ", SPACE))
        words = [part[1:] for part in _SPACES_AND_WORD.findall(text)] if "  " in text else text[1:].split(" ")
        return sum(map(self.__getitem__, words))


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model, without its control pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not model.is_control(i) and not model.is_unknown(i)}


@lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(dict(pieces))


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text",
                 output: str = "n_tokens") -> DataFrame:
    """Add each text's number of tokens; NULL and empty texts have none.

    Each row is counted by itself.  A column called ``output`` is replaced.
    """
    shared = share(docs.sparkSession, tuple(vocabulary.items()))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(shared.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(output, count(F.coalesce(F.col(text), F.lit(""))))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Characters and tokens of every document of a data set.

    The vocabulary is that of ``piece_bpe_32k.model`` in a folder of tokenizers,
    by default the one ``TOKENIZER_DIR`` names.  That model was made by merging
    pairs, and its scores are the ranks of the merges: the counts are those of
    the pieces with the best sum of ranks, not of the model's own encoding.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), "n_tokens")
