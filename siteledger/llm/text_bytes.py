"""Byte-level word splitting shared by the text operators.

Texts are handled as UTF-8 bytes.  Every byte of a multi-byte character is
0x80 or above, so ASCII rules can be applied byte by byte with a translation
table and all offsets stay those of the original text.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER_ASCII = bytes.maketrans(_UPPER, _LOWER)

#: Lower-cases A-Z, keeps a-z, 0-9 and non-ASCII bytes, and turns the rest into spaces.
PLAIN_WORDS = bytes(
    b if chr(b).isascii() and chr(b).isalnum() or b >= 0x80 else 0x20 for b in LOWER_ASCII)


def utf8(text: str) -> Column:
    """The named text column as UTF-8 bytes, NULL as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def word_bounds(spaced: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte offsets of the words in a text whose separators are all spaces."""
    inside = np.zeros(len(spaced) + 2, np.int8)
    inside[1:-1] = np.frombuffer(spaced, np.uint8) != 0x20
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def char_offsets(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Character offsets of byte offsets that lie on character boundaries."""
    starts = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(starts)])[offsets]
