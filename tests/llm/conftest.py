"""Texts for the corpus operators, odd ones among them."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

@pytest.fixture(scope="session")
def words():
    rng = random.Random(7)
    letters = "abcdefghijklmnoprstuvw"
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(3000)]
    return lambda n: " ".join(rng.choices(vocabulary, k=n))


@pytest.fixture(scope="session")
def odd_texts(words):
    """NULL, empty, blank, very short, repeated, non-ASCII and very long texts, and an identifier that is NULL."""
    same = words(40)
    return [None, "", " \n\t ", "a", same, same, (5, same), (None, same), (None, None),
            "Zürich – 東京 🙂 über\r\nnaïve\x00café", words(60_000)]
