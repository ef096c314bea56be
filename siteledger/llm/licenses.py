"""Find licence notices and identifier tags in texts.

One Aho-Corasick automaton finds notice phrases and the words of identifier
tags in a text whose separators are turned into spaces.  The expression after
a tag is read from the original text and evaluated with a shunting-yard parser
for ``AND``, ``OR`` and ``WITH``.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.text_bytes import PLAIN_WORDS, utf8, word_bounds
from siteledger.llm.workers import ship_package
from siteledger.sources.tables import scan_table

#: Phrases that name a licence outright, with its label.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notice phrases: words in a row that a licence's notice is known by.
NOTICES = {
    "academic free license": "afl",
    "affero general public license": "agpl",
    "all rights reserved": "reserved",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by": "cc",
    "cc0": "cc0",
    "common development and distribution license": "cddl",
    "common public license": "cpl",
    "creative commons": "cc",
    "do what the fuck you want to public license": "wtfpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "free documentation license": "gfdl",
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "licensed under the apache license": "apache",
    "microsoft public license": "ms-pl",
    "mozilla public license": "mpl",
    "open software license": "osl",
    "permission is hereby granted free of charge to any person": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "php license": "php",
    "postgresql license": "postgresql",
    "python software foundation license": "psf",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "server side public license": "sspl",
    "sil open font license": "ofl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this software is provided as is without any express or implied warranty": "zlib",
    "universal permissive license": "upl",
    "zlib license": "zlib",
    "zope public license": "zpl",
}

#: First parts of the licence identifiers that tags may use.
FAMILIES = """0bsd afl agpl apache apsl artistic blessing bsd bsl cc cc0 cddl cecill cpl curl ecl efl epl eupl fsfap gfdl gpl hpnd
icu ijg imagemagick ipl isc json lgpl libpng lppl mit mpl ms-pl ms-rl mulanpsl ncsa nist-pd odbl ofl openssl osl php postgresql psf
python qpl ruby sgi-b sissl sleepycat sspl unicode unlicense upl vim w3c wtfpl x11 zend zlib zpl""".split()

#: Words of a tag that an expression of licence identifiers follows.
TAG = "spdx license identifier"

#: How sure a find makes us that the text is under the licence: a tag, a named licence, another notice.
TAG_WEIGHT, NAMED_WEIGHT, NOTICE_WEIGHT = 0.99, 0.9, 0.7

_EXPRESSION = re.compile(rb"[ \t]*:[ \t]*([^\r\n]*)")
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+:-]+|[^\s()A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2}

# What may follow a family: version numbers, and the words that tell its variants apart.
_IDENTIFIER = re.compile(
    f"({'|'.join(map(re.escape, FAMILIES))})"
    r"(-(v?[0-9][0-9.]*|clause|only|or|later|by|sa|nc|nd|patent|clear|attribution|no|nuclear|license|style))*[+]?"
    r"|licenseref-[a-z0-9.-]+")


def parse_expression(text: str) -> list[str] | None:
    """A licence expression in postfix order: what ``and`` and ``or`` join stands before them.

    ``WITH`` ties an exception to its licence (``gpl-2.0 with classpath``) and
    binds closest, then ``AND``, then ``OR``.  The expression ends at the first
    symbol that cannot go on it, such as a word that is no licence identifier;
    None if there is none.  The result is as long as the expression, whatever
    its parentheses.
    """
    out: list[str] = []
    waiting: list[str] = []
    expects_value, symbols = True, iter(map(str.lower, _SYMBOL.findall(text)))
    for symbol in symbols:
        if expects_value and symbol == "(":
            waiting.append(symbol)
        elif expects_value and _IDENTIFIER.fullmatch(symbol):
            out.append(symbol)
            expects_value = False
        elif not expects_value and symbol == "with" and out[-1] not in _BINDS:
            exception = next(symbols, "")
            if not exception[:1].isalnum():
                break
            out[-1] += f" with {exception}"
        elif not expects_value and symbol in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[symbol]:
                out.append(waiting.pop())
            waiting.append(symbol)
            expects_value = True
        elif not expects_value and symbol == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                out.append(operator)
        else:
            break
    if not out:
        return None
    if expects_value:  # an operator without a right side, and parentheses opened behind it
        while waiting.pop() == "(":
            pass
    return out + [operator for operator in reversed(waiting) if operator != "("]


def licences_in(expression: list[str]) -> set[str]:
    """All licences that an expression in postfix order names."""
    return set(expression) - set(_BINDS)


def choices(expression: list[str]) -> list[frozenset[str]]:
    """The sets of licences that an expression lets one choose from; there may be very many."""
    values: list[list[frozenset[str]]] = []
    for symbol in expression:
        if symbol not in _BINDS:
            values.append([frozenset([symbol])])
            continue
        right, left = values.pop(), values.pop()
        both = left + right if symbol == "or" else [a | b for a in left for b in right]
        values.append(list(dict.fromkeys(both)))
    return values[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("notice", NOTICES), ("named", NAMED), ("tag", {TAG: ""})):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, phrase.count(" ") + 1, label))
    found.make_automaton()
    return found


def scan_text(text: bytes) -> tuple:
    """What one text holds: see the fields of :func:`find_licenses`."""
    spaced = text.translate(PLAIN_WORDS)
    words = spaced.split()
    joined = b" " + b" ".join(words) + b" "
    found = list(_automaton().iter(joined.decode("latin-1")))
    if not found:
        return len(words), [], [], [], [], 0.0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    ends = None
    places, named, labels, expressions, doubt = [], set(), set(), [], {}
    for (at, (kind, size, label)), after in zip(found, np.searchsorted(gaps, [at for at, _ in found]).tolist()):
        if kind == "tag":
            ends = word_bounds(spaced)[1] if ends is None else ends
            line = _EXPRESSION.match(text, int(ends[after - 1]))
            expression = line and parse_expression(line[1].decode("utf-8", "replace"))
            if expression:
                expressions.append(" ".join(expression))
                labels |= licences_in(expression)
                doubt["tag"] = 1 - TAG_WEIGHT
            continue
        labels.add(label)
        if kind == "named":
            places.append(after - size)
            named.add(label)
        doubt[label] = min(doubt.get(label, 1), 1 - (NAMED_WEIGHT if kind == "named" else NOTICE_WEIGHT))
    return len(words), sorted(places), sorted(named), sorted(labels), expressions, 1 - float(np.prod([*doubt.values()]))


def find_licenses(docs: DataFrame, text: str = "text", output: str = "licenses") -> DataFrame:
    """Add a struct column with the licences that each text names.

    ``places`` are the word positions (from 0) of phrases that name a licence
    outright, ``named`` their labels, ``labels`` those of all notices and tags,
    ``expressions`` what the tags say, in postfix order, and ``score`` the probability
    that the text is under some licence.  Rows are judged one by one; NULL and
    empty texts name none.  A column called ``output`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, places array<long>, named array<string>, labels array<string>, "
                  "expressions array<string>, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan_text(t) for t in texts],
                            columns=["n_words", "places", "named", "labels", "expressions", "score"])

    return docs.withColumn(output, scan(utf8(text)))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document of a data set."""
    found = F.col("licenses")
    return find_licenses(scan_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", found["n_words"].alias("n_words"), F.size(found["places"]).cast("long").alias("n_base"),
        F.array_min(found["places"]).alias("first_word"), F.array_max(found["places"]).alias("last_word"),
        F.array_join(found["named"], ",").alias("base_labels"), F.array_join(found["labels"], ",").alias("labels"),
        F.array_join(found["expressions"], "; ").alias("expressions"), found["score"].alias("score"))
