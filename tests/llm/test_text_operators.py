"""Operators that judge one text at a time, against plain readings of what they promise."""

from __future__ import annotations

import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F
from small_documents import make_docs
from tokenizers import Tokenizer, models

from siteledger.llm.byte_pairs import SPLIT_PATTERN, decode_ids, encode_texts, multilingual_ranks, read_ranks
from siteledger.llm.decontamination import find_benchmark_text
from siteledger.llm.licenses import NAMED, NOTICES, find_licenses, licences_in, parse_expression
from siteledger.llm.licenses import choices as expand
from siteledger.llm.quality_rules import judge_quality, learn_rules, text_statistics
from siteledger.llm.unigram_tokens import PieceCounter, count_tokens

PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return PLAIN_WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_hits_equal_a_search_for_every_window(spark, words, odd_texts):
    item, short = words(25), "Zürich 東京"
    texts = odd_texts + [f"{words(5)} {item.upper()}! {words(5)}", f"{words(9)}, " + " ".join(item.split()[4:15]),
                         " ".join(item.split()[:9]), "in ZÜRICH, 東京", "in zürich: 東京"]
    items = [("b", item), ("a", short), ("c", None), ("d", "?"), (None, words(12)), ("b", item)]
    docs = make_docs(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for most in (1 << 20, 50):  # in one pass, and in several
        rows = find_benchmark_text(docs, benchmark, pass_bytes=most).collect()
        assert len(rows) == len(texts)
        for row in rows:
            found, hit, tokens = set(), set(), plain_words(row.text)
            for name, text in items:
                wanted = plain_words(text)
                size = min(10, len(wanted))
                windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size and name else ()
                if len(tokens) > 10_000 and not set(wanted) & set(tokens):
                    continue
                for at in range(len(tokens) - size + 1):
                    if tuple(tokens[at:at + size]) in windows:
                        found.add(name)
                        hit.update(range(at, at + size))
            got = row.benchmark_hits
            assert (got.n_words, got.n_hit, got["items"]) == (len(tokens), len(hit), sorted(found))
            passages = [plain_words(row.text[a:b]) for a, b in zip(got.starts, got.ends)]
            assert sum(passages, []) == [tokens[n] for n in sorted(hit)]


def test_text_statistics_equal_a_plain_count(spark, words, odd_texts):
    phrase = words(9)
    docs = make_docs(spark, odd_texts + [f"{phrase} x {phrase} {phrase}", "a # b\n\n a # b\na # b\na # b", "a " * 30])
    for row in text_statistics(docs).collect():
        text = row.text or ""
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = {}
        for at in range(len(tokens) - 7):
            places.setdefault(tuple(tokens[at:at + 8]), []).append(at)
        repeated = {n for at in places.values() if len(at) > 1 for a in at for n in range(a, a + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = row.statistics
        assert (got.words.n_words, got.words.word_chars, got.words.n_repeat_words, got.lines.n_dup_lines, got.n_symbols) == (
            len(tokens), sum(map(len, tokens)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_learned_rules_tell_poor_texts_they_have_not_seen(spark, words):
    def texts(n):
        return [(i, words(60) if i % 3 else words(50) + " !!! ### 123 $$$ !!!") for i in range(n)]

    labelled = text_statistics(make_docs(spark, texts(600))).withColumn("quality", (F.col("doc_id") % 3 > 0).cast("int"))
    rules = learn_rules(labelled)
    assert rules
    judged = judge_quality(text_statistics(make_docs(spark, texts(90))), rules).collect()
    assert all((row.poor_because is not None) == (row.doc_id % 3 == 0) for row in judged)
    assert learn_rules(labelled.limit(0)) == []
    assert learn_rules(labelled.withColumn("quality", F.lit(1))) == []


def test_byte_pairs_equal_the_reference_tokenizer_and_decode_to_the_text(spark, odd_texts):
    rng = random.Random(3)
    noise = ["".join(rng.choice("aàe th\n  '’sérn12!?東🙂") for _ in range(200)) for _ in range(50)]
    path = multilingual_ranks(None)
    docs = make_docs(spark, odd_texts + noise + ["<|endoftext|>", "it's  we'LL\u3000x   ", "a" * 5000])
    with open(path, "rb") as file:
        ranks = read_ranks(file.read())
    wanted = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in decode_ids(encode_texts(docs, path), path).collect():
        assert row.token_ids == wanted.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_counts_equal_the_unigram_tokenizer(spark, odd_texts):
    rng = random.Random(5)
    letters = "▁abcd"
    pieces = {letter: -rng.randint(4, 6) for letter in letters} | {
        "".join(rng.choices(letters[1:], k=rng.randint(2, 4))): -rng.randint(3, 9) for _ in range(60)} | {"▁a": -3, "▁ab": -5}
    scores = {piece: float(score) for piece, score in pieces.items()}
    wanted = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    counter = PieceCounter(scores)
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
        assert counter[word] == len(wanted.encode("▁" + word).ids), word
    got = {row.text: row.n_tokens for row in count_tokens(make_docs(spark, odd_texts), scores).collect()}
    assert got[None] == got[""] == 0 and got["a"] == 1


def test_byte_pieces_stand_for_bytes_not_for_their_names():
    letters = {letter: -5.0 for letter in "▁x<0A>"}
    with_bytes = PieceCounter(letters | {f"<0x{b:02X}>": -1.0 for b in range(256)})
    assert with_bytes.count("x<0x0A>") == PieceCounter(letters).count("x<0x0A>") == 8
    assert with_bytes.count("xé") == 4 and with_bytes.count("\n") == 2


@pytest.mark.parametrize("across", [{}, {"a▁b": -2.0, "c▁": -3.0}])
def test_token_counts_with_several_spaces_equal_the_unigram_tokenizer(across):
    rng = random.Random(6)
    scores = {letter: -5.0 - n / 7 for n, letter in enumerate("▁abcd")} | {
        "▁▁": -4.1, "▁▁▁▁": -4.3, "▁▁a": -6.2, "▁ab": -5.3, "cd": -6.7, "bcd": -7.9} | across
    wanted = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    counter = PieceCounter(scores)
    for _ in range(2000):
        text = "".join(rng.choices("abcd   ", k=rng.randint(1, 30)))
        marked = "▁" + text.removeprefix(" ").replace(" ", "▁")
        assert counter.count(text) == len(wanted.encode(marked).ids), text


@pytest.mark.parametrize("text,choices", [
    ("MIT", [{"mit"}]), ("MIT OR Apache-2.0", [{"mit"}, {"apache-2.0"}]),
    ("mit and (bsd or isc)", [{"mit", "bsd"}, {"mit", "isc"}]),
    ("mit or bsd and isc", [{"mit"}, {"bsd", "isc"}]),
    ("gpl-2.0 WITH classpath or mit", [{"gpl-2.0 with classpath"}, {"mit"}]),
    ("(mit", [{"mit"}]), ("mit or", [{"mit"}]), ("or mit", None), ("()", None), ("", None)])
def test_licence_expressions(text, choices):
    got = parse_expression(text)
    assert (got and expand(got)) == (choices and [frozenset(c) for c in choices])


@pytest.mark.parametrize("text,licences", [
    ("before release", None), ("see LICENSE file", None), ("MIT */ int isc", {"mit"}), ("MIT, ISC", {"mit"}),
    ("(BSD-3-Clause or GPL-2.0-or-later) and CC-BY-SA-4.0", {"bsd-3-clause", "gpl-2.0-or-later", "cc-by-sa-4.0"}),
    ("mit or (", {"mit"}), ("mit and ((isc or", {"mit", "isc"}), ("mitten", None), ("MIT with", {"mit"}),
    (" and ".join(["(mit or isc)"] * 20_000), {"mit", "isc"}), ("(" * 5000 + "mit", {"mit"})])
def test_only_licence_identifiers_make_an_expression(text, licences):
    got = parse_expression(text)
    assert (got and licences_in(got)) == licences


def test_named_licences_and_notices_equal_a_search_for_every_phrase(spark, words):
    rng = random.Random(8)
    phrases = {**NAMED, **NOTICES}
    texts = []
    for _ in range(300):
        parts = [rng.choice([rng.choice(list(phrases)), words(2), rng.choice(list(phrases)).rsplit(" ", 1)[0]]) for _ in range(6)]
        texts.append("".join(part.upper() + rng.choice([" ", ", ", "-", "\n"]) for part in parts))
    for row in find_licenses(make_docs(spark, texts)).collect():
        tokens = plain_words(row.text)
        places = {phrase: [n for n in range(len(tokens)) if tokens[n:n + phrase.count(" ") + 1] == phrase.split()] for phrase in phrases}
        assert row.licenses.places == sorted(n for phrase in NAMED for n in places[phrase])
        assert row.licenses.named == sorted({NAMED[phrase] for phrase in NAMED if places[phrase]})
        assert row.licenses.labels == sorted({phrases[phrase] for phrase in phrases if places[phrase]})


def test_licences_found_in_texts(spark, odd_texts):
    texts = odd_texts + ["The MIT License and the mit-license.", "x\n// SPDX-License-Identifier: MIT OR ISC\ny",
                         "GNU Lesser General Public License", "Every file needs an SPDX license identifier before MIT"]
    found = [row.licenses for row in find_licenses(make_docs(spark, texts)).orderBy("n_chars", "doc_id").collect()
             if row.text in texts[-4:]]
    got = sorted((f.places, f.named, f.labels, f.expressions) for f in found)
    assert got == [([], [], [], []), ([], [], ["isc", "mit"], ["mit isc or"]),
                   ([1, 5], ["mit"], ["mit"], []), ([2], ["gpl"], ["gpl", "lgpl"], [])]
    assert all(0 <= f.score <= 1 for f in found)
