"""Operators that compare documents or learn from them, against brute force and held-out texts."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from small_documents import make_docs

from siteledger.llm import byte_model, repeated_passages
from siteledger.llm.byte_model import count_corpus, fit_byte_model, score_texts
from siteledger.llm.components import connected_components
from siteledger.llm.repeated_passages import SPAN, repeated_ranges
from siteledger.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from siteledger.llm.similar_lines import SHINGLE_CHARS, are_similar, drop_repeated_lines
from siteledger.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity


def groups_of(items, linked):
    """The smallest item reachable from each, over all pairs."""
    group = {item: item for item in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if group[a] > group[b] and linked(a, b):
                    group[a] = group[b]
                    changed = True
    return group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (None, 3), (2, 1)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.root for r in got} == {**{n: 1 for n in range(2, 41)}, **{n: 100 for n in range(101, 140)}}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_fingerprint_equals_a_count_of_bits():
    text = "The cat SAT on the mat the cat sat on"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == wanted
    assert fingerprint(b" \n") == 0
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42)


def test_near_duplicate_groups_equal_all_pairs(spark, words, odd_texts):
    texts = list(odd_texts)
    for _ in range(12):
        base = words(400).split()
        texts.append(" ".join(base))
        for _ in range(6):
            base[random.Random(len(texts)).randrange(400)] = "changed"
            texts.append(" ".join(base))
    docs = make_docs(spark, texts)
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    prints = {int(r.fingerprint, 16) for r in rows}
    group = groups_of(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for r in rows:
        if r.doc_id is not None:
            root = group[int(r.fingerprint, 16)]
            smallest[root] = min(smallest.get(root, r.doc_id), r.doc_id)
    assert all(r.component_id == smallest[group[int(r.fingerprint, 16)]] for r in rows)
    assert len(smallest) < len(prints) - 5
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_repeated_passages_equal_a_search_for_every_string(spark, words, odd_texts):
    rng = random.Random(11)
    shared = [words(40) for _ in range(4)]
    texts = list(odd_texts[:-1]) + ["é" * 80, "é" * 60, "x" * 500, "x" * 49, "x" * 50]
    for _ in range(40):
        part = rng.choice(shared)
        cut = rng.randrange(100)
        texts.append(words(rng.randint(0, 20)) + part[cut:cut + rng.randint(30, 150)] + words(10))
    docs = make_docs(spark, texts)
    last = 1 << 62
    first = {}
    rows = [(i if i is not None else last, (t or "").encode()) for i, t in docs.select("doc_id", "text").collect()]
    for doc_id, text in rows:
        for at in range(len(text) - SPAN + 1):
            string = text[at:at + SPAN]
            first[string] = min(first.get(string, doc_id), doc_id)
    found = 0
    for row in repeated_ranges(docs).collect():
        doc_id, text = row.doc_id if row.doc_id is not None else last, (row.text or "").encode()
        wanted = np.zeros(len(text), bool)
        for at in range(len(text) - SPAN + 1):
            if first[text[at:at + SPAN]] < doc_id:
                wanted[at:at + SPAN] = True
        got = np.zeros(len(text), bool)
        for a, b in zip(row.repeats.begins, row.repeats.ends) if row.repeats else ():
            got[a:b] = True
        assert (got == wanted).all(), row.doc_id
        found += got.any()
    assert found > 20


def test_a_passage_of_many_documents_is_sorted_once(words, monkeypatch):
    notice = words(60).encode()
    texts = [f"{n:05d} ".encode() + words(8).encode() + notice + words(8).encode() for n in range(400)]
    sorted_strings = []
    sort = repeated_passages.string_groups
    monkeypatch.setattr(repeated_passages, "string_groups",
                        lambda text, at: sorted_strings.append(len(at)) or sort(text, at))
    sent = repeated_passages._send(1)(iter([pd.DataFrame({"id": range(400), "text": texts})]))
    met = repeated_passages._meet(pd.concat(list(sent), ignore_index=True))
    assert set(met["id"]) == set(range(1, 400))
    for doc_id, ranges in met.groupby("id")["range"]:
        begins, ends = repeated_passages.merge_ranges(ranges.to_numpy())
        assert any(notice in texts[doc_id][a:b] for a, b in zip(begins, ends))
    # All copies together hold this many strings; only the fragments at the notice's edges differ.
    assert sum(sorted_strings) < 400 * (len(notice) - SPAN + 1) / 2


def test_similar_lines_keep_the_first_of_each_group(spark, words):
    def shingles(line):
        return {line[i:i + SHINGLE_CHARS] for i in range(len(line) - SHINGLE_CHARS + 1)}

    lines = [words(30) for _ in range(25)]
    near = [line.replace(line.split()[7], "other", 1) for line in lines[:10]]
    texts = [None, "", "\n\n", "ok", "ok\nok", "\n".join(lines), "\n".join(near) + "\n\n" + words(30), lines[3], "ok "]
    docs = make_docs(spark, texts)
    flat = [(d, n, line) for d, text in enumerate(texts, 1) for n, line in enumerate((text or "").split("\n")) if line.strip()]

    def linked(a, b):
        a, b = flat[a][2], flat[b][2]
        both = len(shingles(a) & shingles(b))
        return a == b or both and both >= 0.8 * (len(shingles(a)) + len(shingles(b)) - both)

    group = groups_of(range(len(flat)), linked)
    dropped = {flat[n][:2] for n in group if group[n] != n}
    assert len(dropped) > 10
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    for doc_id, text in enumerate(texts, 1):
        wanted = text and "\n".join(line for n, line in enumerate(text.split("\n")) if (doc_id, n) not in dropped)
        assert got[doc_id].text == wanted
        assert got[doc_id].source == "web"
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def kept_lines(spark, lines):
    """The lines that stay when each is a document."""
    return {r.text for r in drop_repeated_lines(make_docs(spark, lines)).collect() if r.text}


def share_of_shingles(a, b):
    a, b = ({line[i:i + SHINGLE_CHARS] for i in range(len(line) - SHINGLE_CHARS + 1)} for line in (a, b))
    return len(a & b) / len(a | b)


def test_short_lines_that_differ_in_one_word_are_found(spark, words):
    rng = random.Random(4)
    pairs = []
    while len(pairs) < 1500:
        line = words(rng.randint(5, 15)).split()
        other = list(line)
        other[rng.randrange(len(line))] = words(1)
        a, b = " ".join(line), " ".join(other)
        if a != b and share_of_shingles(a, b) >= 0.8:
            pairs.append((a, b))
    kept = kept_lines(spark, [a for a, _ in pairs] + [b for _, b in pairs])
    assert all(a in kept for a, _ in pairs)
    assert sum(b in kept for _, b in pairs) <= 3


def test_pairs_compared_together_equal_pairs_compared_one_by_one(words):
    rng = random.Random(6)
    pairs = [("-" * 5, "-" * 90), ("abcde", "abcde"), ("abcde", "abcdef"), ("abcdefgh", "abcdefghi")]
    for size in [8, 30, 60, 500] * 60:
        line = words(size).split()
        other = list(line)
        for _ in range(rng.randint(0, size // 8)):
            other[rng.randrange(size)] = words(1)
        pairs += [(" ".join(line), " ".join(other)), (" ".join(other), pairs[-1][0])]
    wanted = [share_of_shingles(a, b) >= 0.8 for a, b in pairs]
    assert 50 < sum(wanted) < len(pairs) - 50
    assert are_similar([a for a, _ in pairs], [b for _, b in pairs], 0.8) == wanted


def test_lines_linked_only_through_others_are_one_group(spark, words):
    chains = []
    for _ in range(40):
        line = words(24).split()
        chain = [" ".join(line)]
        for at in range(0, 24, 2):
            line[at] = line[at][::-1] + "x"
            chain.append(" ".join(line))
        assert share_of_shingles(chain[0], chain[-1]) < 0.5
        if all(share_of_shingles(a, b) >= 0.8 for a, b in zip(chain, chain[1:])):
            chains.append(chain)
    assert len(chains) > 20
    assert kept_lines(spark, [line for chain in chains for line in chain]) == {chain[0] for chain in chains}


def test_lines_without_spaces_are_compared_in_full(spark, words):
    rows = [words(20).replace(" ", ",") for _ in range(50)]
    assert kept_lines(spark, rows + [f"{n:08d}{row[8:]}" for n, row in enumerate(rows)]) == set(rows)


def test_byte_model_predicts_like_texts_better_than_others(spark, words, odd_texts):
    texts = [words(80) for _ in range(150)]
    other = "".join(random.Random(1).choices("0123456789#", k=500))
    docs = make_docs(spark, odd_texts + texts + [other, texts[0][::-1]])
    scored = {r.doc_id: r.language_model for r in score_texts(docs, F.col("doc_id").between(20, 140)).filter(
        "doc_id is not null").collect()}
    per_byte = {n: scored[n].score / len(text) for n, text in enumerate(texts, 1 + len(odd_texts)) if n > 140}
    last = len(odd_texts) + len(texts)
    assert min(per_byte.values()) > -0.9 and scored[last + 1].score / 500 < -1.2
    assert scored[last + 2].score / len(texts[0]) < min(per_byte.values())
    counts = {}
    for n, text in enumerate(odd_texts + texts, 1):
        if 20 <= n <= 140:
            for token in [*(text or "").split(), None]:
                counts[token] = counts.get(token, 0) + 1
    total = sum(counts.values())
    tokens = [*texts[-1].split(), None]
    wanted = sum(math.log10((counts.get(t, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
    got = scored[last]
    assert (got.n_tokens, got.n_known, got.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
    assert math.isclose(got.base_score, wanted, rel_tol=1e-9)


def test_rare_strings_count_as_in_a_model_held_whole(spark, words, odd_texts, monkeypatch):
    monkeypatch.setattr(byte_model, "FREQUENT_STRINGS", 100)
    docs = make_docs(spark, odd_texts + [words(50) for _ in range(60)])
    seen = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    model = fit_byte_model(count_corpus(docs.filter(seen)))
    texts = {r.doc_id: (r.text or "").encode().lower() for r in docs.filter("doc_id > 5").collect()}
    got = {r.doc_id: r.language_model.score for r in score_texts(docs, seen).filter("doc_id > 5").collect()}
    assert got.keys() == texts.keys()
    for doc_id, wanted in zip(texts, model.log10_texts(list(texts.values()))):
        assert math.isclose(got[doc_id], wanted, rel_tol=1e-9), doc_id


def test_the_next_bytes_of_every_context_share_one_probability(spark, words):
    texts = ["", None, "", "tea", "tea", "toe"] + [words(6) for _ in range(60)] + [""] * 30
    model = fit_byte_model(count_corpus(make_docs(spark, texts)))
    begun = [b"\xfe" * 5 + (t or "").encode() for t in texts] + [b"\xfe" * 5 + b"zq", b"#####", b"eateat"]
    contexts = {text[at:at + 5] for text in begun for at in range(len(text) - 4)}
    following = [b for b in range(256) if b != 0xFE]
    for context in contexts:
        codes = np.array([int.from_bytes(context, "big") << 8 | b for b in following], np.int64)
        assert 0.5 < (10 ** model.log10_bytes(codes)).sum() <= 1 + 1e-9, context
    empty, tea, toe = model.log10_texts([b"", b"tea", b"toe"])
    # 33 of 96 texts are empty, so a little less than that is their probability.
    assert 0.9 * 33 / 96 < 10 ** empty < 33 / 96
    assert empty > tea > toe


def test_maximal_segments_equal_repeated_best_search():
    def best_first(scores, offset=0):
        """The best segment, then those left and right of it."""
        total = [0, *np.cumsum(scores).tolist()]
        best = max(((total[b] - total[a], a - b, -a, a, b) for a in range(len(scores))
                    for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, _, a, b = best
        return best_first(scores[:a], offset) + [(offset + a, offset + b)] + best_first(scores[b:], offset + b)

    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.normal(-0.3, 1, rng.integers(0, 20))
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == best_first(scores)


def test_toxic_passages_are_found_in_texts_not_seen(spark, words):
    # Made-up insults stand for toxic language.
    def text(n, toxic):
        return f"{words(60)} {'you blarghead snotface' if toxic else 'you good people'} {words(40)}"

    seen = make_docs(spark, [text(n, n % 4 == 0) for n in range(400)]).withColumn("toxic", (F.col("doc_id") % 4 == 1).cast("int"))
    model = fit_toxicity(seen)
    fresh = make_docs(spark, [text(n, n % 4 == 0) for n in range(80)] + [None, ""])
    for row in score_toxicity(fresh, model).collect():
        assert (row.toxicity.score >= 0.3) == (row.doc_id % 4 == 1 and row.doc_id <= 80)
        if row.toxicity.firsts:
            found = " ".join(row.text.split()[row.toxicity.firsts[0]:row.toxicity.afters[0]])
            assert "blarghead" in found
    assert fit_toxicity(seen.limit(0)).weights == {}


def test_a_million_words_are_scanned_in_one_pass():
    rng = np.random.default_rng(3)
    drift = np.where(rng.random(1_000_000) < 0.3, 1.0, -0.9) * rng.random(1_000_000)
    started = time.process_time()
    found = maximal_segments(drift)
    assert time.process_time() - started < 20
    assert len(found) > 100_000 and all(a[1] <= b[0] for a, b in zip(found, found[1:]))
