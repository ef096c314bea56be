"""Learn readable rules that tell poor texts, and apply them as Spark expressions.

Each text gets a few statistics.  From labelled texts a decision list is
learned by sequential covering: a rule grows by the threshold that gains most,
is cut back on texts it did not see, and the texts it covers are set aside
before the next rule.  The list becomes one ordered conditional expression.

DataFrame functions only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.expressions import let
from siteledger.session import materialize
from siteledger.sources.tables import scan_table

#: Words in a window that counts as repeated when it is found twice.
WINDOW_WORDS = 8

#: Texts with fewer words, or a larger part (in %) in repeated windows, fail without any rule.
MIN_WORDS, MAX_REPEATED = 20, 30

#: Thresholds tried per statistic, conditions in a rule and rules in the list, at most.
THRESHOLDS, CONDITIONS, RULES = 24, 4, 12

#: Part of the texts a rule covers that must be poor, on texts it did not learn from.
MIN_PRECISION = 0.8

_SPACE = r"[\x20\x09-\x0D]+"


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more in the list of words."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, n: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, n + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(places: Column) -> Column:
        again = F.filter(places, lambda w, n: (F.get(places, n + 1)["hash"] == w["hash"])
                         | F.coalesce(F.get(places, F.when(n > 0, n - 1))["hash"] == w["hash"], F.lit(False)))
        return let(F.array_sort(F.transform(again, lambda w: w["at"])), covered)

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, n: F.struct(h.alias("hash"), n.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, repeated))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1),
                          lambda n: F.xxhash64(F.slice(words, n, WINDOW_WORDS)))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(let(windows, count))


def text_statistics(docs: DataFrame, text: str = "text", output: str = "statistics") -> DataFrame:
    """Add a struct column of counts: words and their characters, symbols, repeated lines and words, and others.

    NULL texts count as empty.  A column called ``output`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(pattern: str) -> Column:
        return F.regexp_count(body, F.lit(pattern)).cast("long")

    return docs.withColumn(output, F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(w)).cast("long").alias("n_different_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"),
        let(lines, lambda n: F.struct(
            F.size(n).cast("long").alias("n_lines"),
            (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines"))).alias("lines"),
        count(r"[#*$%&|<>]").alias("n_symbols"), count("[A-Z]").alias("n_capitals"), count("[0-9]").alias("n_digits"),
        count("[!?]").alias("n_exclaims")))


def _features(s: Column) -> dict[str, Column]:
    """What rules may speak of: sizes, and counts in relation to them."""
    words, chars = F.greatest(s["words"]["n_words"], F.lit(1)), F.greatest(s["words"]["word_chars"], F.lit(1))
    return {name: value.cast("double") for name, value in {
        "words": s["words"]["n_words"],
        "chars_per_word": chars / words,
        "symbols_per_word": s["n_symbols"] / words,
        "exclaims_per_word": s["n_exclaims"] / words,
        "capitals_per_char": s["n_capitals"] / chars,
        "digits_per_char": s["n_digits"] / chars,
        "different_words": s["words"]["n_different_words"] / words,
        "repeated_words": s["words"]["n_repeat_words"] / words,
        "repeated_lines": s["lines"]["n_dup_lines"] / F.greatest(s["lines"]["n_lines"], F.lit(1)),
    }.items()}


@dataclass(frozen=True)
class Condition:
    """A statistic that reaches a threshold, or stays below it."""

    feature: str
    threshold: float
    reaches: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.reaches else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.reaches else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _matches(rule: Rule) -> Column:
    return reduce(and_, (c.column() for c in rule), F.lit(True))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition that gains most over the rule so far, while any does."""
    rule: Rule = ()
    while len(rule) < CONDITIONS:
        reached = [F.struct(F.lit(feature).alias("feature"), sum((F.col(feature) >= t).cast("int") for t in thresholds)
                            .alias("reached")) for feature, thresholds in cuts.items()]
        counts = (rows.filter(_matches(rule)).select("poor", F.explode(F.array(*reached)).alias("at"))
                  .groupBy("at.feature", "at.reached").agg(F.sum("poor").alias("poor"), F.count("*").alias("n")).collect())
        if not counts:
            return rule
        one = [c for c in counts if c.feature == counts[0].feature]
        poor, n = sum(c.poor for c in one), sum(c.n for c in one)
        if poor in (0, n):
            return rule
        best, gain = None, 1e-6
        for feature, thresholds in cuts.items():
            own = [c for c in counts if c.feature == feature]
            for place, threshold in enumerate(thresholds, 1):
                up = [c for c in own if c.reached >= place]
                up_poor, up_n = sum(c.poor for c in up), sum(c.n for c in up)
                for reaches, p, size in ((True, up_poor, up_n), (False, poor - up_poor, n - up_n)):
                    # Poor texts kept times the bits by which they became easier to tell.
                    value = p * (math.log2(p / size) - math.log2(poor / n)) if p else 0
                    if value > gain:
                        best, gain = Condition(feature, threshold, reaches), value
        if best is None:
            return rule
        rule += (best,)
    return rule


def _prune(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
    """The beginning of the rule that does best on other texts, with the poor and all texts it covers there."""
    parts = [rule[:k] for k in range(1, len(rule) + 1)]
    seen = rows.agg(*[F.struct(F.coalesce(F.sum(F.when(_matches(p), F.col("poor"))), F.lit(0)).alias("poor"),
                               F.count(F.when(_matches(p), 1)).alias("n")) for p in parts]).first()
    value = [(s.poor + 1) / (s.n + 2) for s in seen]
    best = max(range(len(parts)), key=lambda k: (round(value[k], 2), -k))
    return parts[best], seen[best].poor, seen[best].n


def learn_rules(labelled: DataFrame, quality: str = "quality", statistics: str = "statistics") -> list[Rule]:
    """A decision list from texts labelled 1 (good) or 0 (poor); rows without a label are ignored.

    Two thirds of the rows grow the rules, the others prune them.  The list is
    empty if nothing tells poor texts from good ones.
    """
    features = _features(F.col(statistics))
    rows = materialize(labelled.filter(F.col(quality).isNotNull()).select(
        (F.col(quality) == 0).cast("int").alias("poor"), *[f.alias(name) for name, f in features.items()],
        (F.pmod(F.xxhash64(statistics), F.lit(3)) > 0).alias("grows")), "quality_statistics")
    cuts = rows.approxQuantile(list(features), [k / THRESHOLDS for k in range(1, THRESHOLDS)]
                               + [0.97, 0.98, 0.99, 0.995], 0.001)
    thresholds = {f: sorted(set(c)) for f, c in zip(features, cuts) if c}
    rules: list[Rule] = []
    while thresholds and len(rules) < RULES:
        rule = _grow(rows.filter("grows"), thresholds)
        if not rule:
            break
        rule, poor, n = _prune(rule, rows.filter("not grows"))
        if not n or poor < MIN_PRECISION * n:
            break
        rules.append(rule)
        rows = rows.filter(~_matches(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The first rule that a text meets, in words, or NULL: one ordered conditional expression."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_matches(rule), " and ".join(map(str, rule))).otherwise(out)
    return out


def judge_quality(docs: DataFrame, rules: list[Rule], statistics: str = "statistics",
                  output: str = "poor_because") -> DataFrame:
    """Add the first rule by which a text is poor, NULL for good ones."""
    features = {f"_{name}": value for name, value in _features(F.col(statistics)).items()}
    named = [tuple(Condition(f"_{c.feature}", c.threshold, c.reaches) for c in rule) for rule in rules]
    return docs.withColumns(features).withColumn(output, F.translate(verdict(named), "_", " ")).drop(*features)


def filtered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is kept, by rules learned from the data set's labels."""
    docs = scan_table(spark, folder, "documents").select("doc_id", "text")
    marked = materialize(text_statistics(docs).drop("text"), "text_statistics")
    labels = scan_table(spark, folder, "labels").select("doc_id", "quality")
    s = F.col("statistics")
    n_words, repeated = s["words"]["n_words"], s["words"]["n_repeat_words"]
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n_words)
    judged = judge_quality(marked, learn_rules(marked.join(labels, "doc_id")))
    return judged.select("doc_id", n_words.alias("n_words"), s["words"]["word_chars"].alias("word_chars"),
                         s["n_symbols"].alias("n_symbols"), s["lines"]["n_dup_lines"].alias("n_dup_lines"),
                         repeated.alias("n_repeat_words"), failed.alias("base_failed"),
                         (~failed & F.col("poor_because").isNull()).alias("kept"), "poor_because")
