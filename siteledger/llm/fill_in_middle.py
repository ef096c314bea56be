"""Cut texts into prefix, middle and suffix, so that a model learns to fill gaps.

Texts are cut between lines.  The number of lines is counted first; a pattern
made for the row then takes the right number of lines into each part with
possessive counted groups, so one match, without backtracking, rearranges the
text.  Cuts and order come from a hash of the document's identifier.

DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm.expressions import let
from siteledger.sources.tables import scan_table

#: What stands before the prefix, the suffix and the middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A line with its line feed; the last line may lack one.
UNIT = r"[^\n]*+\n|[^\n]++"

#: Part of the texts (in %) that is rearranged, and part of those that has the suffix first.
REARRANGED, SUFFIX_FIRST = 100, 50

_MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def _draws(doc_id: str, seed: int) -> Column:
    """Four numbers below 2^32 that depend on seed and identifier only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return let(digest, lambda d: F.array(*[F.conv(F.substring(d, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)]))


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
                   output: str = "infilling") -> DataFrame:
    """Add a struct column with the rearranged text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` for texts left as they are: those not drawn, empty and
    NULL ones (the output is empty then), and those that hold one of the marks
    already.  ``n_units`` counts lines; ``prefix_chars`` and ``middle_chars``
    are NULL for plain texts.  Rows with the same identifier and number of lines
    are cut alike; a NULL identifier counts as an empty one.  A column called
    ``output`` is replaced, all others are kept.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    draws, n = F.col("draws"), F.col("n_units")
    cuts = [draws[k] % (n + 1) for k in (0, 1)]
    form = (F.when((F.col("body") == "") | F.col("body").rlike(_MARKS) | (draws[2] % 100 >= rearranged), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)\z",
                              F.least(*cuts), F.greatest(*cuts) - F.least(*cuts))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    moved = F.when(F.col("form") == "plain", F.col("body")).otherwise(F.regexp_replace("body", F.col("pattern"), F.col("order")))

    parts = _parts(F.col("moved"), F.col("form"))
    rows = (docs.drop(output).select(F.struct("*").alias("row"), body.alias("body"), _draws(doc_id, seed).alias("draws"))
            .withColumn("n_units", F.regexp_count("body", F.lit(UNIT)).cast("long"))
            .withColumns({"form": form, "pattern": pattern}).withColumn("order", order)
            .select("row", "n_units", "form", moved.alias("moved")).withColumn("parts", parts))
    found = F.struct("n_units", "form", F.length(F.col("parts")[0]).cast("long").alias("prefix_chars"),
                     F.length(F.col("parts")[1]).cast("long").alias("middle_chars"), F.col("moved").alias("text"))
    return rows.select(*[F.col("row")[name].alias(name) for name in docs.columns if name != output], found.alias(output))


def _parts(moved: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text, NULL for a plain one."""
    return F.when(form != "plain", let(F.split(moved, _MARKS), lambda p: F.when(
        form == "spm", F.array(p[2], p[3], p[1])).otherwise(F.array(p[1], p[3], p[2]))))


def restore(moved: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, from its ``text`` and ``form``."""
    return F.coalesce(F.array_join(_parts(moved, form), ""), moved)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how it was rearranged, with digests of the result and of the text restored from it."""
    found = F.col("infilling")
    return fill_in_middle(scan_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", found["n_units"].alias("n"), found["form"].alias("form"), found["prefix_chars"].alias("prefix_chars"),
        found["middle_chars"].alias("middle_chars"), F.sha2(found["text"], 256).alias("output_sha256"),
        F.sha2(restore(found["text"], found["form"]), 256).alias("restored_sha256"))
