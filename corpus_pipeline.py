"""Prepare the ``documents`` of a data set for language-model training.

Toxic documents go first, then lines that other documents hold too, near
duplicates, and documents that hold benchmark text; what is left is tokenised.
Every stage works on all that the one before it kept, and its result is stored
before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.llm.byte_pairs import tokenise
from siteledger.llm.decontamination import drop_contaminated
from siteledger.llm.similar_lines import drop_repeated_lines
from siteledger.llm.simhash import drop_near_duplicates
from siteledger.llm.toxicity import drop_toxic
from siteledger.session import materialize
from siteledger.sources.tables import scan_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic, by a model fitted on the data set's labels."""
    return drop_toxic(spark, docs, folder)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that repeat or resemble an earlier one."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the data set's ``benchmark``."""
    return drop_contaminated(spark, docs, folder)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of texts."""
    return tokenise(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenised documents that all stages keep."""
    docs = scan_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
