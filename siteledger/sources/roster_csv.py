"""A company's own site roster, delivered as a headed CSV with spaces in its headers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.sources.csv_ingest import CSV_READ_OPTIONS

#: Whole numbers that read back as the same text: no leading zeros, no plus sign.
INTEGER_TEXT = r"^(0|-?[1-9][0-9]*)$"


def roster_column(name: str) -> str:
    """Header to column name: lower-cased, spaces as underscores."""
    return re.sub(r"\s", "_", name.strip().lower())


def _kind(column: str) -> Column:
    """What a value needs its column to be: NULL anything, 1 a whole number, 2 text."""
    value = F.col(column)
    whole = value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull()
    return F.when(value.isNotNull(), F.when(whole, 1).otherwise(2))


def type_integer_columns(df: DataFrame) -> DataFrame:
    """Make columns of whole numbers bigint, if every value survives that unchanged.

    A column's kind is the largest that any value needs, so parts of the data
    can be judged apart and the verdict is the same however files are split: one
    ``00123`` anywhere keeps the column text.  Columns without values stay text.
    """
    kinds = df.agg(*[F.max(_kind(c)).alias(c) for c in df.columns]).first()
    return df.select(*[F.col(c).cast("bigint").alias(c) if kinds[c] == 1 else F.col(c) for c in df.columns])


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster CSV: one row per record, integer-looking columns as bigint, others as text."""
    raw = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false").csv(path)
    renamed = raw.toDF(*[roster_column(c) for c in raw.columns])
    return type_integer_columns(renamed)
