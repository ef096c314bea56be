"""Running ad-hoc SQL over stored tables and earlier results.

Analysts tune company rules and searches by writing SQL against the
registry tables and against frames computed a step before.  These helpers
keep that workflow on Spark: a frame is exposed to SQL by name, and a
statement runs in Spark's dialect with frames and parameters bound to it,
so Catalyst plans the statement together with the frames it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.sources.tables import Tables


def register_ids(df: DataFrame, name: str) -> DataFrame:
    """Expose an identifier frame to SQL as view ``name``, every column cast to text.

    Identifiers such as registry IDs and handler IDs are text in the stored
    tables; casting here keeps joins against them text-to-text, so leading
    zeros survive and no implicit numeric cast blocks filter pushdown.
    Returns the frame the view holds.
    """
    typed = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    typed.createOrReplaceTempView(name)
    return typed


def register_tables(spark: SparkSession, root: str, names) -> None:
    """Expose the stored tables ``names`` of a data set folder as views of the same names."""
    tables = Tables(spark, root)
    for name in names:
        tables.table(name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Run one SQL statement (CTEs and derived tables allowed) in Spark's dialect.

    ``frames`` are referenced in the text as ``{name}``; ``args`` bind named
    parameters written as ``:name``.  The result is a lazy DataFrame, so
    nothing runs until it is written or shown.
    """
    return spark.sql(text, args=args, **frames)
