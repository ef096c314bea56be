"""Caller-supplied Python logic, for the rare rule no built-in expression states.

Reports use built-in Column expressions (for example
:func:`siteledger.functions.codes.generator_status` for generator codes);
these helpers let an analyst plug in a Python function of their own while
keeping data transfer Arrow-batched and the work spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def null_guarded_udf(fn: Callable, return_type: str = "string"):
    """An Arrow-batched Python UDF of ``fn`` where any NULL argument gives NULL."""
    def guarded(*values):
        if any(v is None for v in values):
            return None
        return fn(*values)
    return F.udf(guarded, return_type, useArrow=True)


def register_scalar(spark: SparkSession, name: str, fn: Callable, return_type: str = "string"):
    """Make ``fn`` callable from SQL as ``name(...)``; NULL in gives NULL out.

    Returns the UDF, which also works in DataFrame expressions.
    """
    udf = null_guarded_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def aggregate_with(df: DataFrame, by: Sequence[str], col: str, fn: Callable[[pd.Series], object],
                   merge: Callable[[pd.Series], object], return_type: str = "double",
                   buckets: int = 64, name: str | None = None,
                   finish: Callable[[object], object] | None = None, state_type: str | None = None) -> DataFrame:
    """Reduce ``col`` within each group of ``by`` with a caller's pandas functions.

    The reduction runs in two levels so that no task holds a whole group: each
    group's rows are spread over ``buckets`` sub-groups by a hash of the row,
    ``fn`` reduces each sub-group to a state, ``merge`` reduces the states of a
    group to one, and ``finish``, if given, turns that into the result.  States
    are of ``state_type`` (the result's type unless given); an array holds what
    a mean or a variance needs, such as count and sum.  Medians can't be taken
    apart like this.  NULL values of ``col`` reach ``fn`` as missing values.
    """
    state_type, out_name = state_type or return_type, name or f"{col}_agg"

    @F.pandas_udf(state_type)
    def first_level(s: pd.Series) -> object:
        return fn(s)

    @F.pandas_udf(state_type)
    def second_level(s: pd.Series) -> object:
        return merge(s)

    @F.pandas_udf(return_type)
    def last_step(states: pd.Series) -> pd.Series:
        return pd.Series([None if state is None else finish(state) for state in states])

    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    partial = (df.select(*by, col, salt.alias("_bucket"))
               .groupBy(*by, "_bucket").agg(first_level(F.col(col)).alias("_partial")))
    merged = partial.groupBy(*by).agg(second_level(F.col("_partial")).alias(out_name))
    return merged.withColumn(out_name, last_step(out_name)) if finish else merged
