"""Flatten nested records into path-named columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, path: list[str]) -> list[list[str]]:
    out = []
    for field in schema.fields:
        p = path + [field.name]
        if isinstance(field.dataType, StructType):
            out.extend(_leaves(field.dataType, p))
        else:
            out.append(p)
    return out


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into top-level columns named by their path.

    Lists stay lists.  The projection is built from the schema, so it runs as
    a plain select.
    """
    cols: list[Column] = []
    for path in _leaves(df.schema, []):
        c = F.col(path[0])
        for name in path[1:]:
            c = c.getField(name)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)
