"""Catalog reports against the Parquet files' own footers and row counts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from siteledger.sources.catalog import column_inventory, table_inventory

# Arrow types of the data sets and the Spark type names they read as.
SPARK_NAMES = {pa.string(): "string", pa.large_string(): "string", pa.int64(): "bigint", pa.int32(): "int",
               pa.bool_(): "boolean", pa.float64(): "double"}


def _spark_name(t: pa.DataType) -> str | None:
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        inner = _spark_name(t.value_type)
        return None if inner is None else f"array<{inner}>"
    return SPARK_NAMES.get(t)


def test_column_inventory_matches_parquet_footers(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    tables = ["handler_filings", "manifests", "account_rules", "roster_ids"]
    got = sorted(tuple(r) for r in column_inventory(spark, root, tables).collect())
    want = []
    for name in tables:
        schema = pq.read_schema(os.path.join(root, f"{name}.parquet"))
        for i, field in enumerate(schema):
            want.append((name, field.name, i + 1, _spark_name(field.type)))
    assert [w[:3] for w in sorted(want)] == [g[:3] for g in got]
    known = [(w, g) for w, g in zip(sorted(want), got) if w[3] is not None]
    assert known and all(w[3] == g[3] for w, g in known)


def test_table_inventory_counts_every_row(spark, data_root):
    root = os.path.join(data_root, "odd")
    tables = ["manifests", "waste_lines", "naics_lookup"]
    got = {r.table_name: r.row_count for r in table_inventory(spark, root, tables).collect()}
    assert got == {t: pq.read_metadata(os.path.join(root, f"{t}.parquet")).num_rows for t in tables}
