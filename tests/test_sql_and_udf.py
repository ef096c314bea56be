"""SQL over named frames, and caller-supplied Python functions, on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siteledger.functions.udf import aggregate_with, null_guarded_udf, register_scalar
from siteledger.sources.sql import register_ids, register_tables, run_sql


def test_register_ids_casts_to_text_and_keeps_leading_zeros(spark):
    df = spark.createDataFrame([(110000012345, "007"), (None, "010")], "registry_id long, code string")
    typed = register_ids(df, "ids_view")
    assert dict(typed.dtypes) == {"registry_id": "string", "code": "string"}
    got = sorted(spark.sql("SELECT code FROM ids_view WHERE registry_id IS NULL").collect())
    assert [r.code for r in got] == ["010"]


def test_run_sql_binds_frames_and_parameters(spark):
    filings = spark.createDataFrame(
        [("TXD1", "ACME Plant", "Y"), ("TXD1", "acme plant", "N"), ("CAD2", "Other", "Y"), ("CAD3", None, "Y")],
        "handler_id string, handler_name string, current_record string")
    out = run_sql(spark, """
        WITH cur AS (SELECT * FROM {f} WHERE current_record = :flag)
        SELECT handler_id FROM cur WHERE upper(handler_name) LIKE :pat
    """, args={"flag": "Y", "pat": "%ACME%"}, f=filings)
    assert [r.handler_id for r in out.collect()] == ["TXD1"]


def test_register_tables_exposes_stored_tables(spark, data_root):
    register_tables(spark, f"{data_root}/sf0.001", ["naics_lookup"])
    n = spark.sql("SELECT count(*) AS n FROM naics_lookup").first().n
    assert n == spark.read.parquet(f"{data_root}/sf0.001/naics_lookup.parquet").count()


def test_registered_scalar_returns_null_for_null(spark):
    # Defined inside the test so the workers receive the function itself.
    def _status(code):
        return {"1": "LQG", "2": "SQG", "3": "SQG", "N": "Non-reporter"}.get(code, "Unknown")

    register_scalar(spark, "status_label", _status)
    df = spark.createDataFrame([("1",), ("3",), ("X",), (None,)], "code string")
    df.createOrReplaceTempView("codes_view")
    got = [r[0] for r in spark.sql("SELECT status_label(code) FROM codes_view").collect()]
    assert got == ["LQG", "SQG", "Unknown", None]
    two = null_guarded_udf(lambda a, b: a + b, "string")
    got2 = [r[0] for r in spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
            .select(two("x", "y")).collect()]
    assert got2 == ["ab", None]


def test_aggregate_with_matches_direct_reduction_on_a_hot_group(spark):
    # One hot group holding most rows, a small group, and NULL values.
    rows = [("hot", "Y" if i % 3 else "N") for i in range(3000)] + [("cold", "Y"), ("cold", None)]
    df = spark.createDataFrame(rows, "site string, found string")
    out = aggregate_with(df, ["site"], "found", lambda s: float((s == "Y").sum()),
                         merge=lambda s: float(s.sum()), buckets=16, name="hits")
    got = {r.site: r.hits for r in out.collect()}
    expected = {r.site: float(r.n) for r in df.groupBy("site").agg(F.count_if(F.col("found") == "Y").alias("n")).collect()}
    assert got == expected
    biggest = aggregate_with(df.withColumn("v", F.length("found").cast("double")), ["site"], "v",
                             lambda s: float(s.max()), lambda s: float(s.max()), name="top")
    with pytest.raises(TypeError):
        aggregate_with(df, ["site"], "found", lambda s: float((s == "Y").sum()))
    assert {r.site: r.top for r in biggest.collect()} == {"hot": 1.0, "cold": 1.0}


def test_a_mean_over_a_hot_group_is_right(spark):
    rows = [("hot", float(i)) for i in range(5000)] + [("cold", 2.0), ("cold", None), ("none", None)]
    df = spark.createDataFrame(rows, "site string, v double")
    out = aggregate_with(df, ["site"], "v", lambda s: [float(s.count()), float(s.sum())],
                         lambda states: [float(sum(part)) for part in zip(*states)], state_type="array<double>",
                         finish=lambda state: state[1] / state[0] if state[0] else None, name="mean")
    assert {r.site: r.mean for r in out.collect()} == {"hot": 2499.5, "cold": 2.0, "none": None}
