"""A key holding a third of the rows: results stay exact and its rows are spread before they meet."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from siteledger.plans.shipments import shipment_summary


def _hot_manifests(spark):
    # One generator ships a third of the 900 rows, to 50 destinations; the others are small groups.
    rows = [("hot", f"M{i}", f"D{i % 50}") for i in range(300)] + [(f"g{i % 200}", f"N{i}", f"D{i}") for i in range(600)]
    return spark.createDataFrame(rows, "generator_id string, manifest_tracking_number string, des_facility_id string"
                                 ).selectExpr("*", "'20240101' AS shipped_date", "'1' AS total_quantity_tons")


def test_distinct_counts_are_exact_for_a_hot_key(spark):
    got = {r.generator_id: (r.distinct_manifests, r.destinations) for r in shipment_summary(_hot_manifests(spark)).collect()}
    assert got == {"hot": (300, 50), **{f"g{j}": (3, 3) for j in range(200)}}


def test_first_shuffle_of_a_distinct_count_is_keyed_on_the_values_too(spark):
    out = shipment_summary(_hot_manifests(spark))
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(generator_id#\d+, .*manifest_tracking_number#\d+", plan), plan


def test_latest_shipments_limit_a_hot_company_before_the_shuffle(spark):
    from siteledger.plans.shipments import latest_shipments
    # Company 1 owns the generator of a third of the manifests.
    rows = [(f"M{i:04d}", f"2024{1 + i % 12:02d}{1 + i % 28:02d}", "G1" if i % 3 == 0 else f"G{2 + i % 40}",
             "Disposal", "1.0") for i in range(900)]
    manifests = spark.createDataFrame(rows, "manifest_tracking_number string, shipped_date string, "
                                            "generator_id string, des_facility_name string, total_quantity_tons string")
    sites = spark.createDataFrame([(1, "G1"), (2, "G2")], "account_id bigint, handler_id string")
    out = latest_shipments(manifests, sites, k=10)
    got = out.filter(F.col("account_id") == 1).orderBy("rank").collect()
    want = sorted((r for r in rows if r[2] == "G1"), key=lambda r: r[1], reverse=True)
    assert [r.shipped_date for r in got] == [r[1] for r in want[:10]]
    plan = out._jdf.queryExecution().executedPlan().toString()
    # A partial group limit runs on the map side, ahead of the exchange.
    assert plan.count("WindowGroupLimit") >= 2, plan
