"""Transporter reach on hand-worked manifests: repeated carriers, copies, empty lists and unknown carriers."""

from __future__ import annotations

import datetime as dt

from siteledger.plans.shipments import transporter_reach

MANIFESTS = ("manifest_tracking_number string, generator_id string, generator_location_state string, "
             "shipped_date string, transporter_ids array<string>")
FILINGS = "handler_id string, current_record string, handler_name string"


def test_transporter_reach(spark):
    manifests = spark.createDataFrame([
        ("M1", "G1", "TX", "20240105", ["T1", "T2", "T1"]),  # T1 listed twice
        ("M1", "G1", "TX", "20240105", ["T1", "T2", "T1"]),  # exact copy
        ("M2", "G2", "OK", "20230301", ["T1"]),
        ("M3", "G2", None, "2023-03-01", ["T1", None]),       # no state, unreadable date, NULL carrier
        ("M4", "G3", "TX", "20250101", []),                   # no carrier
        ("M5", "G3", "TX", "20250102", ["T9"]),               # carrier unknown to the registry
    ], MANIFESTS)
    filings = spark.createDataFrame([
        ("T1", "Y", "Zeta Haulers"),
        ("T1", "Y", "Alpha Haulers"),  # two current filings: the smaller name wins
        ("T1", "N", "Aaa Old Name"),   # not current
        ("T2", "N", "Old Carrier"),    # no current filing
    ], FILINGS)
    got = {r.transporter_id: tuple(r)[1:] for r in transporter_reach(manifests, filings).collect()}
    # name, manifests, generators, generator_states, first_shipped, last_shipped
    assert got == {
        "T1": ("Alpha Haulers", 3, 2, 2, dt.date(2023, 3, 1), dt.date(2024, 1, 5)),
        "T2": (None, 1, 1, 1, dt.date(2024, 1, 5), dt.date(2024, 1, 5)),
        "T9": (None, 1, 1, 1, dt.date(2025, 1, 2), dt.date(2025, 1, 2)),
    }


def test_the_shuffle_is_as_wide_as_the_table(spark):
    """A task's part must not grow with the table, so no shuffle of manifests has a fixed number of parts."""
    manifests = spark.range(40, numPartitions=40).selectExpr(
        "concat('M', id) AS manifest_tracking_number", "concat('G', id % 7) AS generator_id",
        "'TX' AS generator_location_state", "'20240105' AS shipped_date", "array('T1') AS transporter_ids")
    filings = spark.createDataFrame([("T1", "Y", "Alpha Haulers")], FILINGS)
    reach = transporter_reach(manifests, filings)
    assert [tuple(r)[2:5] for r in reach.collect()] == [(40, 7, 1)]
    plan = reach._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(", 160") == 2
