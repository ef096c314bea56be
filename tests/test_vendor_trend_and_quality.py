"""Vendor trend and manifest quality reports on hand-worked manifests, copies and odd values included."""

from __future__ import annotations

from siteledger.plans.shipments import account_vendor_trend, typed_manifest_quality

DDL = ("manifest_tracking_number string, shipped_date string, received_date string, generator_id string, "
       "generator_location_state string, des_facility_id string, total_quantity_kg string, "
       "total_quantity_tons string, transporter_ids array<string>")


def _manifests(spark):
    return spark.createDataFrame([
        # Two carriers on one manifest, and an exact copy of that row.
        ("M1", "20240105", "20240110", "G1", "TX", "D1", "10", "0.01", ["T1", "T2"]),
        ("M1", "20240105", "20240110", "G1", "TX", "D1", "10", "0.01", ["T1", "T2"]),
        ("M2", "20240220", None, "G1", "TX", "D2", "", "1.5", ["T1"]),
        ("M3", "20240401", "20240402", "G2", "tx", "D1", "5", "x", []),
        # Shipped date that is not a real date: its quarter is NULL, kept as a group.
        ("M4", "20241332", "20250101", "G1", None, "D1", " 7 ", None, ["T3"]),
        # A generator no company owns.
        ("M5", "20240101", "20240101", "G9", "CA", "D9", "1", "1", ["T9"]),
    ], DDL)


def test_account_vendor_trend(spark):
    sites = spark.createDataFrame([(1, "G1"), (1, "G1"), (1, "G2"), (2, "G2")], "account_id bigint, handler_id string")
    def key(t):
        return (t[0], t[1] or "", t[2], t[3])

    got = sorted(((r.account_id, r.quarter, r.vendor_type, r.vendor_id, r.manifests, r.share_pct)
                  for r in account_vendor_trend(_manifests(spark), sites).collect()), key=key)
    assert got == sorted([
        (1, "2024Q1", "transport", "T1", 2, 100.0),
        (1, "2024Q1", "transport", "T2", 1, 50.0),
        (1, "2024Q1", "disposal", "D1", 1, 50.0),
        (1, "2024Q1", "disposal", "D2", 1, 50.0),
        (1, "2024Q2", "disposal", "D1", 1, 100.0),
        (1, None, "transport", "T3", 1, 100.0),
        (1, None, "disposal", "D1", 1, 100.0),
        (2, "2024Q2", "disposal", "D1", 1, 100.0),
    ], key=key)


def test_typed_manifest_quality(spark):
    got = {r.generator_location_state: tuple(r)[1:] for r in typed_manifest_quality(_manifests(spark)).collect()}
    # manifests, no_shipped_date, no_received_date, no_kg, no_tons, unusable, unusable_pct
    assert got == {
        "TX": (2, 0, 1, 1, 0, 0, 0.0),
        "tx": (1, 0, 0, 0, 1, 1, 100.0),
        None: (1, 1, 0, 0, 1, 1, 100.0),
        "CA": (1, 0, 0, 0, 0, 0, 0.0),
    }
