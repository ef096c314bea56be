"""Waste-code profile and receipt lag on hand-worked manifests and lines, copies and odd values included."""

from __future__ import annotations

from siteledger.plans.shipments import receipt_lag, waste_code_profile

MANIFESTS = ("manifest_tracking_number string, generator_id string, des_facility_id string, "
             "shipped_date string, received_date string")
LINES = "manifest_tracking_number string, line_number string, waste_codes array<string>"


def _manifests(spark):
    return spark.createDataFrame([
        ("M1", "G1", "D1", "20240101", "20240111"),
        ("M1", "G1", "D1", "20240101", "20240111"),  # exact copy of the row above
        ("M2", "G1", "D1", "20240101", "20240301"),  # 60 days: late
        ("M3", "G2", "D1", "20240110", None),        # not received
        ("M4", "G2", "D2", "20240110", "20240105"),  # received before shipping
        ("M5", "G9", "D2", "2024-01-01", "20240105"),  # shipped date unreadable
        ("M6", "G1", "D2", "20240102", "20241340"),  # received date not a real date
    ], MANIFESTS)


def _lines(spark):
    return spark.createDataFrame([
        ("M1", "1", ["D001", " f005 "]),
        ("M1", "1", ["D001", " f005 "]),  # repeated line row
        ("M1", "2", ["D001", "D001"]),    # a code listed twice on one line
        ("M2", "1", ["F005", "", None]),
        ("M3", "1", []),
        ("M4", "1", None),
        ("M5", "1", ["D001"]),            # generator of no account
        ("M9", "1", ["D001"]),            # line without a manifest
    ], LINES)


def test_waste_code_profile(spark):
    sites = spark.createDataFrame([(1, "G1"), (1, "G1"), (1, "G2"), (2, "G2")],
                                  "account_id bigint, handler_id string")
    got = sorted(tuple(r) for r in waste_code_profile(_manifests(spark), _lines(spark), sites).collect())
    # (account, code, manifests, lines, generators, share of the account's manifests)
    # Account 1 ships M1, M2, M3, M4, M6 (five manifests); account 2 ships M3, M4.
    assert got == [
        (1, "D001", 1, 2, 1, 20.0),
        (1, "F005", 2, 2, 1, 40.0),
    ]


def test_receipt_lag(spark):
    got = {r.des_facility_id: tuple(r)[1:] for r in receipt_lag(_manifests(spark)).collect()}
    # manifests, received, unreceived, mean_lag_days, max_lag_days, late, before_shipped
    assert got == {
        "D1": (3, 2, 1, 35.0, 60, 1, 0),
        "D2": (3, 1, 1, -5.0, -5, 0, 1),
    }
