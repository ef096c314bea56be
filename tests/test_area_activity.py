"""Area shipping activity and shipping per generator status on hand-worked manifests and filings."""

from __future__ import annotations

from siteledger.plans.shipments import area_activity

DDL = ("manifest_tracking_number string, generator_id string, generator_location_state string, "
       "generator_location_city string, shipped_date string")


def test_area_activity(spark):
    manifests = spark.createDataFrame([
        ("M1", "G1", "TX", "MIDLAND", "20240501"),
        ("M1", "G1", "TX", "MIDLAND", "20240501"),  # exact copy: a row, not a second manifest
        ("M2", "G2", "TX", "MIDLAND", "20250101"),
        ("M3", "G2", "TX", "MIDLAND", "20240430"),  # before the first day
        ("M4", "G3", "TX", "Midland", "20240601"),  # another spelling is another area
        ("M5", "G4", "TX", None, "20240601"),       # no city
        ("M6", "G4", "TX", None, None),             # no shipped date
    ], DDL)
    got = sorted((tuple(r) for r in area_activity(manifests).collect()), key=repr)
    assert got == sorted([
        ("TX", "MIDLAND", 3, 2, 2),
        ("TX", "Midland", 1, 1, 1),
        ("TX", None, 1, 1, 1),
    ], key=repr)


def test_status_shipping_profile(spark):
    from decimal import Decimal

    from siteledger.plans.shipments import status_shipping_profile
    filings = spark.createDataFrame([
        ("H1", "Y", "1"),
        ("H1", "N", "2"),  # an older filing does not count
        ("H2", "Y", "1"),  # a large generator that shipped nothing
        ("H3", "Y", "2"),
        ("H3", "Y", "3"),  # current filings that disagree: counted under both statuses
        ("H4", "Y", None),
    ], "handler_id string, current_record string, fed_waste_generator string")
    manifests = spark.createDataFrame([
        ("M1", "H1", "1.5"),
        ("M1", "H1", "1.5"),  # exact copy
        ("M2", "H1", ""),
        ("M3", "H3", "2"),
        ("M4", "H9", "5"),    # generator without a current filing
    ], "manifest_tracking_number string, generator_id string, total_quantity_tons string")
    got = {r.generator_status: tuple(r)[1:] for r in status_shipping_profile(filings, manifests).collect()}
    # sites, shipping_sites, manifests, tons, manifests and tons per shipping site
    assert got == {
        "LQG": (2, 1, 2, Decimal("1.5000"), 2.0, 1.5),
        "SQG": (1, 1, 1, Decimal("2.0000"), 1.0, 2.0),
        "VSQG": (1, 1, 1, Decimal("2.0000"), 1.0, 2.0),
        "Other": (1, 0, 0, Decimal("0.0000"), 0.0, 0.0),
    }
