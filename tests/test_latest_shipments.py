"""Latest shipments on made-up manifests: many on one day, repeated rows, and accounts with few days."""

from __future__ import annotations

from siteledger.plans.shipments import latest_shipments

MANIFESTS = ("manifest_tracking_number string, shipped_date string, generator_id string, des_facility_name string, "
             "total_quantity_tons string")


def test_latest_shipments(spark):
    rows = [(f"M{n:03d}", f"202401{n % 20 + 1:02d}", "G1", "Site", "1") for n in range(200)] * 2
    rows += [("N1", None, "G2", "Site", "1"), ("N2", "20240105", "G2", "Site", "1"), ("N0", "20240105", "G2", None, "1")]
    manifests = spark.createDataFrame(rows, MANIFESTS)
    sites = spark.createDataFrame([(1, "G1"), (1, "G1"), (2, "G2"), (3, "G9")], "account_id bigint, handler_id string")
    latest = latest_shipments(manifests, sites, 12)
    got = {(r.account_id, r["rank"]): r.manifest_tracking_number for r in latest.collect()}
    wanted = sorted({row[:2] for row in rows[:400]}, key=lambda row: (-int(row[1]), row[0]))[:12]
    assert [got.pop((1, rank)) for rank in range(1, 13)] == [number for number, _ in wanted]
    assert got == {(2, 1): "N0", (2, 2): "N2", (2, 3): "N1"}
    # Earlier days are dropped before repeated rows are looked for.
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert "_since" in plan[plan.index("Aggregate"):]
