"""Company benchmark on hand-worked sites, manifests and air rows, copies and empty companies included."""

from __future__ import annotations

from decimal import Decimal

from siteledger.plans.benchmark import account_benchmark


def test_account_benchmark(spark):
    accounts = spark.createDataFrame([(1,), (2,), (3,)], "account_id bigint")
    sites = spark.createDataFrame([
        (1, "H1", "LQG"),
        (1, "H1", "SQG"),   # a second current filing of the same site
        (1, "H2", "VSQG"),
        (2, "H2", "VSQG"),  # a site two companies share
    ], "account_id bigint, handler_id string, generator_status string")
    manifests = spark.createDataFrame([
        ("M1", "H1", "1.5"),
        ("M1", "H1", "1.5"),  # exact copy
        ("M2", "H2", ""),     # empty tonnage counts as 0
        ("M3", "H2", " 2 "),
        ("M4", "H9", "100"),  # generator of no company
    ], "manifest_tracking_number string, generator_id string, total_quantity_tons string")
    air_sites = spark.createDataFrame([(1, "A1"), (1, "A2"), (1, "A2")], "account_id bigint, pgm_sys_id string")
    violations = spark.createDataFrame([(1, "A1|v1"), (1, "A1|v1"), (1, "A2|v2"), (1, "A2|v3")],
                                       "account_id bigint, viol_key string")
    got = {r.account_id: tuple(r)[1:] for r in
           account_benchmark(accounts, sites, manifests, air_sites, violations).collect()}
    # registry_sites, lqg_sites, manifests, tons, tons_per_site, air_sites, air_violations, per air site
    assert got == {
        1: (2, 1, 3, Decimal("3.5000"), 1.75, 2, 3, 1.5),
        2: (1, 0, 2, Decimal("2.0000"), 2.0, 0, 0, 0.0),
        3: (0, 0, 0, Decimal("0.0000"), 0.0, 0, 0, 0.0),
    }
