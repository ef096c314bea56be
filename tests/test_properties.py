"""Properties on the given tables: quarterly sums add up, and results ignore partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import diff
from siteledger.plans import accounts, air, scorecard, shipments


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quarterly_event_sums_equal_overall(spark, folder):
    overall = {r.account_id: r for r in scorecard.account_scorecard_job(spark, folder).collect()}
    quarterly = scorecard.quarterly_scorecard_job(spark, folder)
    sums = {r.account_id: r for r in quarterly.groupBy("account_id").agg(
        F.sum("open_violations").alias("open_violations"), F.sum("total_penalties").alias("total_penalties"),
        F.count(F.lit(1)).alias("quarters")).collect()}
    assert overall
    for acct, row in overall.items():
        got = sums.get(acct)
        if got is None:
            assert row.open_violations == 0 and row.total_penalties == 0.0
            continue
        assert got.open_violations == row.open_violations
        assert got.total_penalties == pytest.approx(row.total_penalties, abs=1e-6)
        assert got.quarters <= len(air.DEFAULT_WINDOW.quarters())


def test_overall_facilities_are_the_last_quarter(spark, folder):
    overall = {r.account_id: r.facilities for r in scorecard.account_scorecard_job(spark, folder).collect()}
    last = air.DEFAULT_WINDOW.quarters()[-1][0]
    q = {r.account_id: r.facilities for r in scorecard.quarterly_scorecard_job(spark, folder)
         .filter(F.col("quarter") == last).collect()}
    for acct, n in overall.items():
        assert q.get(acct, 0) == n


@pytest.mark.parametrize("job", [accounts.account_site_counts_job, shipments.vendor_ranking_job,
                                 shipments.shipment_summary_job, accounts.assigned_sites_job,
                                 shipments.waste_code_profile_job, shipments.transporter_reach_job,
                                 ])
def test_results_do_not_depend_on_partitioning(spark, folder, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, folder).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(one, many) is None
