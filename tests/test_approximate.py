"""Approximate reports against brute-force exact answers computed with DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from siteledger.plans import shipments


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_generators_per_destination_within_five_percent(spark, folder):
    got = {r.des_facility_id: r for r in shipments.approx_generators_per_destination_job(spark, folder).collect()}
    want = duckdb.sql(f"""SELECT des_facility_id, count(DISTINCT generator_id) AS g, count(*) AS n
                          FROM '{folder}/manifests.parquet' GROUP BY 1""").fetchall()
    assert len(got) == len(want)
    for dest, exact, rows in want:
        assert got[dest].shipments == rows
        assert abs(got[dest].generators_est - exact) <= 0.05 * exact


def test_weight_quantiles_hold_rank_within_one_percent(spark, folder):
    got = {r.generator_location_state: r for r in shipments.approx_shipment_weight_quantiles_job(spark, folder).collect()}
    values = duckdb.sql(f"""SELECT generator_location_state, list(TRY_CAST(trim(total_quantity_kg) AS DOUBLE)
                                   ORDER BY TRY_CAST(trim(total_quantity_kg) AS DOUBLE))
                            FROM '{folder}/manifests.parquet'
                            WHERE TRY_CAST(trim(total_quantity_kg) AS DOUBLE) IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(values)
    for state, vals in values:
        row = got[state]
        n = len(vals)
        assert row.shipments == n
        for q, v in ((0.5, row.p50_kg), (0.9, row.p90_kg)):
            target = q * n
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= target <= hi + slack, (state, q, v)
