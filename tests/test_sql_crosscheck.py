"""Each report against its SQL statement of the same result, run by DuckDB on the same tables.

Runs on the smallest scale and on the copy with NULLs, repeated rows and
repeated keys.  Rows are compared as multisets after normalising types.
"""

from __future__ import annotations

import importlib
import os

import duckdb
import pytest

from frames import diff

MODULES = ["siteledger.plans.accounts", "siteledger.plans.domains", "siteledger.plans.air",
           "siteledger.plans.scorecard", "siteledger.plans.industry", "siteledger.plans.roster",
           "siteledger.plans.shipments", "siteledger.plans.search", "siteledger.sources.catalog",
           "siteledger.plans.benchmark", "siteledger.plans.organisations", "siteledger.plans.cross_program",
           "siteledger.plans.reporting", "siteledger.plans.water", "siteledger.plans.corrective"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_job"):
                sql = getattr(mod, attr[:-4].upper() + "_SQL", None)
                if sql is not None:
                    out.append((attr[:-4], getattr(mod, attr), sql))
    from siteledger.plans import risk
    out.append(("risk_summary", risk.air_status_risk_job, risk.RISK_SUMMARY_SQL))
    return out


PAIRS = _pairs()


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


def test_every_sql_statement_has_a_report():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_sql(spark, folder, duck, name, job, sql):
    got = job(spark, folder).toPandas()
    want = duck.execute(sql).df()
    problem = diff(got, want)
    assert problem is None, f"{name} on {os.path.basename(folder)}: {problem}"
