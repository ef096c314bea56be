"""Plan shapes of every report: no row-multiplying or Python steps in the physical plans.

Each report's plan is checked for nested-loop joins, Cartesian products and
Python evaluation, any of which would make the work grow faster than the data
or leave the JVM.  Reports that count several columns' distinct values read
their main table once.
"""

from __future__ import annotations

import importlib
import os

import pytest

MODULES = ["siteledger.plans.accounts", "siteledger.plans.domains", "siteledger.plans.air",
           "siteledger.plans.scorecard", "siteledger.plans.industry", "siteledger.plans.roster",
           "siteledger.plans.shipments", "siteledger.plans.search", "siteledger.sources.catalog",
           "siteledger.plans.benchmark", "siteledger.plans.risk"]

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "EvalPython")


def _jobs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        out += [(attr, getattr(mod, attr)) for attr in sorted(dir(mod))
                if attr.endswith("_job") and callable(getattr(mod, attr))]
    return out


JOBS = _jobs()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_has_no_forbidden_steps(spark, data_root, name, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize("name", ["shipment_summary_job", "area_activity_job", "transporter_reach_job",
                                  "destination_state_totals_job", "verify_generator_status_job"])
def test_manifests_are_scanned_once(spark, data_root, name):
    df = dict(JOBS)[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("/manifests.parquet") == 1
