"""Small cases worked out by hand: scorecard, permits in force, rules and roster.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from siteledger.operators.rules import assign_accounts, load_rules
from siteledger.plans import air, roster, scorecard, water
from siteledger.plans.accounts import account_sites, near_misses

WINDOW = air.ScoreWindow(dt.date(2024, 5, 15), 0)


@pytest.fixture(scope="module")
def air_case(spark):
    sites = spark.createDataFrame([(1, "A1"), (1, "A2"), (1, "A3"), (2, "A9")], "account_id bigint, pgm_sys_id string")
    history = spark.createDataFrame([
        ("A1", "OPR", "01/01/2020", None), ("A2", "OPR", "01/01/2020", None),
        ("A2", "CLS", "01/01/2020", "04/10/2024"), ("A3", " SEA ", "04/01/2024", None)],
        "pgm_sys_id string, air_operating_status_code string, begin_date string, updated_date string")
    evals = spark.createDataFrame([
        ("A1", "e1", "01-15-2024", "FCE On-Site", "Inspection"), ("A1", "e1", "01-15-2024", "FCE On-Site", "Inspection"),
        ("A2", "e2", "03-31-2024", "PCE Off-Site", "Inspection"), ("A1", "e3", "04-02-2024", "PCE On-Site", "Review"),
        ("A1", "e4", "12-31-2023", "FCE On-Site", "Inspection"), ("A9", "e5", "02-02-2024", "FCE On-Site", "Inspection")],
        "pgm_sys_id string, activity_id string, actual_end_date string, comp_monitor_type_desc string, "
        "activity_type_desc string")
    viols = spark.createDataFrame([
        ("A1", "v1", "01-20-2024", "01-30-2024", "Title V"), ("A2", "v2", "02-01-2024", "02-06-2024", None),
        ("A1", "v3", "04-05-2024", None, "Title V")],
        "pgm_sys_id string, activity_id string, earliest_frv_determ_date string, hpv_resolved_date string, "
        "program_descs string")
    actions = spark.createDataFrame([
        ("A1", "f1", "FORMAL", "02/10/2024", "1000.50"), ("A2", "f2", "FORMAL", "04/20/2024", None),
        ("A1", "i1", "INFORMAL", "03/01/2024", None)],
        "pgm_sys_id string, activity_id string, action_kind string, action_date string, penalty_amount string")
    active = air.active_sites_asof(history, sites, WINDOW)
    ev = air.evaluation_facts(evals, sites, WINDOW)
    vi = air.violation_facts(viols, sites, WINDOW)
    ac = air.action_facts(actions, sites, WINDOW)
    return sites, active, ev, vi, ac


EXPECTED = {
    None: (2, 3, 2, 1, 3, 3, 1000.5, 1, 33.3, 100.0, 7, 1.5, 3.0, 3.0),
    "2024Q1": (2, 2, 2, 1, 2, 2, 1000.5, 0, 50.0, 100.0, 7, 1.0, 2.0, 2.0),
    "2024Q2": (2, 1, 1, 0, 1, 1, 0.0, 1, 0.0, 50.0, None, 1.0, 0.0, 0.0),
}


def test_overall_scorecard(spark, air_case):
    _, active, ev, vi, ac = air_case
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    row = scorecard.account_scorecard(accounts, active, ev, vi, ac, WINDOW).first()
    assert tuple(row[c] for c in scorecard.MEASURES) == EXPECTED[None]


def test_quarterly_scorecard(spark, air_case):
    _, active, ev, vi, ac = air_case
    rows = {r.quarter: r for r in scorecard.quarterly_scorecard(active, ev, vi, ac)
            .filter(F.col("account_id") == 1).collect()}
    assert set(rows) == {"2024Q1", "2024Q2"}
    for q in ("2024Q1", "2024Q2"):
        assert tuple(rows[q][c] for c in scorecard.MEASURES) == EXPECTED[q]


def test_breakdowns(spark, air_case):
    _, _, ev, vi, _ = air_case
    evals = {r.eval_type_desc: tuple(r)[2:] for r in scorecard.evaluation_breakdown(ev)
             .filter("account_id = 1").collect()}
    assert evals == {"Inspection": (2, 66.7, 100.0), "Review": (1, 33.3, 0.0)}
    viols = {r.viol_short_desc: tuple(r)[2:] for r in scorecard.violation_breakdown(vi)
             .filter("account_id = 1").collect()}
    assert viols == {"Air Program Violation": (1, 5.0, 33.3), "Title V": (2, 10.0, 66.7)}


def test_account_without_history_counts_every_site(spark):
    sites = spark.createDataFrame([(7, "B1"), (7, "B2"), (8, "C1")], "account_id bigint, pgm_sys_id string")
    history = spark.createDataFrame([("C1", "OPR", "unknown", None), ("C1", "CLS", "05/01/2024", None)],
                                    "pgm_sys_id string, air_operating_status_code string, begin_date string, "
                                    "updated_date string")
    got = air.active_sites_asof(history, sites, WINDOW).collect()
    assert sorted((r.account_id, r.quarter, r.pgm_sys_id) for r in got) == [
        (7, "2024Q1", "B1"), (7, "2024Q1", "B2"), (7, "2024Q2", "B1"), (7, "2024Q2", "B2")]


def test_same_day_status_tie_takes_smallest_code(spark):
    history = spark.createDataFrame([("S", "OPR", "01/01/2024", None), ("S", "CLS", "01/01/2024", None)],
                                    "pgm_sys_id string, air_operating_status_code string, begin_date string, "
                                    "updated_date string")
    row = air.latest_status(history).first()
    assert (row.status_code, row.is_active) == ("CLS", False)


def test_water_permits_in_force(spark):
    window = air.ScoreWindow(dt.date(2024, 3, 31), 0)
    permits = spark.createDataFrame([
        ("N1", "1", "EFF", "01/01/2020", "03/31/2024"), ("N2", "1", "ADC", "03/31/2024", None),
        ("N3", "1", "EFF", "01/01/2020", "junk"), ("N4", "1", "EFF", None, "12/31/2030"),
        ("N5", "1", "TRM", "01/01/2020", "12/31/2030"), ("N6", "1", "EFF", "01/01/2020", "12/31/2030"),
        ("N6", "2", "TRM", "01/01/2020", "12/31/2030")],
        "external_permit_nmbr string, version_nmbr string, permit_status_code string, effective_date string, "
        "expiration_date string")
    sites = spark.createDataFrame([(1, f"N{i}") for i in range(1, 7)], "account_id bigint, npdes_id string")
    got = water.water_active_sites_asof(permits, sites, window).filter("quarter = '2024Q1'").collect()
    assert sorted(r.pgm_sys_id for r in got) == ["N1", "N2", "N3", "N6"]


def test_water_facts_keep_one_row_per_key(spark):
    sites = spark.createDataFrame([(1, "N1")], "account_id bigint, npdes_id string")
    insp = spark.createDataFrame([("N1", "a", "02/01/2024", "Sampling"), ("N1", "a", "02/01/2024", "Sampling"),
                                  ("N1", "b", None, "Sampling")],
                                 "npdes_id string, activity_id string, actual_begin_date string, "
                                 "comp_monitor_type_desc string")
    v1 = spark.createDataFrame([("N1", "x", "01/10/2024", "01/20/2024")],
                               "npdes_id string, npdes_violation_id string, rnc_detection_date string, "
                               "rnc_resolution_date string")
    acts = spark.createDataFrame([("N1", "E1", "03/01/2024", "100.25", None)],
                                 "npdes_id string, enf_identifier string, settlement_entered_date string, "
                                 "fed_penalty_assessed_amt string, state_local_penalty_amt string")
    window = air.ScoreWindow(dt.date(2024, 3, 31), 0)
    ev = water.water_evaluation_facts(insp, sites, window)
    vi = water.water_violation_facts([v1, v1], sites, window)
    ac = water.water_action_facts(acts, sites, window)
    assert ev.count() == 1 and vi.count() == 1
    assert vi.first().days_to_resolve == 10
    assert float(ac.first().penalty_amt) == 100.25
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    permits = spark.createDataFrame([("N1", "1", "EFF", "01/01/2020", None)],
                                    "external_permit_nmbr string, version_nmbr string, permit_status_code string, "
                                    "effective_date string, expiration_date string")
    active = water.water_active_sites_asof(permits, sites, window)
    card = water.water_account_scorecard(accounts, active, ev, vi, ac, window).first()
    assert (card.facilities, card.evaluations, card.violations, card.viol_rate_pct, card.expected_violations) == \
        (1, 1, 1, 0.0, 0.0)


@pytest.fixture(scope="module")
def rule_case(spark):
    rules_df = spark.createDataFrame([
        (1, 1, "match", "handler_name", ["%ACME%"], [], True, None),
        (1, 2, "match", "contact_email_address", ["%@acme.example"], [], True, None),
        (1, 3, "deny", "handler_name", ["%HOA%"], [], True, None),
        (1, 10, "label", "handler_name", ["%FREIGHT%"], ["%LEASING%"], True, "Freight"),
        (1, 11, "label", "handler_name", ["%ACME%"], [], True, "Other Acme"),
        (1, 20, "domain", "email_domain", ["acme.example"], [], True, None)],
        "account_id bigint, rule_order int, rule_kind string, field string, any_of array<string>, "
        "none_of array<string>, ignore_case boolean, label string")
    filings = spark.createDataFrame([
        ("H1", "TX", "N", "1", "Y", "ACME FREIGHT", None, "1"),
        ("H2", "TX", "N", "1", "Y", "DEPOT 7", "OPS@ACME.EXAMPLE", "2"),
        ("H3", "TX", "N", "1", "Y", "YARD 2", "j.acme@other.example", None),
        ("H4", "TX", "N", "1", "N", "ACME OLD", None, "N"),
        ("H5", "TX", "N", "1", "Y", "ACME HOA", None, "3"),
        ("H6", "TX", "N", "1", "Y", None, None, "1"),
        ("H7", "TX", "N", "1", "Y", "ACME FREIGHT LEASING", None, "U")],
        "handler_id string, activity_location string, source_type string, seq_number string, "
        "current_record string, handler_name string, contact_email_address string, fed_waste_generator string")
    filings = (filings.withColumn("receive_date", F.lit("20240101")).withColumn("location_state", F.lit("TX")))
    rules = load_rules(rules_df)
    return rules_df, rules, filings, account_sites(filings, rules)


def test_account_sites_rules(rule_case):
    _, _, _, sites = rule_case
    got = {r.handler_id: (r.business_unit, r.generator_status) for r in sites.collect()}
    assert got == {"H1": ("Freight", "LQG"), "H2": ("Other", "SQG"), "H7": ("Other Acme", "Other")}


def test_near_misses(rule_case):
    _, rules, filings, _ = rule_case
    got = {(r.handler_name, r.contact_email_address) for r in near_misses(filings, rules).collect()}
    assert got == {("YARD 2", "j.acme@other.example"), ("ACME HOA", None)}


def test_roster_measures(spark, rule_case):
    _, _, filings, sites = rule_case
    ros = spark.createDataFrame([(i, 1, f"F{i}", "Freight", "Active", "EPA", h)
                                 for i, h in enumerate(["H1", "H3", "H4", "H9"])],
                                "roster_row_id bigint, account_id bigint, facility_id string, business_unit string, "
                                "site_status string, id_type string, id_value string")
    sites = sites.filter(F.col("handler_id").isin("H1", "H2"))
    cov = roster.roster_coverage(ros, filings, sites).first()
    assert (cov.roster_ids, cov.matched, cov.rule_sites, cov.match_rate, cov.coverage, cov.registry_only) == \
        (4, 2, 2, 50.0, 100.0, 0)
    missed = {r.handler_id for r in roster.roster_missed_by_rule(ros, filings, sites).collect()}
    missing = {r.handler_id for r in roster.registry_missing_from_roster(ros, sites).collect()}
    assert (missed, missing) == ({"H3"}, {"H2"})


def test_many_accounts_equal_one_at_a_time(spark, rule_case):
    rules_df, _, filings, _ = rule_case
    second = rules_df.withColumn("account_id", F.lit(2).cast("bigint"))
    both = load_rules(rules_df.unionByName(second))
    together = assign_accounts(filings, both).select("account_id", "handler_id", "business_unit").collect()
    alone = assign_accounts(filings, load_rules(rules_df)).select("handler_id", "business_unit").collect()
    assert sorted((r.handler_id, r.business_unit) for r in together if r.account_id == 2) == \
        sorted(tuple(r) for r in alone)


def test_corrective_action_rate(spark):
    from siteledger.plans.corrective import corrective_action_rate
    filings = spark.createDataFrame([
        ("H1", "Y", "1", None, None), ("H2", "Y", "1", None, None), ("H3", "Y", "1", None, None),
        ("H4", "Y", None, "Y", None), ("H5", "N", "1", None, None), ("H1", "Y", "1", None, None)],
        "handler_id string, current_record string, fed_waste_generator string, transporter string, "
        "tsd_activity string")
    events = spark.createDataFrame([("H1", "E1"), ("H1", "E1"), ("H2", "E2"), ("H5", "E5"), ("H9", "E9")],
                                   "area_handler_id string, event_handler_id string")
    got = {(r.generator_status, r.handler_type): (r.sites, r.event_sites, r.rate)
           for r in corrective_action_rate(filings, events).collect()}
    assert got == {("LQG", "Generator"): (3, 2, 66.7), ("Other", "Transporter"): (1, 0, 0.0)}


def test_scorecard_with_nested_breakdowns(spark, air_case):
    _, active, ev, vi, ac = air_case
    accounts = spark.createDataFrame([(1,), (3,)], "account_id bigint")
    card = scorecard.account_scorecard(accounts, active, ev, vi, ac, WINDOW)
    rows = {r.account_id: r for r in scorecard.scorecard_with_breakdowns(card, ev, vi).collect()}
    assert [tuple(x) for x in rows[1].eval_type_breakdown] == [("Inspection", 2, 66.7, 100.0), ("Review", 1, 33.3, 0.0)]
    assert [tuple(x) for x in rows[1].viol_short_breakdown] == [("Air Program Violation", 1, 5.0, 33.3),
                                                               ("Title V", 2, 10.0, 66.7)]
    assert rows[3].eval_type_breakdown == [] and rows[3].viol_short_breakdown == []


def test_quarters_count_distinct_events(spark):
    from siteledger.plans.air import quarter_events

    evaluations = spark.createDataFrame([("a", "01-01-2024"), ("a", "3-31-2024"), ("b", "02-10-2024"), ("c", "07-01-2025"),
                                         ("d", None)], "activity_id string, actual_end_date string")
    violations = spark.createDataFrame([("v", "06-30-2025")], "activity_id string, earliest_frv_determ_date string")
    actions = spark.createDataFrame([("x", "4/1/2024"), ("y", "?")], "activity_id string, action_date string")
    rows = {r.quarter: (r.evaluations, r.violations, r.actions)
            for r in quarter_events(evaluations, violations, actions).collect()}
    assert len(rows) == 22
    assert {q: n for q, n in rows.items() if any(n)} == {"2024Q1": (2, 0, 0), "2024Q2": (0, 0, 1), "2025Q2": (0, 1, 0)}
