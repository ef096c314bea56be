"""Companies across programs, beside their peers, and their waste reports.  All rows are invented."""

from __future__ import annotations

import pytest

from siteledger.operators.rules import load_rules
from siteledger.plans.accounts import account_sites
from siteledger.plans.cross_program import account_peer_comparison, site_cross_program_profile
from siteledger.plans.reporting import biennial_reporting_gaps
from siteledger.plans.search import search_all_terms

FILING = ("handler_id string, activity_location string, source_type string, seq_number string, current_record string, "
          "handler_name string, contact_email_address string, fed_waste_generator string, naics_codes array<string>, "
          "receive_date string, location_state string, location_city string, location_zip string")


def filing(site, name, status, code, seq="1", current="Y", email=None):
    return (site, "TX", "N", seq, current, name, email, status, code and [code], "20240101", "TX", "Town", "00001")


@pytest.fixture(scope="module")
def world(spark):
    """ACME has A1 (two filings), A2 and A3; B1 to B4 are other sites."""
    filings = [filing("A1", "ACME ONE", "2", "111000"), filing("A1", "ACME ONE", "1", "111000", "2"),
               filing("A2", "ACME TWO", "N", "111000"), filing("A3", "ACME THREE", "1", "222"),
               filing("A3", "OTHER NAME", "1", "111999", "2"),
               filing("B1", "MILL", "1", "111"), filing("B2", "MILL", None, "111"), filing("B3", "MILL", "3", None),
               filing("B4", "MILL", "1", "111", current="N"), filing("A1", "ACME OLD", "1", "333", "0", "N")]
    rules = [(1, 1, "match", "handler_name", ["ACME%"], [], True, None),
             (2, 1, "match", "handler_name", ["NOBODY%"], [], True, None)]
    tables = {
        "filings": (filings, FILING),
        "rules": (rules, "account_id long, rule_order int, rule_kind string, field string, any_of array<string>, "
                         "none_of array<string>, ignore_case boolean, label string"),
        "lookup": ([("111", "Farms"), ("222", "Mines")], "naics_code string, naics_desc string"),
        # R1 stands for two sites of ACME, R2 for one of ACME and one other, R3 for another site only.
        "links": ([("A1", "R1"), ("A2", "R1"), ("A1", "R1"), ("A2", "R2"), ("B1", "R2"), ("B2", "R3"), ("ZZ", "R3")],
                  "handler_id string, registry_id string"),
        "air": ([("P1", "R1"), ("P2", "R1"), ("P3", "R2"), ("P4", "R3"), ("P5", "R9")], "pgm_sys_id string, registry_id string"),
        "violations": ([("P1", "v1"), ("P1", "v1"), ("P2", "v2"), ("P3", "v3"), ("P4", "v4"), ("P4", "v5"), ("P5", "v6")],
                       "pgm_sys_id string, activity_id string"),
        "actions": ([("P3", "a1"), ("P3", "a1")], "pgm_sys_id string, activity_id string"),
        "manifests": ([("M1", "A1", "2.5"), ("M1", "A1", "2.5"), ("M2", "A1", ""), ("M3", "B1", "9")],
                      "manifest_tracking_number string, generator_id string, total_quantity_tons string")}
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}


def test_profile_counts_each_event_once_per_site(world):
    sites = account_sites(world["filings"], load_rules(world["rules"]))
    rows = site_cross_program_profile(sites, world["manifests"], world["links"], world["air"], world["violations"], world["actions"])
    got = {(r.account_id, r.handler_id): (r.generator_status, r.manifests, float(r.tons), r.air_sites, r.air_violations, r.air_actions)
           for r in rows.collect()}
    assert got == {(1, "A1"): ("LQG", 2, 2.5, 2, 2, 0), (1, "A2"): ("Not a Generator", 0, 0.0, 3, 3, 1),
                   (1, "A3"): ("LQG", 0, 0.0, 0, 0, 0)}


def test_peers_are_all_other_sites_of_the_subsector(world):
    rows = account_peer_comparison(world["filings"], world["lookup"], load_rules(world["rules"]), world["links"],
                                   world["air"], world["violations"]).collect()
    got = {(r.account_id, r.subsector_desc): tuple(r)[2:] for r in rows}
    # Farms: A1 and A2 are found by name there; A3 files there under another name, so it is neither own nor peer.
    # v1 and v2 stand behind ACME only; v3 also behind B1, so both groups have it.
    assert got == {(1, "Farms"): (2, 50.0, 50.0, 50.0, 1.5, 2, 50.0, 0.0, 0.0, 1.5),
                   (1, "Mines"): (1, 100.0, 0.0, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0)}


def test_reports_and_shipments_are_aligned_by_cycle(spark, world):
    records = [("REPORT", "A1", "2021", "1.5"), ("REPORT", "A1", "2021", None), ("REPORT", "B1", "2023", "7"),
               ("REPORT", "A1", None, "5"), ("EVALUATION", "A2", "2019", None)]
    manifests = [("M1", "A1", "20210305", "2"), ("M1", "A1", "20210305", "2"), ("M2", "A2", "20210101", "3"), ("M3", "A2", None, "4"),
                 ("M4", "A1", "20220101", "8"), ("M5", "A1", "20231231", "1"), ("M6", "B1", "20210101", "6")]
    sites = spark.createDataFrame([(1, "A1"), (1, "A2"), (2, "A2")], "account_id long, handler_id string")
    rules = spark.createDataFrame([(n, "domain", [f"d{n}"]) for n in (1, 2, 3)], "account_id long, rule_kind string, any_of array<string>")
    rows = biennial_reporting_gaps(
        spark.createDataFrame(records, "record_kind string, handler_id string, report_cycle string, shipped_tons string"),
        spark.createDataFrame(manifests, "manifest_tracking_number string, generator_id string, shipped_date string, "
                                         "total_quantity_tons string"), sites, rules).collect()
    got = {(r.account_id, r.report_cycle): tuple(map(float, tuple(r)[2:])) for r in rows}
    nothing = (0,) * 7
    assert got == {(1, "2021"): (1, 2, 1.5, 2, 5, 1, 3), (1, "2023"): (0, 0, 0, 1, 1, 1, 1), (2, "2021"): (0, 0, 0, 1, 3, 1, 3),
                   (2, "2023"): nothing, (3, "2021"): nothing, (3, "2023"): nothing}


def test_every_term_must_be_in_the_name(spark):
    rows = [filing("H1", "Freight by TARNWELL", "1", None), filing("H2", "tarnwellfreighter", "X", None, email="ops@aaa.example"),
            filing("H3", "Tarnwell", "1", None), filing("H4", None, "1", None), filing("H5", "tarnwell freight", "1", None, email="x@Depot"),
            filing("H6", "tarnwell freight", "1", None, current="N"), filing("H7", "freight chemical tarnwell", None, None)]
    searches = {"a": ["freight", "tarnwell"], "b": ["chemical"]}
    got = search_all_terms(spark.createDataFrame(rows, FILING), searches, ["%@d%", "%@f%"]).collect()
    assert sorted((r.search, r.handler_id, r.generator_status) for r in got) == [
        ("a", "H1", "LQG"), ("a", "H2", "Other"), ("a", "H7", "Other"), ("b", "H7", "Other")]
