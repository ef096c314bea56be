"""Organisations by shared addresses and IDs, and domains ranked with ties.  All rows are invented."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from siteledger.operators.components import connected_components
from siteledger.plans.organisations import organisation_clusters, prospect_domains

FILING = "handler_id string, current_record string, contact_email_address string, fed_waste_generator string"


def smallest_reachable(nodes, links):
    """By walking from every node in ascending order."""
    near = {n: set() for n in nodes}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for start in sorted(nodes):
        todo = [start] if start not in root else []
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return root


def test_components_equal_a_walk_over_the_links(spark):
    rng = random.Random(2)
    nodes = list(range(400))
    links = [(i, i + 1) for i in range(100, 160)] + [(399, n) for n in range(200, 300)]
    links += [tuple(rng.sample(range(300, 399), 2)) for _ in range(70)]
    rng.shuffle(links)
    rows = links + links[:5] + [(7, 7), (None, 8), (8, None)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(rows, "a int, b int")).collect()}
    wanted = smallest_reachable(nodes, links)
    assert got == {n: root for n, root in wanted.items() if n != root}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_chains_and_one_hot_address_give_one_organisation(spark):
    def site(n):
        return f"S{n:05d}"

    # S0 to S2999 share one address in two spellings; S3000 to S3039 hang together link by link.
    filings = [(site(n), "Y", " Office@Hub.example" if n % 2 else "OFFICE@HUB.EXAMPLE ", "1") for n in range(3000)]
    filings += [(site(3000 + n), "Y", f"a{(n + 1) // 2}@chain.example", "1") for n in range(0, 40)]
    registry = [(site(3000 + n + k), f"R{n}") for n in range(0, 39, 2) for k in (0, 1)]
    # No address, no site, an older filing's address, and the hub's address only in the past.
    filings += [("T1", "Y", None, "1"), ("T2", "Y", "", "1"), ("T3", "Y", "0.0", "1"), ("T4", "Y", "nobody", "1"),
                ("T5", "Y", "nobody", "1"), ("T6", "N", "office@hub.example", "1"), ("T7", "Y", None, "1"),
                ("T7", "N", "office@hub.example", "1")]
    registry += [("T1", "R900"), ("UNKNOWN", "R900"), ("T2", "R900"), ("T2", "R900"), ("T3", None), ("T7", None)]
    rows = organisation_clusters(spark.createDataFrame(filings + filings[:10], FILING),
                                 spark.createDataFrame(registry, "handler_id string, registry_id string")).collect()
    got = {r.handler_id: (r.organisation_id, r.organisation_sites) for r in rows}
    assert len(rows) == len(got) == 3000 + 40 + 6
    assert {got[site(n)] for n in range(3000)} == {(site(0), 3000)}
    assert {got[site(3000 + n)] for n in range(40)} == {(site(3000), 40)}
    assert got["T1"] == got["T2"] == ("T1", 2)
    assert all(got[t] == (t, 1) for t in ("T3", "T4", "T5", "T7"))


def test_prospect_domains(spark):
    filings = [("H1", "Y", "a@Big.example ", "1"), ("H2", "Y", "b@BIG.example", "2"), ("H2", "N", "b@old.example", "1"),
               ("H3", "Y", "c@sub.big.example", "1"), ("H4", "Y", "no address", "1"), ("H5", "Y", "x@ ", "1")]
    contacts = [("H3", "certification", "z@small.example"), ("H1", "reporting", "z@unused.example")]
    manifests = [("M1", "H1", "1.5"), ("M1", "H1", "1.5"), ("M2", "H1", "x"), ("M3", "H3", "2")]
    records = [("EVALUATION", "H1", "Y"), ("EVALUATION", "H1", "N"), ("REPORT", "H1", "Y"), ("EVALUATION", "H3", "Y")]
    rules = [(1, "domain", [" big.example "]), (1, "match", ["small.example"])]
    rows = prospect_domains(
        spark.createDataFrame(filings, FILING),
        spark.createDataFrame(contacts, "handler_id string, contact_source string, email string"),
        spark.createDataFrame(manifests, "manifest_tracking_number string, generator_id string, total_quantity_tons string"),
        spark.createDataFrame(records, "record_kind string, handler_id string, found_violation string"),
        spark.createDataFrame(rules, "account_id long, rule_kind string, any_of array<string>"))
    got = {r.domain: (r.sites, r.large_generators, float(r.tons), r.violations, r.tracked, r.site_rank) for r in rows.collect()}
    assert got == {"BIG.EXAMPLE": (2, 1, 1.5, 1, True, 1), "SUB.BIG.EXAMPLE": (1, 1, 2.0, 1, False, 2),
                   "SMALL.EXAMPLE": (1, 1, 2.0, 1, False, 2)}
    assert rows.filter(F.col("domain") == "OLD.EXAMPLE").count() == 0
