"""Roster reconciliation: a company's own site list against the registry.

Roster identifiers stay a DataFrame and meet the registry through joins on
the identifier, never through an ID list spliced into a query, so the plan
does not grow with the roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.codes import generator_status
from siteledger.functions.numbers import pct
from siteledger.operators.rules import RuleSet, label_for_account, load_rules
from siteledger.plans.accounts import account_sites, current_filings
from siteledger.sources.tables import FILING_KEY, Tables


def epa_ids(roster: DataFrame) -> DataFrame:
    """Roster rows whose identifier type is exactly 'EPA' (value as written)."""
    return roster.filter(F.col("id_type") == "EPA")


def roster_matches(roster: DataFrame, filings: DataFrame) -> DataFrame:
    """Current filings whose handler ID is on an account's roster as an EPA ID.

    Repeated roster IDs give one row: the roster side is reduced to distinct
    (account, ID) pairs before the join.
    """
    ids = epa_ids(roster).select("account_id", F.col("id_value").alias("handler_id")).distinct()
    cur = current_filings(filings).select(*FILING_KEY, "handler_name", "fed_waste_generator")
    return (cur.join(ids, "handler_id")
            .select("account_id", "handler_id", "seq_number", "handler_name",
                    generator_status("fed_waste_generator").alias("generator_status")))


def roster_coverage(roster: DataFrame, filings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per roster account: roster EPA rows (L), matched filings (M), rule sites (T) and rates.

    match_rate = 100 M / L and coverage = 100 M / T; registry_only = T - M,
    which can be negative because M is not a subset of T.
    """
    accounts = roster.select("account_id").distinct()
    l_count = epa_ids(roster).groupBy("account_id").agg(F.count(F.lit(1)).alias("roster_ids"))
    ids = epa_ids(roster).select("account_id", F.col("id_value").alias("handler_id")).distinct()
    cur = current_filings(filings).select(*FILING_KEY)
    m_count = (cur.join(ids, "handler_id").groupBy("account_id")
               .agg(F.count(F.lit(1)).alias("matched")))
    t_count = sites.groupBy("account_id").agg(F.count(F.lit(1)).alias("rule_sites"))
    zero = F.lit(0).cast("bigint")
    out = (accounts.join(l_count, "account_id", "left").join(m_count, "account_id", "left")
           .join(t_count, "account_id", "left")
           .select("account_id", F.coalesce("roster_ids", zero).alias("roster_ids"),
                   F.coalesce("matched", zero).alias("matched"),
                   F.coalesce("rule_sites", zero).alias("rule_sites")))
    return out.select("*", pct("matched", "roster_ids").alias("match_rate"),
                      pct("matched", "rule_sites").alias("coverage"),
                      (F.col("rule_sites") - F.col("matched")).alias("registry_only"))


def roster_missed_by_rule(roster: DataFrame, filings: DataFrame, sites: DataFrame) -> DataFrame:
    """Registry sites on the roster (as EPA IDs) that the account's rules do not take."""
    ids = epa_ids(roster).select("account_id", F.col("id_value").alias("handler_id")).distinct()
    on_roster = current_filings(filings).select("handler_id").join(ids, "handler_id").distinct()
    taken = sites.select("account_id", "handler_id")
    return on_roster.join(taken, ["account_id", "handler_id"], "left_anti").select("account_id", "handler_id")


def registry_missing_from_roster(roster: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites the rules take for a roster account that its roster does not list as EPA IDs."""
    accounts = roster.select("account_id").distinct()
    ids = epa_ids(roster).select("account_id", F.col("id_value").alias("handler_id")).distinct()
    taken = sites.select("account_id", "handler_id").distinct().join(accounts, "account_id", "left_semi")
    return taken.join(ids, ["account_id", "handler_id"], "left_anti")


def label_agreement(roster: DataFrame, filings: DataFrame, rules: RuleSet) -> DataFrame:
    """Rule labels given to each roster unit's matched filings, and the unit's agreement share.

    A roster EPA row and a current filing with that handler ID form a pair;
    the pair's label is the account's label rule result for the filing's
    name, whether or not the account's match rules take the filing.
    """
    cur = current_filings(filings).select(*FILING_KEY, "handler_name")
    pairs = (epa_ids(roster).select("account_id", "business_unit", F.col("id_value").alias("handler_id"))
             .join(cur, "handler_id")
             .withColumn("rule_label", label_for_account(rules)))
    agree = F.coalesce(F.upper(F.col("rule_label")) == F.upper(F.col("business_unit")), F.lit(False))
    groups = (pairs.groupBy("account_id", "business_unit", "rule_label")
              .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(agree).alias("_agree")))
    unit = Window.partitionBy("account_id", "business_unit")
    return groups.select("account_id", "business_unit", "rule_label", "pairs",
                         pct(F.sum("_agree").over(unit), F.sum("pairs").over(unit)).alias("agree_pct"))


def roster_id_type_counts(roster: DataFrame) -> DataFrame:
    """Roster rows and distinct facilities per (account, identifier type, status)."""
    return (roster.groupBy("account_id", "id_type", "site_status")
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("facility_id").alias("facilities")))


# -- jobs over a data set folder -------------------------------------------------

def _inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    rules = load_rules(t.account_rules)
    return t, rules, account_sites(t.handler_filings, rules)


def roster_matches_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return roster_matches(t.roster_ids, t.handler_filings)


def roster_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t, _, sites = _inputs(spark, root)
    return roster_coverage(t.roster_ids, t.handler_filings, sites)


def roster_missed_by_rule_job(spark: SparkSession, root: str) -> DataFrame:
    t, _, sites = _inputs(spark, root)
    return roster_missed_by_rule(t.roster_ids, t.handler_filings, sites)


def registry_missing_from_roster_job(spark: SparkSession, root: str) -> DataFrame:
    t, _, sites = _inputs(spark, root)
    return registry_missing_from_roster(t.roster_ids, sites)


def label_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return label_agreement(t.roster_ids, t.handler_filings, load_rules(t.account_rules))


def roster_id_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_id_type_counts(Tables(spark, root).roster_ids)


# -- SQL statements of the same results, for cross-checking on another engine ----

ROSTER_MATCHES_SQL = """
WITH ids AS (SELECT DISTINCT account_id, id_value FROM roster_ids WHERE id_type = 'EPA')
SELECT ids.account_id, f.handler_id, f.seq_number, f.handler_name,
       CASE f.fed_waste_generator WHEN '1' THEN 'LQG' WHEN '2' THEN 'SQG' WHEN '3' THEN 'VSQG'
            WHEN 'N' THEN 'Not a Generator' ELSE 'Other' END AS generator_status
FROM handler_filings f JOIN ids ON f.handler_id = ids.id_value WHERE f.current_record = 'Y'
"""


def _with_sites(body: str) -> str:
    from siteledger.plans.accounts import ACCOUNT_SITES_SQL
    return f"WITH s AS ({ACCOUNT_SITES_SQL}),\n{body}"


ROSTER_COVERAGE_SQL = _with_sites("""
ids AS (SELECT DISTINCT account_id, id_value FROM roster_ids WHERE id_type = 'EPA'),
l AS (SELECT account_id, count(*) FILTER (WHERE id_type = 'EPA') AS roster_ids FROM roster_ids GROUP BY ALL),
m AS (SELECT ids.account_id, count(*) AS matched FROM handler_filings f JOIN ids ON f.handler_id = ids.id_value
      WHERE f.current_record = 'Y' GROUP BY ALL),
t AS (SELECT account_id, count(*) AS rule_sites FROM s GROUP BY ALL),
b AS (SELECT l.account_id, l.roster_ids, coalesce(m.matched, 0) AS matched, coalesce(t.rule_sites, 0) AS rule_sites
      FROM l LEFT JOIN m USING (account_id) LEFT JOIN t USING (account_id))
SELECT account_id, roster_ids, matched, rule_sites,
       CASE WHEN roster_ids = 0 THEN 0.0 ELSE round_even(matched::DOUBLE * 1000 / roster_ids, 0) / 10 END AS match_rate,
       CASE WHEN rule_sites = 0 THEN 0.0 ELSE round_even(matched::DOUBLE * 1000 / rule_sites, 0) / 10 END AS coverage,
       rule_sites - matched AS registry_only
FROM b
""")

ROSTER_MISSED_BY_RULE_SQL = _with_sites("""
ids AS (SELECT DISTINCT account_id, id_value FROM roster_ids WHERE id_type = 'EPA')
SELECT DISTINCT ids.account_id, f.handler_id FROM handler_filings f JOIN ids ON f.handler_id = ids.id_value
WHERE f.current_record = 'Y'
EXCEPT SELECT account_id, handler_id FROM s
""")

REGISTRY_MISSING_FROM_ROSTER_SQL = _with_sites("""
ids AS (SELECT DISTINCT account_id, id_value FROM roster_ids WHERE id_type = 'EPA')
SELECT DISTINCT account_id, handler_id FROM s WHERE account_id IN (SELECT account_id FROM roster_ids)
EXCEPT SELECT account_id, id_value FROM ids
""")


def _label_agreement_sql() -> str:
    labels = """
pats AS (SELECT account_id, rule_order, ignore_case, label, unnest(any_of) AS pat FROM account_rules WHERE rule_kind = 'label'),
vetoes AS (SELECT account_id, rule_order, ignore_case, unnest(none_of) AS pat FROM account_rules WHERE rule_kind = 'label'),
pairs AS (SELECT r.roster_row_id, r.account_id, r.business_unit, f.handler_id, f.activity_location, f.source_type,
                 f.seq_number, f.handler_name
          FROM roster_ids r JOIN handler_filings f ON f.handler_id = r.id_value
          WHERE r.id_type = 'EPA' AND f.current_record = 'Y'),
hit AS (SELECT p.roster_row_id, p.handler_id, p.activity_location, p.source_type, p.seq_number,
               arg_min(l.label, l.rule_order) AS label
        FROM pairs p JOIN pats l ON l.account_id = p.account_id AND
          CASE WHEN l.ignore_case THEN lower(p.handler_name) LIKE lower(l.pat) ELSE p.handler_name LIKE l.pat END
        WHERE NOT EXISTS (SELECT 1 FROM vetoes v WHERE v.account_id = p.account_id AND v.rule_order = l.rule_order AND
          CASE WHEN v.ignore_case THEN lower(p.handler_name) LIKE lower(v.pat) ELSE p.handler_name LIKE v.pat END)
        GROUP BY ALL),
lab AS (SELECT p.*, coalesce(h.label, 'Other') AS rule_label FROM pairs p
        LEFT JOIN hit h USING (roster_row_id, handler_id, activity_location, source_type, seq_number)),
g AS (SELECT account_id, business_unit, rule_label, count(*) AS pairs,
             count(*) FILTER (WHERE upper(rule_label) = upper(business_unit)) AS agree FROM lab GROUP BY ALL)
SELECT account_id, business_unit, rule_label, pairs,
       round_even(sum(agree) OVER u::DOUBLE * 1000 / sum(pairs) OVER u, 0) / 10 AS agree_pct
FROM g WINDOW u AS (PARTITION BY account_id, business_unit)
"""
    return "WITH " + labels.lstrip()


LABEL_AGREEMENT_SQL = _label_agreement_sql()

ROSTER_ID_TYPE_COUNTS_SQL = """
SELECT account_id, id_type, site_status, count(*) AS row_count, count(DISTINCT facility_id) AS facilities
FROM roster_ids GROUP BY ALL
"""
