"""Account resolution: which current registry filings belong to which company.

Everything here starts from :func:`account_sites`, the current filings that a
company's recognition rules take, with the business unit and generator status
of each.  The rules are compiled into one projection (see
:mod:`siteledger.operators.rules`), so the matching pass is a filtered scan
with no shuffle; the reports on top of it are ordinary aggregations whose
partial (map-side) aggregation keeps shuffles small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.codes import generator_status
from siteledger.functions.text import contains_ci
from siteledger.operators.aggregates import ordered_positions
from siteledger.operators.rules import RuleSet, assign_accounts, load_rules, match_condition
from siteledger.sources.tables import FILING_KEY, Tables

ACCOUNT_SITE_COLUMNS = ("account_id", *FILING_KEY, "receive_date", "handler_name", "location_state",
                        "contact_email_address", "business_unit", "generator_status")


def current_filings(filings: DataFrame) -> DataFrame:
    """Keep the live filing rows (``current_record = 'Y'``)."""
    return filings.filter(F.col("current_record") == "Y")


def account_sites(filings: DataFrame, rules: RuleSet) -> DataFrame:
    """Current filings taken by each company's rules, with unit and generator status.

    One row per (account_id, filing key); a filing may belong to several
    accounts.  NULL names or e-mails match nothing; deny patterns veto; the
    business unit comes from the first fitting label rule, else 'Other'.
    """
    cur = current_filings(filings).select(
        *FILING_KEY, "receive_date", "handler_name", "location_state", "contact_email_address",
        "fed_waste_generator")
    return (assign_accounts(cur, rules)
            .withColumn("generator_status", generator_status("fed_waste_generator"))
            .select(*ACCOUNT_SITE_COLUMNS))


def account_site_counts(sites: DataFrame) -> DataFrame:
    """Distinct sites per (account, business unit, generator status)."""
    return (sites.groupBy("account_id", "business_unit", "generator_status")
            .agg(F.countDistinct("handler_id").alias("sites")))


def rule_coverage(sites: DataFrame) -> DataFrame:
    """Distinct sites and filings per (account, business unit)."""
    return (sites.groupBy("account_id", "business_unit")
            .agg(F.countDistinct("handler_id").alias("sites"), F.count(F.lit(1)).alias("filings")))


def uncovered_names(sites: DataFrame, k: int = 25) -> DataFrame:
    """The k most frequent names per account among filings with the default unit."""
    grouped = (sites.filter(F.col("business_unit") == "Other")
               .groupBy("account_id", "handler_name").agg(F.count(F.lit(1)).alias("filings")))
    w = Window.partitionBy("account_id").orderBy(F.desc("filings"), F.asc_nulls_last("handler_name"))
    return (grouped.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("account_id", "handler_name", "filings", "rank"))


def unit_parent_totals(sites: DataFrame) -> DataFrame:
    """Distinct sites per (account, unit, state) beside the unit's own distinct total.

    The unit total is a separate aggregate joined back: a window sum over the
    states would count a site that files in two states twice.
    """
    by_state = (sites.groupBy("account_id", "business_unit", "location_state")
                .agg(F.countDistinct("handler_id").alias("state_sites")))
    by_unit = (sites.groupBy("account_id", "business_unit")
               .agg(F.countDistinct("handler_id").alias("unit_sites")))
    return (by_state.join(by_unit, ["account_id", "business_unit"])
            .select("account_id", "business_unit", "location_state", "state_sites", "unit_sites"))


def near_misses(filings: DataFrame, rules: RuleSet) -> DataFrame:
    """Current name/e-mail pairs holding an account's brand word that its rules reject.

    The brand word is the first match pattern without '%'.  Pairs are counted
    per account; NULL names or e-mails form their own groups.
    """
    cur = current_filings(filings).select("handler_name", "contact_email_address")
    entries = []
    for a in rules.account_ids:
        term = rules.brand_term(a)
        if term is None:
            continue
        loose = F.coalesce(contains_ci("handler_name", term), F.lit(False)) | F.coalesce(
            contains_ci("contact_email_address", term), F.lit(False))
        entries.append(F.when(loose & ~match_condition(rules, a), F.lit(a).cast("bigint")))
    if not entries:
        return filings.sparkSession.createDataFrame(
            [], "account_id bigint, handler_name string, contact_email_address string, filings bigint")
    candidates = (cur.withColumn("account_id", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull()))))
    return (candidates.groupBy("account_id", "handler_name", "contact_email_address")
            .agg(F.count(F.lit(1)).alias("filings")))


def rule_match_counts(filings: DataFrame, rules: RuleSet) -> DataFrame:
    """Per account: current filings, and how many its name and e-mail match rules take.

    Deny rules are not applied; this measures candidate predicates.
    """
    cur = current_filings(filings)
    aggs = [F.count(F.lit(1)).alias("total")]
    for a in rules.account_ids:
        by_name = match_condition(rules, a, apply_deny=False, fields=("handler_name",))
        by_email = match_condition(rules, a, apply_deny=False, fields=("contact_email_address",))
        aggs += [F.count_if(by_name).alias(f"n{a}"), F.count_if(by_email).alias(f"e{a}"),
                 F.count_if(by_name | by_email).alias(f"b{a}")]
    wide = cur.agg(*aggs)
    stack = ", ".join(f"{a}L, n{a}, e{a}, b{a}" for a in rules.account_ids)
    return wide.selectExpr(
        f"stack({len(rules.account_ids)}, {stack}) as (account_id, by_name, by_email, by_either)",
        "total").select("account_id", "total", "by_name", "by_email", "by_either")


def assigned_sites(sites: DataFrame, account_id: int) -> DataFrame:
    """Sorted distinct (site, name) list of one account, with a 1-based position."""
    one = sites.filter(F.col("account_id") == account_id).select("handler_id", "handler_name").distinct()
    return ordered_positions(one, [F.asc_nulls_last("handler_name"), F.asc("handler_id")])


# -- jobs over a data set folder -------------------------------------------------

def _sites(spark: SparkSession, root: str) -> tuple[Tables, RuleSet, DataFrame]:
    t = Tables(spark, root)
    rules = load_rules(t.account_rules)
    return t, rules, account_sites(t.handler_filings, rules)


def account_sites_job(spark: SparkSession, root: str) -> DataFrame:
    return _sites(spark, root)[2]


def account_site_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return account_site_counts(_sites(spark, root)[2])


def rule_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return rule_coverage(_sites(spark, root)[2])


def uncovered_names_job(spark: SparkSession, root: str) -> DataFrame:
    return uncovered_names(_sites(spark, root)[2])


def unit_parent_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return unit_parent_totals(_sites(spark, root)[2])


def near_misses_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return near_misses(t.handler_filings, load_rules(t.account_rules))


def rule_match_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rule_match_counts(t.handler_filings, load_rules(t.account_rules))


def assigned_sites_job(spark: SparkSession, root: str, account_id: int = 1) -> DataFrame:
    return assigned_sites(_sites(spark, root)[2], account_id)


# -- SQL statements of the same results, for cross-checking on another engine ----

ACCOUNT_SITES_SQL = """
WITH cur AS (SELECT * FROM handler_filings WHERE current_record = 'Y'),
pats AS (SELECT account_id, rule_order, rule_kind, field, ignore_case, label,
                unnest(any_of) AS pat FROM account_rules),
vetoes AS (SELECT account_id, rule_order, ignore_case, unnest(none_of) AS pat
           FROM account_rules WHERE rule_kind = 'label'),
hit AS (
  SELECT DISTINCT p.account_id, c.handler_id, c.activity_location, c.source_type, c.seq_number
  FROM cur c JOIN pats p ON p.rule_kind = 'match' AND (
    CASE WHEN p.ignore_case
         THEN lower(CASE p.field WHEN 'handler_name' THEN c.handler_name ELSE c.contact_email_address END) LIKE lower(p.pat)
         ELSE (CASE p.field WHEN 'handler_name' THEN c.handler_name ELSE c.contact_email_address END) LIKE p.pat END)),
denied AS (
  SELECT DISTINCT p.account_id, c.handler_id, c.activity_location, c.source_type, c.seq_number
  FROM cur c JOIN pats p ON p.rule_kind = 'deny' AND (
    CASE WHEN p.ignore_case THEN lower(c.handler_name) LIKE lower(p.pat) ELSE c.handler_name LIKE p.pat END)),
member AS (SELECT * FROM hit EXCEPT SELECT * FROM denied),
lab_hit AS (
  SELECT DISTINCT m.account_id, m.handler_id, m.activity_location, m.source_type, m.seq_number, p.rule_order, p.label
  FROM member m JOIN cur c USING (handler_id, activity_location, source_type, seq_number)
  JOIN pats p ON p.account_id = m.account_id AND p.rule_kind = 'label' AND (
    CASE WHEN p.ignore_case THEN lower(c.handler_name) LIKE lower(p.pat) ELSE c.handler_name LIKE p.pat END)
  WHERE NOT EXISTS (
    SELECT 1 FROM vetoes v WHERE v.account_id = m.account_id AND v.rule_order = p.rule_order AND (
      CASE WHEN v.ignore_case THEN lower(c.handler_name) LIKE lower(v.pat) ELSE c.handler_name LIKE v.pat END))),
lab AS (
  SELECT account_id, handler_id, activity_location, source_type, seq_number,
         arg_min(label, rule_order) AS label
  FROM lab_hit GROUP BY ALL)
SELECT m.account_id, c.handler_id, c.activity_location, c.source_type, c.seq_number, c.receive_date,
       c.handler_name, c.location_state, c.contact_email_address,
       coalesce(l.label, 'Other') AS business_unit,
       CASE c.fed_waste_generator WHEN '1' THEN 'LQG' WHEN '2' THEN 'SQG' WHEN '3' THEN 'VSQG'
            WHEN 'N' THEN 'Not a Generator' ELSE 'Other' END AS generator_status
FROM member m JOIN cur c USING (handler_id, activity_location, source_type, seq_number)
LEFT JOIN lab l USING (account_id, handler_id, activity_location, source_type, seq_number)
"""

ACCOUNT_SITE_COUNTS_SQL = f"""
WITH s AS ({ACCOUNT_SITES_SQL})
SELECT account_id, business_unit, generator_status, count(DISTINCT handler_id) AS sites
FROM s GROUP BY ALL
"""

RULE_COVERAGE_SQL = f"""
WITH s AS ({ACCOUNT_SITES_SQL})
SELECT account_id, business_unit, count(DISTINCT handler_id) AS sites, count(*) AS filings
FROM s GROUP BY ALL
"""

UNCOVERED_NAMES_SQL = f"""
WITH s AS ({ACCOUNT_SITES_SQL}),
g AS (SELECT account_id, handler_name, count(*) AS filings FROM s WHERE business_unit = 'Other' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY filings DESC, handler_name ASC NULLS LAST) AS rank FROM g)
SELECT account_id, handler_name, filings, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 25
"""

UNIT_PARENT_TOTALS_SQL = f"""
WITH s AS ({ACCOUNT_SITES_SQL})
SELECT a.account_id, a.business_unit, a.location_state, a.state_sites, b.unit_sites
FROM (SELECT account_id, business_unit, location_state, count(DISTINCT handler_id) AS state_sites FROM s GROUP BY ALL) a
JOIN (SELECT account_id, business_unit, count(DISTINCT handler_id) AS unit_sites FROM s GROUP BY ALL) b
USING (account_id, business_unit)
"""

NEAR_MISSES_SQL = f"""
WITH s AS ({ACCOUNT_SITES_SQL}),
term AS (SELECT account_id, replace(any_of[1], '%', '') AS term FROM (
           SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY rule_order) AS rn
           FROM account_rules WHERE rule_kind = 'match') WHERE rn = 1),
cand AS (SELECT t.account_id, c.* FROM handler_filings c JOIN term t
         ON coalesce(contains(lower(c.handler_name), lower(t.term)), false)
         OR coalesce(contains(lower(c.contact_email_address), lower(t.term)), false)
         WHERE c.current_record = 'Y')
SELECT account_id, handler_name, contact_email_address, count(*) AS filings
FROM cand WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.account_id = cand.account_id AND s.handler_id = cand.handler_id
   AND s.activity_location = cand.activity_location AND s.source_type = cand.source_type
   AND s.seq_number = cand.seq_number)
GROUP BY ALL
"""

RULE_MATCH_COUNTS_SQL = """
WITH cur AS (SELECT * FROM handler_filings WHERE current_record = 'Y'),
pats AS (SELECT account_id, field, ignore_case, unnest(any_of) AS pat FROM account_rules WHERE rule_kind = 'match'),
hits AS (
  SELECT p.account_id, c.handler_id, c.activity_location, c.source_type, c.seq_number,
         bool_or(p.field = 'handler_name') AS by_name, bool_or(p.field = 'contact_email_address') AS by_email
  FROM cur c JOIN pats p ON
    CASE WHEN p.ignore_case
         THEN lower(CASE p.field WHEN 'handler_name' THEN c.handler_name ELSE c.contact_email_address END) LIKE lower(p.pat)
         ELSE (CASE p.field WHEN 'handler_name' THEN c.handler_name ELSE c.contact_email_address END) LIKE p.pat END
  GROUP BY ALL),
accts AS (SELECT DISTINCT account_id FROM account_rules)
SELECT a.account_id, (SELECT count(*) FROM cur) AS total,
       count(*) FILTER (WHERE h.by_name) AS by_name,
       count(*) FILTER (WHERE h.by_email) AS by_email,
       count(h.account_id) AS by_either
FROM accts a LEFT JOIN hits h USING (account_id) GROUP BY a.account_id
"""

ASSIGNED_SITES_SQL = f"""
WITH s AS ({ACCOUNT_SITES_SQL}),
d AS (SELECT DISTINCT handler_id, handler_name FROM s WHERE account_id = 1)
SELECT handler_id, handler_name,
       CAST(row_number() OVER (ORDER BY handler_name ASC NULLS LAST, handler_id) AS INTEGER) AS position
FROM d
"""
