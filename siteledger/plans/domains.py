"""E-mail domain indexes and the account lookups built on them.

Sites are indexed by the domains of the e-mail addresses in their filings;
an account's domain rules then pick its sites by an equi-join on the upper-
cased domain.  The account domain table comes from the rule set, whose size
is checked when it is read, and is broadcast; the index itself is de-duplicated with a shuffle on its two
columns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.codes import generator_status
from siteledger.functions.dates import parse_compact
from siteledger.functions.numbers import pct
from siteledger.functions.text import email_domain, is_present, street_address
from siteledger.operators.rules import domain_rules
from siteledger.plans.accounts import current_filings
from siteledger.sources.tables import FILING_KEY, Tables


def handler_domain_index(filings: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct (handler_id, domain) from current filings and their further contacts.

    Domains keep their stored case and spaces; NULL, '' and '0.0' are dropped.
    """
    cur = current_filings(filings)
    own = cur.select("handler_id", F.col("contact_email_address").alias("email"))
    extra = (contacts.join(cur.select(*FILING_KEY), list(FILING_KEY), "left_semi")
             .select("handler_id", "email"))
    both = own.unionByName(extra).withColumn("domain", email_domain("email"))
    return (both.filter(is_present("email") & is_present("domain"))
            .select("handler_id", "domain").distinct())


def contact_domain_pairs(filings: DataFrame, contacts: DataFrame) -> DataFrame:
    """(handler_id, domain) of current contact e-mails and certification e-mails of any filing, repeats kept.

    Drops NULL and '' domains; the '0.0' placeholder is kept.
    """
    own = current_filings(filings).select("handler_id", F.col("contact_email_address").alias("email"))
    certs = contacts.filter(F.col("contact_source") == "certification").select("handler_id", "email")
    return (own.unionByName(certs).withColumn("domain", email_domain("email"))
            .filter(F.col("domain").isNotNull() & (F.col("domain") != ""))
            .select("handler_id", "domain"))


def contact_domain_index(filings: DataFrame, contacts: DataFrame) -> DataFrame:
    """Variant index: distinct (site, domain) of :func:`contact_domain_pairs`."""
    return contact_domain_pairs(filings, contacts).distinct()


def domain_sites(index: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Distinct (account_id, handler_id) whose indexed domain equals an account domain.

    ``index`` holds (handler_id, domain) pairs and may repeat them.

    Comparison is exact after upper-casing both sides; no trimming of the
    index, so subdomains and padded values do not match.
    """
    domains = domain_rules(rules_df)
    return (index.join(domains, F.upper(index["domain"]) == domains["domain"])
            .select(domains["account_id"], index["handler_id"]).distinct())


def domain_status_shares(filings: DataFrame, sites: DataFrame) -> DataFrame:
    """Current filings of domain-matched sites per generator code, with the code's share."""
    cur = current_filings(filings).select("handler_id", "fed_waste_generator")
    rows = (cur.join(sites, "handler_id").filter(F.col("fed_waste_generator").isNotNull())
            .groupBy("account_id", "fed_waste_generator").agg(F.count(F.lit(1)).alias("filings")))
    total = F.sum("filings").over(Window.partitionBy("account_id"))
    return rows.withColumn("pct", pct("filings", total, 1, "half_up"))


def filing_history(filings: DataFrame, rules_df: DataFrame, since: str = "2020-01-01") -> DataFrame:
    """Every filing whose contact e-mail ends in '@' plus an account domain.

    Newest first per site: ``position`` ranks by receive_date text descending
    (NULLs last), then the sequence number as a number descending.  The
    domain test is an equi-join on the text after the last '@', which is
    exactly "ends with '@' + domain" for domains without '@'.
    """
    domains = domain_rules(rules_df)
    email = F.upper(F.col("contact_email_address"))
    tail = F.substring_index(email, "@", -1)
    cand = filings.filter(F.col("contact_email_address").contains("@")).withColumn("_tail", tail)
    hits = cand.join(domains, cand["_tail"] == domains["domain"])
    w = Window.partitionBy("account_id", "handler_id").orderBy(
        F.desc_nulls_last("receive_date"), F.desc_nulls_last(F.col("seq_number").try_cast("bigint")),
        F.asc("activity_location"), F.asc("source_type"), F.asc("seq_number"))
    return (hits.select(
        domains["account_id"], *FILING_KEY, "receive_date",
        street_address("location_street_no", "location_street1").alias("street"),
        (F.col("current_record") == "Y").alias("is_latest"),
        (parse_compact("receive_date") >= F.lit(since).cast("date")).alias("filed_since"),
        generator_status("fed_waste_generator").alias("generator_status"))
        .withColumn("position", F.row_number().over(w)))


def registry_domain_index(facilities: DataFrame) -> DataFrame:
    """Distinct (registry_id, domain) from each registry contact e-mail."""
    return (facilities.select("registry_id", F.explode("contact_emails").alias("email"))
            .withColumn("domain", email_domain("email"))
            .filter(is_present("domain"))
            .select("registry_id", "domain").distinct())


def account_registry_ids(facilities: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Distinct (account_id, registry_id) whose registry contacts use one of the account's domains."""
    domains = domain_rules(rules_df)
    emails = (facilities.select("registry_id", F.explode("contact_emails").alias("email"))
              .withColumn("_domain", email_domain("email"))
              .filter(is_present("_domain"))
              .withColumn("_d", F.upper(F.trim("_domain"))))
    # Match domains before de-duplicating, so only the matched pairs shuffle.
    return (emails.join(domains, emails["_d"] == domains["domain"])
            .select(domains["account_id"], emails["registry_id"]).distinct())


def account_air_sites(facilities: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Air sites of each account: every site sharing a registry ID with a domain hit.

    Sibling sites under the same registry ID come along even when their own
    contacts lack the domain.  ``pgm_sys_id`` is unique among facilities and
    the (account, registry ID) pairs are distinct, so the join yields each
    (account, site) once without a further de-duplication shuffle.
    """
    return (facilities.select("pgm_sys_id", "registry_id", "facility_name", "state")
            .join(account_registry_ids(facilities, rules_df), "registry_id")
            .select("account_id", "pgm_sys_id", "registry_id", "facility_name", "state"))


def domain_overview(filings: DataFrame, site_records: DataFrame, sites: DataFrame) -> DataFrame:
    """Headline totals per account domain: matched sites, generator mix, waste reports and inspections.

    A site counts under every generator status that one of its current filings
    gives.  Filings and records are summed per site before they meet accounts.
    """
    status = generator_status("fed_waste_generator")
    labels = (("LQG", "lqg_sites"), ("SQG", "sqg_sites"), ("VSQG", "vsqg_sites"),
              ("Not a Generator", "non_generator_sites"), ("Other", "other_sites"))
    filed = current_filings(filings).groupBy("handler_id").agg(
        F.count(F.lit(1)).alias("_filings"), *[F.max(status == label).alias(f"_{name}") for label, name in labels])
    kind = F.col("record_kind")
    recorded = site_records.filter(kind.isin("REPORT", "EVALUATION")).groupBy("handler_id").agg(
        F.count_if(kind == "REPORT").alias("_reports"), F.count_if(kind == "EVALUATION").alias("_inspections"),
        F.count_if((kind == "EVALUATION") & (F.col("found_violation") == "Y")).alias("_with_findings"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return sites.join(filed, "handler_id", "left").join(recorded, "handler_id", "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("domain_sites"), total("_filings").alias("current_filings"),
        *[F.count_if(f"_{name}").alias(name) for _, name in labels],
        total("_reports").alias("report_records"), F.count_if(F.col("_reports") > 0).alias("reporting_sites"),
        total("_inspections").alias("evaluations"), total("_with_findings").alias("evaluations_with_violation"))


# -- jobs over a data set folder -------------------------------------------------

def handler_domain_index_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return handler_domain_index(t.handler_filings, t.filing_contacts)


def contact_domain_index_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contact_domain_index(t.handler_filings, t.filing_contacts)


def domain_sites_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    # The pairs are matched to the account domains before any de-duplication,
    # so only matched pairs are shuffled, not the whole registry's index.
    return domain_sites(contact_domain_pairs(t.handler_filings, t.filing_contacts), t.account_rules)


def domain_status_shares_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return domain_status_shares(t.handler_filings, domain_sites_job(spark, root))


def filing_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return filing_history(t.handler_filings, t.account_rules)


def registry_domain_index_job(spark: SparkSession, root: str) -> DataFrame:
    return registry_domain_index(Tables(spark, root).air_facilities)


def account_air_sites_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return account_air_sites(t.air_facilities, t.account_rules)


def domain_overview_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return domain_overview(t.handler_filings, t.site_records, domain_sites_job(spark, root))


# -- SQL statements of the same results, for cross-checking on another engine ----

HANDLER_DOMAIN_INDEX_SQL = """
WITH cur AS (SELECT * FROM handler_filings WHERE current_record = 'Y'),
e AS (SELECT handler_id, contact_email_address AS email FROM cur
      UNION ALL
      SELECT f.handler_id, f.email FROM filing_contacts f
      WHERE EXISTS (SELECT 1 FROM cur c WHERE c.handler_id = f.handler_id AND c.activity_location = f.activity_location
                    AND c.source_type = f.source_type AND c.seq_number = f.seq_number)),
d AS (SELECT handler_id, email, split_part(email, '@', 2) AS domain FROM e)
SELECT DISTINCT handler_id, domain FROM d
WHERE email IS NOT NULL AND email NOT IN ('', '0.0') AND domain IS NOT NULL AND domain NOT IN ('', '0.0')
"""

CONTACT_DOMAIN_INDEX_SQL = """
WITH e AS (SELECT handler_id, contact_email_address AS email FROM handler_filings WHERE current_record = 'Y'
           UNION ALL
           SELECT handler_id, email FROM filing_contacts WHERE contact_source = 'certification')
SELECT DISTINCT handler_id, split_part(email, '@', 2) AS domain FROM e
WHERE split_part(email, '@', 2) IS NOT NULL AND split_part(email, '@', 2) <> ''
"""

ACCOUNT_DOMAINS_SQL = """
SELECT DISTINCT account_id, upper(trim(d)) AS domain
FROM (SELECT account_id, unnest(any_of) AS d FROM account_rules WHERE rule_kind = 'domain')
"""

DOMAIN_SITES_SQL = f"""
WITH idx AS ({CONTACT_DOMAIN_INDEX_SQL}), dom AS ({ACCOUNT_DOMAINS_SQL})
SELECT DISTINCT dom.account_id, idx.handler_id FROM idx JOIN dom ON upper(idx.domain) = dom.domain
"""

DOMAIN_STATUS_SHARES_SQL = f"""
WITH s AS ({DOMAIN_SITES_SQL}),
g AS (SELECT s.account_id, c.fed_waste_generator, count(*) AS filings
      FROM s JOIN handler_filings c ON c.handler_id = s.handler_id
      WHERE c.current_record = 'Y' AND c.fed_waste_generator IS NOT NULL GROUP BY ALL)
SELECT account_id, fed_waste_generator, filings,
       round(filings * 1000.0 / sum(filings) OVER (PARTITION BY account_id)) / 10.0 AS pct
FROM g
"""

FILING_HISTORY_SQL = f"""
WITH dom AS ({ACCOUNT_DOMAINS_SQL}),
h AS (SELECT dom.account_id, f.* FROM handler_filings f JOIN dom
      ON upper(f.contact_email_address) LIKE '%@' || dom.domain)
SELECT account_id, handler_id, activity_location, source_type, seq_number, receive_date,
       trim(concat_ws(' ', location_street_no, location_street1)) AS street,
       current_record = 'Y' AS is_latest,
       try_strptime(receive_date, '%Y%m%d')::DATE >= DATE '2020-01-01' AS filed_since,
       CASE fed_waste_generator WHEN '1' THEN 'LQG' WHEN '2' THEN 'SQG' WHEN '3' THEN 'VSQG'
            WHEN 'N' THEN 'Not a Generator' ELSE 'Other' END AS generator_status,
       CAST(row_number() OVER (PARTITION BY account_id, handler_id
            ORDER BY receive_date DESC NULLS LAST, TRY_CAST(seq_number AS BIGINT) DESC NULLS LAST,
                     activity_location, source_type, seq_number) AS INTEGER) AS position
FROM h
"""

REGISTRY_DOMAIN_INDEX_SQL = """
SELECT DISTINCT registry_id, split_part(e, '@', 2) AS domain
FROM (SELECT registry_id, unnest(contact_emails) AS e FROM air_facilities)
WHERE split_part(e, '@', 2) IS NOT NULL AND split_part(e, '@', 2) NOT IN ('', '0.0')
"""

ACCOUNT_AIR_SITES_SQL = f"""
WITH idx AS ({REGISTRY_DOMAIN_INDEX_SQL}), dom AS ({ACCOUNT_DOMAINS_SQL}),
ids AS (SELECT DISTINCT dom.account_id, idx.registry_id FROM idx JOIN dom ON upper(trim(idx.domain)) = dom.domain)
SELECT DISTINCT ids.account_id, a.pgm_sys_id, a.registry_id, a.facility_name, a.state
FROM ids JOIN air_facilities a ON a.registry_id = ids.registry_id
"""

DOMAIN_OVERVIEW_SQL = f"""
WITH s AS ({DOMAIN_SITES_SQL}),
c AS (SELECT s.account_id, f.handler_id,
             CASE f.fed_waste_generator WHEN '1' THEN 'LQG' WHEN '2' THEN 'SQG' WHEN '3' THEN 'VSQG'
                  WHEN 'N' THEN 'Not a Generator' ELSE 'Other' END AS st
      FROM handler_filings f JOIN s ON s.handler_id = f.handler_id WHERE f.current_record = 'Y'),
m AS (SELECT account_id, count(*) AS current_filings,
             count(DISTINCT handler_id) FILTER (WHERE st = 'LQG') AS lqg_sites,
             count(DISTINCT handler_id) FILTER (WHERE st = 'SQG') AS sqg_sites,
             count(DISTINCT handler_id) FILTER (WHERE st = 'VSQG') AS vsqg_sites,
             count(DISTINCT handler_id) FILTER (WHERE st = 'Not a Generator') AS non_generator_sites,
             count(DISTINCT handler_id) FILTER (WHERE st = 'Other') AS other_sites
      FROM c GROUP BY ALL),
r AS (SELECT s.account_id, count(*) FILTER (WHERE record_kind = 'REPORT') AS report_records,
             count(DISTINCT handler_id) FILTER (WHERE record_kind = 'REPORT') AS reporting_sites,
             count(*) FILTER (WHERE record_kind = 'EVALUATION') AS evaluations,
             count(*) FILTER (WHERE record_kind = 'EVALUATION' AND found_violation = 'Y') AS with_violation
      FROM site_records JOIN s USING (handler_id) GROUP BY ALL),
t AS (SELECT account_id, count(DISTINCT handler_id) AS domain_sites FROM s GROUP BY ALL)
SELECT t.account_id, domain_sites, coalesce(current_filings, 0) AS current_filings,
       coalesce(lqg_sites, 0) AS lqg_sites, coalesce(sqg_sites, 0) AS sqg_sites, coalesce(vsqg_sites, 0) AS vsqg_sites,
       coalesce(non_generator_sites, 0) AS non_generator_sites, coalesce(other_sites, 0) AS other_sites,
       coalesce(report_records, 0) AS report_records, coalesce(reporting_sites, 0) AS reporting_sites,
       coalesce(evaluations, 0) AS evaluations, coalesce(with_violation, 0) AS evaluations_with_violation
FROM t LEFT JOIN m USING (account_id) LEFT JOIN r USING (account_id)
"""
