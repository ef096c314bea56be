"""Organisations nobody has written rules for: sites grouped by what they share, and domains worth a look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.numbers import amount_or_zero
from siteledger.functions.text import normalize_text
from siteledger.operators.aggregates import rank_with_ties
from siteledger.operators.components import connected_components, links_of_ties
from siteledger.operators.rules import domain_rules
from siteledger.plans.accounts import current_filings
from siteledger.plans.domains import contact_domain_pairs
from siteledger.sources.tables import Tables


def organisation_clusters(filings: DataFrame, registry_links: DataFrame) -> DataFrame:
    """The organisation of every current site, named by its smallest site ID, with its number of sites.

    Sites belong together through any chain of shared contact addresses (case
    and outer spaces aside) and shared cross-program IDs.  Values without '@'
    are no addresses.  Linked IDs that are no current site join nothing.
    """
    current = current_filings(filings).select("handler_id", normalize_text("contact_email_address").alias("address"))
    sites = current.select("handler_id").distinct()
    ties = (current.filter(F.contains("address", F.lit("@"))).select("handler_id", F.concat(F.lit("address "), "address").alias("tie"))
            .union(registry_links.join(sites, "handler_id", "left_semi")
                   .select("handler_id", F.concat(F.lit("registry "), "registry_id"))))
    roots = connected_components(links_of_ties(ties, "handler_id", "tie")).withColumnRenamed("node", "handler_id")
    grouped = sites.join(roots, "handler_id", "left").select(
        "handler_id", F.coalesce("root", "handler_id").alias("organisation_id"))
    sizes = grouped.groupBy("organisation_id").agg(F.count(F.lit(1)).alias("organisation_sites"))
    return grouped.join(sizes, "organisation_id").select("handler_id", "organisation_id", "organisation_sites")


def prospect_domains(filings: DataFrame, contacts: DataFrame, manifests: DataFrame, site_records: DataFrame,
                     rules_df: DataFrame) -> DataFrame:
    """Every contact e-mail domain with what its sites amount to, ranked by their number.

    A site with several domains counts fully for each.  Shipments and findings
    are summed per site before they meet the domains, so a domain of many sites
    moves one row per site.
    """
    pairs = (contact_domain_pairs(filings, contacts).select(normalize_text("domain").alias("domain"), "handler_id")
             .filter("domain <> ''").distinct())
    large = (current_filings(filings).filter("fed_waste_generator = '1'").select("handler_id").distinct()
             .withColumn("large", F.lit(1)))
    shipped = (manifests.select("manifest_tracking_number", F.col("generator_id").alias("handler_id"), "total_quantity_tons")
               .distinct().groupBy("handler_id").agg(F.sum(amount_or_zero("total_quantity_tons")).alias("tons")))
    findings = (site_records.filter("record_kind = 'EVALUATION' and found_violation = 'Y'")
                .groupBy("handler_id").agg(F.count(F.lit(1)).alias("violations")))
    by_domain = (pairs.join(large, "handler_id", "left").join(shipped, "handler_id", "left")
                 .join(findings, "handler_id", "left").groupBy("domain")
                 .agg(F.count(F.lit(1)).alias("sites"), F.count("large").alias("large_generators"),
                      F.coalesce(F.sum("tons"), F.lit(0)).cast("decimal(28,4)").alias("tons"),
                      F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations")))
    known = domain_rules(rules_df).select("domain").distinct().withColumn("tracked", F.lit(True))
    marked = by_domain.join(known, "domain", "left").withColumn("tracked", F.coalesce("tracked", F.lit(False)))
    return rank_with_ties(marked, "sites", "site_rank").select(
        "domain", "sites", "large_generators", "tons", "violations", "tracked", "site_rank")


# -- jobs over a data set folder -------------------------------------------------

def organisation_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return organisation_clusters(t.handler_filings, t.site_registry_links)


def prospect_domains_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prospect_domains(t.handler_filings, t.filing_contacts, t.manifests, t.site_records, t.account_rules)


# -- SQL statement of the same result, for cross-checking on another engine ----

def _prospect_domains_sql() -> str:
    from siteledger.plans.domains import ACCOUNT_DOMAINS_SQL, CONTACT_DOMAIN_INDEX_SQL

    return f"""
WITH idx AS (SELECT DISTINCT upper(trim(domain)) AS domain, handler_id FROM ({CONTACT_DOMAIN_INDEX_SQL})
             WHERE trim(domain) <> ''),
m AS (SELECT generator_id, sum(coalesce(TRY_CAST(trim(total_quantity_tons) AS DECIMAL(18,4)), 0)) AS tons
      FROM (SELECT DISTINCT manifest_tracking_number, generator_id, total_quantity_tons FROM manifests) GROUP BY ALL),
v AS (SELECT handler_id, count(*) AS n FROM site_records
      WHERE record_kind = 'EVALUATION' AND found_violation = 'Y' GROUP BY ALL),
g AS (SELECT domain, count(*) AS sites,
             count(*) FILTER (WHERE handler_id IN (SELECT handler_id FROM handler_filings
                                                   WHERE current_record = 'Y' AND fed_waste_generator = '1')) AS large_generators,
             CAST(coalesce(sum(tons), 0) AS DECIMAL(28,4)) AS tons, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
      FROM idx LEFT JOIN m ON m.generator_id = idx.handler_id LEFT JOIN v USING (handler_id) GROUP BY domain)
SELECT *, domain IN (SELECT domain FROM ({ACCOUNT_DOMAINS_SQL})) AS tracked, rank() OVER (ORDER BY sites DESC) AS site_rank
FROM g
"""


PROSPECT_DOMAINS_SQL = _prospect_domains_sql()
