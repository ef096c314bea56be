"""Two-yearly waste reports of company sites, and how they fit what the sites shipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.numbers import amount_or_zero
from siteledger.operators.rules import domain_rules
from siteledger.plans.domains import domain_sites_job
from siteledger.sources.tables import Tables


def report_pages(site_records: DataFrame) -> DataFrame:
    """Every page of a waste report: its site, cycle (the year reported on) and tons shipped."""
    return site_records.filter("record_kind = 'REPORT'").select(
        "handler_id", "report_cycle", amount_or_zero("shipped_tons").alias("tons"))


def reporting_by_cycle(site_records: DataFrame, sites: DataFrame) -> DataFrame:
    """Per account and report cycle: domain-matched sites that filed waste reports, and report pages."""
    return (report_pages(site_records).join(sites, "handler_id").groupBy("account_id", "report_cycle")
            .agg(F.countDistinct("handler_id").alias("sites"), F.count(F.lit(1)).alias("records")))


def biennial_reporting_gaps(site_records: DataFrame, manifests: DataFrame, sites: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Per account and report cycle, what its sites reported beside what their manifests show for that year.

    Reports and shipments are summed per site and cycle and aligned there, so a
    site that has only one of them counts on its side alone.  Every account with
    a domain rule has a row for every cycle that occurs in any report.
    """
    pages = report_pages(site_records).filter("report_cycle is not null")
    cycles = [row.report_cycle for row in pages.select("report_cycle").distinct().collect()]  # one per reported year
    all_cycles = F.array(*map(F.lit, sorted(cycles))).cast("array<string>")
    ids = sites.select("handler_id").distinct()
    reported = (pages.join(ids, "handler_id", "left_semi").groupBy("handler_id", "report_cycle")
                .agg(F.count(F.lit(1)).alias("pages"), F.sum("tons").alias("reported")))
    shipped = (manifests.select("manifest_tracking_number", F.col("generator_id").alias("handler_id"), "shipped_date",
                                "total_quantity_tons")
               .join(ids, "handler_id", "left_semi").distinct()
               .withColumn("report_cycle", F.explode(F.filter(all_cycles, lambda c: F.startswith("shipped_date", c))))
               .groupBy("handler_id", "report_cycle").agg(F.sum(amount_or_zero("total_quantity_tons")).alias("shipped")))
    aligned = reported.join(shipped, ["handler_id", "report_cycle"], "full")
    missing = F.col("pages").isNull()

    def tons(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,4)")

    found = sites.join(aligned, "handler_id").groupBy("account_id", "report_cycle").agg(
        F.count("pages").alias("sites_reporting"), F.coalesce(F.sum("pages"), F.lit(0)).alias("report_records"),
        tons("reported").alias("reported_tons"), F.count("shipped").alias("sites_shipping"), tons("shipped").alias("manifest_tons"),
        F.count(F.when(missing, F.col("shipped"))).alias("unreported_sites"),
        tons(F.when(missing, F.col("shipped"))).alias("unreported_tons"))
    frame = domain_rules(rules_df).select("account_id").distinct().withColumn("report_cycle", F.explode(all_cycles))
    keys = ["account_id", "report_cycle"]
    return frame.join(found, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast(found.schema[c].dataType).alias(c) for c in found.columns if c not in keys])


# -- jobs over a data set folder -------------------------------------------------

def reporting_by_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    return reporting_by_cycle(Tables(spark, root).site_records, domain_sites_job(spark, root))


def biennial_reporting_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return biennial_reporting_gaps(t.site_records, t.manifests, domain_sites_job(spark, root), t.account_rules)


# -- SQL statements of the same results, for cross-checking on another engine ----

def _sql() -> tuple[str, str]:
    from siteledger.plans.domains import ACCOUNT_DOMAINS_SQL, DOMAIN_SITES_SQL

    def tons(column: str) -> str:
        return f"coalesce(TRY_CAST(trim({column}) AS DECIMAL(18,4)), 0)"

    by_cycle = f"""
SELECT s.account_id, r.report_cycle, count(DISTINCT r.handler_id) AS sites, count(*) AS records
FROM site_records r JOIN ({DOMAIN_SITES_SQL}) s USING (handler_id) WHERE r.record_kind = 'REPORT' GROUP BY ALL
"""
    gaps = f"""
WITH s AS MATERIALIZED ({DOMAIN_SITES_SQL}),
r AS (SELECT handler_id, report_cycle, {tons("shipped_tons")} AS tons FROM site_records
      WHERE record_kind = 'REPORT' AND report_cycle IS NOT NULL),
f AS (SELECT DISTINCT account_id, report_cycle FROM ({ACCOUNT_DOMAINS_SQL}) CROSS JOIN (SELECT DISTINCT report_cycle FROM r)),
a AS (SELECT account_id, report_cycle, count(DISTINCT handler_id) AS sites_reporting, count(*) AS report_records,
             sum(tons) AS reported_tons FROM s JOIN r USING (handler_id) GROUP BY ALL),
m AS (SELECT DISTINCT manifest_tracking_number, generator_id, shipped_date, {tons("total_quantity_tons")} AS tons FROM manifests),
b AS (SELECT f.account_id, f.report_cycle, m.generator_id, m.tons,
             NOT EXISTS (FROM r WHERE r.handler_id = m.generator_id AND r.report_cycle = f.report_cycle) AS missing
      FROM f JOIN s USING (account_id) JOIN m ON m.generator_id = s.handler_id AND starts_with(m.shipped_date, f.report_cycle)),
c AS (SELECT account_id, report_cycle, count(DISTINCT generator_id) AS sites_shipping, sum(tons) AS manifest_tons,
             count(DISTINCT generator_id) FILTER (WHERE missing) AS unreported_sites, sum(tons) FILTER (WHERE missing) AS unreported_tons
      FROM b GROUP BY ALL)
SELECT account_id, report_cycle, coalesce(sites_reporting, 0) AS sites_reporting, coalesce(report_records, 0) AS report_records,
       coalesce(reported_tons, 0) AS reported_tons, coalesce(sites_shipping, 0) AS sites_shipping,
       coalesce(manifest_tons, 0) AS manifest_tons, coalesce(unreported_sites, 0) AS unreported_sites,
       coalesce(unreported_tons, 0) AS unreported_tons
FROM f LEFT JOIN a USING (account_id, report_cycle) LEFT JOIN c USING (account_id, report_cycle)
"""
    return by_cycle, gaps


REPORTING_BY_CYCLE_SQL, BIENNIAL_REPORTING_GAPS_SQL = _sql()
