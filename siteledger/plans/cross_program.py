"""The waste, shipment and air programs side by side, site by site.

A bridge table says which waste site stands behind which cross-program ID.
Sites and IDs relate many to many, so events are first counted per ID and only
the counts travel over the bridge: no table of site and event pairs arises,
and repeated links or events change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.codes import GENERATOR_SCHEMES
from siteledger.functions.numbers import amount_or_zero, pct, safe_ratio
from siteledger.operators.aggregates import null_safe_join
from siteledger.operators.rules import RuleSet, assign_accounts, load_rules
from siteledger.plans.accounts import account_sites
from siteledger.plans.industry import classified_current
from siteledger.sources.tables import Tables

#: Generator statuses, largest generators first; of a site's several statuses the first counts.
STATUS_ORDER = (*GENERATOR_SCHEMES["standard"][0].values(), GENERATOR_SCHEMES["standard"][1])


def _count(column: str) -> Column:
    return F.coalesce(column, F.lit(0)).cast("bigint").alias(column)


def events_by_registry(air_facilities: DataFrame, **events: DataFrame) -> DataFrame:
    """Per cross-program ID: its air sites and the distinct activities of each named event table there."""
    sites = air_facilities.select("registry_id", "pgm_sys_id").distinct()
    for name, rows in events.items():
        counts = rows.select("pgm_sys_id", "activity_id").distinct().groupBy("pgm_sys_id").agg(F.count(F.lit(1)).alias(name))
        sites = sites.join(counts, "pgm_sys_id", "left")
    return sites.groupBy("registry_id").agg(F.count(F.lit(1)).alias("air_sites"), *[F.sum(name).alias(name) for name in events])


def site_cross_program_profile(sites: DataFrame, manifests: DataFrame, registry_links: DataFrame,
                               air_facilities: DataFrame, violations: DataFrame, actions: DataFrame) -> DataFrame:
    """Per company site: generator status, shipments, and the violations and actions of its air sites.

    ``sites`` are the companies' current filings.  An air site linked to
    several waste sites counts fully for each.
    """
    place = F.array_position(F.array(*map(F.lit, STATUS_ORDER)), F.col("generator_status"))
    own = (sites.groupBy("account_id", "handler_id").agg(F.min_by("generator_status", place).alias("generator_status")))
    wanted = own.select("handler_id").distinct()
    shipped = (manifests.select("manifest_tracking_number", F.col("generator_id").alias("handler_id"), "total_quantity_tons")
               .join(wanted, "handler_id", "left_semi").distinct().groupBy("handler_id")
               .agg(F.count(F.lit(1)).alias("manifests"), F.sum(amount_or_zero("total_quantity_tons")).alias("tons")))
    air = (registry_links.select("handler_id", "registry_id").join(wanted, "handler_id", "left_semi").distinct()
           .join(events_by_registry(air_facilities, air_violations=violations, air_actions=actions), "registry_id")
           .groupBy("handler_id").agg(*[F.sum(c).alias(c) for c in ("air_sites", "air_violations", "air_actions")]))
    return own.join(shipped, "handler_id", "left").join(air, "handler_id", "left").select(
        "account_id", "handler_id", "generator_status", _count("manifests"),
        F.coalesce("tons", F.lit(0)).cast("decimal(28,4)").alias("tons"),
        _count("air_sites"), _count("air_violations"), _count("air_actions"))


#: Shares that the peer comparison reports, with the generator class each counts.
PEER_CLASSES = {"lqg": "LQG", "sqg": "SQG", "non_reporter": "Non-reporter"}


def account_peer_comparison(filings: DataFrame, industries: DataFrame, rules: RuleSet, registry_links: DataFrame,
                            air_facilities: DataFrame, violations: DataFrame) -> DataFrame:
    """Per company and industry subsector, its sites beside all sites there that aren't its own.

    What the peers have is the subsector's total less the company's part, so
    the other sites are never listed per company.  An air site's violations are
    taken off only if no other site of the subsector is linked to it.
    """
    classified = classified_current(filings, industries)
    group = ["account_id", "subsector_desc"]
    # Every site of a subsector, with the classes that its filings there have.
    members = classified.groupBy("subsector_desc", "handler_id").agg(
        *[F.max(F.coalesce(F.col("generator_class") == label, F.lit(False))).cast("int").alias(name)
          for name, label in PEER_CLASSES.items()])
    matched = (assign_accounts(classified, rules).select(*group, "handler_id").distinct().withColumn("own", F.lit(1)))
    # A company's sites in every subsector they file for; those its rules find there are its own group.
    theirs = null_safe_join(members.join(matched.select("account_id", "handler_id").distinct(), "handler_id"),
                            matched, [*group, "handler_id"], "left").withColumn("own", F.coalesce("own", F.lit(0)))

    events = (registry_links.select("handler_id", "registry_id").distinct()
              .join(events_by_registry(air_facilities, n=violations).filter("n > 0").select("registry_id", "n"), "registry_id"))
    linked = members.join(events, "handler_id").groupBy("subsector_desc", "registry_id").agg(
        F.count(F.lit(1)).alias("all_sites"), F.first("n").alias("n"))
    their_events = null_safe_join(
        theirs.join(events.drop("n"), "handler_id").groupBy(*group, "registry_id")
        .agg(F.count(F.lit(1)).alias("their_sites"), F.max("own").alias("own")),
        linked, ["subsector_desc", "registry_id"]).groupBy(*group).agg(
        F.sum(F.col("n") * F.col("own")).alias("events"),
        F.sum(F.when(F.col("their_sites") == F.col("all_sites"), F.col("n"))).alias("only_theirs"))

    ours = theirs.groupBy(*group).agg(
        F.sum("own").alias("sites"), F.count(F.lit(1)).alias("less_sites"),
        *[F.sum(F.col(c) * F.col("own")).alias(c) for c in PEER_CLASSES],
        *[F.sum(c).alias(f"less_{c}") for c in PEER_CLASSES]).filter("sites > 0")
    total = null_safe_join(
        members.groupBy("subsector_desc").agg(F.count(F.lit(1)).alias("all_sites"), *[F.sum(c).alias(f"all_{c}") for c in PEER_CLASSES]),
        linked.groupBy("subsector_desc").agg(F.sum("n").alias("all_events")), ["subsector_desc"], "left")
    rows = null_safe_join(null_safe_join(ours, their_events, group, "left"), total, ["subsector_desc"])

    def rates(prefix: str, sites: Column, counts: dict[str, Column], events: Column) -> list[Column]:
        return [*[pct(n, sites, 1, "half_up").alias(f"{prefix}{name}_pct") for name, n in counts.items()],
                safe_ratio(events, sites, 1.0, 3, "half_up").alias(f"{prefix}violations_per_site")]

    def less(c: str, part: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)) - F.coalesce(F.col(part), F.lit(0))

    peers = less("all_sites", "less_sites")
    return rows.select(
        *group, "sites", *rates("", F.col("sites"), {c: F.col(c) for c in PEER_CLASSES}, F.coalesce("events", F.lit(0))),
        peers.alias("peer_sites"),
        *rates("peer_", peers, {c: less(f"all_{c}", f"less_{c}") for c in PEER_CLASSES}, less("all_events", "only_theirs")))


# -- jobs over a data set folder -------------------------------------------------

def site_cross_program_profile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return site_cross_program_profile(account_sites(t.handler_filings, load_rules(t.account_rules)), t.manifests,
                                      t.site_registry_links, t.air_facilities, t.air_violations, t.air_actions)


def account_peer_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return account_peer_comparison(t.handler_filings, t.naics_lookup, load_rules(t.account_rules),
                                   t.site_registry_links, t.air_facilities, t.air_violations)


# -- SQL statements of the same results, for cross-checking on another engine ----

def _profile_sql() -> str:
    from siteledger.plans.accounts import ACCOUNT_SITES_SQL

    order = "list_position(['LQG', 'SQG', 'VSQG', 'Not a Generator', 'Other'], generator_status)"
    return f"""
WITH own AS (SELECT account_id, handler_id, arg_min(generator_status, {order}) AS generator_status
             FROM ({ACCOUNT_SITES_SQL}) GROUP BY ALL),
m AS (SELECT generator_id AS handler_id, count(*) AS manifests,
             sum(coalesce(TRY_CAST(trim(total_quantity_tons) AS DECIMAL(18,4)), 0)) AS tons
      FROM (SELECT DISTINCT manifest_tracking_number, generator_id, total_quantity_tons FROM manifests) GROUP BY ALL),
a AS (SELECT l.handler_id, count(DISTINCT f.pgm_sys_id) AS air_sites, count(DISTINCT v.activity_id) AS air_violations,
             count(DISTINCT x.activity_id) AS air_actions
      FROM site_registry_links l JOIN air_facilities f USING (registry_id)
      LEFT JOIN air_violations v USING (pgm_sys_id) LEFT JOIN air_actions x USING (pgm_sys_id) GROUP BY ALL)
SELECT account_id, handler_id, generator_status, coalesce(manifests, 0) AS manifests,
       CAST(coalesce(tons, 0) AS DECIMAL(28,4)) AS tons, coalesce(air_sites, 0) AS air_sites,
       coalesce(air_violations, 0) AS air_violations, coalesce(air_actions, 0) AS air_actions
FROM own LEFT JOIN m USING (handler_id) LEFT JOIN a USING (handler_id)
"""


def _peers_sql() -> str:
    """Lists the peers of every group, which the report avoids."""
    from siteledger.plans.accounts import ACCOUNT_SITES_SQL

    def rates(prefix: str, table: str) -> str:
        n = f"nullif(count(DISTINCT {table}.handler_id), 0)"
        shares = "".join(
            f"coalesce(round(100.0::DOUBLE * count(DISTINCT {table}.handler_id) FILTER (WHERE {table}.generator_class = '{label}')"
            f" * 10 / {n}) / 10, 0) AS {prefix}{name}_pct, " for name, label in PEER_CLASSES.items())
        return (f"count(DISTINCT {table}.handler_id) AS {prefix}sites, {shares}"
                f"coalesce(round(count(DISTINCT e.activity_id)::DOUBLE * 1000 / {n}) / 1000, 0) AS {prefix}violations_per_site")

    return f"""
WITH s AS MATERIALIZED ({ACCOUNT_SITES_SQL}),
c AS MATERIALIZED (
  SELECT f.handler_id, f.activity_location, f.source_type, f.seq_number, n.naics_desc AS subsector_desc,
         CASE WHEN fed_waste_generator = '1' THEN 'LQG' WHEN fed_waste_generator IN ('2', '3') THEN 'SQG'
              WHEN fed_waste_generator = 'N' THEN 'Non-reporter' END AS generator_class
  FROM handler_filings f LEFT JOIN naics_lookup n ON length(f.naics_codes[1]) >= 3 AND n.naics_code = left(f.naics_codes[1], 3)
  WHERE f.current_record = 'Y'),
own AS (SELECT DISTINCT s.account_id, c.subsector_desc, c.handler_id
        FROM s JOIN c USING (handler_id, activity_location, source_type, seq_number)),
e AS MATERIALIZED (SELECT DISTINCT l.handler_id, v.activity_id FROM site_registry_links l
                   JOIN air_facilities a USING (registry_id) JOIN air_violations v USING (pgm_sys_id)),
g AS (SELECT DISTINCT account_id, subsector_desc FROM own),
mine AS (SELECT own.account_id, own.subsector_desc, {rates("", "c")}
         FROM own JOIN c ON c.handler_id = own.handler_id AND c.subsector_desc IS NOT DISTINCT FROM own.subsector_desc
         LEFT JOIN e ON e.handler_id = c.handler_id GROUP BY ALL),
peers AS (SELECT g.account_id, g.subsector_desc, {rates("peer_", "c")}
          FROM g LEFT JOIN c ON c.subsector_desc IS NOT DISTINCT FROM g.subsector_desc
                 AND (g.account_id, c.handler_id) NOT IN (SELECT (account_id, handler_id) FROM s)
          LEFT JOIN e ON e.handler_id = c.handler_id GROUP BY ALL)
SELECT mine.*, peers.* EXCLUDE (account_id, subsector_desc)
FROM mine JOIN peers ON peers.account_id = mine.account_id AND peers.subsector_desc IS NOT DISTINCT FROM mine.subsector_desc
"""


SITE_CROSS_PROGRAM_PROFILE_SQL = _profile_sql()
ACCOUNT_PEER_COMPARISON_SQL = _peers_sql()
