"""Company benchmark: one row per company across the waste registry, shipments and the air program.

Each program is reduced to one row per company on its own, after its input
is cut to the company's sites, and the rows are joined on the company key;
joining the programs' detail rows to each other first would multiply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.numbers import amount_or_zero, safe_ratio
from siteledger.operators.rules import load_rules
from siteledger.plans.accounts import account_sites
from siteledger.plans.air import DEFAULT_WINDOW, ScoreWindow, violation_facts
from siteledger.plans.domains import account_air_sites
from siteledger.session import materialize
from siteledger.sources.tables import Tables


def account_benchmark(accounts: DataFrame, sites: DataFrame, manifests: DataFrame, air_sites: DataFrame,
                      violations: DataFrame) -> DataFrame:
    """Per company: registry sites, large generators, shipments, tons, air sites and air violations.

    ``accounts`` lists the companies (one row each, kept when they have no
    rows elsewhere); ``sites`` are the rule-matched current filings,
    ``air_sites`` the company air sites and ``violations`` their violation
    facts in the scoring window.  Manifests are matched to the companies'
    generators before one row per manifest is kept, so only the companies'
    shipments are de-duplicated.  A site counts as a large generator when any
    of its current filings says so.
    """
    reg = (sites.groupBy("account_id", "handler_id")
           .agg(F.max(F.col("generator_status") == "LQG").alias("_lqg")))
    registry = reg.groupBy("account_id").agg(F.count(F.lit(1)).alias("registry_sites"),
                                             F.count_if("_lqg").alias("lqg_sites"))
    gens = reg.select("account_id", F.col("handler_id").alias("generator_id"))
    shipped = (manifests.select("manifest_tracking_number", "generator_id", "total_quantity_tons")
               .join(gens, "generator_id")
               .select("account_id", "manifest_tracking_number", "total_quantity_tons").distinct()
               .groupBy("account_id")
               .agg(F.count(F.lit(1)).alias("manifests"),
                    F.sum(amount_or_zero("total_quantity_tons")).alias("tons")))
    air = (air_sites.select("account_id", "pgm_sys_id").distinct()
           .groupBy("account_id").agg(F.count(F.lit(1)).alias("air_sites")))
    viol = (violations.select("account_id", "viol_key").distinct()
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("air_violations")))
    out = (accounts.select("account_id").join(registry, "account_id", "left").join(shipped, "account_id", "left")
           .join(air, "account_id", "left").join(viol, "account_id", "left"))
    zero = F.lit(0).cast("bigint")
    counted = out.select(
        "account_id",
        *[F.coalesce(c, zero).alias(c) for c in ("registry_sites", "lqg_sites", "manifests")],
        F.coalesce("tons", F.lit(0).cast("decimal(28,4)")).alias("tons"),
        *[F.coalesce(c, zero).alias(c) for c in ("air_sites", "air_violations")])
    return counted.select(
        "account_id", "registry_sites", "lqg_sites", "manifests", "tons",
        safe_ratio("tons", "registry_sites", 1.0, 2).alias("tons_per_site"),
        "air_sites", "air_violations",
        safe_ratio("air_violations", "air_sites", 1.0, 2).alias("violations_per_air_site"))


def account_benchmark_job(spark: SparkSession, root: str, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, root)
    sites = account_sites(t.handler_filings, load_rules(t.account_rules))
    # The air sites feed two branches; storing them once keeps both from
    # re-deriving the domain matches.
    air_sites = materialize(account_air_sites(t.air_facilities, t.account_rules), "account_air_sites")
    accounts = t.account_rules.select(F.col("account_id").cast("bigint").alias("account_id")).distinct()
    return account_benchmark(accounts, sites, t.manifests, air_sites,
                             violation_facts(t.air_violations, air_sites, window))


# -- SQL statement of the same result, for cross-checking on another engine ----

def _account_benchmark_sql() -> str:
    from siteledger.plans import air
    from siteledger.plans.accounts import ACCOUNT_SITES_SQL

    tons = "coalesce(TRY_CAST(trim(m.total_quantity_tons) AS DECIMAL(18,4)), 0)"
    violations = air.AIR_VIOLATION_FACTS_SQL.split(air._SITES, 1)[1]
    return air._SITES + f""",
s AS ({ACCOUNT_SITES_SQL}),
acc AS (SELECT DISTINCT CAST(account_id AS BIGINT) AS account_id FROM account_rules),
reg AS (SELECT account_id, handler_id, bool_or(generator_status = 'LQG') AS lqg FROM s GROUP BY ALL),
rt AS (SELECT account_id, count(*) AS registry_sites, count(*) FILTER (WHERE lqg) AS lqg_sites FROM reg GROUP BY ALL),
sh AS (SELECT account_id, count(*) AS manifests, CAST(sum(tons) AS DECIMAL(28,4)) AS tons
       FROM (SELECT DISTINCT reg.account_id, m.manifest_tracking_number, {tons} AS tons
             FROM manifests m JOIN reg ON m.generator_id = reg.handler_id)
       GROUP BY ALL),
ai AS (SELECT account_id, count(DISTINCT pgm_sys_id) AS air_sites FROM sites GROUP BY ALL),
vt AS (SELECT account_id, count(DISTINCT viol_key) AS air_violations FROM ({violations}) GROUP BY ALL),
b AS (SELECT acc.account_id, coalesce(registry_sites, 0) AS registry_sites, coalesce(lqg_sites, 0) AS lqg_sites,
             coalesce(manifests, 0) AS manifests, coalesce(tons, 0) AS tons,
             coalesce(air_sites, 0) AS air_sites, coalesce(air_violations, 0) AS air_violations
      FROM acc LEFT JOIN rt USING (account_id) LEFT JOIN sh USING (account_id)
      LEFT JOIN ai USING (account_id) LEFT JOIN vt USING (account_id))
SELECT account_id, registry_sites, lqg_sites, manifests, tons,
       CASE WHEN registry_sites = 0 THEN 0.0 ELSE round_even(tons::DOUBLE * 100 / registry_sites, 0) / 100 END AS tons_per_site,
       air_sites, air_violations,
       CASE WHEN air_sites = 0 THEN 0.0 ELSE round_even(air_violations::DOUBLE * 100 / air_sites, 0) / 100 END
         AS violations_per_air_site
FROM b
"""


ACCOUNT_BENCHMARK_SQL = _account_benchmark_sql()
