"""Water-permit program adapter: the same canonical facts and scorecard as the air program.

Accounts attach to water sites through the cross-program registry ID
(``facility_uin``).  Water facts keep one row per event key (the extracts
repeat rows), with a total order so the kept row is deterministic.  A site is
active at a quarter end when any version of its permit is in force then;
the quarter ends inside each permit's validity are picked from the calendar
literal, so no range join is needed.  Inspections carry no finding, so the
violation rate and expected violations of this program are 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.codes import ACTIVE_PERMIT_CODES
from siteledger.functions.dates import days_between, parse_mdy_slash
from siteledger.functions.numbers import amount_or_zero
from siteledger.functions.text import composite_key
from siteledger.operators.rules import domain_rules
from siteledger.plans.air import DEFAULT_WINDOW, ScoreWindow, calendar_array
from siteledger.plans.domains import account_registry_ids
from siteledger.plans.scorecard import scorecard
from siteledger.session import materialize
from siteledger.sources.tables import Tables

#: The kinds of violation records: broken permit schedules, broken compliance schedules and single events.
VIOLATION_KINDS = ("PS_VIOLATION", "CS_VIOLATION", "SE_VIOLATION")


def records_of(water_records: DataFrame, *kinds: str, **names: str) -> DataFrame:
    """The records of some kinds as a table of their own, with columns renamed as ``new="old"``."""
    rows = water_records.filter(F.col("record_kind").isin(*kinds))
    return rows.withColumns({new: F.col(old) for new, old in names.items()})


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    order = [F.asc_nulls_last(c) for c in df.columns if c != key]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def water_sites(facilities: DataFrame, account_registry_ids: DataFrame) -> DataFrame:
    """(account_id, npdes_id) of every water site whose registry ID belongs to an account."""
    ids = account_registry_ids.select("account_id", F.col("registry_id").alias("facility_uin")).distinct()
    return facilities.select("npdes_id", "facility_uin").join(ids, "facility_uin").select("account_id", "npdes_id").distinct()


def water_evaluation_facts(inspections: DataFrame, sites: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """Inspections that began inside the window, one row per inspection key."""
    ev = (inspections.withColumn("eval_date", parse_mdy_slash("actual_begin_date"))
          .filter(window.contains(F.col("eval_date")))
          .select(F.col("npdes_id").alias("pgm_sys_id"),
                  composite_key(["npdes_id", "activity_id", "actual_begin_date"], skip_nulls=True).alias("eval_key"),
                  "eval_date", F.col("comp_monitor_type_desc").alias("eval_type_desc"),
                  F.lit("N").alias("found_violation"), F.year("eval_date").alias("eval_year")))
    ev = _one_per_key(ev, "eval_key")
    return (ev.join(sites.select("account_id", F.col("npdes_id").alias("pgm_sys_id")), "pgm_sys_id")
            .select("account_id", "pgm_sys_id", "eval_key", "eval_date", "eval_type_desc", "found_violation",
                    "eval_year"))


def water_violation_facts(violation_tables: list[DataFrame], sites: DataFrame,
                          window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """The violation tables stacked, detected inside the window, one row per violation key."""
    cols = ["npdes_id", "npdes_violation_id", "rnc_detection_date", "rnc_resolution_date"]
    stacked = reduce(lambda a, b: a.unionByName(b), [
        t.select(*cols, F.col("violation_desc") if "violation_desc" in t.columns else F.lit(None).cast("string").alias("violation_desc"))
        for t in violation_tables])
    v = (stacked.withColumn("viol_date", parse_mdy_slash("rnc_detection_date"))
         .filter(window.contains(F.col("viol_date")))
         .withColumn("resolved", parse_mdy_slash("rnc_resolution_date"))
         .select(F.col("npdes_id").alias("pgm_sys_id"),
                 composite_key(["npdes_id", "npdes_violation_id", "rnc_detection_date"], skip_nulls=True)
                 .alias("viol_key"),
                 "viol_date", "resolved", days_between("viol_date", "resolved").alias("days_to_resolve"),
                 F.col("violation_desc").alias("viol_short_desc")))
    v = _one_per_key(v, "viol_key")
    return (v.join(sites.select("account_id", F.col("npdes_id").alias("pgm_sys_id")), "pgm_sys_id")
            .select("account_id", "pgm_sys_id", "viol_key", "viol_date", "resolved", "days_to_resolve",
                    "viol_short_desc"))


def water_action_facts(actions: DataFrame, sites: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """Formal actions settled inside the window; penalty = federal + state amounts."""
    a = (actions.withColumn("action_date", parse_mdy_slash("settlement_entered_date"))
         .filter(window.contains(F.col("action_date")))
         .select(F.col("npdes_id").alias("pgm_sys_id"),
                 composite_key(["npdes_id", "enf_identifier", "settlement_entered_date"], skip_nulls=True)
                 .alias("action_key"),
                 "action_date", F.lit("Formal").alias("action_type"),
                 (amount_or_zero("fed_penalty_assessed_amt", 18, 2)
                  + amount_or_zero("state_local_penalty_amt", 18, 2)).cast("decimal(18,2)").alias("penalty_amt")))
    a = _one_per_key(a, "action_key")
    return (a.join(sites.select("account_id", F.col("npdes_id").alias("pgm_sys_id")), "pgm_sys_id")
            .select("account_id", "pgm_sys_id", "action_key", "action_date", "action_type", "penalty_amt"))


def water_permits(permits: DataFrame, facilities: DataFrame, sites: DataFrame) -> DataFrame:
    """Every permit version of each account's water sites."""
    p = permits.select(F.col("external_permit_nmbr").alias("npdes_id"), "version_nmbr", "permit_status_code",
                       "effective_date", "expiration_date")
    return sites.select("account_id", "npdes_id").join(p, "npdes_id")


def water_active_sites_asof(permits: DataFrame, sites: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """(account, quarter, site) where some permit version is in force at the quarter end.

    In force: status EFF or ADC, effective on or before the cutoff, and
    expiring on or after it (a missing or unparseable expiry is open-ended;
    a missing or unparseable effective date never qualifies).
    """
    p = (permits.filter(F.trim("permit_status_code").isin(*ACTIVE_PERMIT_CODES))
         .select(F.col("external_permit_nmbr").alias("npdes_id"),
                 parse_mdy_slash("effective_date").alias("eff"), parse_mdy_slash("expiration_date").alias("exp"))
         .filter(F.col("eff").isNotNull()))
    cal = calendar_array(window)
    in_force = (p.withColumn("q", F.explode(F.filter(
        cal, lambda c: (c["q_end"] >= F.col("eff")) & (F.col("exp").isNull() | (c["q_end"] <= F.col("exp"))))))
        .select("npdes_id", F.col("q.quarter").alias("quarter")).distinct())
    return (sites.select("account_id", "npdes_id").distinct().join(in_force, "npdes_id")
            .select("account_id", "quarter", F.col("npdes_id").alias("pgm_sys_id")))


def water_account_scorecard(accounts: DataFrame, active: DataFrame, evals: DataFrame, viols: DataFrame,
                            actions: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """Overall water scorecard per account, facilities counted at as_of."""
    last = window.quarters()[-1][0]
    facilities = (active.filter(F.col("quarter") == last).groupBy("account_id")
                  .agg(F.countDistinct("pgm_sys_id").alias("facilities")))
    return scorecard(accounts, facilities, evals, viols, actions, ["account_id"])


def water_quarterly_scorecard(active: DataFrame, evals: DataFrame, viols: DataFrame, actions: DataFrame) -> DataFrame:
    """Water scorecard per account and quarter (quarters with a site or a fact)."""
    from siteledger.plans.scorecard import quarterly_scorecard
    return quarterly_scorecard(active, evals, viols, actions)


# -- jobs over a data set folder -------------------------------------------------

def _sites(t: Tables) -> DataFrame:
    return water_sites(t.water_facilities, account_registry_ids(t.air_facilities, t.account_rules))


def _inspections(t: Tables) -> DataFrame:
    return records_of(t.water_records, "INSPECTION", activity_id="record_id")


def _violations(t: Tables) -> list[DataFrame]:
    """One table per kind; a site's violations of two kinds may have the same number, so the kind goes in front."""
    return [records_of(t.water_records, kind).withColumn("npdes_violation_id", F.concat_ws(" ", "record_kind", "record_id"))
            for kind in VIOLATION_KINDS]


def _actions(t: Tables) -> DataFrame:
    return records_of(t.water_records, "ACTION", enf_identifier="record_id")


def _permits(t: Tables) -> DataFrame:
    return records_of(t.water_records, "PERMIT", external_permit_nmbr="npdes_id", version_nmbr="record_id")


def water_evaluation_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return water_evaluation_facts(_inspections(t), _sites(t))


def water_violation_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return water_violation_facts(_violations(t), _sites(t))


def water_action_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return water_action_facts(_actions(t), _sites(t))


def water_account_permits_job(spark: SparkSession, root: str) -> DataFrame:
    """Every permit version of each company's water sites."""
    t = Tables(spark, root)
    return water_permits(_permits(t), t.water_facilities, _sites(t))


def water_active_sites_asof_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return water_active_sites_asof(_permits(t), _sites(t))


def _scorecard_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    # Stored once: four joins need the account sites.
    sites = materialize(_sites(t), "account_water_sites")
    return (water_active_sites_asof(_permits(t), sites), water_evaluation_facts(_inspections(t), sites),
            water_violation_facts(_violations(t), sites), water_action_facts(_actions(t), sites))


def water_account_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return water_account_scorecard(domain_rules(t.account_rules).select("account_id").distinct(), *_scorecard_inputs(t))


def water_quarterly_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return water_quarterly_scorecard(*_scorecard_inputs(Tables(spark, root)))


# -- SQL statements of the same results, for cross-checking on another engine ----

def _sql() -> dict[str, str]:
    from siteledger.plans.domains import ACCOUNT_DOMAINS_SQL, REGISTRY_DOMAIN_INDEX_SQL

    def day(column: str) -> str:
        return f"TRY_CAST(try_strptime({column}, '%m/%d/%Y') AS DATE)"

    def within(column: str) -> str:
        return f"{day(column)} BETWEEN DATE '2020-01-01' AND DATE '2025-06-30'"

    def amount(column: str) -> str:
        return f"coalesce(TRY_CAST(trim({column}) AS DECIMAL(18,2)), 0)"

    sites = f"""
SELECT DISTINCT d.account_id, w.npdes_id FROM ({REGISTRY_DOMAIN_INDEX_SQL}) i JOIN ({ACCOUNT_DOMAINS_SQL}) d
  ON upper(trim(i.domain)) = d.domain JOIN water_facilities w ON w.facility_uin = i.registry_id"""
    rows = f"WITH s AS ({sites}), r AS (SELECT DISTINCT * FROM water_records)"
    evaluations = f"""{rows}
SELECT s.account_id, npdes_id AS pgm_sys_id, concat_ws('|', npdes_id, record_id, actual_begin_date) AS eval_key,
       {day("actual_begin_date")} AS eval_date, comp_monitor_type_desc AS eval_type_desc, 'N' AS found_violation,
       CAST(year({day("actual_begin_date")}) AS INTEGER) AS eval_year
FROM r JOIN s USING (npdes_id) WHERE record_kind = 'INSPECTION' AND {within("actual_begin_date")}"""
    violations = f"""{rows}
SELECT s.account_id, npdes_id AS pgm_sys_id,
       concat_ws('|', npdes_id, record_kind || ' ' || record_id, rnc_detection_date) AS viol_key,
       {day("rnc_detection_date")} AS viol_date, {day("rnc_resolution_date")} AS resolved,
       date_diff('day', {day("rnc_detection_date")}, {day("rnc_resolution_date")}) AS days_to_resolve,
       violation_desc AS viol_short_desc
FROM r JOIN s USING (npdes_id) WHERE record_kind LIKE '%_VIOLATION' AND {within("rnc_detection_date")}"""
    actions = f"""{rows}
SELECT s.account_id, npdes_id AS pgm_sys_id, concat_ws('|', npdes_id, record_id, settlement_entered_date) AS action_key,
       {day("settlement_entered_date")} AS action_date, 'Formal' AS action_type,
       CAST({amount("fed_penalty_assessed_amt")} + {amount("state_local_penalty_amt")} AS DECIMAL(18,2)) AS penalty_amt
FROM r JOIN s USING (npdes_id) WHERE record_kind = 'ACTION' AND {within("settlement_entered_date")}"""
    active = f"""{rows},
q AS (SELECT year(d) || 'Q' || quarter(d) AS quarter, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS q_end
      FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-04-01', INTERVAL 3 MONTH) g(d))
SELECT DISTINCT s.account_id, q.quarter, npdes_id AS pgm_sys_id FROM r JOIN s USING (npdes_id)
JOIN q ON {day("effective_date")} <= q_end AND coalesce({day("expiration_date")}, DATE '9999-12-31') >= q_end
WHERE record_kind = 'PERMIT' AND trim(permit_status_code) IN ('EFF', 'ADC')"""
    return {"evaluations": evaluations, "violations": violations, "actions": actions, "active": active}


WATER_EVALUATION_FACTS_SQL, WATER_VIOLATION_FACTS_SQL, WATER_ACTION_FACTS_SQL, WATER_ACTIVE_SITES_ASOF_SQL = _sql().values()
