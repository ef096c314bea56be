"""Compliance scorecards: overall and per calendar quarter, per account.

Each fact is aggregated on its own and the aggregates are joined on the
grouping keys; joining the facts to one another first would multiply
penalties and counts.  Distinct counts are computed in two steps (first one
row per event key, then counts over those rows), which avoids Spark's
``Expand`` for several distinct aggregates and lets partial aggregation run
before every shuffle.  The overall and quarterly reports share one
aggregation that takes its grouping columns as a parameter.

Program adapters produce the same canonical facts, so this module serves
both the air program (:mod:`siteledger.plans.air`) and permit-based
programs (:mod:`siteledger.plans.water`).  For permit programs the
inspections carry ``found_violation = 'N'`` throughout, so their violation
rate and expected violations are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.dates import quarter_label
from siteledger.functions.numbers import pct, round_to, safe_ratio
from siteledger.operators.aggregates import nest_records
from siteledger.operators.rules import domain_rules
from siteledger.plans.air import (DEFAULT_WINDOW, ScoreWindow, action_facts, active_sites_asof,
                                  evaluation_facts, violation_facts)
from siteledger.plans.domains import account_air_sites
from siteledger.session import job_dir, materialize
from siteledger.sources.stored import replace_table
from siteledger.sources.tables import Tables

MEASURES = ("facilities", "evaluations", "facs_with_eval", "evals_with_viol", "violations",
            "enforcement_actions", "total_penalties", "open_violations", "viol_rate_pct",
            "eval_rate_pct", "avg_days_to_resolve", "avg_evals_per_evald_fac",
            "avg_viol_per_hit_eval", "expected_violations")


def _eval_measures(evals: DataFrame, keys: list[str]) -> DataFrame:
    per_key = (evals.groupBy(*keys, "eval_key")
               .agg(F.any_value("pgm_sys_id").alias("pgm_sys_id"),
                    F.max(F.col("found_violation") == "Y").alias("hit")))
    return per_key.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.countDistinct("pgm_sys_id").alias("facs_with_eval"),
        F.count_if("hit").alias("evals_with_viol"))


def _viol_measures(viols: DataFrame, keys: list[str]) -> DataFrame:
    per_key = (viols.groupBy(*keys, "viol_key")
               .agg(F.count_if(F.col("days_to_resolve").isNull()).alias("open_rows"),
                    F.sum("days_to_resolve").alias("days_sum"),
                    F.count("days_to_resolve").alias("days_n")))
    return per_key.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("violations"),
        F.sum("open_rows").alias("open_violations"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"))


def _action_measures(actions: DataFrame, keys: list[str]) -> DataFrame:
    per_key = (actions.groupBy(*keys, "action_key")
               .agg(F.sum("penalty_amt").alias("penalty_sum")))
    return per_key.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("enforcement_actions"),
        F.sum("penalty_sum").alias("penalty_sum"))


def _derived() -> list[Column]:
    """The rates and expectation, from the counts, each rounded as reported."""
    viol_rate = safe_ratio("evals_with_viol", "evaluations", 100.0, 1)
    eval_rate = safe_ratio("facs_with_eval", "facilities", 100.0, 1)
    per_fac = safe_ratio("evaluations", "facs_with_eval", 1.0, 2)
    per_hit = safe_ratio("violations", "evals_with_viol", 1.0, 2)
    expected = round_to(F.col("facilities") * (F.col("eval_rate_pct") / 100.0)
                        * F.col("avg_evals_per_evald_fac") * (F.col("viol_rate_pct") / 100.0)
                        * F.col("avg_viol_per_hit_eval"), 2)
    return [viol_rate.alias("viol_rate_pct"), eval_rate.alias("eval_rate_pct"),
            per_fac.alias("avg_evals_per_evald_fac"), per_hit.alias("avg_viol_per_hit_eval"),
            expected.alias("expected_violations")]


def scorecard(frame: DataFrame, facilities: DataFrame, evals: DataFrame, viols: DataFrame,
              actions: DataFrame, keys: list[str]) -> DataFrame:
    """All measures for every row of ``frame`` (the groups to report on).

    ``facilities`` holds one row per group with its active-site count; the
    facts are aggregated by ``keys`` and left-joined, so groups without facts
    get zeros.
    """
    ev = _eval_measures(evals, keys)
    vi = _viol_measures(viols, keys)
    ac = _action_measures(actions, keys)
    base = (frame.join(facilities, keys, "left").join(ev, keys, "left")
            .join(vi, keys, "left").join(ac, keys, "left"))
    zero = F.lit(0).cast("bigint")
    counted = base.select(
        *keys,
        F.coalesce("facilities", zero).alias("facilities"),
        F.coalesce("evaluations", zero).alias("evaluations"),
        F.coalesce("facs_with_eval", zero).alias("facs_with_eval"),
        F.coalesce("evals_with_viol", zero).alias("evals_with_viol"),
        F.coalesce("violations", zero).alias("violations"),
        F.coalesce("enforcement_actions", zero).alias("enforcement_actions"),
        F.coalesce(F.round("penalty_sum", 2), F.lit(0)).cast("double").alias("total_penalties"),
        F.coalesce("open_violations", zero).cast("bigint").alias("open_violations"),
        F.when(F.col("days_n") > 0, (F.col("days_sum") / F.col("days_n")).cast("bigint"))
        .alias("avg_days_to_resolve"))
    rates = counted.select("*", *_derived()[:4])
    return rates.select(*keys, *[c for c in MEASURES if c != "expected_violations"],
                        _derived()[4]).select(*keys, *MEASURES)


def _with_quarter(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("quarter", quarter_label(date_col))


def account_scorecard(accounts: DataFrame, active: DataFrame, evals: DataFrame, viols: DataFrame,
                      actions: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """One overall row per account; facilities are the sites active at as_of."""
    last_quarter = window.quarters()[-1][0]
    facilities = (active.filter(F.col("quarter") == last_quarter)
                  .groupBy("account_id").agg(F.countDistinct("pgm_sys_id").alias("facilities")))
    return scorecard(accounts, facilities, evals, viols, actions, ["account_id"])


def quarterly_scorecard(active: DataFrame, evals: DataFrame, viols: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per (account, quarter) that has an active site or any fact row.

    Quarters come straight from each event date (the facts are already
    inside the window), so no range join against the calendar is needed.
    """
    keys = ["account_id", "quarter"]
    ev = _with_quarter(evals, "eval_date")
    vi = _with_quarter(viols, "viol_date")
    ac = _with_quarter(actions, "action_date")
    facilities = active.groupBy(*keys).agg(F.countDistinct("pgm_sys_id").alias("facilities"))
    frame = (facilities.select(*keys).unionByName(ev.select(*keys)).unionByName(vi.select(*keys))
             .unionByName(ac.select(*keys)).distinct())
    return scorecard(frame, facilities, ev, vi, ac, keys)


def evaluation_breakdown(evals: DataFrame) -> DataFrame:
    """Per account and evaluation type: distinct evaluations, share and hit rate."""
    per_key = (evals.groupBy("account_id", "eval_type_desc", "eval_key")
               .agg(F.count_if(F.col("found_violation") == "Y").alias("hit_rows")))
    by_type = (per_key.groupBy("account_id", "eval_type_desc")
               .agg(F.count(F.lit(1)).alias("count"), F.sum("hit_rows").alias("hit_rows")))
    totals = evals.groupBy("account_id").agg(F.countDistinct("eval_key").alias("_total"))
    return (by_type.filter(F.col("eval_type_desc").isNotNull()).join(totals, "account_id")
            .select("account_id", "eval_type_desc", "count",
                    pct("count", "_total").alias("percent_of_evals"),
                    pct("hit_rows", "count").alias("hit_rate_pct")))


def violation_breakdown(viols: DataFrame) -> DataFrame:
    """Per account and short description: distinct violations, mean days to resolve, share."""
    per_key = (viols.groupBy("account_id", "viol_short_desc", "viol_key")
               .agg(F.sum("days_to_resolve").alias("days_sum"), F.count("days_to_resolve").alias("days_n")))
    by_type = (per_key.groupBy("account_id", "viol_short_desc")
               .agg(F.count(F.lit(1)).alias("count"), F.sum("days_sum").alias("days_sum"),
                    F.sum("days_n").alias("days_n")))
    totals = viols.groupBy("account_id").agg(F.countDistinct("viol_key").alias("_total"))
    return (by_type.join(totals, "account_id")
            .select("account_id", "viol_short_desc", "count",
                    F.when(F.col("days_n") > 0, round_to(F.col("days_sum") / F.col("days_n"), 1))
                    .alias("avg_resolve_days"),
                    pct("count", "_total").alias("percent_of_violations")))


def scorecard_with_breakdowns(card: DataFrame, evals: DataFrame, viols: DataFrame) -> DataFrame:
    """The overall scorecard with both breakdowns nested as arrays of records per account.

    Accounts without evaluations or violations get empty arrays.
    """
    ev = nest_records(evaluation_breakdown(evals), ["account_id"],
                      ["eval_type_desc", "count", "percent_of_evals", "hit_rate_pct"], "eval_type_breakdown")
    vi = nest_records(violation_breakdown(viols), ["account_id"],
                      ["viol_short_desc", "count", "avg_resolve_days", "percent_of_violations"],
                      "viol_short_breakdown")
    out = card.join(ev, "account_id", "left").join(vi, "account_id", "left")
    return (out.withColumn("eval_type_breakdown",
                           F.coalesce("eval_type_breakdown", F.array().cast(ev.schema["eval_type_breakdown"].dataType)))
            .withColumn("viol_short_breakdown",
                        F.coalesce("viol_short_breakdown", F.array().cast(vi.schema["viol_short_breakdown"].dataType))))


# -- jobs over a data set folder -------------------------------------------------

def _air_inputs(spark: SparkSession, root: str, window: ScoreWindow = DEFAULT_WINDOW):
    t = Tables(spark, root)
    # The account sites feed four fact joins and the status history; storing
    # them once in the shared folder keeps each of those plans from
    # re-deriving the domain index.
    sites = materialize(account_air_sites(t.air_facilities, t.account_rules), "account_air_sites")
    accounts = domain_rules(t.account_rules).select("account_id").distinct()
    return (accounts, active_sites_asof(t.air_status_history, sites, window),
            evaluation_facts(t.air_evaluations, sites, window),
            violation_facts(t.air_violations, sites, window),
            action_facts(t.air_actions, sites, window))


def account_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    accounts, active, ev, vi, ac = _air_inputs(spark, root)
    return account_scorecard(accounts, active, ev, vi, ac)


def account_scorecard_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """The overall air scorecard with its evaluation and violation breakdowns nested per account."""
    accounts, active, ev, vi, ac = _air_inputs(spark, root)
    return scorecard_with_breakdowns(account_scorecard(accounts, active, ev, vi, ac), ev, vi)


def quarterly_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    """Compute the quarterly air scorecard for all accounts and store it.

    The table is written whole to the shared folder, replacing any earlier
    copy, and read back, so callers see the stored result.
    """
    _, active, ev, vi, ac = _air_inputs(spark, root)
    return replace_table(quarterly_scorecard(active, ev, vi, ac), job_dir(spark, "quarterly_scorecard"))


def _account_sites_once(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    """The tables and the account air sites, for jobs that join a single fact table.

    Storing the sites first (as the scorecards do for their four inputs)
    would cost a write job that one join does not repay.
    """
    t = Tables(spark, root)
    return t, account_air_sites(t.air_facilities, t.account_rules)


def evaluation_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _account_sites_once(spark, root)
    return evaluation_breakdown(evaluation_facts(t.air_evaluations, sites, DEFAULT_WINDOW))


def violation_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _account_sites_once(spark, root)
    return violation_breakdown(violation_facts(t.air_violations, sites, DEFAULT_WINDOW))


# -- SQL statements of the same results, for cross-checking on another engine ----

def _scorecard_sql(by_quarter: bool) -> str:
    from siteledger.plans import air

    def body(sql: str) -> str:
        return sql.split(air._SITES, 1)[1]

    q = (lambda d: f", strftime({d}, '%Y') || 'Q' || quarter({d}) AS quarter") if by_quarter else (lambda d: "")
    keys = "account_id, quarter" if by_quarter else "account_id"
    frame = ("SELECT account_id, quarter FROM fac UNION SELECT account_id, quarter FROM ev "
             "UNION SELECT account_id, quarter FROM vi UNION SELECT account_id, quarter FROM ac"
             if by_quarter else
             "SELECT DISTINCT account_id FROM account_rules WHERE rule_kind = 'domain'")
    fac = ("SELECT account_id, quarter, count(DISTINCT pgm_sys_id) AS facilities FROM act GROUP BY ALL"
           if by_quarter else
           "SELECT account_id, count(DISTINCT pgm_sys_id) AS facilities FROM act WHERE quarter = '2025Q2' GROUP BY ALL")
    act = air.AIR_ACTIVE_SITES_ASOF_SQL.split(air._SITES + ",", 1)[1]
    return air._SITES + f""",
{act.split('SELECT s.account_id, l.quarter', 1)[0].rstrip().rstrip(',')},
act AS (SELECT s.account_id, l.quarter, s.pgm_sys_id FROM sites s JOIN latest l ON l.pgm_sys_id = s.pgm_sys_id
        WHERE trim(l.code) IN ('OPR', 'SEA', 'TMP', 'CNS', 'PLN')
        UNION ALL
        SELECT s.account_id, c.quarter, s.pgm_sys_id FROM sites s, cal c
        WHERE s.account_id NOT IN (SELECT account_id FROM hist_accts)),
ev AS (SELECT *{q('eval_date')} FROM ({body(air.AIR_EVALUATION_FACTS_SQL)})),
vi AS (SELECT *{q('viol_date')} FROM ({body(air.AIR_VIOLATION_FACTS_SQL)})),
ac AS (SELECT *{q('action_date')} FROM ({body(air.AIR_ACTION_FACTS_SQL)})),
fac AS ({fac}),
e AS (SELECT {keys}, count(DISTINCT eval_key) AS evaluations, count(DISTINCT pgm_sys_id) AS facs_with_eval,
             count(DISTINCT eval_key) FILTER (WHERE found_violation = 'Y') AS evals_with_viol FROM ev GROUP BY ALL),
v AS (SELECT {keys}, count(DISTINCT viol_key) AS violations,
             count(*) FILTER (WHERE days_to_resolve IS NULL) AS open_violations,
             avg(days_to_resolve) AS avg_days FROM vi GROUP BY ALL),
a AS (SELECT {keys}, count(DISTINCT action_key) AS enforcement_actions, sum(penalty_amt) AS pen FROM ac GROUP BY ALL),
frame AS ({frame}),
b AS (SELECT frame.*, coalesce(facilities, 0) AS facilities, coalesce(evaluations, 0) AS evaluations,
             coalesce(facs_with_eval, 0) AS facs_with_eval, coalesce(evals_with_viol, 0) AS evals_with_viol,
             coalesce(violations, 0) AS violations, coalesce(enforcement_actions, 0) AS enforcement_actions,
             CAST(coalesce(round(pen, 2), 0) AS DOUBLE) AS total_penalties,
             coalesce(open_violations, 0) AS open_violations,
             CAST(trunc(avg_days) AS BIGINT) AS avg_days_to_resolve
      FROM frame LEFT JOIN fac USING ({keys}) LEFT JOIN e USING ({keys}) LEFT JOIN v USING ({keys})
      LEFT JOIN a USING ({keys})),
r AS (SELECT *,
        CASE WHEN evaluations = 0 THEN 0.0 ELSE round_even(evals_with_viol::DOUBLE * 1000 / evaluations, 0) / 10 END AS viol_rate_pct,
        CASE WHEN facilities = 0 THEN 0.0 ELSE round_even(facs_with_eval::DOUBLE * 1000 / facilities, 0) / 10 END AS eval_rate_pct,
        CASE WHEN facs_with_eval = 0 THEN 0.0 ELSE round_even(evaluations::DOUBLE * 100 / facs_with_eval, 0) / 100 END AS avg_evals_per_evald_fac,
        CASE WHEN evals_with_viol = 0 THEN 0.0 ELSE round_even(violations::DOUBLE * 100 / evals_with_viol, 0) / 100 END AS avg_viol_per_hit_eval
      FROM b)
SELECT {keys}, facilities, evaluations, facs_with_eval, evals_with_viol, violations, enforcement_actions,
       total_penalties, open_violations, viol_rate_pct, eval_rate_pct, avg_days_to_resolve,
       avg_evals_per_evald_fac, avg_viol_per_hit_eval,
       round_even(facilities * (eval_rate_pct / 100) * avg_evals_per_evald_fac * (viol_rate_pct / 100)
                  * avg_viol_per_hit_eval * 100, 0) / 100 AS expected_violations
FROM r
"""


ACCOUNT_SCORECARD_SQL = _scorecard_sql(False)
QUARTERLY_SCORECARD_SQL = _scorecard_sql(True)


def _breakdown_sql() -> tuple[str, str]:
    from siteledger.plans import air
    ev = air.AIR_EVALUATION_FACTS_SQL.split(air._SITES, 1)[1]
    vi = air.AIR_VIOLATION_FACTS_SQL.split(air._SITES, 1)[1]
    evals = air._SITES + f""",
ev AS ({ev}),
t AS (SELECT account_id, count(DISTINCT eval_key) AS total FROM ev GROUP BY ALL),
g AS (SELECT account_id, eval_type_desc, count(DISTINCT eval_key) AS count,
             count(*) FILTER (WHERE found_violation = 'Y') AS hits FROM ev WHERE eval_type_desc IS NOT NULL GROUP BY ALL)
SELECT g.account_id, eval_type_desc, count,
       round_even(count::DOUBLE * 1000 / total, 0) / 10 AS percent_of_evals,
       round_even(hits::DOUBLE * 1000 / count, 0) / 10 AS hit_rate_pct
FROM g JOIN t USING (account_id)
"""
    viols = air._SITES + f""",
vi AS ({vi}),
t AS (SELECT account_id, count(DISTINCT viol_key) AS total FROM vi GROUP BY ALL),
g AS (SELECT account_id, viol_short_desc, count(DISTINCT viol_key) AS count, avg(days_to_resolve) AS d
      FROM vi GROUP BY ALL)
SELECT g.account_id, viol_short_desc, count, round_even(d * 10, 0) / 10 AS avg_resolve_days,
       round_even(count::DOUBLE * 1000 / total, 0) / 10 AS percent_of_violations
FROM g JOIN t USING (account_id)
"""
    return evals, viols


EVALUATION_BREAKDOWN_SQL, VIOLATION_BREAKDOWN_SQL = _breakdown_sql()
