"""Air-program facts of each account: evaluations, violations, actions and status.

Raw event rows carry text dates; each fact is parsed once, filtered to the
scorecard window (the filter sits right after the scan) and joined to the
account's air sites on ``pgm_sys_id``.  The site table is small next to the
facts, so adaptive execution broadcasts it when its measured size allows and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.codes import is_active_air_status
from siteledger.functions.dates import days_between, parse_mdy_dash, parse_mdy_slash, quarter_label, window_start
from siteledger.functions.numbers import amount_or_zero
from siteledger.functions.text import composite_key
from siteledger.plans.domains import account_air_sites
from siteledger.session import job_dir, materialize
from siteledger.sources.stored import replace_table
from siteledger.sources.tables import Tables


@dataclass(frozen=True)
class ScoreWindow:
    """The scorecard period: 1 January of year(as_of) - lookback through as_of."""

    as_of: dt.date
    years_lookback: int = 5

    @property
    def start(self) -> dt.date:
        return window_start(self.as_of, self.years_lookback)

    def quarters(self) -> list[tuple[str, dt.date, dt.date]]:
        """(label, first day, last day or as_of) of every quarter in the window."""
        out = []
        y, q = self.start.year, 1
        while True:
            q_start = dt.date(y, 3 * q - 2, 1)
            if q_start > self.as_of:
                break
            nxt = dt.date(y + (q == 4), 1 if q == 4 else 3 * q + 1, 1)
            q_end = min(nxt - dt.timedelta(days=1), self.as_of)
            out.append((f"{y}Q{q}", q_start, q_end))
            y, q = (y + 1, 1) if q == 4 else (y, q + 1)
        return out

    def contains(self, col: Column) -> Column:
        return col.between(F.lit(self.start), F.lit(self.as_of))


DEFAULT_WINDOW = ScoreWindow(dt.date(2025, 6, 30), 5)


def quarter_calendar(spark: SparkSession, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per calendar quarter of the window; the last ends at as_of.

    The calendar depends only on the parameters, so it is a small literal
    table (at most 4 * (lookback + 1) rows).
    """
    return spark.createDataFrame(window.quarters(), "quarter string, q_start date, q_end date")


def quarter_events(evaluations: DataFrame, violations: DataFrame, actions: DataFrame,
                   window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """The quarter calendar with the distinct air evaluations, violations and actions dated in each quarter."""
    out = quarter_calendar(evaluations.sparkSession, window)
    for name, events, date in (("evaluations", evaluations, parse_mdy_dash("actual_end_date")),
                               ("violations", violations, parse_mdy_dash("earliest_frv_determ_date")),
                               ("actions", actions, parse_mdy_slash("action_date"))):
        counts = (events.filter(window.contains(date)).groupBy(quarter_label(date).alias("quarter"))
                  .agg(F.count_distinct("activity_id").alias(name)))
        out = out.join(counts, "quarter", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return out


def calendar_array(window: ScoreWindow) -> Column:
    """The window's quarters as an array literal of (quarter, q_end) structs."""
    return F.array(*[F.struct(F.lit(label).alias("quarter"), F.lit(q_end).alias("q_end"))
                     for label, _, q_end in window.quarters()])


# -- canonical facts ---------------------------------------------------------------

def evaluation_facts(evaluations: DataFrame, sites: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """Air evaluations of each account's sites inside the window; repeats kept."""
    ev = (evaluations
          .withColumn("eval_date", parse_mdy_dash("actual_end_date"))
          .filter(window.contains(F.col("eval_date")))
          .select("pgm_sys_id",
                  composite_key(["pgm_sys_id", "activity_id", "actual_end_date"]).alias("eval_key"),
                  "eval_date",
                  F.col("activity_type_desc").alias("eval_type_desc"),
                  F.when(F.coalesce(F.col("comp_monitor_type_desc").contains("FCE"), F.lit(False)), "Y")
                  .otherwise("N").alias("found_violation"),
                  F.year("eval_date").alias("eval_year")))
    return (ev.join(sites.select("account_id", "pgm_sys_id"), "pgm_sys_id")
            .select("account_id", "pgm_sys_id", "eval_key", "eval_date", "eval_type_desc",
                    "found_violation", "eval_year"))


def violation_facts(violations: DataFrame, sites: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """Air violations detected in the window, with signed days to resolve."""
    v = (violations
         .withColumn("viol_date", parse_mdy_dash("earliest_frv_determ_date"))
         .filter(window.contains(F.col("viol_date")))
         .withColumn("resolved", parse_mdy_dash("hpv_resolved_date"))
         .select("pgm_sys_id",
                 composite_key(["pgm_sys_id", "activity_id", "earliest_frv_determ_date"]).alias("viol_key"),
                 "viol_date", "resolved",
                 days_between("viol_date", "resolved").alias("days_to_resolve"),
                 F.coalesce("program_descs", F.lit("Air Program Violation")).alias("viol_short_desc")))
    return (v.join(sites.select("account_id", "pgm_sys_id"), "pgm_sys_id")
            .select("account_id", "pgm_sys_id", "viol_key", "viol_date", "resolved",
                    "days_to_resolve", "viol_short_desc"))


def action_facts(actions: DataFrame, sites: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """Formal and informal air enforcement actions in the window, with penalties."""
    formal = F.col("action_kind") == "FORMAL"
    a = (actions.withColumnRenamed("action_date", "action_date_text")
         .withColumn("action_date", parse_mdy_slash("action_date_text"))
         .filter(window.contains(F.col("action_date")))
         .select("pgm_sys_id",
                 composite_key(["pgm_sys_id", "activity_id", "action_date_text"]).alias("action_key"),
                 "action_date",
                 F.when(formal, "Formal").when(F.col("action_kind") == "INFORMAL", "Informal")
                 .alias("action_type"),
                 F.when(formal, amount_or_zero("penalty_amount", 18, 2))
                 .otherwise(F.lit(0).cast("decimal(18,2)")).alias("penalty_amt")))
    return (a.join(sites.select("account_id", "pgm_sys_id"), "pgm_sys_id")
            .select("account_id", "pgm_sys_id", "action_key", "action_date", "action_type", "penalty_amt"))


def stand_in_permits(sites: DataFrame, facilities: DataFrame) -> DataFrame:
    """One open-ended permit per account air site, so air shares the permit schema."""
    status = facilities.select("pgm_sys_id", F.col("air_operating_status_code").alias("status"))
    return (sites.select("account_id", "pgm_sys_id").join(status, "pgm_sys_id")
            .select("account_id", "pgm_sys_id", F.col("pgm_sys_id").alias("permit_id"),
                    F.lit(1).alias("version"), F.lit(dt.date(1970, 1, 1)).alias("effective"),
                    F.lit(dt.date(2099, 12, 31)).alias("expires"), "status"))


# -- operating status ----------------------------------------------------------------

def status_points(history: DataFrame) -> DataFrame:
    """One row per (site, status date): the smallest raw code recorded that day.

    The status date is ``updated_date`` when present, else ``begin_date``,
    chosen before parsing; rows whose chosen text does not parse drop out.
    """
    dated = history.select(
        "pgm_sys_id", "air_operating_status_code",
        parse_mdy_slash(F.coalesce("updated_date", "begin_date")).alias("status_date"))
    return (dated.filter(F.col("status_date").isNotNull())
            .groupBy("pgm_sys_id", "status_date")
            .agg(F.min("air_operating_status_code").alias("status_code")))


def latest_status(history: DataFrame) -> DataFrame:
    """The latest status of every site with a parseable history row."""
    pts = status_points(history)
    return (pts.groupBy("pgm_sys_id")
            .agg(F.max_by("status_code", "status_date").alias("status_code"),
                 F.max("status_date").alias("status_date"))
            .select("pgm_sys_id", "status_date", "status_code",
                    is_active_air_status("status_code").alias("is_active")))


def active_sites_asof(history: DataFrame, sites: DataFrame, window: ScoreWindow = DEFAULT_WINDOW) -> DataFrame:
    """(account, quarter, site) for every account site operating at the quarter's end.

    As-of join without a range join or a per-site window: each status point
    is paired with the quarter ends on or after its date (picked from the
    calendar literal with ``filter`` + ``explode``, at most one per quarter),
    and ``max_by`` over (site, quarter) keeps the latest point.  That is a
    plain aggregation, so partial aggregation runs before the shuffle and a
    site with a very long history is spread over many map tasks.  An account
    whose sites have no parseable history at all counts every site as
    operating.
    """
    acct_sites = sites.select("account_id", "pgm_sys_id").distinct()
    # Only the accounts' sites are expanded over quarter ends: the history of
    # every other site is dropped by a semi join before the explode.
    pts = status_points(history.join(acct_sites.select("pgm_sys_id"), "pgm_sys_id", "left_semi"))
    cal = calendar_array(window)
    # One entry without a quarter marks every site that has a history at all.
    ends = F.array_append(F.filter(cal, lambda c: c["q_end"] >= F.col("status_date")), F.lit(None))
    latest = (pts.withColumn("q", F.explode(ends)).groupBy("pgm_sys_id", F.col("q.quarter").alias("quarter"))
              .agg(F.max_by("status_code", "status_date").alias("status_code")))
    active = F.when(is_active_air_status("status_code"), F.col("quarter"))
    per_site = latest.groupBy("pgm_sys_id").agg(F.collect_list(active).alias("quarters"))  # one per quarter at most
    # Stored, so that the history is read once for both results below.
    known = materialize(acct_sites.join(per_site, "pgm_sys_id", "left"), "active_quarters")
    with_history = known.filter("quarters is not null").select("account_id").distinct()
    assumed = known.join(with_history, "account_id", "left_anti").withColumn("quarters", cal["quarter"])
    return known.unionByName(assumed).select("account_id", F.explode("quarters").alias("quarter"), "pgm_sys_id")


def violation_leaderboard(sites: DataFrame, facilities: DataFrame, violations: DataFrame) -> DataFrame:
    """Distinct violations and latest violation date per account site name and place."""
    site_rows = (sites.select("account_id", "pgm_sys_id")
                 .join(facilities.select("pgm_sys_id", "facility_name", "city", "state",
                                         "air_operating_status_code"), "pgm_sys_id"))
    v = violations.select("pgm_sys_id", "activity_id",
                          parse_mdy_dash("earliest_frv_determ_date").alias("viol_date"))
    return (site_rows.join(v, "pgm_sys_id", "left")
            .groupBy("account_id", "facility_name", "city", "state", "air_operating_status_code")
            .agg(F.countDistinct("activity_id").alias("violations"), F.max("viol_date").alias("latest")))


# -- typed event tables ----------------------------------------------------------

TYPED_FACT_COLUMNS = ("fact", "pgm_sys_id", "activity_id", "event_date", "resolved", "penalty")


def typed_air_facts(evaluations: DataFrame, violations: DataFrame, actions: DataFrame) -> dict[str, DataFrame]:
    """The three raw air event tables as typed rows, repeats kept, keyed by fact name.

    Text dates are parsed once here (month-day-year with '-' for
    evaluations and violations, '/' for actions; unparseable text gives
    NULL), so jobs reading the stored tables filter typed dates that Parquet
    statistics can prune.
    """
    no_date = F.lit(None).cast("date")
    no_amount = F.lit(None).cast("decimal(18,2)")
    return {
        "evaluation": evaluations.select(
            F.lit("evaluation").alias("fact"), "pgm_sys_id", "activity_id",
            parse_mdy_dash("actual_end_date").alias("event_date"), no_date.alias("resolved"),
            no_amount.alias("penalty")),
        "violation": violations.select(
            F.lit("violation").alias("fact"), "pgm_sys_id", "activity_id",
            parse_mdy_dash("earliest_frv_determ_date").alias("event_date"),
            parse_mdy_dash("hpv_resolved_date").alias("resolved"), no_amount.alias("penalty")),
        "action": actions.select(
            F.lit("action").alias("fact"), "pgm_sys_id", "activity_id",
            parse_mdy_slash("action_date").alias("event_date"), no_date.alias("resolved"),
            amount_or_zero("penalty_amount", 18, 2).alias("penalty")),
    }


def store_typed_air_facts(facts: dict[str, DataFrame], root: str) -> DataFrame:
    """Write one typed table per fact below ``root`` (each replaced whole) and return them stacked."""
    from functools import reduce

    stored = []
    for name, df in facts.items():
        stored.append(replace_table(df, f"{root.rstrip('/')}/{name}"))
    return reduce(lambda a, b: a.unionByName(b), stored).select(*TYPED_FACT_COLUMNS)


# -- jobs over a data set folder -------------------------------------------------

def _air(spark: SparkSession, root: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, root)
    return t, account_air_sites(t.air_facilities, t.account_rules)


def air_evaluation_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _air(spark, root)
    return evaluation_facts(t.air_evaluations, sites)


def air_violation_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _air(spark, root)
    return violation_facts(t.air_violations, sites)


def air_action_facts_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _air(spark, root)
    return action_facts(t.air_actions, sites)


def air_stand_in_permits_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _air(spark, root)
    return stand_in_permits(sites, t.air_facilities)


def quarter_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quarter_events(t.air_evaluations, t.air_violations, t.air_actions)


def air_active_sites_asof_job(spark: SparkSession, root: str) -> DataFrame:

    t, sites = _air(spark, root)
    # The account sites feed three branches; storing them once keeps each
    # branch from re-deriving the domain matches.
    return active_sites_asof(t.air_status_history, materialize(sites, "account_air_sites"))


def air_latest_status_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_status(Tables(spark, root).air_status_history)


def violation_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    t, sites = _air(spark, root)
    return violation_leaderboard(sites, t.air_facilities, t.air_violations)


def typed_air_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed air event tables in the shared folder and return their rows."""
    t = Tables(spark, root)
    facts = typed_air_facts(t.air_evaluations, t.air_violations, t.air_actions)
    return store_typed_air_facts(facts, job_dir(spark, "typed_air_facts"))


# -- SQL statements of the same results, for cross-checking on another engine ----

def _mdy(col: str, sep: str) -> str:
    return f"try_strptime({col}, '%m{sep}%d{sep}%Y')::DATE"


_SITES = """
WITH idx AS (SELECT DISTINCT registry_id, split_part(e, '@', 2) AS domain
             FROM (SELECT registry_id, unnest(contact_emails) AS e FROM air_facilities)
             WHERE split_part(e, '@', 2) IS NOT NULL AND split_part(e, '@', 2) NOT IN ('', '0.0')),
dom AS (SELECT DISTINCT account_id, upper(trim(d)) AS domain
        FROM (SELECT account_id, unnest(any_of) AS d FROM account_rules WHERE rule_kind = 'domain')),
ids AS (SELECT DISTINCT dom.account_id, idx.registry_id FROM idx JOIN dom ON upper(trim(idx.domain)) = dom.domain),
sites AS (SELECT DISTINCT ids.account_id, a.pgm_sys_id FROM ids JOIN air_facilities a ON a.registry_id = ids.registry_id)
"""

AIR_EVALUATION_FACTS_SQL = _SITES + f"""
SELECT s.account_id, e.pgm_sys_id, e.pgm_sys_id || '|' || e.activity_id || '|' || e.actual_end_date AS eval_key,
       {_mdy('e.actual_end_date', '-')} AS eval_date, e.activity_type_desc AS eval_type_desc,
       CASE WHEN coalesce(contains(e.comp_monitor_type_desc, 'FCE'), false) THEN 'Y' ELSE 'N' END AS found_violation,
       CAST(year({_mdy('e.actual_end_date', '-')}) AS INTEGER) AS eval_year
FROM air_evaluations e JOIN sites s ON s.pgm_sys_id = e.pgm_sys_id
WHERE {_mdy('e.actual_end_date', '-')} BETWEEN DATE '2020-01-01' AND DATE '2025-06-30'
"""

AIR_VIOLATION_FACTS_SQL = _SITES + f"""
SELECT s.account_id, v.pgm_sys_id,
       v.pgm_sys_id || '|' || v.activity_id || '|' || v.earliest_frv_determ_date AS viol_key,
       {_mdy('v.earliest_frv_determ_date', '-')} AS viol_date,
       {_mdy('v.hpv_resolved_date', '-')} AS resolved,
       CAST(datediff('day', {_mdy('v.earliest_frv_determ_date', '-')}, {_mdy('v.hpv_resolved_date', '-')}) AS BIGINT) AS days_to_resolve,
       coalesce(v.program_descs, 'Air Program Violation') AS viol_short_desc
FROM air_violations v JOIN sites s ON s.pgm_sys_id = v.pgm_sys_id
WHERE {_mdy('v.earliest_frv_determ_date', '-')} BETWEEN DATE '2020-01-01' AND DATE '2025-06-30'
"""

AIR_ACTION_FACTS_SQL = _SITES + f"""
SELECT s.account_id, a.pgm_sys_id, a.pgm_sys_id || '|' || a.activity_id || '|' || a.action_date AS action_key,
       {_mdy('a.action_date', '/')} AS action_date,
       CASE a.action_kind WHEN 'FORMAL' THEN 'Formal' WHEN 'INFORMAL' THEN 'Informal' END AS action_type,
       CASE WHEN a.action_kind = 'FORMAL' THEN coalesce(TRY_CAST(trim(a.penalty_amount) AS DECIMAL(18,2)), 0)
            ELSE 0 END::DECIMAL(18,2) AS penalty_amt
FROM air_actions a JOIN sites s ON s.pgm_sys_id = a.pgm_sys_id
WHERE {_mdy('a.action_date', '/')} BETWEEN DATE '2020-01-01' AND DATE '2025-06-30'
"""

AIR_STAND_IN_PERMITS_SQL = _SITES + """
SELECT s.account_id, s.pgm_sys_id, s.pgm_sys_id AS permit_id, 1 AS version, DATE '1970-01-01' AS effective,
       DATE '2099-12-31' AS expires, a.air_operating_status_code AS status
FROM sites s JOIN air_facilities a ON a.pgm_sys_id = s.pgm_sys_id
"""

_CALENDAR = """
SELECT strftime(d, '%Y') || 'Q' || quarter(d) AS quarter, d::DATE AS q_start,
       least((d + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE, DATE '2025-06-30') AS q_end
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2025-06-30', INTERVAL 3 MONTH)) AS d)
"""

def _events_in_quarter(table: str, date: str) -> str:
    return f"(SELECT count(DISTINCT activity_id) FROM {table} WHERE {date} BETWEEN c.q_start AND c.q_end)"


QUARTER_CALENDAR_SQL = f"""
SELECT c.*, {_events_in_quarter('air_evaluations', _mdy('actual_end_date', '-'))} AS evaluations,
       {_events_in_quarter('air_violations', _mdy('earliest_frv_determ_date', '-'))} AS violations,
       {_events_in_quarter('air_actions', _mdy('action_date', '/'))} AS actions
FROM ({_CALENDAR}) c
"""

_POINTS = f"""
pts AS (SELECT pgm_sys_id, d AS status_date, min(air_operating_status_code) AS status_code
        FROM (SELECT pgm_sys_id, air_operating_status_code, {_mdy('coalesce(updated_date, begin_date)', '/')} AS d
              FROM air_status_history) WHERE d IS NOT NULL GROUP BY ALL)
"""

AIR_LATEST_STATUS_SQL = f"""
WITH {_POINTS}
SELECT pgm_sys_id, max(status_date) AS status_date, arg_max(status_code, status_date) AS status_code,
       trim(arg_max(status_code, status_date)) IN ('OPR', 'SEA', 'TMP', 'CNS', 'PLN') AS is_active
FROM pts GROUP BY pgm_sys_id
"""

AIR_ACTIVE_SITES_ASOF_SQL = _SITES + f""",
{_POINTS},
cal AS ({_CALENDAR}),
latest AS (SELECT p.pgm_sys_id, c.quarter, arg_max(p.status_code, p.status_date) AS code
           FROM pts p JOIN cal c ON p.status_date <= c.q_end GROUP BY ALL),
hist_accts AS (SELECT DISTINCT s.account_id FROM sites s WHERE s.pgm_sys_id IN (SELECT pgm_sys_id FROM pts))
SELECT s.account_id, l.quarter, s.pgm_sys_id FROM sites s JOIN latest l ON l.pgm_sys_id = s.pgm_sys_id
WHERE trim(l.code) IN ('OPR', 'SEA', 'TMP', 'CNS', 'PLN')
UNION ALL
SELECT s.account_id, c.quarter, s.pgm_sys_id FROM sites s, cal c
WHERE s.account_id NOT IN (SELECT account_id FROM hist_accts)
"""

VIOLATION_LEADERBOARD_SQL = _SITES + f"""
SELECT s.account_id, a.facility_name, a.city, a.state, a.air_operating_status_code,
       count(DISTINCT v.activity_id) AS violations, max({_mdy('v.earliest_frv_determ_date', '-')}) AS latest
FROM sites s JOIN air_facilities a ON a.pgm_sys_id = s.pgm_sys_id
LEFT JOIN air_violations v ON v.pgm_sys_id = s.pgm_sys_id
GROUP BY ALL
"""

TYPED_AIR_FACTS_SQL = f"""
SELECT 'evaluation' AS fact, pgm_sys_id, activity_id, {_mdy('actual_end_date', '-')} AS event_date,
       CAST(NULL AS DATE) AS resolved, CAST(NULL AS DECIMAL(18,2)) AS penalty FROM air_evaluations
UNION ALL
SELECT 'violation', pgm_sys_id, activity_id, {_mdy('earliest_frv_determ_date', '-')},
       {_mdy('hpv_resolved_date', '-')}, CAST(NULL AS DECIMAL(18,2)) FROM air_violations
UNION ALL
SELECT 'action', pgm_sys_id, activity_id, {_mdy('action_date', '/')}, CAST(NULL AS DATE),
       coalesce(TRY_CAST(trim(penalty_amount) AS DECIMAL(18,2)), 0) FROM air_actions
"""
