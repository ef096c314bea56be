"""Company recognition rules, compiled into Column expressions.

A company (an *account*) is described by rows of a rules table:

* ``match`` rules: LIKE patterns on ``handler_name`` or
  ``contact_email_address``; a filing matching any of them belongs to the
  account,
* ``deny`` rules: LIKE patterns on ``handler_name`` that veto a match,
* ``label`` rules: ordered business-unit labels (``any_of`` terms, vetoed by
  ``none_of`` terms); the lowest ``rule_order`` that fits wins,
* ``domain`` rules: the company's e-mail domains.

The rules table is configuration: a few rows per company.  It is read once on
the driver and turned into one projection,
so recognising every company costs one pass over the filings with no shuffle
and no join; Catalyst simplifies each LIKE into a prefix, suffix or substring
test that runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.functions.text import like

DEFAULT_LABEL = "Other"


@dataclass(frozen=True)
class Rule:
    account_id: int
    rule_order: int
    rule_kind: str
    field: str
    any_of: tuple[str, ...]
    none_of: tuple[str, ...]
    ignore_case: bool
    label: str | None


@dataclass(frozen=True)
class RuleSet:
    rules: tuple[Rule, ...]

    @property
    def account_ids(self) -> list[int]:
        return sorted({r.account_id for r in self.rules})

    def of(self, account_id: int, kind: str) -> list[Rule]:
        return sorted((r for r in self.rules if r.account_id == account_id and r.rule_kind == kind),
                      key=lambda r: r.rule_order)

    def domains(self, account_id: int) -> list[str]:
        return [d for r in self.of(account_id, "domain") for d in r.any_of]

    def brand_term(self, account_id: int) -> str | None:
        """The first match rule's first pattern with '%' removed."""
        matches = self.of(account_id, "match")
        if not matches or not matches[0].any_of:
            return None
        return matches[0].any_of[0].replace("%", "")


def load_rules(rules_df: DataFrame) -> RuleSet:
    """Read a rules table into a :class:`RuleSet`."""
    rows = (rules_df
            .select("account_id", "rule_order", "rule_kind", "field", "any_of", "none_of",
                    "ignore_case", "label")
            .collect())
    # Repeated rule rows are harmless but are dropped here.
    rules = tuple(sorted({Rule(int(r.account_id), int(r.rule_order), r.rule_kind, r.field,
                               tuple(r.any_of or ()), tuple(r.none_of or ()), bool(r.ignore_case), r.label)
                          for r in rows}, key=lambda r: (r.account_id, r.rule_order, r.rule_kind, r.field,
                                                        r.any_of, r.none_of, r.ignore_case, r.label or "")))
    return RuleSet(rules)


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def _true(c: Column) -> Column:
    """NULL-safe truth: a NULL test counts as not matched."""
    return F.coalesce(c, F.lit(False))


def rule_hits(rule: Rule, field: str | None = None) -> Column:
    """True when any ``any_of`` pattern of the rule matches its field."""
    col = F.col(field or rule.field)
    return _true(_any([like(col, p, rule.ignore_case) for p in rule.any_of]))


def rule_vetoed(rule: Rule, field: str | None = None) -> Column:
    col = F.col(field or rule.field)
    return _true(_any([like(col, p, rule.ignore_case) for p in rule.none_of]))


def match_condition(rs: RuleSet, account_id: int, apply_deny: bool = True,
                    fields: tuple[str, ...] | None = None) -> Column:
    """A filing is in the account: a match rule hits and no deny rule does."""
    hits = [rule_hits(r) for r in rs.of(account_id, "match") if fields is None or r.field in fields]
    cond = _any(hits)
    if apply_deny:
        denies = [rule_hits(r, "handler_name") for r in rs.of(account_id, "deny")]
        if denies:
            cond = cond & ~_any(denies)
    return cond


def label_expr(rs: RuleSet, account_id: int) -> Column:
    """Business unit of a filing for one account: first fitting label rule, else 'Other'."""
    expr = None
    for r in rs.of(account_id, "label"):
        test = rule_hits(r, "handler_name") & ~rule_vetoed(r, "handler_name")
        expr = F.when(test, F.lit(r.label)) if expr is None else expr.when(test, F.lit(r.label))
    return F.lit(DEFAULT_LABEL) if expr is None else expr.otherwise(F.lit(DEFAULT_LABEL))


def label_for_account(rs: RuleSet, account_col: str = "account_id") -> Column:
    """Business unit for the account named in ``account_col`` of each row."""
    expr = None
    for a in rs.account_ids:
        cond = F.col(account_col) == F.lit(a)
        expr = F.when(cond, label_expr(rs, a)) if expr is None else expr.when(cond, label_expr(rs, a))
    return F.lit(DEFAULT_LABEL) if expr is None else expr.otherwise(F.lit(DEFAULT_LABEL))


def matched_accounts(rs: RuleSet) -> Column:
    """Array of (account_id, business_unit) structs for every account a row belongs to."""
    entries = [
        F.when(match_condition(rs, a),
               F.struct(F.lit(a).cast("bigint").alias("account_id"),
                        label_expr(rs, a).alias("business_unit")))
        for a in rs.account_ids
    ]
    if not entries:
        return F.array().cast("array<struct<account_id:bigint,business_unit:string>>")
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def assign_accounts(filings: DataFrame, rs: RuleSet) -> DataFrame:
    """One row per (account, filing) for every account whose rules take the filing.

    Adds ``account_id`` and ``business_unit``; a filing may land in several
    accounts.  Runs as a narrow projection plus ``explode``.
    """
    return (filings
            .withColumn("_acct", F.explode(matched_accounts(rs)))
            .select("_acct.account_id", "*", "_acct.business_unit")
            .drop("_acct"))


def domain_table(spark, rs: RuleSet) -> DataFrame:
    """Distinct (account_id, domain) of the accounts' domain rules, trimmed of spaces and upper-cased."""
    rows = sorted({(a, d.strip(" ").upper()) for a in rs.account_ids for d in rs.domains(a) if d is not None})
    return spark.createDataFrame(rows, "account_id bigint, domain string")


def domain_rules(rules_df: DataFrame) -> DataFrame:
    """(account_id, domain) straight from the rules table, trimmed and upper-cased."""
    return (rules_df.filter(F.col("rule_kind") == "domain")
            .select("account_id", F.explode("any_of").alias("domain"))
            .select(F.col("account_id").cast("bigint"), F.upper(F.trim("domain")).alias("domain"))
            .distinct())
