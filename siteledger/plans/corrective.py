"""Corrective-action rates: the share of sites in a class that have corrective-action events.

Corrective-action events come as (area_handler_id, event_handler_id) pairs:
the site an area belongs to and the site an event is recorded under.  A
site class (generator status and handler type by default) gets the number
of its distinct sites, the number of distinct event sites attached to them,
and their ratio.  The two distinct counts run as two-level aggregations
(:func:`siteledger.operators.aggregates.distinct_counts`), so a class holding
most sites is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.codes import generator_status, handler_type
from siteledger.functions.numbers import safe_ratio
from siteledger.plans.accounts import current_filings
from siteledger.sources.tables import Tables


def event_rate(sites: DataFrame, events: DataFrame, by: Sequence[str], scale: float = 100.0,
               digits: int = 1, min_sites: int = 1) -> DataFrame:
    """Per group of ``by``: distinct sites, distinct event sites, and their rounded ratio.

    ``sites`` holds ``handler_id`` and the ``by`` columns; sites without
    events stay in their group.  Groups with fewer than ``min_sites`` sites
    are left out.
    """
    ev = events.select(F.col("area_handler_id").alias("handler_id"), "event_handler_id").distinct()
    joined = sites.select("handler_id", *by).join(ev, "handler_id", "left")
    counts = joined.groupBy(*by).agg(F.countDistinct("handler_id").alias("sites"),
                                     F.countDistinct("event_handler_id").alias("event_sites"))
    return (counts.filter(F.col("sites") >= min_sites)
            .withColumn("rate", safe_ratio("event_sites", "sites", scale, digits)))


def site_classes(filings: DataFrame, labels: dict[str, Column] | None = None) -> DataFrame:
    """Current filings labelled by generator status and handler type (or the given labels)."""
    labels = labels or {"generator_status": generator_status("fed_waste_generator"), "handler_type": handler_type()}
    return current_filings(filings).select("handler_id", *[c.alias(n) for n, c in labels.items()])


def corrective_action_rate(filings: DataFrame, events: DataFrame) -> DataFrame:
    """Share of current sites with corrective-action events, per generator status and handler type."""
    return event_rate(site_classes(filings), events, ["generator_status", "handler_type"])


def corrective_events(site_records: DataFrame) -> DataFrame:
    """(area_handler_id, event_handler_id) of the recorded events; events without a site of their own drop."""
    return (site_records.filter("record_kind = 'CORRECTIVE' and event_handler_id is not null")
            .select(F.col("handler_id").alias("area_handler_id"), "event_handler_id"))


# -- jobs over a data set folder -------------------------------------------------

def corrective_action_rate_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return corrective_action_rate(t.handler_filings, corrective_events(t.site_records))


# -- SQL statement of the same result, for cross-checking on another engine ----

CORRECTIVE_ACTION_RATE_SQL = """
WITH c AS (SELECT handler_id,
                  CASE fed_waste_generator WHEN '1' THEN 'LQG' WHEN '2' THEN 'SQG' WHEN '3' THEN 'VSQG'
                       WHEN 'N' THEN 'Not a Generator' ELSE 'Other' END AS generator_status,
                  CASE WHEN fed_waste_generator IN ('1', '2', '3') THEN 'Generator' WHEN transporter = 'Y' THEN 'Transporter'
                       WHEN tsd_activity = 'Y' THEN 'TSD Facility' ELSE 'Other' END AS handler_type
           FROM handler_filings WHERE current_record = 'Y'),
n AS (SELECT generator_status, handler_type, count(DISTINCT c.handler_id) AS sites, count(DISTINCT r.event_handler_id) AS event_sites
      FROM c LEFT JOIN site_records r ON r.handler_id = c.handler_id AND r.record_kind = 'CORRECTIVE' GROUP BY ALL)
SELECT *, round_even(event_sites * 1000.0::DOUBLE / sites, 0) / 10 AS rate FROM n
"""
