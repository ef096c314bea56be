"""Risk summary over facility categories: totals, their ratio and the worst category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.functions.numbers import safe_ratio
from siteledger.sources.tables import Tables


def risk_summary(categories: DataFrame) -> DataFrame:
    """One row from a (facility_type, count, violations) table.

    ratio = total violations / total count to 2 digits (ties to even, 0.0
    when there are no sites); top_category has the most violations, ties to
    the smallest category.  One aggregation, no sort.
    """
    worst = F.min(F.struct((-F.col("violations")).alias("v"), F.col("facility_type").alias("t")))
    agg = categories.agg(F.sum("count").cast("bigint").alias("total_count"),
                         F.sum("violations").cast("bigint").alias("total_violations"),
                         worst.alias("_w"))
    return agg.select("total_count", "total_violations",
                      safe_ratio("total_violations", "total_count", 1.0, 2).alias("ratio"),
                      F.col("_w.t").alias("top_category"))


def status_categories(facilities: DataFrame, violations: DataFrame) -> DataFrame:
    """Facility categories by operating status: sites per status and their violation rows."""
    per_site = violations.groupBy("pgm_sys_id").agg(F.count(F.lit(1)).alias("_v"))
    return (facilities.select("pgm_sys_id", F.col("air_operating_status_code").alias("facility_type"))
            .join(per_site, "pgm_sys_id", "left")
            .groupBy("facility_type")
            .agg(F.count(F.lit(1)).alias("count"), F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("violations")))


def air_status_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Risk summary of the air program, with operating statuses as the categories."""
    t = Tables(spark, root)
    return risk_summary(status_categories(t.air_facilities, t.air_violations))


RISK_SUMMARY_SQL = """
WITH v AS (SELECT pgm_sys_id, count(*) AS n FROM air_violations GROUP BY ALL),
c AS (SELECT f.air_operating_status_code AS facility_type, count(*) AS cnt, coalesce(sum(v.n), 0) AS violations
      FROM air_facilities f LEFT JOIN v USING (pgm_sys_id) GROUP BY ALL)
SELECT CAST(sum(cnt) AS BIGINT) AS total_count, CAST(sum(violations) AS BIGINT) AS total_violations,
       CASE WHEN sum(cnt) = 0 THEN 0.0 ELSE round_even(sum(violations)::DOUBLE * 100 / sum(cnt), 0) / 100 END AS ratio,
       arg_min(facility_type, (-violations, facility_type)) AS top_category
FROM c
"""
