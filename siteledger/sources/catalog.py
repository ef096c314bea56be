"""Data set catalog: tables with row counts, columns with types, e-mail-like columns.

Row counts of all tables are one aggregation over the union of the tables,
tagged with their names, so Spark counts them in one job with one small
shuffle (the scans read no column data).  E-mail profiling scans each table once: each row's
text values holding '@' become (column, value) pairs (an array filtered before
it is exploded, so rows are not first multiplied by the number of columns),
then counted and sampled per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siteledger.session import materialize
from siteledger.sources.tables import Tables


def table_inventory(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """One row per listed table: name and row count (repeated rows included)."""
    t = Tables(spark, root)
    tagged = [t.table(name).select(F.lit(name).alias("table_name")) for name in tables]
    found = (reduce(lambda a, b: a.unionByName(b), tagged)
             .groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count")))
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    return (names.join(found, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count")))


def column_inventory(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """One row per (table, column): 1-based position and Spark's simple type string."""
    t = Tables(spark, root)
    rows = [(name, f.name, i + 1, f.dataType.simpleString())
            for name in tables for i, f in enumerate(t.table(name).schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def email_columns(df: DataFrame, table_name: str, samples: int = 5) -> DataFrame:
    """Per text column of one table: rows holding '@' and the smallest distinct such values."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, email_rows bigint, samples array<string>")
    # Each row yields only its e-mail-like (column, value) pairs: the array is
    # filtered before it is exploded, so rows are not multiplied by the number
    # of text columns first.
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])
    pairs = (df.select(F.explode(F.filter(entries, lambda e: e["value"].contains("@"))).alias("_e"))
             .select("_e.column_name", "_e.value"))
    values = materialize(pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")), "email_values")
    counts = values.groupBy("column_name").agg(F.sum("rows").alias("email_rows"))
    w = Window.partitionBy("column_name").orderBy("value")
    picks = (values.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= samples)
             .groupBy("column_name")
             .agg(F.sort_array(F.collect_list("value")).alias("samples")))
    return (counts.join(picks, "column_name")
            .select(F.lit(table_name).alias("table_name"), "column_name", "email_rows", "samples"))


def profile_email_columns(spark: SparkSession, root: str, tables: list[str], samples: int = 5) -> DataFrame:
    """E-mail-like text columns of the listed tables, with counts and samples."""
    t = Tables(spark, root)
    parts = [email_columns(t.table(name), name, samples) for name in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


# -- jobs over a data set folder -------------------------------------------------

# Registry tables whose text columns may hold contact e-mails.
CONTACT_TABLES = ("handler_filings", "filing_contacts", "air_facilities", "roster_ids")


def table_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    from siteledger.sources.tables import REGISTRY_TABLES
    return table_inventory(spark, root, list(REGISTRY_TABLES))


def column_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    from siteledger.sources.tables import REGISTRY_TABLES
    return column_inventory(spark, root, list(REGISTRY_TABLES))


def profile_email_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_email_columns(spark, root, list(CONTACT_TABLES))


TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("handler_filings", "filing_contacts", "naics_lookup", "manifests", "waste_lines", "air_facilities",
              "air_status_history", "air_evaluations", "air_violations", "air_actions", "account_rules", "roster_ids"))


def _profile_sql() -> str:
    text_columns = {
        "handler_filings": ["handler_id", "activity_location", "source_type", "seq_number", "current_record",
                            "receive_date", "handler_name", "location_street_no", "location_street1",
                            "location_city", "location_state", "location_zip", "fed_waste_generator", "transporter",
                            "tsd_activity", "lqhuw", "contact_first_name", "contact_last_name", "contact_phone",
                            "contact_email_address"],
        "filing_contacts": ["handler_id", "activity_location", "source_type", "seq_number", "contact_source",
                            "first_name", "last_name", "email"],
        "air_facilities": ["pgm_sys_id", "registry_id", "facility_name", "street_address", "city", "state",
                           "zip_code", "air_operating_status_code"],
        "roster_ids": ["facility_id", "business_unit", "site_status", "id_type", "id_value"],
    }
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS v FROM {t} WHERE contains({c}, '@')"
             for t, cols in text_columns.items() for c in cols]
    return f"""
WITH p AS ({" UNION ALL ".join(parts)})
SELECT table_name, column_name, count(*) AS email_rows,
       (SELECT list(v ORDER BY v) FROM (SELECT DISTINCT v FROM p q WHERE q.table_name = p.table_name
         AND q.column_name = p.column_name ORDER BY v LIMIT 5)) AS samples
FROM p GROUP BY table_name, column_name
"""


PROFILE_EMAIL_COLUMNS_SQL = _profile_sql()
