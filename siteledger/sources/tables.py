"""Access to the stored registry tables of one data set folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The registry, shipment, air-program and roster tables a data set holds.
REGISTRY_TABLES = (
    "handler_filings", "filing_contacts", "naics_lookup", "manifests", "waste_lines",
    "air_facilities", "air_status_history", "air_evaluations", "air_violations", "air_actions",
    "account_rules", "roster_ids",
)

# The key of one filing of a registered site.
FILING_KEY = ("handler_id", "activity_location", "source_type", "seq_number")


class Tables:
    """Reads ``<root>/<name>.parquet`` tables lazily; pruning and filters reach the scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table."""
    return Tables(spark, root).table(name)
