"""Landed call-record responses (JSON): one row per recorded call.

Each landed file is one response object whose ``calls`` array holds the
records; a response without the array contributes no rows.  Nested fields
are flattened to path-named columns by :func:`siteledger.functions.flatten_structs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteledger.functions.nested import flatten_structs

# Fields of one call record that the reports use.
CALL_RECORD_SCHEMA = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": "calls", "nullable": True, "metadata": {}, "type": {
            "type": "array", "containsNull": True, "elementType": {
                "type": "struct", "fields": [
                    {"name": "metaData", "nullable": True, "metadata": {}, "type": {
                        "type": "struct", "fields": [
                            {"name": "id", "type": "string", "nullable": True, "metadata": {}},
                            {"name": "started", "type": "string", "nullable": True, "metadata": {}},
                            {"name": "duration", "type": "long", "nullable": True, "metadata": {}},
                        ]}},
                ]}}},
    ],
})


def read_json_records(spark: SparkSession, path: str, field: str = "calls",
                      schema: StructType | None = CALL_RECORD_SCHEMA) -> DataFrame:
    """One row per element of each response's ``field`` array, nested fields flattened."""
    reader = spark.read.option("multiLine", "true")
    raw = reader.schema(schema).json(path) if schema is not None else reader.json(path)
    if field not in raw.columns:
        return spark.createDataFrame([], "record string").limit(0)
    records = raw.select(F.explode(field).alias("record")).select("record.*")
    return flatten_structs(records)


def call_records(flat: DataFrame) -> DataFrame:
    """Typed call rows: id, start instant, duration in seconds and minutes."""
    duration = F.col("`metaData.duration`").cast("bigint")
    return flat.select(
        F.col("`metaData.id`").cast("string").alias("call_id"),
        F.col("`metaData.started`").try_cast("timestamp").alias("started"),
        duration.alias("duration_seconds"),
        (duration / 60.0).alias("minutes"))


def land_call_records(spark: SparkSession, path: str) -> DataFrame:
    """Flatten landed call-record responses under ``path`` into typed call rows."""
    return call_records(read_json_records(spark, path))
