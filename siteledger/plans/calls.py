"""Call-record reports: timelines, daily duration statistics and IDs from web links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.dates import utc_date
from siteledger.functions.text import url_id


def call_timeline(records: DataFrame) -> DataFrame:
    """Start instant and minutes per call from raw records.

    ``records`` holds ``call_id``, ``started`` (ISO-8601 text with an offset)
    and ``duration`` in seconds, NULL when the record has none.
    """
    return records.select(
        F.col("call_id").cast("string").alias("call_id"),
        F.col("started").try_cast("timestamp").alias("started"),
        (F.col("duration").cast("double") / 60.0).alias("minutes"))


def call_duration_stats(timeline: DataFrame) -> DataFrame:
    """Per UTC day of the start: calls, timed calls, mean and total minutes."""
    return (timeline.groupBy(utc_date("started").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count("minutes").alias("timed"),
                 F.avg("minutes").alias("mean_minutes"),
                 F.coalesce(F.sum("minutes"), F.lit(0.0)).alias("total_minutes")))


def call_url_ids(links: DataFrame) -> DataFrame:
    """The call ID (digits after the first 'id=') of each link; NULL when absent."""
    return links.select("event_id", url_id("url").alias("call_id"))
