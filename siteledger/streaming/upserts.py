"""Incremental tables fed by Structured Streaming.

A keyed table is a log: each micro-batch writes its best row per key to a
folder of its own, and every :data:`MERGE_EVERY` batches the log is merged into
one row per key, from which later reads start.  Readers resolve what follows
with the same ordering, so the result does not depend on arrival order or
batching.  A micro-batch that is replayed after a stop rewrites its own folder,
and the query checkpoint resumes from the last committed batch, so rows are
neither lost nor doubled.  No row is dropped for arriving late, and no state is
held between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.functions.codes import generator_status
from siteledger.functions.dates import parse_compact, utc_date
from siteledger.functions.numbers import amount_or_zero

#: Batches after which a table's log is merged into one row per key.
MERGE_EVERY = 20

#: Input read in one micro-batch, in bytes.
BATCH_BYTES = 10 << 30


def read_stream(spark: SparkSession, source_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet folder as a stream of arriving files."""
    schema = spark.read.parquet(source_dir).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(source_dir)


def _best_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last merged rows and all changes since, with the ``batch_id`` that wrote them."""
    log = spark.read.parquet(table_dir)
    merged = log.filter("merged = 1").agg(F.max("batch_id")).first()[0]
    if merged is not None:
        log = log.filter((F.col("batch_id") > merged) | ((F.col("merged") == 1) & (F.col("batch_id") == merged)))
    return log.drop("merged")


def _write_changes(changes: DataFrame, batch_id: int, table_dir: str,
                   resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch's rows; now and then, also the whole table's, one per key."""
    changes.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}/merged=0")
    if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
        resolve(_read_log(changes.sparkSession, table_dir)).drop("batch_id").write.mode("overwrite").parquet(
            f"{table_dir}/batch_id={batch_id}/merged=1")


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# -- live filing per site --------------------------------------------------------

CURRENT_SITE_COLUMNS = ("handler_id", "seq_number", "source_type", "handler_name", "location_state",
                        "receive_date", "generator_status")


def _filing_order() -> list[Column]:
    return [F.desc_nulls_last(F.col("seq_number").try_cast("bigint")), F.asc("source_type"),
            F.asc("activity_location")]


def _current_rows(batch: DataFrame) -> DataFrame:
    cur = (batch.filter(F.col("current_record") == "Y")
           .select("handler_id", "activity_location", "seq_number", "source_type", "handler_name",
                   "location_state", "receive_date",
                   generator_status("fed_waste_generator").alias("generator_status")))
    return _best_per_key(cur, "handler_id", _filing_order())


def _live_filings(log: DataFrame) -> DataFrame:
    return _best_per_key(log, "handler_id", _filing_order() + [F.desc("batch_id")])


def run_current_sites_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             batch_bytes: int = BATCH_BYTES) -> None:
    """Upsert each site's live filing (highest sequence number, then source type) as filings arrive."""
    _run(read_stream(spark, source_dir, batch_bytes),
         lambda batch, n: _write_changes(_current_rows(batch), n, table_dir, _live_filings), checkpoint_dir)


def current_sites(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored current-site table: one row per handler_id."""
    return _live_filings(_read_log(spark, table_dir)).select(*CURRENT_SITE_COLUMNS)


# -- one row per manifest --------------------------------------------------------

MANIFEST_COLUMNS = ("manifest_tracking_number", "shipped_date", "generator_id", "des_facility_id",
                    "total_quantity_tons", "loaded_at")


def _latest_manifests(batch: DataFrame) -> DataFrame:
    return _best_per_key(batch.select(*MANIFEST_COLUMNS), "manifest_tracking_number", [F.desc("loaded_at")])


def _latest_rows(log: DataFrame) -> DataFrame:
    return _best_per_key(log, "manifest_tracking_number", [F.desc("loaded_at"), F.desc("batch_id")])


def run_manifest_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        batch_bytes: int = BATCH_BYTES) -> None:
    """Merge arriving manifests, late and repeated ones included, keyed by tracking number."""
    _run(read_stream(spark, source_dir, batch_bytes),
         lambda batch, n: _write_changes(_latest_manifests(batch), n, table_dir, _latest_rows), checkpoint_dir)


def merged_manifests(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored manifest table: the latest row per tracking number."""
    return _latest_rows(_read_log(spark, table_dir)).select(*MANIFEST_COLUMNS)


# -- running daily tonnage -------------------------------------------------------

def _latest_days(log: DataFrame) -> DataFrame:
    return _best_per_key(log, "shipped_day", [F.desc("batch_id")])


def _recount_days(batch: DataFrame, batch_id: int, table_dir: str, late_days: int) -> None:
    """Store the batch's manifests by shipped month, and count anew the days they belong to.

    Copies of a manifest have the same shipped day, so they meet there whenever
    they arrive.
    """
    spark = batch.sparkSession
    stored, arrived = f"{table_dir}/manifests", f"{table_dir}/manifests/batch_id={batch_id}"
    day = parse_compact("shipped_date")
    (batch.select("manifest_tracking_number", amount_or_zero("total_quantity_tons").alias("tons"),
                  (F.datediff(utc_date("loaded_at"), day) > late_days).alias("late"), day.alias("shipped_day"),
                  (F.year(day) * 100 + F.month(day)).alias("month"))
     .filter("shipped_day is not null").distinct().hint("rebalance", "month")
     .write.mode("overwrite").partitionBy("month").parquet(arrived))
    schema = "manifest_tracking_number string, tons decimal(18,4), late boolean, shipped_day date, month int"
    touched = spark.read.schema(schema).parquet(arrived).select("month", "shipped_day").distinct()
    manifests = (spark.read.schema(f"{schema}, batch_id int").parquet(stored).join(touched, ["month", "shipped_day"], "left_semi")
                 .dropDuplicates(["shipped_day", "manifest_tracking_number"]))
    days = manifests.groupBy("shipped_day").agg(
        F.count("manifest_tracking_number").alias("manifests"), F.sum("tons").alias("tons"),
        F.count_if("late").alias("late_manifests"))
    _write_changes(days, batch_id, f"{table_dir}/days", _latest_days)


def run_daily_shipped_tons(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           batch_bytes: int = BATCH_BYTES, late_days: int = 90) -> None:
    """Keep the daily table current: manifests may arrive in any order, repeatedly and at any time."""
    _run(read_stream(spark, source_dir, batch_bytes),
         lambda batch, n: _recount_days(batch, n, table_dir, late_days), checkpoint_dir)


def daily_shipped_tons(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per shipped day: distinct manifests, their tons, and those loaded more than ``late_days`` later."""
    return _latest_days(_read_log(spark, f"{table_dir}/days")).select(
        "shipped_day", "manifests", "tons", "late_manifests")
