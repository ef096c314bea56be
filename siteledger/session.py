"""Spark session settings and the shared working folder.

Jobs that store tables or cut lineage write below the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is absent in local
mode (tests, a laptop) does :func:`shared_dir` pick a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # State of streaming queries lives in RocksDB with changelog checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "siteledger",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


MB = 1 << 20
GB = 1 << 30


def scale_settings(input_bytes: int, cores: int, shuffle_bytes_per_partition: int = 2 * GB,
                   max_partitions: int = 32768) -> dict[str, str]:
    """Partition sizing for a cluster run over ``input_bytes`` of Parquet on ``cores`` task slots.

    * Scans split files at 512 MB, so a 100 TB input is about 200,000 read
      tasks of a size one core reads in seconds.
    * The initial shuffle width is one partition per ``shuffle_bytes_per_partition``
      of input (the jobs filter and aggregate before they shuffle, so the
      shuffled bytes are a fraction of the input), at least two per core and
      at most ``max_partitions``, which keeps the map-output bookkeeping of
      200,000 map tasks bounded.  Adaptive execution then coalesces small
      partitions towards 256 MB.
    * A partition over 1 GB and five times the median is split by the
      skew-join handling, so one key holding a third of the rows does not
      end up in one task.
    * Adaptive execution broadcasts a join side whose measured shuffle
      output is under 64 MB; the size is taken at runtime, after filters and
      aggregations, not from the table's file sizes.

    Pass the result as ``extra`` to :func:`build_session`.
    """
    partitions = min(max_partitions, max(2 * cores, -(-input_bytes // shuffle_bytes_per_partition)))
    return {
        "spark.sql.files.maxPartitionBytes": str(512 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MB),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(GB),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
    }


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    Spark runs in local mode, a new private folder is created and registered
    as the checkpoint folder; on a cluster an unset value is an error, since a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="siteledger-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below :func:`shared_dir` for one stored table or stream."""
    return os.path.join(shared_dir(spark), "siteledger", *parts)


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the plan only once
    (an RDD checkpoint recomputes it for the write), and the stored files
    survive the loss of any executor.
    """
    import uuid

    path = job_dir(df.sparkSession, "stage", name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class LatestStep:
    """Stores each step of a loop like :func:`materialize` and removes the one before it.

    A long loop then needs room for two steps.  Only folders that this object
    wrote are removed, and only once the next step is complete, so a lost
    executor never needs what is gone.
    """

    def __init__(self, name: str):
        self._name, self._path = name, None

    def store(self, df):
        """Write the next step and read it back; frames read from earlier steps can't be used any more."""
        import uuid

        spark, before = df.sparkSession, self._path
        path = job_dir(spark, "stage", self._name, uuid.uuid4().hex)
        df.write.parquet(path)
        self._path = path
        if before:
            folder = spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.parquet(path)
