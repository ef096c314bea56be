"""Make this package and driver-side data available to the Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import cache
from typing import Any

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

import siteledger


#: Texts sent to a worker at a time.  Spark's default of 10,000 rows suits numbers, not whole documents.
TEXTS_PER_BATCH = 1000

_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@cache
def _ship(application: str) -> None:
    """Send the package's modules to all workers of the application, once."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(siteledger.__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="siteledger-"), "siteledger"), "zip",
                                  root, "siteledger")
    SparkContext.getOrCreate().addPyFile(archive)


def ship_package(spark: SparkSession) -> None:
    """Let workers import this package even where it isn't installed, and bound the texts they hold.

    The number of rows in a batch is lowered for the session unless someone has
    set it already.
    """
    if spark.conf.get(_BATCH) == "10000":
        spark.conf.set(_BATCH, TEXTS_PER_BATCH)
    _ship(spark.sparkContext.applicationId)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of known, bounded size to workers that can import this package."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)
