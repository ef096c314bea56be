"""Connected components of a graph given as a table of links.

DataFrame operations only: each round points every node's neighbours at the
smallest of them, first the larger neighbours, then the smaller ones, until
each component is a star around its smallest node.  The table never holds more
links than it began with, and no node's neighbours are gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.session import materialize


def _towards_least_of_all(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("root", "node")).toDF("at", "other")
    least = both.groupBy("at").agg(F.min("other").alias("smallest")).select("at", F.least("at", "smallest").alias("root"))
    return both.filter("other > at").join(least, "at").select(F.col("other").alias("node"), "root").distinct()


def _towards_least_of_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("node").agg(F.min("root").alias("smallest"))
    others = links.join(least, "node").filter("root > smallest").select(F.col("root").alias("node"), "smallest")
    return least.union(others).toDF("node", "root").distinct()


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    Links may repeat and point either way.  Those from a node to itself or with
    a NULL end say nothing and are ignored.
    """
    a, b = F.col(first), F.col(second)
    links = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    seen = None
    while True:
        links = materialize(links.distinct() if seen is None else
                            _towards_least_of_smaller(_towards_least_of_all(links)), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
