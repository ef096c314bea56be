"""Connected components: which rows belong together through any chain of links.

Links come either as pairs or as ties, rows that name what they share (an
address, an identifier).  A tie shared by many rows gives one link per row, to
the smallest of them, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.session import LatestStep


def links_of_ties(ties: DataFrame, member: str, tie: str) -> DataFrame:
    """(``a``, ``b``) linking every member of a tie to the smallest one; NULL ties link nothing."""
    ties = ties.select(F.col(member).alias("a"), F.col(tie).alias("_tie")).filter("a is not null and _tie is not null")
    least = ties.groupBy("_tie").agg(F.min("a").alias("b"), F.max("a").alias("_last")).filter("b < _last")
    return ties.join(least.select("_tie", "b"), "_tie").filter("a > b").select("a", "b").distinct()


def _hang_larger_neighbours(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("root", "node")).toDF("at", "other")
    least = both.groupBy("at").agg(F.min("other").alias("_least")).select("at", F.least("at", "_least").alias("root"))
    return both.filter("other > at").join(least, "at").select(F.col("other").alias("node"), "root").distinct()


def _hang_smaller_neighbours(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("node").agg(F.min("root").alias("_least"))
    rest = links.join(least, "node").filter("root > _least").select(F.col("root").alias("node"), F.col("_least").alias("root"))
    return least.select("node", F.col("_least").alias("root")).union(rest).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    Two steps take turns until nothing changes; then each component is a star
    around its smallest node.  The number of links never grows, and a chain of n
    links takes about log n rounds.  Links may repeat and point either way;
    those from a node to itself or with a NULL end are ignored.
    """
    steps, seen = LatestStep("components"), None
    first, second = F.col(a), F.col(b)
    links = steps.store(links.filter(first != second)
                        .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root")).distinct())
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        links = steps.store(_hang_smaller_neighbours(_hang_larger_neighbours(links)))
