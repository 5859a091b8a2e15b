"""Connected components of a link table, by repeated star contraction.

Each pass links every node to the smallest node it can see, first upwards, then
downwards, until every component is one star around its smallest node. A pass
is a grouped minimum (combined before the shuffle) and a join, so a node with
very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored


def _towards_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Replace each node's links to larger (or smaller) nodes by links to its minimum."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = both.join(lowest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label nodes by the smallest node they reach.

    ``links`` has the columns a and b, in either order; a link of a node to
    itself and repeated links change nothing. Returns (node, component), one row
    for each node with a link to another one. An empty table gives an empty one.
    """
    current = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    state = None
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        current = stored(_towards_minimum(_towards_minimum(current, True), False), "links")
    ends = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
