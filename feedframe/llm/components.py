"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.llm.tables import stored


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: links each node's larger (or smaller) neighbours to its least neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the least node that each linked node can reach, for links (a, b) of 64-bit integers.

    Alternates two star steps until nothing changes, which takes few steps even for long chains. A node's neighbours
    are never gathered in one place; only their least is. Each step is stored, so lost executors don't restart it.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before or seen[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = seen
        links = stored(_to_least(_to_least(links, larger=True), larger=False), "links")
