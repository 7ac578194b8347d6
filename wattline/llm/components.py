"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node), for all nodes with a link; links: a, b (bigint).

    Each round ties all neighbours of a node, and the node, to the smallest of them: first its larger neighbours, then its
    smaller ones. The links become stars around the smallest nodes after a number of rounds that grows with the logarithm of
    the graph. Only minima per node are gathered, so a node may have any number of links.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while state != (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()):
        both = links.selectExpr("stack(2, high, low, low, high) as (node, other)")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("least", "node"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        # A node that isn't the smallest of its neighbourhood stays tied to the smallest.
        large = stored(large.union(least.where("least < node").select("node", "least")).distinct(), "links")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").selectExpr("stack(2, high, least, low, least) as (high, low)")
        links = stored(small.where("high <> low").distinct(), "links")
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(links.select("low", "low").distinct()).distinct()
