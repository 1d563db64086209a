"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workclock.llm.hot_keys import join_counted
from workclock.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: ``node`` and ``component``, the smallest node that links lead to.

    ``links`` has two long columns.  Large-star and small-star steps (Kiveris et al., 2014) take turns: each node passes
    its larger, then its smaller neighbours on to its smallest neighbour, until every component is a star.  The number
    of rounds grows with the logarithm of the longest path, each round is written down, and no node's neighbours are
    ever gathered, however many it has.  Nodes without a link to another node are left out.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "edges")
    while True:
        ends = 2 * edges.count()
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("n")).withColumn("low", F.least("u", "low"))
        large = stored(join_counted(both.where("v > u"), lowest, "u", ends).select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .where("u <> v").distinct(), "edges")
        least = large.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("n"))
        small = (join_counted(large, least, "u", ends).select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(least.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        after = stored(small, "edges")
        # A star forest: no node is both below one and above another.
        if after.join(after.select(F.col("u").alias("v")), "v", "left_semi").isEmpty() and _single(after):
            return after.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                after.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        edges = after


def _single(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour."""
    return edges.groupBy("u").count().where("count > 1").isEmpty()
