"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two long columns a and b.  Returns (id, component) for every id in a link between
    two different ids.  Links are rewired in turn to the smallest neighbour of each end (large
    star, then small star) until every component is a star around its smallest id, which takes a
    number of turns that grows with the logarithm of the longest chain.  All links stay in Spark.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = rewired(both, both.where("b > a"))
        edges = stored(rewired(edges, edges), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state


def rewired(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each b of ``moved``, and each a, to the smallest id around a."""
    least = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    far = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return far.unionByName(own).where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
