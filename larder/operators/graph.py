"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge to another node.

    Returns node and component, the component's smallest node.  Edges may repeat and point
    either way; null ends are left out.  Each pass links a node's larger neighbours, then its
    smaller ones, to the smallest node beside it, until every component is a star.  The number
    of passes grows with the logarithm of a component's width, not with its length, and every
    step is an aggregate or a join, so a node with very many edges is shared between tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        large = (both.where(F.col("low") > F.col("high")).join(around, "high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        below = large.groupBy("high").agg(F.min("low").alias("least"))
        joined = large.join(below, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
        links = joined.select("link.high", "link.low").where(F.col("high") != F.col("low")).distinct().checkpoint()
        # Done when no node has two links, or both has one and is the end of another.
        roles = links.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")),
                                               F.struct(F.col("low").alias("node"), F.lit(0).alias("up")))).alias("end"))
        ups = roles.groupBy("end.node").agg(F.sum("end.up").alias("n"), F.min("end.up").alias("least"))
        if ups.where((F.col("n") > 1) | (F.col("n") > F.col("least"))).isEmpty():
            break
    tops = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(tops)
