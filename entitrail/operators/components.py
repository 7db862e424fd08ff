"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitrail.session import work_root


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    near = _both_ways(pairs)
    smallest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return near.where("v > u").join(smallest, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("b").agg(F.min("a").alias("m"))
    linked = pairs.join(smallest, "b").where("a != m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return linked.union(smallest.select(F.col("m").alias("a"), "b")).distinct()


def _unsettled(pairs: DataFrame) -> DataFrame:
    """Nodes that hang on two centres, or hang on one while being a centre themselves."""
    roles = pairs.select(F.col("b").alias("n"), F.lit(1).alias("hangs"), F.lit(0).alias("centre")).union(
        pairs.select("a", F.lit(0), F.lit(1))
    )
    return roles.groupBy("n").agg(F.sum("hangs").alias("hangs"), F.max("centre").alias("centre")).where(
        "hangs > 1 or (hangs = 1 and centre = 1)"
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component``: the smallest node reachable from each linked node.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until every
    node hangs on exactly one centre.  A round is a grouped minimum and a
    join, so a node with very many links is folded in every task before the
    shuffle.  Each round is checkpointed.  Links with a null end and links
    from a node to itself are ignored; a node without any other link has no
    row in the result.
    """
    work_root(links.sparkSession)
    pairs = (
        links.where(F.col(left) != F.col(right))
        .select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .distinct()
        .checkpoint()
    )
    while not _unsettled(pairs).isEmpty():
        pairs = _small_star(_large_star(pairs)).checkpoint()
    return pairs.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        pairs.select("a", "a").distinct()
    )
