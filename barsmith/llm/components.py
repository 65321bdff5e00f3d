"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all nodes in ``links`` (a, b).

    Each round first points every node's larger neighbours at its smallest one,
    then does the same for its smaller neighbours, until nothing changes.  Trees
    flatten to stars in a number of rounds that grows with the logarithm of their
    depth.  A node's smallest neighbour is found by an aggregate that combines
    within tasks, so hubs are not gathered anywhere.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct().checkpoint()
    known = None
    while not links.isEmpty():
        links = _point_down(_point_up(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _point_up(links: DataFrame) -> DataFrame:
    """Links from each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a != b").distinct())


def _point_down(links: DataFrame) -> DataFrame:
    """Links from each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct()
