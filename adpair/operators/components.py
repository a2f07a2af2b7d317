"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpair.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), ``root`` being the
    smallest node that a chain of edges leads to.

    Large-star and small-star steps alternate: each points neighbours at their
    smallest common neighbour, until only stars around the roots are left.
    Every round is written out, so that lost executors do not repeat it."""
    links = stored(_pairs(edges, "a", "b"), "links")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        before = now


def _pairs(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges as (high, low), without loops."""
    return edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node now points at the node's smallest one."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("smallest"))
    return _pairs(both.where("near > node").join(smallest, "node"), "near", "smallest")


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, now point at the smallest."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    return _pairs(links.join(smallest, "high").select(F.explode(F.array("high", "low")).alias("node"), "smallest"),
                  "node", "smallest")
