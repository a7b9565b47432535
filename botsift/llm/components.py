"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, for links `a`, `b`: node, root.

    Every round points each node's neighbours at the smallest of them (large star), then each node and its smaller
    neighbours at the smallest (small star), until nothing changes. Rounds grow with the logarithm of the longest
    path. Links are grouped with partial sums and joined, so no task holds all neighbours of a node. Nodes whose links
    all lead to themselves are left out, and so are links with a null.
    """
    links = store(_downward(links, "a", "b"), "links")
    seen = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select("b", "root")
        large = store(_downward(large, "b", "root"), "links")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        links = store(_downward(small.select("b", "root").union(least.select("a", "root")), "b", "root"), "links")
        now = _state(links)
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = now


def _downward(links: DataFrame, one: str, other: str) -> DataFrame:
    return links.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
