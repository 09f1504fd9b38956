"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stage


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Link each kept neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a").where(keep)
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the
    smallest node of the component.

    Alternates two steps until nothing changes: larger neighbours move to a
    node's smallest neighbour, then smaller ones and the node itself do. The
    number of rounds grows with the logarithm of the longest path, links stay
    on the executors, and each round is written to the shared folder.
    """
    links = stage(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = mark
        large = _to_smallest(links, "b > a").where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
        links = stage(small.where("a != b").distinct(), "links")
