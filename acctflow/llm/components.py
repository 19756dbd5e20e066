"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (a, b: long) the smallest node that it is connected to.

    Returns node, component.  Each round lets every node's larger neighbours, then its smaller
    ones, point at the smallest node around it, until only stars are left; the number of rounds
    grows with the logarithm of the longest path.  A round's links are written out, so that a
    lost executor repeats one round at most.
    """
    def point_at_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        return pairs.join(least, "a")

    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    last = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = point_at_least(both).where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        small = point_at_least(large)
        links = stored(
            small.select(F.col("b").alias("a"), F.col("to").alias("b"))
            .unionByName(small.select("a", F.col("to").alias("b"))).where("a <> b").distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
