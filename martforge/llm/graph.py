"""Connected components over tables of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import store


def _smallest(pairs: DataFrame, key: str, other: str, name: str) -> DataFrame:
    return pairs.groupBy(F.col(key).alias("node")).agg(F.min(other).alias(name))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = _smallest(both, "high", "low", "least")
    # Only neighbours above the node move, and those are the links read as (low, high).
    return links.join(least, links["low"] == least["node"]).select(
        "high", F.least("least", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = _smallest(links, "high", "low", "least")
    joined = links.join(least, links["high"] == least["node"])
    ends = F.explode(F.array("high", "low")).alias("high")
    return joined.select(ends, F.col("least").alias("low")).filter("high > low")


def components(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (columns high and low, long, high > low) with its component.

    Returns node and root, the smallest node that can be reached. The number of
    rounds grows with the logarithm of the longest path, and a round never holds
    more links than the last. Partial minima keep a node with very many links
    from gathering them in one task.
    """
    links, before = store(links.distinct(), "links"), None
    while True:
        sign = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if sign == before:
            break
        before = sign
        links = store(_small_star(_large_star(links).distinct()).distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
