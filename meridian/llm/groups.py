"""Groups of linked items: within one task, and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import settled


def lowest_members(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item that links lead to, itself included."""
    low = np.arange(n)
    while True:
        meet = np.minimum(low[left], low[right])
        new = low.copy()
        for ends in (left, right):
            np.minimum.at(new, low[ends], meet)
            np.minimum.at(new, ends, meet)
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as links (a, b) between long ids.

    Alternates two steps until nothing changes: every node ties its larger neighbours
    to the smallest node it knows, then its smaller ones.  Each round is a few shuffles
    of the links, and rounds grow with the logarithm of the longest path.  No link or
    component is gathered anywhere; only a count and a checksum tell whether to go on.

    Returns (node, component_id) for all nodes but the smallest of each component.
    Links with a null end and links of a node to itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    pairs = settled(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while (now := tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != state and now[0]:
        state = now
        both = pairs.unionByName(pairs.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        pairs = settled(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
    return pairs.select(a.alias("node"), b.alias("component_id"))
