"""Near-duplicate vectors by counting collisions on many one-dimensional projections."""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import settled, ship_package, two_hashes
from meridian.llm.groups import connected_components, lowest_members

MIN_COSINE = 0.98
PROJECTIONS = 32
# Half a window in standard deviations of the difference that a pair at the least cosine shows on a projection.
WINDOW = 1.5
# Chance that a pair at the least cosine collides too seldom to be verified.
MISSED = 1e-7
BLOCK_ROWS = 2048
SEED = 7


def collisions_needed(projections: int = PROJECTIONS, window: float = WINDOW, missed: float = MISSED) -> int:
    """The largest count that a pair at the least cosine reaches with a chance of at least 1 - ``missed``."""
    p, below, count = erf(window / sqrt(2)), 0.0, 0
    while (below := below + comb(projections, count) * p ** count * (1 - p) ** (projections - count)) <= missed:
        count += 1
    return count


def linked_vectors(queries: np.ndarray, points: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """For each query, the places of the points with at least the given cosine.

    Points are sorted on every projection.  A window around each query's own value picks
    neighbours, and points met in enough windows are verified by their cosine in double
    precision.
    """
    unit = [side / np.linalg.norm(side, axis=1, keepdims=True) for side in (queries, points)]
    lines = np.random.default_rng(SEED).standard_normal((PROJECTIONS, queries.shape[1]))
    reach, needed = WINDOW * sqrt(2 - 2 * min_cosine), collisions_needed()
    on_lines = [side @ lines.T for side in unit]
    orders = [np.argsort(values) for values in on_lines[1].T]
    ranges = [(np.searchsorted(values[order], own - reach), np.searchsorted(values[order], own + reach))
              for values, order, own in zip(on_lines[1].T, orders, on_lines[0].T)]
    found = []
    for i in range(len(queries)):
        met = np.zeros(len(points), np.uint8)
        for order, (first, end) in zip(orders, ranges):
            met[order[first[i]:end[i]]] += 1
        near = np.flatnonzero(met >= needed)
        found.append(near[unit[1][near] @ unit[0][i] >= min_cosine])
    return found


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least ``min_cosine``.

    Equal vectors are reduced to one with a count.  The rest of each label is dealt by
    hash into blocks, and each pair of blocks is searched in a task of its own, so that a
    label with a third of all rows spreads over the cluster.  Tasks return the number of
    links and one row per linked vector that leads to its group, never all pairs.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id that links lead to, itself included) and ``kept`` (whether that is the vector
    itself).  Vectors that are null, empty or zero or hold null or non-finite components,
    and rows with a null label, link with nothing.  Rows with a null id link with nothing
    and have a null component.  An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    value = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    same_1, same_2 = two_hashes(F.col("vector"))
    rows = (vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").alias("label"), value.alias("vector"))
            .withColumns({"same_1": F.when(usable, same_1), "same_2": F.when(usable, same_2)}))
    alike = ["label", "same_1", "same_2"]
    distinct = settled(rows.where("same_1 IS NOT NULL").groupBy(*alike)
                       .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                       .withColumn("size", F.size("vector")))
    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = (distinct.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("first", "copies", "vector", "label", "size", "block",
                     F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block")))

    def search(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("first", ignore_index=True)
        values, copies = np.array(tile["vector"].tolist(), np.float64), tile["copies"].to_numpy()
        low, high = (np.flatnonzero(tile["block"].to_numpy() == side) for side in key[2:4])
        links, left, right = np.zeros(len(tile), np.int64), [], []
        for i, near in zip(low, linked_vectors(values[low], values[high], min_cosine) if len(low) and len(high) else []):
            near = high[near]
            near = near[near != i]
            links[i] += copies[near].sum()
            if key[2] != key[3]:
                links[near] += copies[i]
            left.append(np.full(len(near), i))
            right.append(near)
        ends = [np.concatenate([np.zeros(0, np.int64), *side]) for side in (left, right)]
        ids = tile["first"].to_numpy()
        linked = np.flatnonzero(links)
        return pd.DataFrame({"a": ids[linked], "b": ids[lowest_members(len(tile), *ends)[linked]], "links": links[linked]})

    found = settled(dealt.groupBy("label", "size", "low_block", "high_block").applyInPandas(search, "a long, b long, links long"))
    groups = (distinct.select(*alike, "first", "copies")
              .join(found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
              .join(connected_components(found).withColumnRenamed("node", "first"), "first", "left")
              .select(*alike, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component_id", "first").alias("component_id")))
    return rows.join(groups, alike, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))
