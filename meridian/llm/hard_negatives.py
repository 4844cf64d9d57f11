"""Hard negatives: for each anchor and positive, the most similar vectors of other labels that are not too similar.

Vectors are indexed by an inverted multi-index.  Each half of a vector has a codebook of
its own, and a pair of codewords is a cell.  What a half can score at most in a cell
follows from its codeword and radius, so cells can be visited by the sum of both bounds
until no other cell can hold a better vector.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.frames import settled, ship_package

# Components are multiplied by this and rounded down, so that scores are exact whole numbers.
SCALE = 256
# Vectors that a task compares with at once, and anchors that it compares them with.
BLOCK_ROWS, QUERY_ROWS = 2048, 512
# The codebooks are fitted on so many vectors at most; every vector is indexed.
SAMPLE_ROWS, MAX_CODEWORDS, FITTING_STEPS = 20_000, 256, 6
NO_BOUND = (1 << 63) - 1


def codebook(halves: np.ndarray, codewords: int) -> np.ndarray:
    """Centres of clusters of the given half vectors."""
    centres = halves[np.random.default_rng(1).permutation(len(halves))[:codewords]]
    for _ in range(FITTING_STEPS):
        nearest = codes_of(halves, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, halves)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def codes_of(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * halves @ centres.T, axis=1)


def cells_by_bound(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codewords by the sum of their bounds, from the greatest down, with a heap over two sorted lists."""
    by_left, by_right = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap = [(-(left[by_left[0]] + right[by_right[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(by_left[i]), int(by_right[j])
        if j + 1 < len(right):
            heapq.heappush(heap, (-(left[by_left[i]] + right[by_right[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (-(left[by_left[i + 1]] + right[by_right[0]]), i + 1, 0))


@dataclass
class MultiIndex:
    """Vectors in blocks by cell, and what is known of all cells."""

    blocks: DataFrame  # cell, block, members: array of (id, label, vector)
    centres: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]
    sizes: dict[int, int]  # vectors of each cell that has any
    block_rows: int = BLOCK_ROWS

    def blocks_of(self, cell: int) -> int:
        return -(-self.sizes[cell] // self.block_rows)

    def cells_to_visit(self, vector: np.ndarray, ranges: list[tuple[int, int]], first_rows: int | None) -> Iterator[int]:
        """Cells that may hold vectors whose score lies in one of the ranges, best bound first.

        With ``first_rows``, only the first ones that together hold so many vectors; without,
        all until the bound falls below every range, which certifies that the rest has none.
        """
        half = len(self.centres[0][0])
        products = [centres @ part for centres, part in zip(self.centres, (vector[:half], vector[half:]))]
        reach = [radii * np.linalg.norm(part) for radii, part in zip(self.radii, (vector[:half], vector[half:]))]
        lowest, highest, rows = min(low for low, _ in ranges), max(high for _, high in ranges), 0
        for bound, i, j in cells_by_bound(*[p + r for p, r in zip(products, reach)]):
            if bound < lowest or first_rows is not None and rows >= first_rows:
                break
            cell = i * len(self.centres[1]) + j
            if cell in self.sizes and products[0][i] - reach[0][i] + products[1][j] - reach[1][j] <= highest:
                rows += self.sizes[cell]
                yield cell


def build_index(rows: DataFrame, block_rows: int) -> MultiIndex:
    """Index all rows (id, label, vector: the components as bytes), which must be settled."""
    count = rows.count()
    sample = [np.frombuffer(r["vector"]) for r in rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).collect()]
    codewords = min(MAX_CODEWORDS, len(sample), max(1, round((count / block_rows) ** 0.5)))
    half = len(sample[0]) // 2
    fitted = np.stack(sample)
    centres = codebook(fitted[:, :half], codewords), codebook(fitted[:, half:], codewords)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.frombuffer(b"".join(batch["vector"])).reshape(len(batch), -1)
                sides = values[:, :half], values[:, half:]
                codes = [codes_of(side, known) for side, known in zip(sides, centres)]
                # A little more than the distance, so that rounding cannot make a bound too low.
                far = [np.linalg.norm(side - known[code], axis=1) * (1 + 1e-9) + 1e-3 for side, known, code in zip(sides, centres, codes)]
                yield batch.assign(left=codes[0], right=codes[1], left_radius=far[0], right_radius=far[1])

    placed = settled(rows.mapInPandas(place, "id long, label long, vector binary, left int, right int, left_radius double, right_radius double"))
    found = placed.groupBy("left", "right").agg(F.count("*").alias("rows"), F.max("left_radius").alias("a"), F.max("right_radius").alias("b")).collect()
    radii = np.zeros(codewords), np.zeros(codewords)
    for cell in found:
        radii[0][cell["left"]] = max(radii[0][cell["left"]], cell["a"])
        radii[1][cell["right"]] = max(radii[1][cell["right"]], cell["b"])
    cell = F.col("left") * codewords + F.col("right")
    sizes = {r["left"] * codewords + r["right"]: r["rows"] for r in found}
    counts = rows.sparkSession.createDataFrame([(c, -(-n // block_rows)) for c, n in sizes.items()], "cell int, blocks int")
    # Rows of a cell are dealt evenly to its blocks, so that a cell of many copies is no larger task than others.
    dealt = (placed.select(cell.alias("cell"), F.monotonically_increasing_id().alias("place"), "id", "label", "vector").join(F.broadcast(counts), "cell")
             .withColumn("block", F.pmod(F.xxhash64("place"), F.col("blocks")).cast("int")))
    blocks = settled(dealt.groupBy("cell", "block").agg(F.collect_list(F.struct("id", "label", "vector")).alias("members")))
    return MultiIndex(blocks, centres, radii, sizes, block_rows)


HITS = "query long, key int, id long, score long"


def compared(index: MultiIndex, queries: DataFrame, count: int, k: int, same_label: bool, first_rows: int | None) -> DataFrame:
    """The best ``k`` vectors of each visited block for each query and range."""
    spread = max(1, -(-count // QUERY_ROWS))
    about = replace(index, blocks=None)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query, vector, ranges in zip(batch["query"], batch["vector"], batch["ranges"]):
                limits = [(r["low"], r["high"]) for r in ranges]
                out += [(query, cell, block) for cell in about.cells_to_visit(np.frombuffer(vector), limits, first_rows)
                        for block in range(about.blocks_of(cell))]
            yield pd.DataFrame(out, columns=["query", "cell", "block"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, members in zip(batch["asked"], batch["members"]):
                ids, labels = (np.array([m[name] for m in members], np.int64) for name in ("id", "label"))
                sides = [np.frombuffer(b"".join([m["vector"] for m in side])).reshape(len(side), -1) for side in (asked, members)]
                found = []
                for query, scores in zip(asked, sides[0] @ sides[1].T):
                    fit = ((labels == query["label"]) == same_label) & (ids != query["id"])
                    for limits in query["ranges"]:
                        near = np.flatnonzero(fit & (scores >= limits["low"]) & (scores <= limits["high"]))
                        if len(near) > k:
                            least = np.partition(scores[near], len(near) - k)[len(near) - k]
                            near = near[scores[near] >= least]
                            near = near[np.lexsort((ids[near], -scores[near]))[:k]]
                        found.append((np.full(len(near), query["query"]), np.full(len(near), limits["key"]), ids[near], scores[near].astype(np.int64)))
                yield pd.DataFrame(dict(zip(("query", "key", "id", "score"), map(np.concatenate, zip(*found)))))

    probes = queries.select("query", "vector", "ranges").mapInPandas(visits, "query long, cell int, block int")
    asked = (probes.join(queries, "query").repartition("cell", "block")
             .groupBy("cell", "block", F.pmod(F.xxhash64("query"), F.lit(spread)).alias("part"))
             .agg(F.collect_list(F.struct("query", "id", "label", "vector", "ranges")).alias("asked")))
    return asked.join(index.blocks, ["cell", "block"]).select("asked", "members").mapInPandas(compare, HITS)


def best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query", "key").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(index: MultiIndex, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors within each range of each query, exactly.

    ``queries`` has query, id, label, vector and ranges, an array of (key, low, high).  The
    first cells of each query tell how good its best vectors are at least; then all cells
    are visited that can hold one as good.
    """
    count = queries.count()
    first = settled(best(compared(index, queries, count, k, same_label, index.block_rows), k))
    enough = first.where(F.col("rank") == k).groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("key", "score"))).alias("reached"))
    raised = F.transform("ranges", lambda r: F.struct(r["key"].alias("key"), F.greatest(r["low"], F.coalesce(F.try_element_at("reached", r["key"]), r["low"])).alias("low"),
                                                      r["high"].alias("high")))
    again = queries.join(enough, "query", "left").withColumn("ranges", F.when(F.col("reached").isNull(), F.col("ranges")).otherwise(raised)).drop("reached")
    return settled(best(compared(index, again, count, k, same_label, None), k))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = SCALE,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Find the hard negatives of the rows that ``anchors`` selects.

    A score is the inner product of two vectors, each component times ``scale`` rounded
    down.  Higher scores come first, then smaller ids.  An anchor's positives are its first
    ``positives`` other rows of the same label.  For each of them the first ``negatives``
    rows of other labels are returned whose score is between ``least_percent`` and
    ``most_percent`` of the positive's.  Results are exact: the index only leaves out cells
    that cannot hold a better row.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null id or label, or whose vector is null, empty or holds
    null or non-finite components, take no part.  Shorter vectors count as filled up with
    zeros.  Rows that repeat an id are anchors and candidates each, but not of one another.
    An empty table, or one without anchors, gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    value = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("value") > 0)
              & F.coalesce(F.forall("value", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False)))
    # Labels are compared by their hash, whatever their type.
    plain = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.when(F.col(f"`{label_col}`").isNotNull(), F.xxhash64(F.col(f"`{label_col}`"))).alias("label"),
                           value.alias("value"), F.coalesce(anchors, F.lit(False)).alias("anchor")).where(usable)
    length = plain.agg(F.max(F.size("value"))).first()[0]
    if length is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "anchor": batch["anchor"], "vector": [
                np.pad(np.floor(scale * v), (0, length - len(v))).tobytes() for v in batch["value"]]})

    rows = settled(plain.mapInPandas(scaled, "id long, label long, anchor boolean, vector binary"))
    index = build_index(rows.drop("anchor"), block_rows)
    chosen = rows.where("anchor").select(F.monotonically_increasing_id().alias("query"), "id", "label", "vector")
    whole = F.array(F.struct(F.lit(0).alias("key"), F.lit(-NO_BOUND).alias("low"), F.lit(NO_BOUND).alias("high")))
    chosen = settled(chosen.withColumn("ranges", whole))
    found = nearest(index, chosen, positives, same_label=True).select("query", F.col("rank").alias("key"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    score = F.col("positive_score")
    within = F.struct("key", F.expr(f"({least_percent} * positive_score + 99) DIV 100").alias("low"), F.expr(f"({most_percent} * positive_score) DIV 100").alias("high"))
    asked = chosen.drop("ranges").join(found.where(score >= 0).groupBy("query").agg(F.collect_list(within).alias("ranges")), "query")
    hard = nearest(index, settled(asked), negatives, same_label=False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
    return (hard.join(found, ["query", "key"]).join(chosen.select("query", F.col("id").alias("anchor_id")), "query")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
