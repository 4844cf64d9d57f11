"""Packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate
from operator import neg

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import settled, ship_package

CAPACITIES = (512, 1024, 2048, 4096, 8192)
# Pieces packed together in one task: enough to fill sequences well, few enough to spread the work.
SHARD_PIECES = 20_000
# Cost of a sequence in tokens: its length, attention growing with the square of it (as for a model 2048 wide), and a fixed part.
ATTENTION_TOKENS = 6 * 2048
FIXED_TOKENS = 64

# Stands for a null id inside pandas, which would turn long columns with nulls into inexact floats.
NO_ID = -(1 << 63)

PLACED = "id long, piece int, start long, length int, sequence_id long, offset int, capacity int, filled int"


def sequence_cost(capacity: int) -> float:
    return capacity + capacity * capacity / ATTENTION_TOKENS + FIXED_TOKENS


class Prospects:
    """What bins of each size would receive from the pieces still waiting, given from the longest down."""

    def __init__(self, lengths: list[int], capacities: tuple[int, ...]):
        self.sizes, self.lengths = sorted(capacities), lengths
        self.placed = [0, *accumulate(lengths)]
        self.cost = {size: sequence_cost(size) for size in self.sizes}

    def contents(self, piece: int, size: int, free: int) -> int:
        """Tokens that a new bin can expect: the next pieces in a row, and then short ones that open bins leave over."""
        after = bisect_right(self.placed, self.placed[piece] + size) - 1
        taken = self.placed[after] - self.placed[piece]
        short = bisect_left(self.lengths, taken - size, lo=after, key=neg)
        return taken + min(size - taken, max(0, self.placed[-1] - self.placed[short] - free))

    def best_size(self, piece: int, free: int) -> int:
        """The size with the least cost for each token it can expect, at the size it will shrink to; the largest of equals."""
        def rate(size: int) -> tuple[float, int]:
            expected = self.contents(piece, size, free)
            return self.cost[self.sizes[bisect_left(self.sizes, expected)]] / expected, -size
        return min((size for size in self.sizes if size >= self.lengths[piece]), key=rate)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place lengths, given from the longest down, into bins.

    A piece goes to the open bin with the least room that still takes it.  If none does,
    a bin is opened, of the size that packs the waiting pieces at the least cost.  In the
    end every bin shrinks to the smallest permitted size that holds its contents.
    Returns bin and offset of each piece, and the last capacity, contents and first capacity of each bin.
    """
    prospects = Prospects(lengths.tolist(), capacities)
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a bin with room r is open
    free = 0
    bins, offsets = np.zeros(len(lengths), np.int32), np.zeros(len(lengths), np.int32)
    opened, filled = [], []
    for i, length in enumerate(prospects.lengths):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = prospects.best_size(i, free)
            at = len(opened)
            opened.append(room)
            filled.append(0)
            free += room
        bins[i], offsets[i] = at, filled[at]
        filled[at] += length
        free -= length
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    contents, sizes = np.array(filled, np.int32), np.array(prospects.sizes, np.int32)
    return bins, offsets, sizes[np.searchsorted(sizes, contents)], contents, np.array(opened, np.int32)


def pack_documents(lengths: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens",
                   capacities: tuple[int, ...] = CAPACITIES, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Pack documents of known token lengths into sequences of the permitted capacities.

    Documents longer than the largest capacity are cut into pieces of that capacity and
    a rest.  Pieces are dealt by hash into shards of about ``shard_pieces``, and each
    shard is packed by itself, so work spreads over the cluster and at most a few bins of
    each shard stay partly filled.

    Returns one row per piece: the id, ``piece`` (0, 1, ...), ``start`` (first token in
    the document), ``length``, ``sequence_id``, ``offset`` (place in the sequence),
    ``capacity`` and ``filled`` (tokens in the sequence).  Null and zero lengths take no
    room and appear with length 0 in no sequence (null sequence, offset, capacity and
    contents).  Repeated ids are packed row by row.  An empty table gives an empty result.
    """
    ship_package(lengths.sparkSession)
    largest = max(capacities)
    rows = lengths.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id"),
                          F.greatest(F.coalesce(F.col(f"`{length_col}`"), F.lit(0)), F.lit(0)).cast("long").alias("total"))
    last = F.greatest(F.ceil(F.col("total") / largest) - 1, F.lit(0)).cast("int")
    parts = settled(rows.select("id", "total", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
                    .withColumn("start", F.col("piece").cast("long") * largest)
                    .withColumn("length", F.least(F.col("total") - F.col("start"), F.lit(largest)).cast("int"))
                    .drop("total").withColumn("place", F.monotonically_increasing_id()))
    shards = max(1, -(-parts.count() // shard_pieces))

    def place(group: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets, capacity, filled, _ = best_fit(shard["length"].to_numpy(), capacities)
        return shard[["id", "piece", "start", "length"]].assign(
            sequence_id=(int(group[0]) << 32) + bins.astype(np.int64), offset=offsets, capacity=capacity[bins], filled=filled[bins])

    packed = (parts.where("length > 0").withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards)))
              .groupBy("shard").applyInPandas(place, PLACED))
    unplaced = parts.where("length = 0").select("id", "piece", "start", "length", *[
        F.lit(None).cast(kind).alias(name) for name, kind in
        (("sequence_id", "long"), ("offset", "int"), ("capacity", "int"), ("filled", "int"))])
    return (packed.unionByName(unplaced).withColumn("id", F.nullif("id", F.lit(NO_ID)))
            .withColumnRenamed("id", id_col))
