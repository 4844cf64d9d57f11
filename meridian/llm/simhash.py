"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import settled, ship_package
from meridian.llm.groups import connected_components, lowest_members
from meridian.llm.words import word_blocks

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BITS = 64

# Fingerprints under one node of the trie before its joins are dealt to separate tasks.
NODE_ROWS = 1 << 14
# Comparisons below which two nodes are compared directly instead of by their children.
LEAF_PAIRS = 1 << 16

def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words joined by single spaces."""
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - length + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[length - 1:].tolist())], np.uint64)


def fingerprint(text: str, length: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number: bits set in more than half of its shingles' hashes."""
    ones, total, tail = np.zeros(BITS, np.int64), 0, []
    for block in word_blocks(text.encode("utf-8").lower()):
        words = tail + block
        if len(words) >= length:
            hashes = shingle_hashes(words, length)
            total += len(hashes)
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        tail = words[max(0, len(words) - length + 1):]
    if not total and tail:
        return int(shingle_hashes(tail, len(tail)).astype(np.int64)[0])
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def linked_positions(left: np.ndarray, right: np.ndarray, depth: int, spare: int, same: bool,
                     max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs from two sorted arrays of fingerprints that differ in at most ``max_bits`` bits.

    The arrays are two nodes of the binary trie at ``depth``, whose prefixes leave
    ``spare`` differing bits.  Both are walked together: children that agree in the next
    bit keep what is spare, children that differ take one of it, and pairs with nothing to
    spare stop.  ``same`` says that both are one node, so that each pair is visited once.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    todo = [(0, len(left), 0, len(right), depth, spare, same)]
    while todo:
        a, a_end, b, b_end, bit, spare, same = todo.pop()
        if a == a_end or b == b_end:
            continue
        if (a_end - a) * (b_end - b) <= LEAF_PAIRS or bit == BITS:
            i, j = np.nonzero(np.bitwise_count(left[a:a_end, None] ^ right[None, b:b_end]) <= max_bits)
            i, j = i + a, j + b
            found.append((i[i < j], j[i < j]) if same else (i, j))
            continue
        mask = np.uint64(1 << (BITS - 1 - bit))
        a_mid = a + int(np.searchsorted(left[a:a_end] & mask, mask))
        b_mid = b + int(np.searchsorted(right[b:b_end] & mask, mask))
        todo += [(a, a_mid, b, b_mid, bit + 1, spare, same), (a_mid, a_end, b_mid, b_end, bit + 1, spare, same)]
        if spare:
            todo.append((a, a_mid, b_mid, b_end, bit + 1, spare - 1, False))
            if not same:
                todo.append((a_mid, a_end, b, b_mid, bit + 1, spare - 1, False))
    return tuple(np.concatenate(side) for side in zip(*found))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row (fingerprint, id) per distinct fingerprint.  The top of the
    binary trie is dealt to the cluster: each fingerprint goes to every pair of nodes
    whose prefixes differ in few enough bits, and each task walks one pair of nodes
    downwards.  The trie is cut deeper the more fingerprints there are.

    Returns links (a, b) between ids that join all fingerprints linked within a task to
    the smallest id among them; together they connect what direct links connect.
    """
    depth = min(24, max(0, math.ceil(math.log2(max(1, prints.count()) / node_rows))))
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits + 1) for bits in combinations(range(depth), n)]
    node = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0).cast("long")
    dealt = (prints.select("fingerprint", "id", node.alias("node"),
                           F.explode(F.array(*[F.lit(mask).cast("long") for mask in masks])).alias("mask"))
             .select("fingerprint", "id", (F.col("node") <= F.col("node").bitwiseXOR(F.col("mask"))).alias("low_side"),
                     F.least("node", F.col("node").bitwiseXOR(F.col("mask"))).alias("low_node"), "mask"))

    def walk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        mask = int(key[1])
        values, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        low = rows["low_side"].to_numpy()
        sides = [np.flatnonzero(side) for side in ((low, low) if mask == 0 else (low, ~low))]
        sides = [side[np.argsort(values[side])] for side in sides]
        i, j = linked_positions(*[values[side] for side in sides], depth, max_bits - mask.bit_count(), mask == 0, max_bits)
        order = np.argsort(ids)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        lowest = lowest_members(len(ids), place[sides[0][i]], place[sides[1][j]])
        tied = np.flatnonzero(lowest != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[order[tied]], "b": ids[order[lowest[tied]]]})

    return dealt.groupBy("low_node", "mask").applyInPandas(walk, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Fingerprints cover whole texts in lower case (A-Z) as runs of ``shingle_words`` words.
    Documents with equal fingerprints are reduced to one before the search, so a group
    of copies of any size costs one row.

    Returns the id, ``fingerprint`` (long) and ``component_id``, the smallest id of the
    group.  Texts without words (null, empty) have fingerprint 0 and are linked like any
    others; shorter texts than a shingle are one shingle.  Rows with a null id link
    nothing and have a null component.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    marked = settled(docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                                 fingerprints(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("fingerprint")))
    prints = settled(marked.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id")))
    components = connected_components(fingerprint_links(prints, max_bits))
    groups = (prints.join(components, prints["id"] == components["node"], "left")
              .select("fingerprint", F.coalesce("component_id", "id").alias("component_id")))
    return marked.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
