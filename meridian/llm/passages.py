"""Removal of long passages that documents share word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import BLANKS, carried, settled, ship_package, two_hashes
from meridian.llm.words import word_blocks

WINDOW_WORDS = 50
# Every window holds a whole anchor, wherever the anchor is chosen to begin within its first half.
ANCHOR_WORDS = WINDOW_WORDS // 2
BASE = 0x9E3779B97F4A7C15
# Starts of windows take up the bits below this one.
CHECK_SHIFT = 32


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, from hashes of runs half as long."""
    if length == 1:
        return words
    if len(words) < length:
        return words[:0]
    half = length // 2
    part = run_hashes(words, half)
    n = len(words) - length + 1
    joined = part[:n] * np.uint64(pow(BASE, half, 1 << 64)) + part[half:half + n]
    return joined * np.uint64(BASE) + words[length - 1:] if length % 2 else joined


def spread(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of hashes, so that their order and their partition do not follow the last words."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    reach, out = 1, values
    while reach < width:
        step = min(reach, width - reach)
        out, reach = pick(out[:-step], out[step:]), reach + step
    return out


def word_hashes(text: str, overlap: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of a text's words, in blocks that share ``overlap`` words, with the place of each block's first word."""
    digest, start, tail = xxhash.xxh64_intdigest, 0, np.zeros(0, np.uint64)
    for words in word_blocks(text.encode("utf-8")):
        block = np.concatenate([tail, np.array([digest(word) for word in words], np.uint64)])
        yield start, block
        tail = block[max(0, len(block) - overlap):]
        start += len(block) - len(tail)


def anchors(text: str, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the blocks of ``length`` words that a text is indexed by.

    Of the blocks within each window, the one with the least hash is taken, so that two
    texts that share a window share an anchor, wherever the window stands in either.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    width = window - length + 1
    for start, words in word_hashes(text, window - 1):
        if len(words) < window:
            continue
        blocks = spread(run_hashes(words, length))
        least = sliding(blocks, width, np.minimum)
        edge = np.zeros(width - 1, np.uint64)
        chosen = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == blocks)
        found.append((blocks[chosen], chosen + start))
    return tuple(np.concatenate(side) for side in zip(*found))


def windows_around(text: str, places: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window that holds one of the anchors at the given places, and its start below 32 bits of a second hash.

    Together they make 96 bits, enough to tell the windows of any corpus apart.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    places = np.sort(places)
    for start, words in word_hashes(text, window - 1):
        hashes, others = spread(run_hashes(words, window)), spread(run_hashes(spread(words), window))
        at = np.arange(start, start + len(hashes))
        # The first anchor at or after the window's start must end within the window.
        next_anchor = np.append(places, np.iinfo(np.int64).max - length)[np.searchsorted(places, at)]
        near = next_anchor + length <= at + window
        found.append((hashes[near], at[near] | (others[near] >> np.uint64(CHECK_SHIFT) << np.uint64(CHECK_SHIFT)).view(np.int64)))
    return tuple(np.concatenate(side) for side in zip(*found))


def without(text: str, starts: np.ndarray, window: int) -> tuple[str, int, int]:
    """The words outside the windows at ``starts``, joined by single spaces; the number of words and of removed ones."""
    words = [word.decode("utf-8") for block in word_blocks(text.encode("utf-8")) for word in block]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + window, len(words)), -1)
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    return " ".join([words[i] for i in kept.tolist()]), len(words), len(words) - len(kept)


HASHED = "hash long, id long, row_key long, place long"


def _by_document(batch: pd.DataFrame, found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One row per hash and place found in a document, with the document's keys."""
    sizes = [len(places) for _, places in found]
    hashes, places = ([np.concatenate(side) for side in zip(*found)] if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    return pd.DataFrame({"hash": hashes.view(np.int64), "id": np.repeat(batch["id"].to_numpy(), sizes),
                         "row_key": np.repeat(batch["row_key"].to_numpy(), sizes), "place": places})


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = WINDOW_WORDS) -> DataFrame:
    """Remove the words of every window of ``window`` words that also stands in a document with a smaller id.

    Fixed-length anchors index all documents.  Anchors that two documents share are
    extended to all windows around them, and these windows are compared exactly by their
    hashes, so that the removed words are the maximal repeats of at least ``window``
    words.  Texts that are whole copies of another are found first and take no further
    part, and a window shared by many documents costs one row in each, never one per pair.

    Returns ``row`` (the input row), ``kept`` (the remaining words joined by single
    spaces), ``n_words`` and ``n_removed``.  Null and empty texts have no words, and texts
    shorter than a window lose none.  Rows with a null id lose nothing and take nothing
    from others; rows that repeat an id do not count against each other.  An empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    length = window // 2
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    # Texts are dealt once, by the keys that both joins below use; Spark then shares the exchange between them.
    rows = (carried(docs, id=F.col(f"`{id_col}`").cast("long")).select("row", "id", F.xxhash64("row").alias("row_key"))
            .repartition("id", "row_key"))
    plain = (carried(docs, id=F.col(f"`{id_col}`").cast("long"), text=F.col(f"`{text_col}`"))
             .select("id", "text", F.xxhash64("row").alias("row_key")).where("id IS NOT NULL AND text IS NOT NULL"))

    same_1, same_2 = two_hashes(F.regexp_replace(F.btrim("text", F.lit(BLANKS)), r"[ \t\n\x0B\f\r]+", " "))
    whole = plain.select("id", "row_key", same_1.alias("same_1"), same_2.alias("same_2"))
    firsts = whole.groupBy("same_1", "same_2").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = whole.join(firsts, ["same_1", "same_2"]).where("first < id").select("id", "row_key").distinct()

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _by_document(batch, [anchors(value, window, length) for value in batch["text"]])

    indexed = (plain.select("id", "row_key", "text").mapInPandas(index, HASHED).withColumnRenamed("hash", "anchor")
               .join(copies, ["id", "row_key"], "left_anti"))
    # Settled first, so that the join has an exchange of its own, in which Spark can split the places of a hot anchor.
    shared = settled(indexed.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("anchor"))
    places = indexed.join(shared, "anchor").groupBy("id", "row_key").agg(F.collect_set("place").alias("places"))

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].notna()]
            yield _by_document(batch, [windows_around(value, np.asarray(near, np.int64), window, length)
                                       for value, near in zip(batch["text"], batch["places"])])

    # The left join and the use of the whole row ask the exchange for the same columns and rows as the last step does.
    near = F.col("places").isNotNull() & (F.xxhash64("row") == F.col("row_key"))
    windows = (rows.join(places, ["id", "row_key"], "left")
               .select(F.coalesce("id", F.lit(0)).alias("id"), "row_key", F.when(near, text).alias("text"), "places")
               .mapInPandas(extend, HASHED).withColumn("check", F.shiftright("place", CHECK_SHIFT)))
    earliest = windows.groupBy("hash", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    repeats = windows.join(earliest, ["hash", "check"]).where("first < id").groupBy("id", "row_key").agg(
        F.collect_set(F.col("place").bitwiseAND((1 << CHECK_SHIFT) - 1)).alias("starts"))
    removed = repeats.withColumn("whole", F.lit(False)).unionByName(
        copies.select("id", "row_key", F.array().cast("array<long>").alias("starts"), F.lit(True).alias("whole")))

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, copied in batches:
            done = []
            for value, own, whole_copy in zip(texts, starts, copied):
                kept, n_words, n_removed = without(value, np.zeros(0, np.int64) if own is None else np.asarray(own, np.int64), window)
                done.append(("", n_words, n_words) if whole_copy and n_words >= window else (kept, n_words, n_removed))
            yield pd.DataFrame(done, columns=["kept", "n_words", "n_removed"])

    result = rows.join(removed, ["id", "row_key"], "left").select(
        "row", remove(text, F.col("starts"), F.coalesce("whole", F.lit(False))).alias("result"))
    return result.select("row", "result.kept", "result.n_words", "result.n_removed")
