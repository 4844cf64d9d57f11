"""Word n-gram model with Katz backoff: counted, stored and evaluated in blocks of packed numbers.

Words are known by 64-bit hashes, n-grams by hashes of these.  Documents become blocks of
some million words.  A block asks for each of its distinct n-grams once and tells with the
same row how often training has it; the answer is the count over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import ship_package
from meridian.llm.words import word_blocks

# Counts up to this one are discounted as Good and Turing have it; larger ones lose half an occurrence,
# so that every context leaves something to words not seen after it.
DISCOUNTED = 5
# Stand before the first word and for the end of a text.
START, END = 1, 2
# Words in a block, and n-grams of all blocks that one task counts.
BLOCK_WORDS = PART_GRAMS = 1 << 20


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the lowest byte of each, then the next one of each, and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pieces(text: str, order: int, size: int) -> Iterator[np.ndarray]:
    """The words of a text in lower case (A-Z) and its end, in pieces that each begin with the ``order - 1`` words before."""
    piece = np.full(order - 1, START, np.uint64)
    for block in word_blocks(text.encode("utf-8").lower()):
        piece = np.append(piece, np.fromiter(map(xxhash.xxh64_intdigest, block), np.uint64, len(block)))
        if len(piece) >= size:
            yield piece
            piece = piece[len(piece) - order + 1:]
    yield np.append(piece, np.uint64(END))


def with_next(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their beginnings and last words."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15) ^ words
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def after(values: np.ndarray) -> np.ndarray:
    """At each place the value of the place before."""
    return np.append(values[:1], values[:-1])


def grams(words: np.ndarray, order: int) -> list[np.ndarray]:
    """At each place the hashes of the 1-gram, 2-gram and so on that end there."""
    out = [words]
    while len(out) < order:
        out.append(with_next(after(out[-1]), words))
    return out


def good_turing(counted: dict[int, int], largest: int = DISCOUNTED) -> dict[int, float]:
    """The share that each count up to ``largest`` keeps, from how many n-grams have each count.

    Katz's form of the Good-Turing estimate.  Where it gives no share between 0 and 1,
    because the table is small, half an occurrence is taken off instead.
    """
    out = {}
    rest = (largest + 1) * counted.get(largest + 1, 0) / max(1, counted.get(1, 0))
    for r in range(1, largest + 1):
        estimate = (r + 1) * counted.get(r + 1, 0) / max(1, counted.get(r, 0)) / r
        kept = (estimate - rest) / (1 - rest) if rest < 1 else 0.0
        out[r] = kept if 0 < kept < 1 else (r - 0.5) / r
    return out


@dataclass(frozen=True)
class Totals:
    """What holds for all of training: documents, tokens, different words, mass of unknown words, discounts by n-gram length."""

    documents: int
    tokens: int
    words: int
    unknown: float
    shares: list[dict[int, float]]

    def discounted(self, size: int, counts: np.ndarray) -> np.ndarray:
        small = np.array([0.0, *[r * share for r, share in sorted(self.shares[size - 1].items())]])
        return np.where(counts < len(small), small[np.minimum(counts, len(small) - 1)], counts - 0.5)


def make_blocks(docs: DataFrame, order: int, block_words: int) -> DataFrame:
    """Blocks of whole documents, or of pieces of long ones: hashes of the words, the words as numbers, whose they are."""

    def block(parts: list[tuple], number: int) -> pd.DataFrame:
        words, at, n = np.unique(np.concatenate([p[-1] for p in parts]), return_inverse=True, return_counts=True)
        frequent = np.argsort(-n, kind="stable")  # small numbers for frequent words take less space
        rank = np.empty(len(n), np.uint32)
        rank[frequent] = np.arange(len(n), dtype=np.uint32)
        rows, keys, held_out, texts = zip(*parts)
        learned = [len(t) - order + 1 for t, held in zip(texts, held_out) if not held]
        return pd.DataFrame({"block": [f"{rows[0]}-{number}"], "words": [packed(words[frequent])], "numbers": [packed(rank[at])],
                             "rows": [list(rows)], "keys": [list(keys)], "held_out": [list(held_out)], "sizes": [[len(t) for t in texts]],
                             "documents": [sum(t[-1] == END and not held for t, held in zip(texts, held_out))], "tokens": [sum(learned)]})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held, number = [], 0, 0
        for batch in batches:
            for row, key, held_out, text in zip(batch["row"], batch["key"], batch["held_out"], batch["text"]):
                for piece in pieces(text, order, block_words):
                    parts.append((row, key, held_out, piece))
                    held += len(piece)
                    if held >= block_words:
                        yield block(parts, number)
                        parts, held, number = [], 0, number + 1
        if parts:
            yield block(parts, number)

    return docs.mapInPandas(split, "block string, words binary, numbers binary, rows array<long>, keys array<string>, "
                                   "held_out array<boolean>, sizes array<long>, documents long, tokens long")


def _opened(block, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, the piece that each belongs to, and which are more than the beginning of a piece."""
    sizes = np.asarray(block.sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return unpacked(block.words, np.uint64)[unpacked(block.numbers, np.uint32)], np.repeat(np.arange(len(sizes)), sizes), place >= order - 1


def count_grams(blocks: DataFrame, order: int, bits: int) -> DataFrame:
    """For each block the training counts of its distinct n-grams, in the order of their hashes.

    N-grams are dealt by the first ``bits`` bits of their hashes, so evenly however
    frequent one is.  A count is doubled, and one more in the first block that has the
    n-gram.  ``counted`` tells how many n-grams occur at all, once, twice and so on.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.array([], np.uint64)
        for batch in batches:
            for block in batch.itertuples():
                words, piece, own = _opened(block, order)
                learned = own & ~np.asarray(block.held_out, bool)[piece]
                for size, found in enumerate(grams(words, order), 1):
                    found, number = np.unique(found, return_inverse=True)
                    n = np.bincount(number[learned], minlength=len(found)).astype(np.uint32)
                    cuts = [0, *np.searchsorted(found, edges), len(found)]
                    yield pd.DataFrame([(size, part, block.block, packed(np.diff(found[a:b], prepend=np.uint64(0))), packed(n[a:b]))
                                        for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b], columns=["size", "part", "block", "grams", "n"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        found = [np.cumsum(unpacked(g, np.uint64), dtype=np.uint64) for g in asked["grams"]]
        ends = np.cumsum([len(g) for g in found])
        distinct, first, number = np.unique(np.concatenate(found), return_index=True, return_inverse=True)
        n = np.bincount(number, np.concatenate([unpacked(n, np.uint32) for n in asked["n"]]), len(distinct)).astype(np.uint64)
        codes = n[number] * np.uint64(2)
        codes[first] += np.uint64(1)
        counted = [int((n > 0).sum()), *[int((n == r).sum()) for r in range(1, DISCOUNTED + 2)]]
        return asked[["size", "part", "block"]].assign(codes=[packed(c) for c in np.split(codes, ends[:-1])],
                                                       counted=[counted, *[None] * (len(asked) - 1)])

    return (blocks.select("block", "words", "numbers", "held_out", "sizes")
            .mapInPandas(ask, "size int, part int, block string, grams binary, n binary")
            .groupBy("size", "part").applyInPandas(answer, "size int, part int, block string, codes binary, counted array<long>"))


def _totals(blocks: DataFrame, counts: DataFrame, order: int) -> Totals:
    of = blocks.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    sums = {r["size"]: r for r in counts.where("counted IS NOT NULL").groupBy("size").agg(
        *[F.sum(F.col("counted")[r]).alias(f"n{r}") for r in range(DISCOUNTED + 2)]).collect()}
    shares = [good_turing({r: sums[size][f"n{r}"] for r in range(1, DISCOUNTED + 2)} if size in sums else {}) for size in range(1, order + 1)]
    words = sums[1]["n0"] if sums else 0
    small = {r: sums[1][f"n{r}"] if sums else 0 for r in shares[0]}
    left = sum(r * (1 - share) * small[r] for r, share in shares[0].items()) + 0.5 * (words - sum(small.values()))
    return Totals(of[0], of[1], words, left / of[1] if of[1] else 1.0, shares)


# What scoring a block gives: pieces of documents with their scores, backoff weights that these still need, and
# what the block adds to the weights of contexts.  Columns that a kind does not use hold these values.
UNUSED = {"row": 0, "key": None, "held_out": False, "n_tokens": 0, "n_known": 0, "base_score": 0.0, "score": 0.0,
          "context": 0, "times": 0, "left": 0.0, "lower": 0.0}
SCORED = ("kind string, row long, key string, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
          "context long, times long, left double, lower double")


def score_block(block, counts: pd.DataFrame, totals: Totals, order: int) -> pd.DataFrame:
    """Scores of a block's documents, from its words and the training counts of its n-grams."""
    words, piece, own = _opened(block, order)
    rows, out = np.asarray(block.rows), []
    # For the n-gram length at hand: how often training has the words before, these words, and the chance of the word after fewer of them.
    times, context, shorter = np.full(len(words), totals.tokens), np.zeros(len(words), np.uint64), np.zeros(len(words))
    score = np.full(len(words), np.log10(totals.unknown))
    start = np.array([START], np.uint64)
    for size, found in enumerate(grams(words, order), 1):
        distinct, first, number = np.unique(found, return_index=True, return_inverse=True)
        codes = np.concatenate([unpacked(c, np.uint64) for c in counts[counts["size"] == size].sort_values("part")["codes"]])
        n = (codes >> np.uint64(1)).astype(np.int64)
        here = n[number]
        seen, mass = here > 0, totals.discounted(size, here)
        chance = mass / np.maximum(times, 1)
        score[seen] = np.log10(chance[seen])
        if size == 1:
            known, base = seen, np.log10((here + 1) / (totals.tokens + totals.words + 1))
        else:
            first = first[(codes % np.uint64(2) == 1) & (n > 0)]
            contexts, which, at = np.unique(context[first], return_index=True, return_inverse=True)
            out.append(pd.DataFrame({**UNUSED, "kind": "weight", "context": contexts.view(np.int64), "times": times[first][which],
                                     "left": np.bincount(at, (here - mass)[first], len(contexts)),
                                     "lower": np.bincount(at, shorter[first], len(contexts))}))
            # A context that training does not have leaves everything to shorter ones: its weight is 1.
            missing = np.flatnonzero(own & ~seen & (times > 0))
            asked = pd.DataFrame({"row": rows[piece[missing]], "context": context[missing].view(np.int64)}).value_counts().reset_index(name="times")
            out.append(pd.DataFrame({**UNUSED, "kind": "backoff", **{c: asked[c].to_numpy() for c in asked}}))
        n[distinct == start] = totals.documents
        times, context, shorter = after(n[number]), after(found), chance
        start = with_next(start, np.array([START], np.uint64))

    def each(values: np.ndarray) -> np.ndarray:
        return np.bincount(piece[own], values[own], len(rows))

    out.append(pd.DataFrame({**UNUSED, "kind": "piece", "row": rows, "key": list(block.keys), "held_out": np.asarray(block.held_out, bool),
                             "n_tokens": each(own).astype(np.int64), "n_known": each(known).astype(np.int64),
                             "base_score": each(base), "score": each(score)}))
    return pd.concat(out)[["kind", *UNUSED]]


def score_texts(docs: DataFrame, model_path: str, held_out: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2,
                block_words: int = BLOCK_WORDS, part_grams: int = PART_GRAMS) -> DataFrame:
    """Train on the documents that are not held out, and score all of them.

    The model knows n-grams of up to ``order`` words.  A token's probability comes from the
    longest n-gram that training has; for every longer one the weight of the words before
    is taken in.  What discounting leaves of single words belongs to unknown ones.  A
    weight is what discounting leaves after its words, divided by what the words not seen
    after them have in the next shorter model, so that probabilities add up to 1 exactly.

    ``model_path`` is a new folder for the tables: ``blocks`` of documents, ``counts`` of their
    n-grams by length, ``scored`` blocks, and the ``weights``.  Tasks hold about ``block_words``
    words or ``part_grams`` n-grams at a time; longer texts are scored in pieces.

    Returns one row per document: the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (single words with one added to each
    count) and ``score`` (log10 of the probability of the whole text).  Null and empty
    texts are one end.  Rows that repeat an id, null among them, are scored one by one.  An
    empty table gives an empty result, and without training documents every token is unknown with
    probability 1.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def stored(table: DataFrame, name: str, *by: str) -> DataFrame:
        table.write.partitionBy(*by).parquet(f"{model_path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{model_path}/{name}")

    # Ids travel as text, which keeps large numbers exact beside nulls.
    blocks = stored(make_blocks(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("string").alias("key"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")), order, block_words), "blocks")
    words = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    counts = stored(count_grams(blocks, order, (words // part_grams).bit_length()), "counts", "size")
    totals = _totals(blocks, counts, order)

    def score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        return score_block(next(block.itertuples()), counts, totals, order)

    scored = stored(blocks.drop("documents", "tokens").groupBy("block").cogroup(counts.drop("counted").groupBy("block"))
                    .applyInPandas(score, SCORED), "scored", "kind")
    weights = stored(scored.where("kind = 'weight'").groupBy("context").agg(F.max("times").alias("times"), F.sum("left").alias("left"), F.sum("lower").alias("lower"))
                     .select("context", F.log10(F.col("left") / F.col("times") / (1 - F.col("lower"))).alias("log_weight")), "weights")
    backoff = (scored.where("kind = 'backoff'").select("row", "context", "times").join(weights, "context")
               .groupBy("row").agg(F.sum(F.col("times") * F.col("log_weight")).alias("backoff")))
    whole = scored.where("kind = 'piece'").groupBy("row").agg(
        F.max("key").alias("key"), F.max("held_out").alias("held_out"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return whole.join(backoff, "row", "left").select(
        F.col("key").cast(docs.schema[id_col].dataType).alias(id_col), "held_out", "n_tokens", "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"))
