"""Token counts of texts, kept in a cache table under digests of text and tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import carried, ship_package
from meridian.llm.stretches import pieces, stretches
from meridian.sources.paths import exists

# Pieces whose counts a worker remembers in each of two generations, and the longest piece worth remembering.
MEMORY_PIECES = 500_000
MEMORY_PIECE_CHARS = 64


def library_counter(kind: str, model: bytes) -> Callable[[str], int]:
    """Count tokens with the library that a tokenizer file belongs to, without added begin or end tokens."""
    if kind == ".json":
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        return lambda text: len(processor.encode(text))
    raise ValueError(f"no tokenizer library reads {kind} files")


def is_byte_level(kind: str, model: bytes) -> bool:
    """Whether texts may be cut between words: byte-level splitting, no normalizer, no tokens that take in spaces."""
    if kind != ".json":
        return False
    import json

    spec = json.loads(model)
    split = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
            and not split.get("add_prefix_space") and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"] or any(c.isspace() for c in token["content"])
                for token in spec.get("added_tokens", [])))


class LedPieces(dict):
    """Token counts of pieces led by a space, counted when first asked for.

    A full memory becomes the older generation, from which pieces still in use move on.
    """

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self.count = count
        self.older: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        n = self.older.get(piece) or self.count(" " + piece)
        if len(piece) <= MEMORY_PIECE_CHARS:
            if len(self) >= MEMORY_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = n
        return n


# One counter per tokenizer version and Python worker; workers serve many tasks.
_COUNTERS: dict[str, Callable[[str], int]] = {}


def text_counter(version: str, kind: str, model: bytes) -> Callable[[str], int]:
    """Token count of a whole text; where the tokenizer allows it, by words met before."""
    if version not in _COUNTERS:
        count = library_counter(kind, model)
        if is_byte_level(kind, model):
            known = LedPieces(count)

            def by_piece(text: str) -> int:
                total = 0
                for stretch in stretches(text):
                    first, rest = pieces(stretch)
                    total += (count(first) if first else 0) + sum(map(known.__getitem__, rest))
                return total

            _COUNTERS[version] = by_piece
        else:
            _COUNTERS[version] = count
    return _COUNTERS[version]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text_col: str = "text") -> DataFrame:
    """Count the tokens of every text, encoding only texts that the cache table has not seen.

    The cache holds one count per text digest (SHA-256 of the UTF-8 text) and
    tokenizer version (SHA-256 of the tokenizer file), partitioned by version.  Copies
    of a text are reduced to one before anything is encoded; new counts are appended,
    so the next run over a grown corpus encodes only what is new.  If two runs append
    the same text, its equal counts are read as one.

    Returns ``row`` (the input row), ``n_bytes`` (UTF-8) and ``n_tokens``.  Null texts
    count as empty: no bytes, no tokens.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind, model = Path(tokenizer_path).suffix, Path(tokenizer_path).read_bytes()
    version = hashlib.sha256(model).hexdigest()
    shared_model = spark.sparkContext.broadcast(model)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = text_counter(version, kind, shared_model.value)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": [count(t) for t in batch["text"]]})

    def stored() -> DataFrame:
        cache = spark.read.schema("digest binary, n_tokens long, version string").parquet(cache_path)
        return cache.where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    missing = docs.select(digest.alias("digest"), text.alias("text")).dropDuplicates(["digest"])
    if exists(spark, cache_path):
        missing = missing.join(stored(), "digest", "left_anti")
    (missing.mapInPandas(encode, "digest binary, n_tokens long").withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("version").parquet(cache_path))
    return (carried(docs, digest=digest, n_bytes=F.octet_length(text).cast("long"))
            .join(stored(), "digest", "left").select("row", "n_bytes", "n_tokens"))
