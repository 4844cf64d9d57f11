"""Byte-level BPE encoding and decoding by a table of token ranks."""

from __future__ import annotations

import base64
import hashlib
import sys
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.frames import carried, ship_package
from meridian.llm.stretches import pieces, stretches

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces and token pairs that a worker remembers at a time, and the longest piece worth remembering.
MEMORY_PIECES = 300_000
MEMORY_PAIRS = 300_000
MEMORY_PIECE_CHARS = 64

# Stands before the first token of a match.
START = -1


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to ranks, from a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class ByteBpe:
    """Encodes one split match at a time in time linear to its length.

    An Aho-Corasick automaton finds all tokens that end at each byte.  A row of tokens
    is the one that merging by rank would give exactly when each pair of neighbours is
    compatible, which means that merging the bytes of the two gives the two again.  So
    every prefix of a match has one last token: the longest that fits the last token
    before it.  Following these last tokens back from the end yields the encoding.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()} | {START: b""}
        self.find = regex.compile(pattern).findall
        self.pairs: dict[int, bool] = {}
        self.led: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    def merged(self, data: bytes) -> list[int]:
        """Merge neighbours by lowest rank until none can merge; only for the few bytes of two tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens gives these two; for START, whether merging gives the one token."""
        pair = left << 32 | right
        fits = self.pairs.get(pair)
        if fits is None:
            if len(self.pairs) >= MEMORY_PAIRS:
                self.pairs.clear()
            both = [right] if left == START else [left, right]
            fits = self.pairs[pair] = self.merged(self.tokens[left] + self.tokens[right]) == both
        return fits

    def encode_match(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        last: list[int | None] = [START] + [None] * len(data)  # the last token of each prefix
        for at, (length, token) in self.automaton.iter(data.decode("latin-1")):  # at each byte, longest tokens first
            if last[at + 1] is None:
                before = last[at + 1 - length]
                if before is not None and self.compatible(before, token):
                    last[at + 1] = token
        ids, end = [], len(data)
        while end:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def encode_part(self, text: str) -> bytes:
        ids = array("I")
        for match in self.find(text):
            ids.extend(self.encode_match(match.encode("utf-8")))
        return little_endian(ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        out = []
        for stretch in stretches(text):
            first, rest = pieces(stretch)
            out.append(self.encode_part(first))
            for piece in rest:
                ids = self.led.get(piece)
                if ids is None:
                    ids = self.encode_part(" " + piece)
                    if len(piece) <= MEMORY_PIECE_CHARS:
                        if len(self.led) >= MEMORY_PIECES:
                            self.led.clear()
                        self.led[piece] = ids
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        numbers = array("I")
        numbers.frombytes(ids)
        return b"".join(map(self.tokens.__getitem__, little_endian_numbers(numbers)))


def little_endian_numbers(ids: array) -> array:
    """Swap the bytes of the numbers on machines that keep the high byte first."""
    if sys.byteorder == "big":
        ids.byteswap()
    return ids


def little_endian(ids: array) -> bytes:
    return little_endian_numbers(ids).tobytes()


# One coder per rank table and Python worker; workers serve many tasks.
_CODERS: dict[str, ByteBpe] = {}


def _coder(version: str, data: bytes) -> ByteBpe:
    if version not in _CODERS:
        _CODERS[version] = ByteBpe(read_ranks(data))
    return _CODERS[version]


def _shared_coder(docs: DataFrame, ranks_path: str) -> Callable[[], ByteBpe]:
    """A function that gives tasks their worker's coder for a rank file read once, here."""
    ship_package(docs.sparkSession)
    data = Path(ranks_path).read_bytes()
    version, shared = hashlib.sha256(data).hexdigest(), docs.sparkSession.sparkContext.broadcast(data)
    return lambda: _coder(version, shared.value)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Encode every whole text, each match of the split pattern separately, without special tokens.

    Returns ``row`` (the input row), ``tokens``, the ids packed as little-endian unsigned
    32-bit integers, the form in which training reads token files, and ``decoded``, the
    bytes that these ids decode to, made in the same pass.  Null and empty texts have no
    tokens and no bytes.  An empty table gives an empty result.
    """
    coder_of_worker = _shared_coder(docs, ranks_path)

    @F.pandas_udf("tokens binary, decoded binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = coder_of_worker()
        for texts in batches:
            tokens = [coder.encode(text) for text in texts]
            yield pd.DataFrame({"tokens": tokens, "decoded": [coder.decode(ids) for ids in tokens]}, dtype=object)

    coded = carried(docs, coded=code(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))
    return coded.select("row", "coded.tokens", "coded.decoded")


def decode_tokens(docs: DataFrame, ranks_path: str, tokens_col: str = "tokens") -> DataFrame:
    """The bytes that stored, packed token ids stand for: ``row`` and ``decoded`` (null and empty ids: no bytes)."""
    coder_of_worker = _shared_coder(docs, ranks_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = coder_of_worker()
        for ids in batches:
            yield pd.Series([coder.decode(bytes(one)) for one in ids], dtype=object)

    return carried(docs, decoded=decode(F.coalesce(F.col(f"`{tokens_col}`"), F.lit(b""))))
