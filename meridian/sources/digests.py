"""SHA-256 of stored files of any size."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark holds a file of the binaryFile source in one row, which ends at 2 GB.
WHOLE_FILE_BYTES = 1 << 30


def file_digests(spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Path, bytes and SHA-256 of every file below ``path``; files above ``whole_file_bytes`` are read as a stream."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    small = files.where(F.col("length") <= whole_file_bytes).select("path", F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256"))
    large = files.where(F.col("length") > whole_file_bytes).select("path", F.col("length").alias("bytes"))
    paths = [r["path"] for r in large.collect()]
    return small.unionByName(streamed_digests(spark, paths, large)) if paths else small


def streamed_digests(spark: SparkSession, paths: list[str], sizes: DataFrame) -> DataFrame:
    """SHA-256 of files too large for one row.

    The files are read in parallel as pieces that end with a line feed, and one task for each
    file hashes its pieces in order.  It never holds more than a batch of them.
    """
    # Spark passes over a byte order mark at the start of a file, and does not tell whether the last piece had its line
    # feed.  What is missing from the length tells both in the end.
    def hashed(batches: Iterator) -> Iterator:
        import hashlib

        import pandas as pd
        mark = b"\xef\xbb\xbf"
        path, digests, size, read = None, [], 0, 0

        def result() -> pd.DataFrame:
            missing = size - read
            digest = digests[missing >= len(mark)]
            if missing % len(mark):
                digest.update(b"\n")
            return pd.DataFrame([(path, size, digest.hexdigest())], columns=["path", "bytes", "sha256"])

        for batch in batches:
            for of, length, piece in zip(batch["path"], batch["bytes"], batch["piece"]):
                if of != path:
                    if path is not None:
                        yield result()
                    path, size, read = of, length, len(piece)
                    digests = [hashlib.sha256(piece), hashlib.sha256(mark + piece)]
                else:
                    read += 1 + len(piece)
                    for digest in digests:
                        digest.update(b"\n" + piece)
        if path is not None:
            yield result()

    # Names may hold characters that a path pattern would take for its own.
    pieces = [spark.read.option("lineSep", "\n").text(re.sub(r"([\\\[\]{}*?])", r"\\\1", path)).select(
        F.lit(path).alias("path"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("piece")) for path in paths]
    lines = pieces[0]
    for more in pieces[1:]:
        lines = lines.unionByName(more)
    dealt = lines.join(F.broadcast(sizes), "path").repartition("path").sortWithinPartitions("path", "block", "place")
    return dealt.select("path", "bytes", "piece").mapInPandas(hashed, "path string, bytes long, sha256 string")
