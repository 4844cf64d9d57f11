"""State of an incremental mart, kept in runs that grow by levels.

Every batch writes its own contribution as a run of level 0.  When ``FANOUT`` runs of a
level are complete, they are merged into one run of the next level.  Readers take the
fewest complete runs that cover all batches, so a day is read from a number of runs that
grows with the logarithm of the batches.  Runs are never changed once complete: a stop
during a merge leaves an incomplete run that no reader uses, and a replayed batch
finds its merges done or does them again with the same result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.paths import exists
from meridian.streaming.common import with_partition

FANOUT = 4
# Spark's committer writes this file into a folder last.
COMPLETE = "_SUCCESS"


class Runs:
    """Contributions of batches 0, 1, 2 ... below one folder, partitioned by ``part``.

    ``merged`` turns the rows of several runs into fewer rows that count the same.  Merged
    runs take the place of their parts for all readers; the parts stay on disk, and
    ``replaced`` names them for whoever wants to delete them.
    """

    def __init__(self, spark: SparkSession, path: str, part: str, merged: Callable[[DataFrame], DataFrame], fanout: int = FANOUT):
        self.spark, self.path, self.part, self.merged, self.fanout = spark, path, part, merged, fanout

    def folder(self, level: int, first: int) -> str:
        return os.path.join(self.path, f"level={level}", f"from={first}")

    def complete(self, level: int, first: int) -> bool:
        return exists(self.spark, os.path.join(self.folder(level, first), COMPLETE))

    def cover(self, batches: int) -> list[tuple[int, int]]:
        """The fewest complete runs, as (level, first batch), that hold the given number of batches."""
        out, at = [], 0
        while at < batches:
            level = 0
            while (size := self.fanout ** (level + 1)) <= batches - at and at % size == 0:
                level += 1
            while level and not self.complete(level, at):
                level -= 1
            out.append((level, at))
            at += self.fanout ** level
        return out

    def read(self, runs: list[tuple[int, int]], schema) -> DataFrame:
        rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*[self.folder(*run) for run in runs])
        return rows.select(*schema.names)

    def _write(self, rows: DataFrame, level: int, first: int) -> None:
        """One file or a few for each partition value, however large or small it is."""
        (with_partition(rows, self.part).hint("rebalance", self.part).write.mode("overwrite").option("compression", "zstd")
         .partitionBy(self.part).parquet(self.folder(level, first)))

    def add(self, batch_id: int, rows: DataFrame) -> list:
        """Store a batch's contribution and do the merges that it completes; return the partition values it touched."""
        self._write(rows, 0, batch_id)
        schema = with_partition(rows, self.part).schema
        touched = self.read([(0, batch_id)], schema).select(self.part).distinct().collect()
        level = 1
        while (batch_id + 1) % (size := self.fanout ** level) == 0:
            first = batch_id + 1 - size
            if not self.complete(level, first):
                parts = [(level - 1, first + i * self.fanout ** (level - 1)) for i in range(self.fanout)]
                self._write(self.merged(self.read([run for start in parts for run in self._within(*start)], schema)), level, first)
            level += 1
        return sorted(row[0] for row in touched if row[0] is not None)

    def _within(self, level: int, first: int) -> Iterator[tuple[int, int]]:
        """A run, or the complete runs of lower levels in its place."""
        if level == 0 or self.complete(level, first):
            yield level, first
        else:
            for i in range(self.fanout):
                yield from self._within(level - 1, first + i * self.fanout ** (level - 1))

    def rows_of(self, values: list, batches: int, schema) -> DataFrame:
        """All contributions of the first ``batches`` batches to the given partition values."""
        return self.read(self.cover(batches), schema).where(F.col(self.part).isin(*values))

    def replaced(self, batches: int) -> list[str]:
        """Folders of complete runs that no reader needs any more."""
        used = set(self.cover(batches))
        levels = range(max((level for level, _ in used), default=0) + 1)
        return [self.folder(level, first) for level in levels for first in range(0, batches, self.fanout ** level)
                if (level, first) not in used and self.complete(level, first)]
