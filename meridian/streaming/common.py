"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import glob
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import checkpoint_dir

MONTH = "event_month"
# A century: no file is too old to be read.
MAX_FILE_AGE = "36500d"


def stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, one file as a one-file glob."""
    if "://" in path or not os.path.isfile(path):
        return path
    folder, name = os.path.split(path)
    return os.path.join(folder, "[" + glob.escape(name[0]) + "]" + glob.escape(name[1:]))


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream, oldest first and whatever their age.

    Without an age limit of its own, Spark would pass over files that are a week older
    than the newest one it knows, such as copied or backfilled shards.
    ``max_files_per_trigger`` bounds the files per micro-batch (None: all
    files available when the batch is planned).
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs inside the shared checkpoint folder of the cluster."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def month_of(c: str = "event_date"):
    return F.date_format(F.col(c), "yyyy-MM")


def run_until_caught_up(writer, timeout_s: float | None = None):
    """Start a query that processes everything available, then stops (restartable from its checkpoint).

    Raises when ``timeout_s`` ends before all files are processed: the table is then
    incomplete until a later call has caught up.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"the stream was not caught up after {timeout_s} seconds; call it again to go on")
    if query.exception() is not None:
        raise query.exception()
    return query


# Partition columns an incremental mart can be kept by: days (late rows touch few) or months (small marts).
DAY = "event_date"
GRANULARITIES = {"day": DAY, "month": MONTH}


def partition_column(granularity: str) -> str:
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {sorted(GRANULARITIES)}")
    return GRANULARITIES[granularity]


def with_partition(df: DataFrame, part: str) -> DataFrame:
    """Add the month column when months are the partition unit (days are ``event_date`` itself)."""
    return df.withColumn(MONTH, month_of()) if part == MONTH else df


def overwrite_partitions(df: DataFrame, path: str, part: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(part).parquet(path))
