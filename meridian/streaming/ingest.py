"""Streaming ingestion of raw export shards into the flat event table.

Shards are read as a file stream in load order with the declared export
schema; each micro-batch is flattened (a projection) and appended by the
Parquet file sink into the event_date partition each row belongs to, so late
rows land in their own day.  The sink's commit log and the checkpoint make the
result exactly-once: a restart resumes after the last committed batch and never
writes a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.sources.export import EXPORT_SCHEMA, FLAT_COLUMNS, check_schema, flatten_export
from meridian.streaming.common import file_stream, run_until_caught_up


def ingest_export_shards(spark: SparkSession, source_path: str, out_dir: str, checkpoint_location: str,
                         max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Flatten every shard available under ``source_path`` into ``out_dir``; return the table."""
    check_schema(spark, source_path)
    flat = flatten_export(file_stream(spark, source_path, EXPORT_SCHEMA, max_files_per_trigger))
    writer = (flat.writeStream.format("parquet").outputMode("append").option("path", out_dir)
              .option("checkpointLocation", checkpoint_location).option("compression", "zstd")
              .partitionBy("event_date"))
    run_until_caught_up(writer, timeout_s)
    return spark.read.parquet(out_dir).select(*FLAT_COLUMNS)
