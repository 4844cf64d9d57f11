"""Jobs: streaming ingestion and incremental marts over a data folder.

Without explicit locations each run writes to a new folder inside the shared
checkpoint folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meridian.sources.tables import table_path
from meridian.streaming import ingest, upsert
from meridian.streaming.common import job_folder


def ingest_export_shards(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw export as a stream of shards into the flat event table, exactly once."""
    base = out_dir or job_folder(spark, "ingest-export")
    return ingest.ingest_export_shards(spark, table_path(data_dir, "web_export"), os.path.join(base, "events"),
                                       os.path.join(base, "_checkpoint"))


def upsert_daily_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the daily growth table current from the event fact read as a stream."""
    base = out_dir or job_folder(spark, "daily-mart")
    return upsert.upsert_daily_mart(spark, table_path(data_dir, "event_facts"), os.path.join(base, "daily"),
                                    os.path.join(base, "_state"), os.path.join(base, "_checkpoint"))


def stream_session_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the session mart from the event and item facts read as streams."""
    base = out_dir or job_folder(spark, "session-mart")
    return upsert.stream_session_mart(spark, table_path(data_dir, "event_facts"), table_path(data_dir, "item_facts"),
                                      os.path.join(base, "sessions"), os.path.join(base, "_state"),
                                      os.path.join(base, "_checkpoint"))
