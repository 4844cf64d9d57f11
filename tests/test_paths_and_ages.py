"""Stored files by any form of path and of any age, and shards that do not match."""

import os
import shutil
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meridian.operators import extras
from meridian.functions.windows import window_for
from meridian.plans import files
from meridian.plans.context import Job
from meridian.streaming import ingest, upsert


def _bag(df):
    return sorted(map(str, df.collect()))


def _land(source, folder, name, age_days=0):
    path = os.path.join(folder, name)
    shutil.copy(source, path)
    os.chmod(path, 0o644)
    then = time.time() - age_days * 86400
    os.utime(path, (then, then))


def test_streams_read_files_much_older_than_the_newest(spark, sf01):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(os.path.join(sf01, "web_export.parquet"), landing, "a.parquet")
    run = lambda: ingest.ingest_export_shards(spark, landing, f"{out}/events", f"{out}/ckpt")
    once = run().count()
    _land(os.path.join(sf01, "web_export.parquet"), landing, "b.parquet", age_days=20)
    assert run().count() == 2 * once

    landing = tempfile.mkdtemp()
    events = os.path.join(sf01, "event_facts.parquet")
    run = lambda: upsert.upsert_daily_mart(spark, landing, f"{out}/daily", f"{out}/state", f"{out}/daily-ckpt")
    _land(events, landing, "a.parquet")
    run()
    _land(events, landing, "b.parquet", age_days=20)
    assert run().agg(F.sum("events")).first()[0] == 2 * spark.read.parquet(events).count()


def test_a_stream_out_of_time_raises(spark, sf01):
    out = tempfile.mkdtemp()
    with pytest.raises(TimeoutError):
        ingest.ingest_export_shards(spark, os.path.join(sf01, "web_export.parquet"), f"{out}/e", f"{out}/c", timeout_s=0.001)


def test_concentration_without_values_is_null(spark, sf01):
    job = Job(spark, sf01)
    nobody = job.t.sessions.withColumn("user_id", F.lit(None).cast("double"))
    rows = {r["source"]: r["hhi"] for r in extras.hhi(nobody, job.t.products, window_for(job.bounds, "30")).collect()}
    assert rows["channel"] is None and rows["product_type"] > 0
