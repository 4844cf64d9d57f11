"""Levelled state of incremental marts: few runs to read, and nothing lost or doubled by a stop."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meridian.streaming.runs import Runs

DAYS = [dt.date(2025, 3, day) for day in (1, 2, 3)]


def summed(rows):
    return rows.groupBy("event_date", "key").agg(F.sum("n").alias("n"))


@pytest.fixture
def runs(spark):
    return Runs(spark, tempfile.mkdtemp(prefix="runs-"), "event_date", summed, fanout=2)


def batch(spark, i):
    """Made-up contributions: each batch adds 1 to one key of two days."""
    return spark.createDataFrame([(DAYS[i % 3], "a", 1), (DAYS[0], f"k{i}", 1)] if i != 4 else [], "event_date date, key string, n long")


def totals(runs, batches, spark):
    rows = summed(runs.rows_of(DAYS, batches, batch(spark, 0).schema)).collect()
    return {(r["event_date"], r["key"]): r["n"] for r in rows}


def expected(batches):
    out = {}
    for i in range(batches):
        for key in ((DAYS[i % 3], "a"), (DAYS[0], f"k{i}")) if i != 4 else ():
            out[key] = out.get(key, 0) + 1
    return out


def test_runs_read_grow_with_the_logarithm_of_batches(spark, runs):
    for i in range(11):
        assert runs.add(i, batch(spark, i)) == sorted({DAYS[0], DAYS[i % 3]} if i != 4 else set())
        assert len(runs.cover(i + 1)) == (i + 1).bit_count()
        assert totals(runs, i + 1, spark) == expected(i + 1)
    files = [f for run in runs.cover(11) for f in os.listdir(os.path.join(runs.folder(*run), f"event_date={DAYS[0]}")) if f.endswith(".parquet")]
    assert runs.cover(11) == [(3, 0), (1, 8), (0, 10)] and len(files) == 3
    assert len(runs.replaced(11)) == 10 + 4 + 2  # single batches, pairs and fours inside larger runs


def test_a_stop_during_a_merge_loses_and_doubles_nothing(spark, runs):
    def stopped(rows):
        raise RuntimeError("stopped for the test")

    for i in range(3):
        runs.add(i, batch(spark, i))
    runs.merged = stopped
    with pytest.raises(RuntimeError):
        runs.add(3, batch(spark, 3))
    assert runs.cover(4) == [(1, 0), (0, 2), (0, 3)] and totals(runs, 4, spark) == expected(4)
    # A merge that was cut off in the middle has files but no mark of completion.
    batch(spark, 9).write.partitionBy("event_date").parquet(runs.folder(1, 2))
    os.remove(os.path.join(runs.folder(1, 2), "_SUCCESS"))
    assert totals(runs, 4, spark) == expected(4)
    runs.merged = summed
    runs.add(3, batch(spark, 3))
    assert runs.cover(4) == [(2, 0)] and totals(runs, 4, spark) == expected(4)
    runs.add(3, batch(spark, 3))
    assert totals(runs, 4, spark) == expected(4)
