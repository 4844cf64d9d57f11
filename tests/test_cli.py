"""The command-line runner lists the jobs and writes a job's result with Spark."""

import os
import tempfile

import pytest

from meridian.__main__ import jobs, main


def test_run_writes_result(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="meridian-cli-"), "bd")
    assert main(["breakdown_segments", sf01, "--master", "local[2]", "--param", "path=channel:organic",
                 "--out", out, "--format", "json"]) == 0
    rows = spark.read.json(out).collect()
    assert rows and {"name", "value", "previous"} <= set(rows[0].asDict())


# The marts of the test tables are complete but repeat their grain.
@pytest.mark.parametrize("job, status", [("gate_rollup", 1)])
def test_a_blocked_publication_ends_with_status_1(spark, sf01, job, status):
    assert main([job, sf01, "--master", "local[2]"]) == status
