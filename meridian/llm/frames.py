"""Helpers shared by the corpus operators.

Operators carry each input row along as one struct column, ``row``, so that extra
columns of the input can never clash with the columns an operator adds.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import checkpoint_dir

# The ASCII white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def carried(docs: DataFrame, **columns: Column) -> DataFrame:
    """Every input row as the struct ``row``, beside the given working columns."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[value.alias(name) for name, value in columns.items()])


def rows_with(docs: DataFrame, result: DataFrame, **replaced: Column) -> DataFrame:
    """The input's own columns back from ``row``, some of them replaced."""
    return result.select(*[(replaced[c] if c in replaced else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables inside the shared folder of the cluster."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def two_hashes(value: Column) -> list[Column]:
    """128 bits of hash as two long columns, so that equal hashes mean equal values at any corpus size."""
    return [F.xxhash64(value), F.xxhash64(F.lit(1), value)]


def settled(df: DataFrame) -> DataFrame:
    """The frame computed once and kept in the shared folder, where it outlives lost executors."""
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


PACKAGE = Path(__file__).resolve().parent.parent


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, so that they find it wherever the job was started from."""
    name = f"{PACKAGE.name}-workers"
    if f"{name}.zip" not in spark.sparkContext._python_includes:
        archive = Path(tempfile.mkdtemp(prefix=name)) / name
        spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", PACKAGE.parent, PACKAGE.name))
