"""DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import run_folder


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row result to every row of ``df``.

    ``one_row`` must be a global aggregate (an ``agg`` without grouping keys) or
    another result of exactly one row, so its size is bounded by construction.
    It is broadcast and every row of ``df`` meets that single row: the output
    has as many rows as ``df``.
    """
    return df.join(F.broadcast(one_row), how="inner")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame computed once into a new folder of the shared checkpoint folder, and read from there ever after."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
