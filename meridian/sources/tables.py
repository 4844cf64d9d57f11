"""Reading the input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder of part files).  Reads are lazy; Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from meridian.sources.paths import exists

INPUT_TABLES = ("web_export", "event_facts", "item_facts", "published_sessions", "published_products",
                "channel_rules", "metric_catalog")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# In a folder of releases, names the one in use.
CURRENT_FILE = "current-release.json"


def release_in_use(spark: SparkSession, data_dir: str) -> str:
    """The release that a folder of releases has in use; any other folder as it is.

    A job asks once and then stays with the answer, so a new release never mixes with it.
    """
    current = os.path.join(data_dir, CURRENT_FILE)
    if not exists(spark, current):
        return data_dir
    return json.loads(spark.read.text(current, wholetext=True).first()[0])["release"]


_SCHEMAS: dict = {}


def _signature(path: str):
    """Identity of a single-file table for reuse: path, size and modification time.

    Folders (part files, partitions) get none: rewriting a partition below a
    folder does not change the folder's own modification time.
    """
    if "://" in path or not os.path.isfile(path):
        return None
    st = os.stat(path)
    return (os.path.abspath(path), st.st_size, st.st_mtime_ns)


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one table; the schema inferred from its Parquet footers is reused while the files are unchanged.

    Only the schema is remembered (schema inference costs a footer read per
    call); every call still returns a fresh, lazy DataFrame.
    """
    path = table_path(data_dir, name)
    if schema is None:
        sig = _signature(path)
        key = (id(spark), sig)
        if sig is not None and key in _SCHEMAS:
            schema = _SCHEMAS[key]
        else:
            df = spark.read.parquet(path)
            if sig is not None:
                _SCHEMAS[key] = df.schema
            return df
    return spark.read.schema(schema).parquet(path)


def require_tables(spark: SparkSession, data_dir: str, names) -> None:
    """Stop before any work when an input is missing."""
    missing = [n for n in names if not exists(spark, table_path(data_dir, n))]
    if missing:
        raise FileNotFoundError(f"missing input tables in {data_dir}: {', '.join(missing)}")


class Tables:
    """Lazy accessors for the tables of one data folder, or of the release in use in a folder of releases."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = release_in_use(spark, data_dir)

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def signature(self, name: str):
        """Path, size and modification time of a stored table (None for remote paths)."""
        return _signature(table_path(self.data_dir, name))

    @property
    def sessions(self) -> DataFrame:
        return self("published_sessions")

    @property
    def products(self) -> DataFrame:
        return self("published_products")

    @property
    def events(self) -> DataFrame:
        return self("event_facts")

    @property
    def items(self) -> DataFrame:
        return self("item_facts")
