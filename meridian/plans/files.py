"""Jobs: stored schemas and file fingerprints of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources import sinks
from meridian.sources.digests import file_digests
from meridian.sources.paths import declared_nullability
from meridian.sources.tables import INPUT_TABLES, read_table, table_path


def inspect_schema(spark: SparkSession, data_dir: str, tables=INPUT_TABLES) -> DataFrame:
    """Top-level columns of each table: 1-based position, Spark SQL type name and declared nullability.

    Only Parquet footers are read (schema resolution), never the rows.
    """
    rows = []
    for t in tables:
        table = read_table(spark, data_dir, t)
        # Spark reads every stored column as nullable, so the declaration is taken from the first file's footer.
        first = next(iter(table.inputFiles()), None)
        declared = declared_nullability(spark, first) if first else {}
        for i, f in enumerate(table.schema.fields, start=1):
            rows.append((t, i, f.name, f.dataType.simpleString(), declared.get(f.name, f.nullable)))
    return spark.createDataFrame(rows, "table string, position int, name string, type string, nullable boolean")


def fingerprints(spark: SparkSession, data_dir: str, tables=INPUT_TABLES) -> DataFrame:
    """Byte size and SHA-256 of every stored file of the tables, hashed on the executors.

    Files are hashed in parallel; paths keep the form they were given in (a plain path stays plain).
    """
    frames = []
    for t in tables:
        given = table_path(data_dir, t)
        path = F.col("path")
        if "://" not in given and not given.startswith("file:"):
            path = F.regexp_replace(path, r"^file:(//)?", "")
        frames.append(file_digests(spark, given).select(F.lit(t).alias("table"), path.alias("path"), "bytes", "sha256"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def input_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every input file by byte size and SHA-256."""
    return fingerprints(spark, data_dir)


def record_fingerprints(spark: SparkSession, data_dir: str, tables, out_path: str) -> DataFrame:
    """Write the fingerprints of the given tables' files as one JSON-lines document (written by Spark)."""
    rows = fingerprints(spark, data_dir, tables)
    sinks.write_json_lines(rows, out_path)
    return spark.read.json(out_path)
