"""Readers for datasets: Parquet tables with declared schemas, plus CSV and
JSON feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewatch.sources import schemas
from tidewatch.sources.csv_files import read_csv


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``, with its
    declared schema when one is known."""
    schema = schema or schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    """Load a dataset in CSV (with header), JSON lines or Parquet.

    Without a schema, CSV types are inferred, which costs an extra pass;
    production feeds should pass one, which ``csv_files.read_csv`` then holds
    every field to."""
    if fmt == "csv" and schema is not None:
        return read_csv(spark, path, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.options(header=True, inferSchema=True).csv(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown format {fmt!r}")
