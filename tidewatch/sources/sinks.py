"""Append-only Parquet sinks.

Without a transactional table format, current state is a query over
append-only Parquet.  ``append_new_rows`` makes appends idempotent by key:
rows whose key is already stored are skipped, so a rerun after a failure or
on the same input adds nothing.  In a partitioned table only the partitions
that the new rows touch are searched for their keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark, path: str, fmt: str = "parquet") -> bool:
    """Whether ``path`` holds data; other read errors are raised."""
    try:
        spark.read.format(fmt).load(path).limit(0).collect()
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_stored(spark, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _touched(df: DataFrame, column: str) -> F.Column:
    """Condition for the values of ``column`` that occur in ``df``."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def append_new_rows(df: DataFrame, path: str, key: list[str],
                    partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in the table at
    ``path``; return the whole stored table.  NULL keys equal each other.
    The first partition column must have few distinct values (days, batch
    ids): those of the new rows are listed to limit the search."""
    spark = df.sparkSession
    partition_by = list(partition_by or [])
    new = df
    if table_exists(spark, path):
        on = list(dict.fromkeys(partition_by + key))
        stored = read_stored(spark, path, df)
        if partition_by:
            stored = stored.filter(_touched(df, partition_by[0]))
        stored = stored.select(*[F.col(c).alias(f"_stored_{c}") for c in on])
        new = df.join(stored, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in on]), "left_anti")
    w = new.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return read_stored(spark, path, df)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the whole content of ``path`` (a versioned folder)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return read_stored(df.sparkSession, path, df)
