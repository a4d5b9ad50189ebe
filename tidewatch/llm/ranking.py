"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bounded_broadcast
from tidewatch.llm.storage import stored

ROWS_PER_BUCKET = 50_000


def numbered(df: DataFrame, group: list[str], order: list[Column], spread: Column, rows: int,
             name: str = "row") -> DataFrame:
    """``df`` with ``name``: 0, 1, 2... within each ``group``.

    A group is dealt into buckets by ``spread``, so that no task sorts more
    than about ``ROWS_PER_BUCKET`` rows of it; the buckets' counts, summed
    before the shuffle, give each bucket its first number.  ``order`` decides
    within a bucket and makes reruns agree.  ``rows`` is the size of ``df``."""
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (df.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .select(*[F.col(c).alias(f"_{c}_key") for c in [*group, "_bucket"]], "_first"))
    # a row for each bucket; the numbered rows, which may hold whole texts, are then shuffled once
    first = bounded_broadcast(stored(first, "buckets"), 1_000_000)
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    on = [F.col(c).eqNullSafe(F.col(f"_{c}_key")) for c in [*group, "_bucket"]]
    return (df.withColumn("_at", F.row_number().over(within) - 1).join(first, on)
            .select(*[c for c in df.columns if c != "_bucket"], (F.col("_at") + F.col("_first")).alias(name)))
