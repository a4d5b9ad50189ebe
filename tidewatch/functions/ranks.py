"""Distributed running sums over ordered values.

Empirical CDFs (KS, Wasserstein), exact order statistics (PSI edges), rank
metrics (ROC-AUC, average precision) and exact ranks (stratified split) all
need a running sum over the values of a group in sorted order.  A window
``partitionBy(group).orderBy(value)`` would send a whole group -- a whole
feature column -- to one task.  Instead:

1. the input is already reduced to one row per distinct ``(group, value)``;
2. approximate quantiles of the values split each group into ordered
   buckets; the boundaries are frozen in the checkpoint folder so that every
   use sees the same buckets;
3. each bucket is totalled, and running offsets are taken over the small
   table of bucket totals;
4. the running sum inside each ``(group, bucket)`` plus its offset gives the
   exact running sum.

The number of buckets follows the data: one cheap aggregate finds the
largest group, and each bucket gets at most ``rows_per_bucket`` rows (up to
``max_buckets`` buckets).  Groups that fit one bucket skip the quantile step
and take a plain window per group, which is then bounded by that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import freeze

MAX_BROADCAST_GROUPS = 200_000
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def bucket_count(df: DataFrame, by: list[str], rows_per_bucket: int = ROWS_PER_BUCKET,
                 max_buckets: int = MAX_BUCKETS) -> int:
    """Buckets needed so that no bucket of the largest group exceeds
    ``rows_per_bucket`` rows."""
    largest = df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    return int(max(1, min(max_buckets, -(-largest // rows_per_bucket))))


def running_sums(df: DataFrame, by: list[str], value: str, weights: list[str],
                 tiebreak: list[str] | None = None, buckets: int | None = None,
                 with_next: bool = False) -> DataFrame:
    """Add ``cum_<w>``, the running sum of each weight column in ascending
    ``(value, *tiebreak)`` order within ``by`` (current row included).

    ``df`` should hold one row per ``(by, value, *tiebreak)``.  With
    ``with_next`` a column ``next_value`` holds the following row's value
    (NULL on the last row of the group).  ``value`` must be numeric.
    """
    tiebreak = list(tiebreak or [])
    spark = df.sparkSession
    if not by:
        return running_sums(df.withColumn("_g", F.lit(0)), ["_g"], value, weights,
                            tiebreak, buckets, with_next).drop("_g")
    buckets = buckets or bucket_count(df, by)
    order = [F.col(value)] + [F.col(c) for c in tiebreak]

    if buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        bounds = (df.groupBy(*by)
                  .agg(F.percentile_approx(F.col(value).cast("double"), fractions, 10000)
                       .alias("_bounds")))
        bounds = freeze(bounds)
        n_groups = bounds.count()
        if n_groups <= MAX_BROADCAST_GROUPS:
            bounds = F.broadcast(bounds)
        joined = df.join(bounds, by, "left")
        vb = F.col(value).cast("double")
        with_bucket = joined.withColumn(
            "_bucket",
            F.coalesce(F.size(F.filter("_bounds", lambda b: b <= vb)), F.lit(0))
        ).drop("_bounds")
    else:
        n_groups = None
        with_bucket = df.withColumn("_bucket", F.lit(0))

    inner = Window.partitionBy(*by, "_bucket").orderBy(*order)
    inner_run = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = with_bucket
    for w in weights:
        out = out.withColumn(f"_in_{w}", F.sum(w).over(inner_run))
    if with_next:
        out = out.withColumn("_next_in", F.lead(value).over(inner))
    if buckets <= 1:
        # every group fits one bucket: the window alone is exact
        for w in weights:
            out = out.withColumnRenamed(f"_in_{w}", f"cum_{w}")
        if with_next:
            out = out.withColumnRenamed("_next_in", "next_value")
        return out.drop("_bucket")

    aggs = [F.sum(w).alias(f"_tot_{w}") for w in weights]
    if with_next:
        aggs.append(F.min(value).alias("_first"))
    totals = with_bucket.groupBy(*by, "_bucket").agg(*aggs)
    across = Window.partitionBy(*by).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offs = totals
    for w in weights:
        offs = offs.withColumn(f"_off_{w}", F.coalesce(F.sum(f"_tot_{w}").over(before), F.lit(0)))
    if with_next:
        offs = offs.withColumn("_next_first", F.lead("_first").over(across))
    offs = offs.select(*by, "_bucket", *[f"_off_{w}" for w in weights],
                       *(["_next_first"] if with_next else []))
    # at most one row per (group, bucket): a proven bound from the frozen boundaries
    if n_groups is not None and n_groups * buckets <= MAX_BROADCAST_GROUPS:
        offs = F.broadcast(offs)

    out = out.join(offs, [*by, "_bucket"], "left")
    for w in weights:
        out = out.withColumn(f"cum_{w}", F.col(f"_off_{w}") + F.col(f"_in_{w}"))
    if with_next:
        out = out.withColumn("next_value", F.coalesce("_next_in", "_next_first"))
    drop = ["_bucket", "_next_in", "_next_first"] + [f"_in_{w}" for w in weights] + \
           [f"_off_{w}" for w in weights]
    return out.drop(*drop)
