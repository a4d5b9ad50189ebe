"""Running totals over time for groups of any size.

A window over a whole account or model version would send all of its rows to
one task.  Here every group is cut into short spans of time: a window runs
inside each span, and the totals of earlier spans, one row each, are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, by: list[str], at: str, weights: list[str], span_seconds: int = 3600) -> DataFrame:
    """Add ``before_<w>``: the sum of each weight column over the rows of the
    same group whose instant ``at`` is strictly smaller, 0 where there are none.

    Rows of one instant don't see each other.  Null weights count as 0; rows with
    a null group or instant are left out.  Integer and decimal weights give exact
    sums."""
    cut = (rows.where(F.col(at).isNotNull())
           .withColumns({"_at": F.unix_micros(at), "_span": F.floor(F.unix_micros(at) / (span_seconds * 1_000_000))}))
    earlier = Window.partitionBy(*by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = cut.groupBy(*by, "_span").agg(*[F.sum(w).alias(f"_{w}") for w in weights])
    spans = spans.select(*by, "_span", *[F.sum(f"_{w}").over(earlier).alias(f"_{w}") for w in weights])
    inside = Window.partitionBy(*by, "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    known = [(F.coalesce(F.sum(w).over(inside), F.lit(0)) + F.coalesce(f"_{w}", F.lit(0))).alias(f"before_{w}") for w in weights]
    return cut.join(spans, [*by, "_span"]).select(*rows.columns, *known)
