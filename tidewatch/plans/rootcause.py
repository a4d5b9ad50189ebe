"""Root-cause jobs: degraded segments, feature contributors and the nested
report per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import features as FE
from tidewatch.operators import rootcause as R
from tidewatch.plans import catalog as C
from tidewatch.plans import drift as PD
from tidewatch.plans import evaluation as PE
from tidewatch.plans import predictions as P
from tidewatch.sources.tables import read_table

SEGMENTS = ["region", "device_type", "merchant_category", "amount_band"]


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve model features of every logged request, one row per id."""
    raw = read_table(spark, root, "predictions").dropDuplicates(["id"])
    return FE.align_features(raw, "input_features", C.FEATURES, C.CATEGORICAL,
                             aliases={"transaction_amount": "amount"}, key="id")


def segment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled predictions with their side and segment values."""
    lab = PE.sided(P.labelled(spark, root))
    feats = request_features(spark, root).select(
        F.col("id").alias("prediction_row_id"), "region", "device_type", "merchant_category",
        FE.value_bands("transaction_amount").alias("amount_band"))
    return lab.join(feats, "prediction_row_id", "left")


def segment_degradation(spark: SparkSession, root: str) -> DataFrame:
    """The ten segment values whose F1 dropped most after drift."""
    out = R.segment_degradation(segment_rows(spark, root), SEGMENTS)
    return out.select("field", "value", "rows", "f1", "baseline_f1", "drop", "error_rate")


def contributors_of(ref: DataFrame, cur: DataFrame, k: int = 8) -> DataFrame:
    """Top contributors: feature drift score, standard-deviation change as
    impact for numeric features, default importance."""
    fd = PD.feature_drift_of(ref, cur, C.NON_FEATURES).select("feature", F.col("score").alias("drift"))
    num = [c for c in C.NUMERIC if c in ref.columns]
    from tidewatch.operators.drift import numeric_long
    impact = PD.moment_shift_of(numeric_long(ref, num), numeric_long(cur, num), ["feature"]).select(
        "feature", F.col("std_change").alias("impact"))
    return R.contributors(fd, impact, k=k)


def root_cause_contributors(spark: SparkSession, root: str) -> DataFrame:
    """The eight features that contribute most to the drift."""
    ref, cur = PD.sides(spark, root)
    return contributors_of(ref, cur)


def root_cause_report(spark: SparkSession, root: str) -> DataFrame:
    """Performance change, contributors and worst segments per version."""
    lab = P.labelled(spark, root)
    v = ["model_version_id"]
    perf = (PE.performance_change_of(lab, v)
            .groupBy(*v).agg(F.array_sort(F.collect_list(
                F.struct("metric", "reference", "current", "change"))).alias("performance")))
    ref, cur = PD.sides(spark, root)
    contrib = contributors_of(ref, cur).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col("feature"), F.col("share")))).alias("_c"))
    contrib = contrib.select(F.transform("_c", lambda s: F.struct(
        s["feature"].alias("feature"), s["share"].alias("share"), s["rank"].alias("rank"))).alias("contributors"))
    seg = R.segment_degradation(segment_rows(spark, root), SEGMENTS, by=v)
    seg = seg.groupBy(*v).agg(F.array_sort(F.collect_list(F.struct(
        "pos", "field", "value", "f1", "drop", "error_rate"))).alias("_s"))
    seg = seg.select(*v, F.transform("_s", lambda s: F.struct(
        s["field"].alias("field"), s["value"].alias("value"), s["f1"].alias("f1"),
        s["drop"].alias("drop"), s["error_rate"].alias("error_rate"))).alias("segments"))
    versions = lab.select(*v).distinct().withColumn("_k", F.lit(1))
    contrib = F.broadcast(contrib.withColumn("_k", F.lit(1)))  # one row
    return (versions.join(perf, v, "left").join(contrib, "_k").join(seg, v, "left")
            .select(*v, "performance", "contributors",
                    F.coalesce("segments", F.array().cast(seg.schema["segments"].dataType)).alias("segments")))
