"""Evaluation jobs: metrics of every model version on its labelled
predictions, rankings, daily curves and score bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import ts_lit, utc_day
from tidewatch.operators import evaluation as E
from tidewatch.operators import labels as L
from tidewatch.plans import catalog as C
from tidewatch.plans import predictions as P
from tidewatch.sources.tables import read_table

V = ["model_version_id"]


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates per model version."""
    return E.classification_metrics(P.labelled(spark, root), V)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC-AUC per model version."""
    return E.roc_auc(P.labelled(spark, root), V)


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision per model version."""
    return E.average_precision(P.labelled(spark, root), V)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Model versions ranked by average precision."""
    lab = P.labelled(spark, root)
    return E.leaderboard(E.average_precision(lab, V, places=4), E.roc_auc(lab, V, places=4),
                         E.classification_metrics(lab, V), read_table(spark, root, "model_versions"))


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of every version side by side, best marked."""
    lab = P.labelled(spark, root)
    return E.compare_runs(E.classification_metrics(lab, V), E.roc_auc(lab, V, places=4),
                          E.average_precision(lab, V, places=4))


def performance_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Daily precision, recall, F1 and average precision per version."""
    lab = P.labelled(spark, root).withColumn("day", utc_day("created_at"))
    g = V + ["day"]
    m = E.classification_metrics(lab, g)
    rows = E.confusion(lab, g).select(*g, "rows")
    ap = E.average_precision(lab, g, places=4).select(*g, "average_precision")
    return (m.join(rows, g).join(ap, g, "left")
            .select(*g, "rows", "precision", "recall", "f1", "average_precision"))


WAITS = [1, 7, 14, 28, 56]


def label_maturity(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each version's weekly traffic as known after 1 to 56 days of
    waiting for labels, so that early figures aren't taken for final ones."""
    labels = read_table(spark, root, "label_feedback")
    last = labels.agg(F.max(F.unix_micros("received_at"))).first()[0]
    return L.label_maturity(P.live_log(spark, root), P.joined_labels(spark, root), last, WAITS)


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per fraud-probability band and version."""
    return E.score_histogram(P.clean_log(spark, root), V)


def sided(lab: DataFrame, cut: str = C.DRIFT_START) -> DataFrame:
    return lab.withColumn("side", F.when(F.col("created_at") < ts_lit(cut), "reference").otherwise("current"))


PERFORMANCE_METRICS = ["f1", "precision", "recall", "accuracy", "roc_auc"]


def performance_change_of(lab: DataFrame, by: list[str]) -> DataFrame:
    """Per group and metric: reference and current value, change."""
    s = sided(lab)
    g = by + ["side"]
    m = E.classification_metrics(s, g).join(E.roc_auc(s, g, places=4).select(*g, "roc_auc"),
                                            g, "left")
    long = m.select(*g, *PERFORMANCE_METRICS).unpivot(g, PERFORMANCE_METRICS, "metric", "value")
    wide = long.groupBy(*by, "metric").agg(
        F.max(F.when(F.col("side") == "reference", F.col("value"))).alias("reference"),
        F.max(F.when(F.col("side") == "current", F.col("value"))).alias("current"))
    return wide.select(*by, "metric", "reference", "current",
                       F.round(F.col("current") - F.col("reference"), 4).alias("change"))


def performance_change(spark: SparkSession, root: str) -> DataFrame:
    """Metrics before and after the drift date per version."""
    return performance_change_of(P.labelled(spark, root), V)
