"""Jobs over the prediction log and the label feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import labels as L
from tidewatch.plans import catalog as C
from tidewatch.session import freeze, output_path
from tidewatch.sources.sinks import append_new_rows
from tidewatch.sources.tables import read_table


def clean_log(spark: SparkSession, root: str) -> DataFrame:
    return L.clean_predictions(read_table(spark, root, "predictions"),
                               read_table(spark, root, "model_versions"))


def live_log(spark: SparkSession, root: str) -> DataFrame:
    live = L.live_predictions(read_table(spark, root, "predictions"), C.LIVE_ROUTES)
    return L.clean_predictions(live, read_table(spark, root, "model_versions"))


def joined_labels(spark: SparkSession, root: str) -> DataFrame:
    return L.join_labels(live_log(spark, root), read_table(spark, root, "label_feedback"))


def latest(spark: SparkSession, root: str) -> DataFrame:
    return L.latest_labels(live_log(spark, root), joined_labels(spark, root))


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Live predictions with their latest label and a decision.

    Stored once in the checkpoint folder: a narrow table (ids, version,
    time, probability, decision, label) that metric jobs read several times
    over, instead of re-running the log clean-up and the label join for
    every metric."""
    return freeze(L.labelled_predictions(latest(spark, root)))


SERVED_COLUMNS = ["id", "prediction_id", "model_version_id", "model_name", "route", "p", "prediction",
                  "latency_ms", "created_at"]


def served_log(spark: SparkSession, root: str) -> DataFrame:
    """The clean prediction log without its payloads, stored once for jobs
    that read it several times (rollout gates and stages)."""
    return freeze(clean_log(spark, root).select(*SERVED_COLUMNS))


def prediction_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the raw prediction log into the clean prediction table.

    Rows are de-duplicated by id and appended to Parquet partitioned by day
    and model version; ids already stored are skipped, so a rerun on the
    same input adds nothing.  Returns the stored table."""
    clean = L.compact_predictions(read_table(spark, root, "predictions"),
                                  read_table(spark, root, "model_versions"))
    path = output_path(spark, root, "tables", "predictions_clean")
    return append_new_rows(clean, path, key=["id"], partition_by=["day", "model_version_id"])


def join_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every late label attached to its live prediction, with error and flag."""
    return joined_labels(spark, root).select(*L.JOIN_COLUMNS)


def orphan_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels that match no live prediction."""
    return L.orphan_labels(live_log(spark, root), read_table(spark, root, "label_feedback"))


def latest_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each live prediction with its most recent label."""
    return latest(spark, root)
