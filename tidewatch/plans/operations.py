"""Jobs over the platform's operational tables: API log, serving reports,
alert rules, registry audit trail and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import oplogs as O
from tidewatch.operators.features import value_bands
from tidewatch.operators.incident_impact import incident_impact as impact
from tidewatch.plans import features as PF
from tidewatch.plans import incidents as I
from tidewatch.plans import predictions as P
from tidewatch.session import freeze
from tidewatch.sources.tables import read_table


def request_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Requests, rate and errors per five minutes, method and endpoint."""
    return O.request_metrics(read_table(spark, root, "api_requests"), 300)


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative latency buckets and interpolated p95 per endpoint."""
    return O.latency_histogram(read_table(spark, root, "api_requests"))


def evaluate_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts from enabled rules over the per-minute serving series."""
    return O.evaluate_alerts(read_table(spark, root, "deployment_metrics"),
                             read_table(spark, root, "alert_rules"))


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Status intervals of every model version."""
    h = O.version_history(read_table(spark, root, "audit_logs"), read_table(spark, root, "model_versions"))
    return h.select("model_version_id", "status", "valid_from", "valid_to")


def prediction_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Production version, run and dataset behind every prediction."""
    versions = read_table(spark, root, "model_versions")
    h = O.version_history(read_table(spark, root, "audit_logs"), versions)
    return O.prediction_lineage(read_table(spark, root, "predictions"), h, versions)


def incident_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Incidents with their ordered timeline and resolution time."""
    return I.incident_timelines(read_table(spark, root, "incidents"), read_table(spark, root, "incident_events"),
                                read_table(spark, root, "model_versions"))


def search_log(spark: SparkSession, root: str, text: str = "merchant", limit: int = 50,
               offset: int = 0) -> DataFrame:
    """One page of open incidents whose title contains ``text``."""
    out = I.search(read_table(spark, root, "incidents"), I.OPEN_STATUSES, text, limit=limit, offset=offset)
    return out.select("id", "title", "status", "opened_at", "rank")


def incident_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Incident totals and mean time to recovery."""
    return I.incident_kpis(read_table(spark, root, "incidents"))


AUDIT_ACTIVITIES = {"PROMOTE_MODEL": "promotion", "ROLLBACK_MODEL": "rollback", "TRIGGER_RETRAINING": "retrain"}


def activities(spark: SparkSession, root: str) -> DataFrame:
    """One row per platform activity with its model name where known."""
    versions = read_table(spark, root, "model_versions")
    names = versions.select(F.col("id").alias("model_version_id"), "model_name")
    preds = (P.live_log(spark, root).select("model_version_id", F.lit("prediction").alias("activity")))
    inc = read_table(spark, root, "incidents").select("model_version_id", F.lit("incident").alias("activity"))
    kind = F.lit(None).cast("string")
    for action, name in AUDIT_ACTIVITIES.items():
        kind = F.when(F.col("action") == action, F.lit(name)).otherwise(kind)
    aud = (read_table(spark, root, "audit_logs").filter(F.col("action").isin(list(AUDIT_ACTIVITIES)))
           .select(F.col("resource_id").alias("model_version_id"), kind.alias("activity")))
    allv = preds.unionByName(inc).unionByName(aud)
    return allv.join(names, "model_version_id", "left").select("activity", "model_name")


def activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Activity counts by type and model, with subtotals and a total."""
    return O.activity_counts(activities(spark, root))





def incident_impact(spark: SparkSession, root: str) -> DataFrame:
    """What each incident cost: the traffic its version served while it was open,
    with missed fraud and false alarms, as a whole and by segment."""
    features = PF.align_features(spark, root).withColumnRenamed("id", "prediction_row_id")
    served = freeze(P.latest(spark, root).join(features, "prediction_row_id")
                    .select("model_version_id", "created_at", "actual_label", "is_error", "transaction_amount", "region", "device_type",
                            "merchant_category", value_bands("transaction_amount").alias("amount_band")))
    return impact(read_table(spark, root, "incidents"), served, ["region", "device_type", "merchant_category", "amount_band"])
