"""Explicit schemas of the monitoring tables.

Reading with a declared schema avoids inference passes over large inputs and
fails fast when a producer changes a column type.
"""

from pyspark.sql import types as T

S, D, L, TS, B = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PREDICTIONS = _schema(
    ("id", S), ("prediction_id", S), ("model_version_id", S), ("route", S),
    ("account_id", L), ("input_features", S), ("output_prediction", S),
    ("confidence_score", D), ("latency_ms", D), ("created_at", TS))

LABEL_FEEDBACK = _schema(
    ("id", S), ("prediction_id", S), ("actual_label", D), ("feedback_source", S),
    ("received_at", TS))

TXN_RECORDS = _schema(
    ("txn_id", L), ("event_time", TS), ("account_id", L),
    ("transaction_amount", D), ("transaction_hour", L), ("merchant_category", S),
    ("device_type", S), ("device_age_days", D), ("region", S),
    ("account_age_days", D), ("transactions_last_24h", L),
    ("average_transaction_amount", D), ("distance_from_home", D),
    ("international_transaction", L), ("failed_transactions_last_24h", L),
    ("is_fraud", L))

API_REQUESTS = _schema(
    ("request_id", S), ("ts", TS), ("method", S), ("path", S), ("status_code", L),
    ("duration_ms", D), ("client_id", S))

MODEL_VERSIONS = _schema(
    ("id", S), ("model_id", S), ("model_name", S), ("version", S), ("status", S),
    ("algorithm", S), ("dataset_version", S), ("training_run_id", S),
    ("parameters", S), ("metrics_summary", S), ("created_at", TS))

DEPLOYMENTS = _schema(
    ("id", S), ("model_version_id", S), ("environment", S), ("status", S),
    ("endpoint_url", S), ("deployed_at", TS), ("terminated_at", TS))

ROLLOUT_STAGES = _schema(
    ("id", S), ("deployment_id", S), ("stage", S), ("canary_percentage", L),
    ("started_at", TS), ("ended_at", TS))

DEPLOYMENT_METRICS = _schema(
    ("id", S), ("deployment_id", S), ("instance_id", S), ("request_count", L),
    ("error_count", L), ("latency_p95_ms", D), ("timestamp", TS))

AUDIT_LOGS = _schema(
    ("id", S), ("user_id", S), ("action", S), ("resource_type", S),
    ("resource_id", S), ("details", S), ("timestamp", TS))

INCIDENTS = _schema(
    ("id", S), ("model_version_id", S), ("title", S), ("description", S),
    ("severity", S), ("status", S), ("opened_at", TS), ("resolved_at", TS),
    ("incident_type", S), ("recommended_action", S), ("rca_result", S))

INCIDENT_EVENTS = _schema(
    ("id", S), ("incident_id", S), ("event_type", S), ("message", S),
    ("metadata_json", S), ("created_at", TS))

ALERT_RULES = _schema(
    ("id", L), ("name", S), ("metric_name", S), ("operator", S), ("threshold", D),
    ("enabled", B), ("severity", S), ("cooldown_minutes", L))

BY_NAME = {
    "predictions": PREDICTIONS,
    "label_feedback": LABEL_FEEDBACK,
    "txn_records": TXN_RECORDS,
    "api_requests": API_REQUESTS,
    "model_versions": MODEL_VERSIONS,
    "deployments": DEPLOYMENTS,
    "rollout_stages": ROLLOUT_STAGES,
    "deployment_metrics": DEPLOYMENT_METRICS,
    "audit_logs": AUDIT_LOGS,
    "incidents": INCIDENTS,
    "incident_events": INCIDENT_EVENTS,
    "alert_rules": ALERT_RULES,
}
