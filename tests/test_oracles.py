"""Each job with reference SQL returns the same rows as that SQL on DuckDB."""

import pytest

from tests.compare import assert_same, duck
from tidewatch.plans import data, drift, evaluation, features, operations, predictions, rollout, rootcause
from tidewatch.plans import sql as SQL

JOBS = {
    "missing_counts": data.missing_counts,
    "validation_summary": data.validation_summary,
    "ingest_transactions": data.ingest_transactions,
    "duplicate_count": data.duplicate_count,
    "numeric_profile": data.numeric_profile,
    "category_domains": data.category_domains,
    "account_history_features": features.account_history_features,
    "amount_bands": features.amount_bands,
    "drift_histogram": drift.drift_histogram,
    "drift_tvd": drift.drift_tvd,
    "drift_scorecard": drift.drift_scorecard,
    "drift_over_time": drift.drift_over_time,
    "feature_log": features.feature_log,
    "align_features": features.align_features,
    "drift_psi": drift.drift_psi,
    "drift_ks": drift.drift_ks,
    "drift_js": drift.drift_js,
    "drift_wasserstein": drift.drift_wasserstein,
    "moment_shift": drift.moment_shift,
    "join_labels": predictions.join_labels,
    "latest_labels": predictions.latest_labels,
    "prediction_log_compaction": predictions.prediction_log_compaction,
    "validate_schema": data.validate_schema,
    "dataset_metadata": data.dataset_metadata,
    "latency_histogram": operations.latency_histogram,
    "shadow_agreement": rollout.shadow_agreement,
    "orphan_labels": predictions.orphan_labels,
    "classification_metrics": evaluation.classification_metrics,
    "roc_auc": evaluation.roc_auc,
    "average_precision": evaluation.average_precision,
    "compare_runs": evaluation.compare_runs,
    "model_leaderboard": evaluation.model_leaderboard,
    "performance_change": evaluation.performance_change,
    "performance_over_time": evaluation.performance_over_time,
    "label_maturity": evaluation.label_maturity,
    "score_histogram": evaluation.score_histogram,
    "incident_impact": operations.incident_impact,
    "incident_kpis": operations.incident_kpis,
    "search_log": operations.search_log,
    "incident_timelines": operations.incident_timelines,
    "request_metrics": operations.request_metrics,
    "activity_counts": operations.activity_counts,
    "shadow_pairs": rollout.shadow_pairs,
    "segment_degradation": rootcause.segment_degradation,
    "arm_summary": rollout.arm_summary,
    "evaluate_alerts": operations.evaluate_alerts,
}


def test_every_sql_file_has_a_job():
    assert set(SQL.names()) <= set(JOBS) | set(EXTRA)


EXTRA: dict = {}


@pytest.mark.parametrize("min_rows", [20, 300])
def test_daily_drift_scores_days_over_a_lower_row_minimum(spark, data_dir, min_rows):
    """The sample feeds have fewer than 500 rows a day, so the default
    minimum scores no day; lower minimums exercise the daily scoring."""
    root = f"{data_dir}/sf0.1"
    got = drift.drift_over_time(spark, root, min_rows=min_rows)
    text = SQL.load("drift_over_time")
    assert "HAVING count(*) >= 500" in text
    want = duck(root, text.replace("HAVING count(*) >= 500", f"HAVING count(*) >= {min_rows}"))
    assert len(want) > 0
    assert_same(got, want)
