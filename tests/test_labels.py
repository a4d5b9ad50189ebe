"""How labels meet their predictions."""

import datetime as dt

from tidewatch.operators import labels as L

T0 = dt.datetime(2026, 3, 2)
LIVE = "id string, prediction_id string, model_version_id string, label_p double, label_prediction int, created_at timestamp"
LABELS = "id string, prediction_id string, actual_label double, feedback_source string, received_at timestamp"


def matched(spark):
    live = spark.createDataFrame([("r1", "p1", "v", 0.9, 1, T0), ("r2", "p2", "v", 0.2, 0, T0), ("same", "same", "v", 0.4, 0, T0), ("r1", "p1", "v", 0.9, 1, T0)], LIVE)
    labels = [("a", "p1", 1.0, "manual_review", T0), ("b", "r2", 1.0, "chargeback", T0), ("c", "same", 0.0, "chargeback", T0), ("d", "nobody", 0.0, "chargeback", T0)]
    return L.join_labels(live.dropDuplicates(["id"]), spark.createDataFrame([*labels, *labels[:2]], LABELS))


def test_labels_match_either_id_once(spark):
    got = sorted((r.label_id, r.prediction_row_id, round(r.error, 6), r.is_error) for r in matched(spark).collect())
    assert got == [("a", "r1", 0.1, False), ("b", "r2", 0.8, True), ("c", "same", 0.4, False)]


def test_matching_shuffles_labels_once_and_predictions_twice(spark):
    """Once to find copies, which also serves the join by row id, and once by public id."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = matched(spark)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("- Exchange hashpartitioning") == 3, plan
