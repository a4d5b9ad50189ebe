"""The self-healing job gives the same result wherever it was stopped before."""

import threading

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidewatch.plans import catalog as C
from tidewatch.plans import incidents, retraining
from tidewatch.session import output_path
from tidewatch.sources.tables import table_path

ROUNDS = {**retraining.PARAMS, "rounds": 5}


class Stopped(Exception):
    pass


@pytest.fixture
def feed(spark, sf, scratch, request):
    """A copy of the feed in a folder of its own, changed by the test's function."""
    def write(change=lambda t: t):
        root = f"{scratch}/{request.node.name}"
        change(spark.read.parquet(table_path(sf, "txn_records"))).write.parquet(table_path(root, "txn_records"))
        return root
    return write


def test_a_stop_after_any_write_leaves_one_incident_and_one_candidate(spark, feed, monkeypatch):
    monkeypatch.setattr(retraining, "PARAMS", ROUNDS)
    root, append, left = feed(), retraining.append_new_rows, [0]

    def stop_after(df, *args, **kwargs):
        stored = append(df, *args, **kwargs)
        left[0] -= 1
        if left[0] == 0:
            raise Stopped
        return stored

    for module in (retraining, incidents):
        monkeypatch.setattr(module, "append_new_rows", stop_after)
    seen = []
    # timeline, incident, result; with the result stored: timeline, incident, candidate, closing event
    for run, writes in enumerate([1, 2, 3, 3, 4]):
        left[0] = writes
        with pytest.raises(Stopped):
            retraining.self_healing_job(spark, root)
        path = output_path(spark, root, "tables", "retraining_results")
        if run >= 2:
            seen.append(spark.read.parquet(path).collect())
    left[0] = 0
    rows = [retraining.self_healing_job(spark, root).collect() for _ in range(2)]
    assert rows[0] == rows[1] and len(rows[0]) == 1 and all(s == seen[0] for s in seen)
    r, table = rows[0][0], lambda name: spark.read.parquet(output_path(spark, root, "tables", name))
    assert r.actionable and r.incident_status == "RESOLVED"
    assert table("incidents").count() == table("model_candidates").count() == 1
    assert [e.event_type for e in table("incident_events").orderBy("step").collect()] == [*retraining.STEPS, "INCIDENT_RESOLVED"]
    candidate = table("model_candidates").first()
    assert (candidate.status, candidate.average_precision, candidate.test_rows) == ("CANDIDATE", r.candidate_average_precision, r.test_rows)
    assert PipelineModel.load(candidate.model_path)
    tolerance = {"average_precision": 0.0, "recall": 0.02, "f1": 0.02, "precision": 0.02}
    failed = sorted(m for m, t in tolerance.items() if r[f"candidate_{m}"] < r[f"production_{m}"] - t)
    assert r.failed == failed and r.verdict == ("MODEL PROMOTION REJECTED" if failed else "CANDIDATE APPROVED")


def test_rows_that_cannot_be_trained_on_end_the_incident_as_failed(spark, feed):
    root = feed(lambda t: t.withColumn("is_fraud", F.lit(0).cast("long")))
    r = retraining.self_healing_job(spark, root).first()
    assert (r.actionable, r.test_rows, r.verdict, r.incident_status) == (True, None, None, "FAILED")


def test_without_drift_nothing_is_trained(spark, feed):
    """The second half of the feed repeats the first, four weeks later."""
    def calm(t):
        old = t.where(F.col("event_time") < C.DRIFT_START)
        return old.unionByName(old.withColumn("event_time", F.col("event_time") + F.expr("INTERVAL 28 DAYS")))
    r = retraining.self_healing_job(spark, feed(calm)).first()
    assert not r.actionable and set(r.asDict().values()) == {"NONE", False, None}


def test_both_models_are_trained_at_the_same_time(spark, sf, scratch, monkeypatch):
    """Each fit waits for the other one to begin."""
    both = threading.Barrier(2, timeout=60)

    def begin(train):
        both.wait()
        raise Stopped

    monkeypatch.setattr(retraining, "fit_boosted", begin)
    with pytest.raises(Stopped):
        retraining.compare_retrained(spark, spark.read.parquet(table_path(sf, "txn_records")), f"{scratch}/model")
