"""The concept-drift job gives the same events however its labels are cut
into runs, and wherever a run stops."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tidewatch.plans import concept
from tidewatch.sources.tables import read_table


@pytest.fixture
def new_output(spark, tmp_path):
    before = spark.conf.get("tidewatch.output.dir")
    spark.conf.set("tidewatch.output.dir", str(tmp_path / "out"))
    yield
    spark.conf.set("tidewatch.output.dir", before)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def expected(spark, odd):
    events = concept.concept_events(spark, odd)
    got = rows(events.toPandas(), events.columns)
    assert got
    return got


def result(events):
    return rows(events.toPandas(), events.columns)


@pytest.mark.parametrize("late_first", [False, True])
def test_labels_in_two_runs_give_the_events_of_one(spark, odd, new_output, expected, late_first):
    labels = read_table(spark, odd, "label_feedback")
    early = F.col("received_at") < F.lit("2026-04-10").cast("timestamp")
    concept.drift_job_step(spark, odd, labels.filter(~early if late_first else early))
    assert result(concept.drift_job_step(spark, odd, labels)) == expected
    assert result(concept.drift_job_step(spark, odd, labels)) == expected


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_run_stopped_after_any_write_loses_and_repeats_nothing(spark, odd, new_output, expected, monkeypatch, writes):
    """Writes: the errors, the alarms, the detector states."""
    from pyspark.sql import DataFrameWriter
    write, done = DataFrameWriter.parquet, []

    def stop_after(self, *args, **kwargs):
        write(self, *args, **kwargs)
        done.append(args)
        if len(done) == writes:
            raise Stopped
    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", stop_after)
    with pytest.raises(Stopped):
        concept.concept_drift_job(spark, odd)
    monkeypatch.undo()
    assert result(concept.concept_drift_job(spark, odd)) == expected
