"""Concept-drift jobs over the label stream of every model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import concept as CD
from tidewatch.operators import error_log as EL
from tidewatch.operators import labels as L
from tidewatch.plans import predictions as P
from tidewatch.session import freeze, output_path
from tidewatch.sources.sinks import append_new_rows
from tidewatch.sources.tables import read_table


def error_stream(spark: SparkSession, root: str) -> DataFrame:
    """Label errors of live predictions with their stream positions.  The errors are
    stored first: positions take several passes, each of which would match all
    labels anew."""
    return CD.positions(freeze(P.joined_labels(spark, root).select(*EL.ERROR_COLUMNS)))


def _alarms(spark, root, detectors):
    """Alarms of all ``detectors``; ADWIN, whose chunks follow one another, runs
    apart from those that search many chunks at once."""
    errors, scanned = error_stream(spark, root), tuple(d for d in detectors if d != "ADWIN")
    if len(scanned) == len(detectors) or not scanned:
        return CD.detect(errors, detectors=detectors)[0]
    errors = freeze(errors)
    return CD.detect(errors, detectors=scanned)[0].unionByName(CD.detect(errors, detectors=("ADWIN",))[0])


def concept_adwin(spark: SparkSession, root: str) -> DataFrame:
    """ADWIN change points in each version's absolute-error stream."""
    a = _alarms(spark, root, ("ADWIN",))
    return a.select("model_version_id", "n", "received_at", "label_id")


def concept_page_hinkley(spark: SparkSession, root: str) -> DataFrame:
    """Page-Hinkley change points in each version's mean absolute error."""
    a = _alarms(spark, root, ("PageHinkley",))
    return a.select("model_version_id", "n", "received_at", "label_id")


def concept_ddm(spark: SparkSession, root: str) -> DataFrame:
    """DDM warning and drift levels of each version's error rate."""
    a = _alarms(spark, root, ("DDM",))
    return a.select("model_version_id", "n", "received_at", "label_id", "level")


def concept_monitor(spark: SparkSession, root: str) -> DataFrame:
    """All three detectors per version, combined into one severity per
    flagged row."""
    return CD.combine(_alarms(spark, root, CD.DETECTORS))


def concept_events(spark: SparkSession, root: str) -> DataFrame:
    """Drift events from Page-Hinkley and DDM flags, three detector rows each."""
    return CD.events(_alarms(spark, root, ("PageHinkley", "DDM")))


def drift_job_step(spark: SparkSession, root: str, labels: DataFrame) -> DataFrame:
    """One run of the daily concept-drift job over the labels received so
    far.  New label errors join the stored error log, the detectors take
    them in order of arrival time (see ``operators.error_log``), and events
    raised for the first time are appended to the table of events.  Returns
    the events that stand; one that a late label has overtaken stays in the
    table but is not returned."""
    folder = output_path(spark, root, "tables", "concept")
    EL.advance(spark, folder, L.join_labels(P.live_log(spark, root), labels))
    events = CD.events(EL.standing_alarms(spark, folder))
    append_new_rows(events, f"{folder}/events", key=events.columns)
    return events


def concept_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily concept-drift job run over every label received."""
    return drift_job_step(spark, root, read_table(spark, root, "label_feedback"))
