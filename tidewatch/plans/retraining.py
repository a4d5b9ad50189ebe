"""From drift to a judged candidate in one job.

Each step leaves a table behind, keyed by the dataset version it worked on.  The
stored result of the comparison decides what comes after it, so a job that was
stopped anywhere goes on when it runs again, and a finished one changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import ts_lit
from tidewatch.operators import features as FE
from tidewatch.operators import rollout as RO
from tidewatch.operators import training as TR
from tidewatch.plans import catalog as C
from tidewatch.plans import data as PDATA
from tidewatch.plans import drift as PD
from tidewatch.plans import incidents as PI
from tidewatch.plans import models as PM
from tidewatch.session import output_path
from tidewatch.sources.sinks import append_new_rows, table_exists

STEPS = ["DRIFT_DETECTED", "INCIDENT_CREATED", "RETRAINING_STARTED"]
METRICS = ["average_precision", "recall", "f1", "precision"]
SIDES = ["candidate", "production"]
PARAMS = {**TR.BOOSTED, "depth": TR.BOOSTED_PRESETS["xgboost"]}
OUTCOME = "test_rows bigint, " + ", ".join(f"{s}_{m} double" for s in SIDES for m in METRICS) + ", verdict string, failed array<string>, incident_status string"


def fit_boosted(train: DataFrame):
    """Boosted trees whose preprocessing is fitted on the same rows."""
    return fit_rows(train, "boosted", PARAMS, "positive")


def fit_rows(train: DataFrame, family: str, params: dict, weights: str):
    """A model of raw rows whose preprocessing is fitted on the same rows."""
    if train.select(C.LABEL).distinct().count() < 2:
        raise PM.ContractError("only one class to train on")
    state = FE.fitted_state(FE.fit_scaler(train, C.NUMERIC), FE.fit_vocabulary(train, C.CATEGORICAL))
    weighted = TR.with_weights(train, C.LABEL, weights, FE.class_weights(train, C.LABEL))
    return TR.fit(weighted.withColumn("label", F.col(C.LABEL).cast("double")), state, C.NUMERIC, C.CATEGORICAL, family, params, PM.SEED)


def compare_retrained(spark: SparkSession, rows: DataFrame, model_path: str) -> tuple:
    """Train on all train rows and on those before the drift, save the first model
    and judge it by the second on the same test rows."""
    split = PM.valid_splits(rows)
    train = split.where("split = 'train'")
    known = [train, train.where(F.col("event_time") < ts_lit(C.DRIFT_START))]
    models = dict(zip(SIDES, TR.at_once(spark, fit_boosted, known)))  # one fit alone leaves cores idle
    models["candidate"].write().overwrite().save(model_path)
    test = split.where("split = 'test'").withColumn("label", F.col(C.LABEL).cast("double"))
    found = TR.test_metrics(PM.score_each(models, test), by="model").collect()
    by_side = {r["model"]: r for r in found}
    metrics = spark.createDataFrame([(s, *[float(by_side[s][m]) for m in METRICS], None) for s in SIDES],
                                    "model_version_id string, " + ", ".join(f"{m} double" for m in METRICS) + ", p95_latency_ms double")
    judged = RO.quality_gate(metrics, spark.createDataFrame([tuple(SIDES)], "candidate_version_id string, production_version_id string")).first()
    return (by_side["candidate"]["test_rows"], *[float(by_side[s][m]) for s in SIDES for m in METRICS], judged["verdict"], judged["failed"], "RESOLVED")


def self_healing_job(spark: SparkSession, root: str) -> DataFrame:
    """On actionable drift, open an incident, train a candidate on old and recent
    rows, judge it against a model that only saw old ones, register it and close
    the incident.  Without actionable drift nothing is trained; if the rows can't
    be trained on, the incident ends as failed."""
    ref, cur = PD.sides(spark, root)
    _, report = PD.drift_report_of(ref, cur)
    drift = report.select("overall_severity", "actionable", "drifted_features").first()
    report = spark.createDataFrame([drift], "overall_severity string, actionable boolean, drifted_features array<string>")
    head = report.select("overall_severity", "actionable")
    if not drift["actionable"]:
        return head.join(spark.createDataFrame([], OUTCOME), F.lit(True), "left")

    datasets = output_path(spark, root, "datasets")
    tag = PDATA.write_snapshot_of(spark, PDATA.snapshot_rows(PDATA.feed(spark, root)), datasets).first()["version_tag"]
    opened = PI.open_incidents(spark, root, report.withColumn("day", F.lit(C.LAST_REPORT_DAY).cast("date")), STEPS, cause=tag).select("incident_id", "day")
    results, model_path = output_path(spark, root, "tables", "retraining_results"), output_path(spark, root, "candidates", tag, "healed")
    done = table_exists(spark, results) and spark.read.parquet(results).where(F.col("version_tag") == tag).count() > 0
    if not done:
        try:
            outcome = compare_retrained(spark, spark.read.parquet(f"{datasets}/{tag}/rows"), model_path)
        except PM.ContractError:
            outcome = (*[None] * (3 + len(SIDES) * len(METRICS)), "FAILED")
        append_new_rows(spark.createDataFrame([(tag, *outcome)], f"version_tag string, {OUTCOME}"), results, key=["version_tag"])
    result = spark.read.parquet(results).where(F.col("version_tag") == tag)

    registered = result.where("incident_status = 'RESOLVED'").select(
        F.concat(F.lit("retrained-"), "version_tag").alias("model_version_id"), F.lit("CANDIDATE").alias("status"), "version_tag", F.lit(model_path).alias("model_path"),
        F.lit(TR.params_json(PARAMS)).alias("parameters"), "test_rows", *[F.col(f"candidate_{m}").alias(m) for m in METRICS])
    append_new_rows(registered, output_path(spark, root, "tables", "model_candidates"), key=["model_version_id"])
    PI.close_incidents(spark, root, opened.join(result.select("incident_status"), F.lit(True)), steps=len(STEPS))
    return head.join(result.drop("version_tag"), F.lit(True))
