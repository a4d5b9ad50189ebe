"""Drift logging and incident jobs.

Reports, scores, incidents and their timelines are append-only Parquet
tables below the session's output folder.  Every row key is derived from
what the row describes (report day and scope, feature, event type), so a
rerun of the same day appends nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import ts_lit
from tidewatch.operators import drift as D
from tidewatch.operators import rootcause as R
from tidewatch.plans import catalog as C
from tidewatch.plans import drift as PD
from tidewatch.session import output_path
from tidewatch.sources.sinks import append_new_rows
from tidewatch.sources.tables import read_table


def _event_id(*parts) -> F.Column:
    return F.md5(F.concat_ws("|", *[p if isinstance(p, F.Column) else F.lit(str(p)) for p in parts]))


def log_drift_report(spark: SparkSession, root: str, results: DataFrame, report: DataFrame, by: list[str],
                     as_of: str, scope: str = "txn_records") -> DataFrame:
    """Append one drift event per report row and one unrounded score row per
    feature, both carrying the event id.  Returns the events written."""
    key = [F.col(c).cast("string") for c in by] or [F.lit(as_of)]
    events = report.select(
        _event_id(scope, *key).alias("event_id"), F.lit(scope).alias("scope"),
        *[F.col(c) for c in by], "features", "drifted", "drift_share", "overall_severity",
        "actionable", "drifted_features", ts_lit(as_of).alias("as_of"))
    rkey = [F.col(c).cast("string") for c in by] or [F.lit(as_of)]
    scores = results.select(
        _event_id(scope, *rkey).alias("event_id"), "feature", "method",
        F.col("raw_score").alias("score"), F.col("raw_p_value").alias("p_value"),
        "severity", "is_drifted")
    append_new_rows(scores, output_path(spark, root, "tables", "drift_scores"), key=["event_id", "feature"])
    append_new_rows(events, output_path(spark, root, "tables", "drift_events"), key=["event_id"])
    return events


def daily_reports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Feature results and drift reports of each UTC day of the reporting
    span, every day against the same reference."""
    ref, _ = PD.sides(spark, root)
    days = PD.report_days(read_table(spark, root, "txn_records"))
    return PD.drift_report_of(ref, days, cur_by=["day"])


TIMELINE = ["DRIFT_DETECTED", "INCIDENT_CREATED"]
RCA_TIMELINE = ["DRIFT_DETECTED", "INCIDENT_CREATED", "ROOT_CAUSE_STARTED", "ROOT_CAUSE_COMPLETED"]


def log_events(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Append ``events (incident_id, day, step, event_type)`` to the timelines, at
    the end of their day; an event is logged once."""
    at = F.timestamp_seconds(F.unix_timestamp(F.col("day").cast("timestamp")) + 86_399)
    timeline = events.select(_event_id(F.col("incident_id"), F.col("event_type")).alias("id"),
                             "incident_id", "event_type", "step", at.alias("created_at"))
    append_new_rows(timeline, output_path(spark, root, "tables", "incident_events"), key=["id"])


def close_incidents(spark: SparkSession, root: str, ended: DataFrame, steps: int) -> None:
    """Log how incidents ended: ``ended (incident_id, day, incident_status)``,
    after ``steps`` earlier events."""
    log_events(spark, root, ended.select("incident_id", "day", F.lit(steps).alias("step"), F.concat(F.lit("INCIDENT_"), "incident_status").alias("event_type")))


def open_incidents(spark: SparkSession, root: str, report: DataFrame, steps: list[str],
                   rca: DataFrame | None = None, cause: str | None = None) -> DataFrame:
    """An OPEN incident per actionable daily report, CRITICAL when the
    report is, else HIGH, with one timeline event per step.  ``cause`` tells
    incidents apart that have other reasons than the day's own report.  ``rca``
    (day, rca_result json) is stored in ``incident_root_causes`` under the
    incident's id, whichever job opened the incident."""
    act = report.filter("actionable")
    inc = act.select(
        _event_id("incident", *([cause] if cause else []), F.col("day").cast("string")).alias("incident_id"), "day",
        F.when(F.col("overall_severity") == "CRITICAL", "CRITICAL").otherwise("HIGH").alias("severity"),
        F.lit("OPEN").alias("status"),
        F.concat(F.lit("Data drift detected: "), F.array_join("drifted_features", ", ")).alias("title"),
        "drifted_features", F.lit(len(steps)).cast("int").alias("n_events"))
    log_events(spark, root, inc.select("incident_id", "day", F.posexplode(F.array(*[F.lit(s) for s in steps])).alias("step", "event_type")))
    append_new_rows(inc, output_path(spark, root, "tables", "incidents"), key=["incident_id"])
    if rca is not None:
        append_new_rows(inc.join(rca, "day").select("incident_id", "rca_result"),
                        output_path(spark, root, "tables", "incident_root_causes"), key=["incident_id"])
    return inc


def drift_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Daily drift reports; an incident with two timeline events for each
    actionable day."""
    results, report = daily_reports(spark, root)
    inc = open_incidents(spark, root, report, TIMELINE)
    return inc.select("day", "severity", "status", "n_events", "drifted_features")


def daily_contributors(ref: DataFrame, days: DataFrame, results: DataFrame, k: int = 8) -> DataFrame:
    """Top contributors per day: that day's feature drift scores and the
    change of standard deviation against the reference."""
    num = [c for c in C.NUMERIC if c in ref.columns]
    rl, cl = D.numeric_long(ref, num), D.numeric_long(days, num, ["day"])
    rs = rl.groupBy("feature").agg(F.stddev_samp("value").alias("_sr"), F.count("*").alias("_nr"))
    cs = cl.groupBy("day", "feature").agg(F.stddev_samp("value").alias("_sc"), F.count("*").alias("_nc"))
    impact = cs.join(F.broadcast(rs), "feature").select(
        "day", "feature", F.when((F.col("_nr") >= 2) & (F.col("_nc") >= 2),
                                 F.abs(F.col("_sc") - F.col("_sr"))).alias("impact"))
    drift = results.select("day", "feature", F.col("score").alias("drift"))
    return R.contributors(drift, impact, k=k, by=["day"])


def drift_incident_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily drift analysis: log each day's report and scores, open an
    incident for actionable days with four timeline events, and store the
    day's root-cause contributors on the incident."""
    ref, _ = PD.sides(spark, root)
    days = PD.report_days(read_table(spark, root, "txn_records"))
    results, report = PD.drift_report_of(ref, days, cur_by=["day"])
    log_drift_report(spark, root, results, report, by=["day"], as_of=C.SPAN_END)
    contrib = daily_contributors(ref, days, results)
    top = (contrib.groupBy("day").agg(F.array_sort(F.collect_list(F.struct("rank", "feature", "share")))
                                      .alias("_c"))
           .select("day", F.transform("_c", lambda s: s["feature"]).alias("top_features"),
                   F.to_json(F.struct(F.col("_c").alias("contributors"))).alias("rca_result")))
    inc = open_incidents(spark, root, report, RCA_TIMELINE, rca=top.select("day", "rca_result"))
    return inc.join(top.select("day", "top_features"), "day", "left").select(
        "day", "severity", F.coalesce("top_features", F.array().cast("array<string>")).alias("top_features"))


def incident_timelines(incidents: DataFrame, events: DataFrame, versions: DataFrame) -> DataFrame:
    """Every incident with its model, time-ordered distinct event types and
    resolution time in hours."""
    ev = (events.dropDuplicates(["id"])
          .groupBy("incident_id")
          .agg(F.array_sort(F.collect_list(F.struct("created_at", "id", "event_type"))).alias("_e")))
    names = versions.select(F.col("id").alias("model_version_id"), "model_name", "version")
    hours = (F.unix_micros("resolved_at") - F.unix_micros("opened_at")) / F.lit(3_600_000_000.0)
    return (incidents.select(F.col("id").alias("incident_id"), "model_version_id", "severity", "status",
                             "opened_at", "resolved_at")
            .join(ev, "incident_id", "left").join(names, "model_version_id", "left")
            .select("incident_id", "model_name", "version", "severity", "status",
                    F.coalesce(F.transform("_e", lambda s: s["event_type"]),
                               F.array().cast("array<string>")).alias("events"),
                    F.coalesce(F.size("_e"), F.lit(0)).cast("long").alias("n_events"),
                    F.when(F.col("resolved_at").isNotNull(), hours).alias("hours_to_resolve")))


OPEN_STATUSES = ["OPEN", "INVESTIGATING", "RETRAINING"]


def search(df: DataFrame, statuses: list[str], text: str, column: str = "title",
           order: str = "opened_at", limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of rows with a status in ``statuses`` whose ``column``
    contains ``text`` ignoring case, newest first, then id."""
    from pyspark.sql import Window
    hit = df.filter(F.col("status").isin(statuses) &
                    F.lower(F.col(column)).contains(text.lower()))
    # top-(offset + limit) by a total order; Spark plans this as a
    # take-ordered over partial top-k, never a full sort into one task
    top = hit.orderBy(F.desc(order), F.asc("id")).limit(offset + limit)
    w = Window.orderBy(F.desc(order), F.asc("id"))
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") > offset).withColumn("rank", (F.col("rank") - offset).cast("int")))


def incident_kpis(incidents: DataFrame) -> DataFrame:
    hours = (F.unix_micros("resolved_at") - F.unix_micros("opened_at")) / F.lit(3_600_000_000.0)
    return incidents.agg(
        F.count("*").cast("long").alias("total"),
        F.count_if(F.col("status").isin(OPEN_STATUSES)).cast("long").alias("open"),
        F.count_if((F.col("severity") == "CRITICAL") & (F.col("status") != "RESOLVED")).cast("long")
        .alias("critical_unresolved"),
        F.avg(F.when(F.col("resolved_at").isNotNull(), hours)).alias("mttr_hours"))
