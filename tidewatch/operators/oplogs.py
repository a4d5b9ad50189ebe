"""Analytics over operational logs: API traffic, serving reports and the
model registry's audit trail.

Time series are built with grouped aggregates over fixed buckets; ordered
session logic (alert cooldowns) uses the distributed prefix sums instead of
a window over a whole deployment, and registry history keeps windows to one
model version's handful of status changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bounded_broadcast
from tidewatch.functions.ranks import running_sums

# --------------------------------------------------------------- API traffic

ID_PARENTS = ["models", "incidents", "canary"]


def normalise_endpoint(path: str | F.Column, id_parents=ID_PARENTS) -> F.Column:
    """The path without query string and trailing slash, with the segment
    following any of ``id_parents`` replaced by ``{id}``."""
    p = F.col(path) if isinstance(path, str) else path
    no_query = F.split(p, r"\?", 2).getItem(0)
    trimmed = F.when(F.length(no_query) > 1, F.regexp_replace(no_query, "/+$", "")).otherwise(no_query)
    alt = "|".join(id_parents)
    return F.regexp_replace(trimmed, f"(/(?:{alt})/)[^/]+", "$1{id}")


def time_bucket(ts: str, seconds: int) -> F.Column:
    """Start of the fixed UTC bucket of ``seconds`` holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / micros) * micros)


def request_metrics(log: DataFrame, seconds: int = 300) -> DataFrame:
    """Requests, rate per second and errors (status >= 400) per window,
    method and endpoint."""
    return (log.select(time_bucket("ts", seconds).alias("window_start"), "method",
                       normalise_endpoint("path").alias("endpoint"), "status_code")
            .groupBy("window_start", "method", "endpoint")
            .agg(F.count("*").cast("long").alias("requests"),
                 F.count_if(F.col("status_code") >= 400).cast("long").alias("errors"))
            .select("window_start", "method", "endpoint", "requests",
                    (F.col("requests") / float(seconds)).alias("rate"), "errors"))


LATENCY_BOUNDS = [5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 2500.0, 5000.0, float("inf")]


def latency_histogram(log: DataFrame, bounds=LATENCY_BOUNDS, q: float = 0.95,
                      value: str = "duration_ms") -> DataFrame:
    """Cumulative bucket counts per endpoint (``le`` upper bounds, the last
    +inf) and the ``q`` quantile interpolated inside its bucket."""
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    v = F.col(value)
    bucket = F.size(F.filter(arr, lambda b: b < v))
    counts = (log.select(normalise_endpoint("path").alias("endpoint"), bucket.alias("b"))
              .groupBy("endpoint", "b").agg(F.count("*").alias("c")))
    spine = F.array(*[F.struct(F.lit(i).alias("b"), F.lit(float(bounds[i])).alias("le"),
                               F.lit(float(bounds[i - 1]) if i else 0.0).alias("lower"))
                      for i in range(len(bounds))])
    grid = (counts.select("endpoint").distinct().select("endpoint", F.explode(spine).alias("_s"))
            .select("endpoint", "_s.*")
            .join(counts, ["endpoint", "b"], "left").fillna(0, ["c"]))
    # at most len(bounds) rows per endpoint
    w = Window.partitionBy("endpoint").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("cumulative", F.sum("c").over(w))
    n = F.max("cumulative").over(Window.partitionBy("endpoint"))
    grid = grid.withColumn("_n", n)
    rank = F.lit(q) * F.col("_n")
    hit = grid.filter(F.col("cumulative") >= rank)
    finite_max = max(b for b in bounds if b != float("inf"))
    first = (hit.groupBy("endpoint").agg(F.min_by(F.struct("b", "le", "lower", "c", "cumulative", "_n"), "b")
                                         .alias("h")))
    before = F.col("h.cumulative") - F.col("h.c")
    interp = F.col("h.lower") + (F.col("h.le") - F.col("h.lower")) * (
        (F.lit(q) * F.col("h._n") - before) / F.col("h.c"))
    p95 = F.when(F.col("h.le") == float("inf"), F.lit(finite_max)).otherwise(interp)
    first = first.select("endpoint", p95.alias("p95_ms"))
    return (grid.join(first, "endpoint", "left")
            .select("endpoint", "le", F.col("cumulative").cast("long").alias("cumulative"), "p95_ms"))

# ------------------------------------------------------------------- alerts


def metric_series(reports: DataFrame) -> DataFrame:
    """Per deployment and minute: summed requests and errors over
    instances, the worst p95 latency and the error rate (NULL at 0
    requests); long form ``(deployment_id, minute, metric_name, value)``."""
    s = (reports.groupBy("deployment_id", time_bucket("timestamp", 60).alias("minute"))
         .agg(F.sum("request_count").alias("request_count"), F.sum("error_count").alias("error_count"),
              F.max("latency_p95_ms").alias("latency_p95_ms")))
    s = s.withColumn("error_rate", F.try_divide(F.col("error_count").cast("double"),
                                                F.col("request_count").cast("double")))
    metrics = ["error_rate", "latency_p95_ms", "request_count", "error_count"]
    return (s.select("deployment_id", "minute", *[F.col(m).cast("double") for m in metrics])
            .unpivot(["deployment_id", "minute"], metrics, "metric_name", "value"))


def evaluate_alerts(reports: DataFrame, rules: DataFrame, max_rules: int = 10_000) -> DataFrame:
    """Breaches of enabled rules, grouped into alerts: consecutive breaches
    of one rule and deployment at most ``cooldown_minutes`` apart form one
    alert with its first and last minute, breach count and worst value."""
    r = rules.filter("enabled").select(F.col("id").alias("rule_id"), "metric_name", "operator",
                                       "threshold", "cooldown_minutes")
    r = bounded_broadcast(r, max_rules)
    s = metric_series(reports).filter(F.col("value").isNotNull())
    b = s.join(r, "metric_name").filter(
        ((F.col("operator") == ">") & (F.col("value") > F.col("threshold"))) |
        ((F.col("operator") == "<") & (F.col("value") < F.col("threshold"))))
    key = ["rule_id", "deployment_id"]
    b = b.select(*key, "minute", "value", "operator", "cooldown_minutes",
                 F.unix_seconds("minute").alias("_t"), F.lit(1).alias("_one"))
    r1 = running_sums(b, key, "_t", ["_one"], with_next=True)
    end = (F.col("next_value").isNull() |
           (F.col("next_value") - F.col("_t") > F.col("cooldown_minutes") * 60)).cast("int")
    r1 = r1.drop("cum__one").withColumn("_end", end)
    r2 = running_sums(r1.drop("next_value"), key, "_t", ["_end"])
    r2 = r2.withColumn("_session", F.col("cum__end") - F.col("_end"))
    worst = F.when(F.first("operator") == "<", F.min("value")).otherwise(F.max("value"))
    return (r2.groupBy(*key, "_session")
            .agg(F.min("minute").alias("first_at"), F.max("minute").alias("last_at"),
                 F.count("*").cast("long").alias("breaches"), worst.alias("worst"))
            .select(F.col("rule_id").cast("long"), "deployment_id", "first_at", "last_at", "breaches", "worst"))

# ------------------------------------------------------------------ registry


def registry_changes(audit: DataFrame, versions: DataFrame) -> DataFrame:
    """Status changes of model versions from registry audit records:
    ``(model_version_id, model_name, ts, id, status)``, including the move
    to STAGING of the production version replaced by a rollback."""
    details = F.from_json("details", "model_name string, new_status string, status string")
    rec = (audit.filter((F.col("resource_type") == "MODEL_VERSION") & F.col("resource_id").isNotNull())
           .select("id", "action", F.col("resource_id").alias("model_version_id"),
                   F.col("timestamp").alias("ts"), details.alias("d")))
    names = versions.select(F.col("id").alias("model_version_id"), F.col("model_name").alias("_vname"))
    rec = rec.join(names, "model_version_id", "left")
    status = F.when(F.col("action") == "REGISTER_CANDIDATE", F.lit("CANDIDATE")).otherwise(F.col("d.new_status"))
    rec = rec.select("model_version_id", F.coalesce("d.model_name", "_vname").alias("model_name"),
                     "ts", "id", "action", status.alias("status")).filter(F.col("status").isNotNull())
    # the production version a rollback replaces: the latest record setting
    # PRODUCTION on that model before it, if its version did not change since
    rb = rec.filter(F.col("action") == "ROLLBACK_MODEL").select(
        "model_name", F.col("ts").alias("_rts"), F.col("id").alias("_rid"),
        F.col("model_version_id").alias("_rv"))
    before = F.struct(F.col("ts"), F.col("id")) < F.struct(F.col("_rts"), F.col("_rid"))
    prod = (rb.join(rec.filter(F.col("status") == "PRODUCTION"), "model_name")
            .filter(before)
            .groupBy("model_name", "_rts", "_rid", "_rv")
            .agg(F.max_by(F.struct("model_version_id", "ts", "id"), F.struct("ts", "id")).alias("p")))
    prod = prod.select("model_name", "_rts", "_rid", "_rv", F.col("p.model_version_id").alias("model_version_id"),
                       F.col("p.ts").alias("_pts"), F.col("p.id").alias("_pid"))
    later = (prod.join(rec.select("model_version_id", "ts", "id"), "model_version_id")
             .filter((F.struct("ts", "id") > F.struct("_pts", "_pid")) &
                     (F.struct("ts", "id") < F.struct("_rts", "_rid")))
             .select("model_version_id", "_rid").distinct())
    implied = (prod.join(later, ["model_version_id", "_rid"], "left_anti")
               .filter(F.col("model_version_id") != F.col("_rv"))
               .select("model_version_id", "model_name", F.col("_rts").alias("ts"),
                       F.col("_rid").alias("id"), F.lit("ROLLBACK_MODEL").alias("action"),
                       F.lit("STAGING").alias("status")))
    return rec.unionByName(implied)


def version_history(audit: DataFrame, versions: DataFrame) -> DataFrame:
    """Status intervals of every model version: each change is valid from
    its time to the version's next change (NULL while current)."""
    ch = registry_changes(audit, versions)
    # one version's status changes: a handful of rows per window
    w = Window.partitionBy("model_version_id").orderBy("ts", "id")
    ch = ch.withColumn("valid_to", F.lead("ts").over(w)).withColumn("_last", F.row_number().over(
        Window.partitionBy("model_version_id", "ts").orderBy(F.desc("id"))))
    return (ch.filter(F.col("_last") == 1)
            .select("model_version_id", "model_name", "status", F.col("ts").alias("valid_from"), "valid_to"))


def prediction_lineage(predictions: DataFrame, history: DataFrame, versions: DataFrame,
                       max_intervals: int = 1_000_000) -> DataFrame:
    """Tag each prediction with the version in production for its model at
    its time, and that version's training run and dataset."""
    v = versions.select(F.col("id").alias("model_version_id"), "model_name", "training_run_id", "dataset_version")
    prod = (history.filter(F.col("status") == "PRODUCTION")
            .select("model_name", F.col("model_version_id").alias("production_version_id"),
                    "valid_from", "valid_to")
            .join(v.select(F.col("model_version_id").alias("production_version_id"),
                           "training_run_id", "dataset_version"), "production_version_id", "left"))
    prod = bounded_broadcast(prod, max_intervals)
    p = (predictions.dropDuplicates(["id"]).select("id", "model_version_id", "created_at")
         .join(v.select("model_version_id", "model_name"), "model_version_id", "left"))
    cond = ((p["model_name"] == prod["model_name"]) & (prod["valid_from"] <= p["created_at"]) &
            (prod["valid_to"].isNull() | (p["created_at"] < prod["valid_to"])))
    j = p.join(prod, cond, "left")
    return j.select("id", p["model_name"], "production_version_id", "training_run_id", "dataset_version",
                    F.coalesce(F.col("model_version_id") == F.col("production_version_id"), F.lit(False))
                    .alias("served_by_production"))

# --------------------------------------------------------------- activities


def activity_counts(activities: DataFrame) -> DataFrame:
    """Counts per (activity, model_name), per activity over all models and
    a grand total, the totals labelled 'ALL'."""
    g = activities.rollup("activity", "model_name").agg(
        F.count("*").cast("long").alias("n"), F.grouping("activity").alias("_ga"),
        F.grouping("model_name").alias("_gm"))
    return g.select(F.when(F.col("_ga") == 1, "ALL").otherwise(F.col("activity")).alias("activity"),
                    F.when(F.col("_gm") == 1, "ALL").otherwise(F.col("model_name")).alias("model_name"), "n")
