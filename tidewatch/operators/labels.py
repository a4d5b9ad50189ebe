"""The prediction log and its late labels.

Scoring requests are logged once per request but may be redelivered;
outcomes (labels) arrive minutes to months later, sometimes twice, and
refer to a prediction by its public request id or by its row id.  These
operators clean the log, attach labels by either id with an equi-join, and
keep the latest verdict per prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import json_is_empty, safe_div, utc_day

OUTPUT_SCHEMA = "prediction long, fraud_probability double"


def clean_predictions(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """One row per prediction row id with the served probability ``p`` and
    decision ``prediction``, the UTC ``day`` and the model name.

    ``p`` is the logged fraud probability, else the confidence score;
    ``prediction`` is the logged decision, else ``p >= 0.5``.  Two more
    columns, ``label_p`` and ``label_prediction``, follow the rule used when
    labels are matched: a present output payload defaults to 0.5 and 0, an
    absent or empty one falls back to the confidence score, then to 0.5 and 0.
    """
    out = F.from_json("output_prediction", OUTPUT_SCHEMA)
    empty = json_is_empty("output_prediction")
    df = (raw.dropDuplicates(["id"])
          .withColumn("_out", out)
          .withColumn("_empty", empty))
    p = F.coalesce(F.col("_out.fraud_probability"), F.col("confidence_score"))
    pred = (F.when(F.col("_out.prediction").isNotNull(), F.col("_out.prediction").cast("int"))
            .when(p.isNotNull(), (p >= 0.5).cast("int")))
    label_p = F.when(F.col("_empty"), F.coalesce("confidence_score", F.lit(0.5))).otherwise(
        F.coalesce(F.col("_out.fraud_probability"), F.lit(0.5)))
    by_score = F.coalesce((F.col("confidence_score") >= 0.5).cast("int"), F.lit(0))
    label_pred = F.when(F.col("_empty"), by_score).otherwise(
        F.coalesce(F.col("_out.prediction").cast("int"), F.lit(0)))
    df = (df.withColumn("p", p).withColumn("prediction", pred)
          .withColumn("label_p", label_p).withColumn("label_prediction", label_pred)
          .withColumn("day", utc_day("created_at"))
          .drop("_out", "_empty"))
    if versions is not None:
        names = versions.select(F.col("id").alias("model_version_id"), "model_name")
        df = df.join(names, "model_version_id", "left")
    else:
        df = df.withColumn("model_name", F.lit(None).cast("string"))
    return df


COMPACT_COLUMNS = ["id", "prediction_id", "model_version_id", "model_name", "route",
                   "account_id", "p", "prediction", "latency_ms", "created_at", "day"]


def compact_predictions(raw: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """The clean prediction table: one row per id, contract columns only."""
    return clean_predictions(raw, versions).select(*COMPACT_COLUMNS)


def live_predictions(clean: DataFrame, routes=("production", "canary")) -> DataFrame:
    """Predictions that served traffic (shadow rows never get labels)."""
    return clean.filter(F.col("route").isin(list(routes)))


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Redelivered label rows repeat their id; keep one."""
    return labels.dropDuplicates(["id"])


def _prediction_keys(live: DataFrame) -> DataFrame:
    """Each live prediction under both of its ids, so that labels can be
    matched with an equi-join instead of an OR condition (which would plan a
    nested loop)."""
    return (live.select(F.col("id").alias("prediction_row_id"), "model_version_id",
                        "label_p", "label_prediction", "created_at",
                        F.explode(F.array_distinct(F.array("prediction_id", "id"))).alias("_key"))
            .filter(F.col("_key").isNotNull()))


def join_labels(live: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach every label to its prediction by public or row id.

    y = (actual_label >= 0.5), error = abs(y - p), is_error = (prediction != y).
    One row per distinct label id and matched prediction row; unmatched
    labels give no row.  ``live`` holds each row id once.

    Copies of a label share its prediction id, so the shuffle that brings them
    together also serves the joins.  One join per kind of id leaves the
    predictions by row id where their own clean-up has put them."""
    lab = (labels.select(F.col("id").alias("label_id"), F.col("prediction_id").alias("_key"), "actual_label", "received_at")
           .repartition("_key").dropDuplicates(["label_id", "_key"]))
    pred = live.select(F.col("id").alias("prediction_row_id"), "prediction_id", "model_version_id", "label_p", "label_prediction", "created_at").where("prediction_row_id IS NOT NULL")
    public, row = F.col("prediction_id"), F.col("prediction_row_id")
    j = lab.join(pred, F.col("_key") == public).unionByName(lab.join(pred, (F.col("_key") == row) & ~public.eqNullSafe(row)))
    y = (F.col("actual_label") >= 0.5).cast("int")
    return j.select(
        "label_id", "prediction_row_id", "model_version_id", "received_at",
        y.alias("y"), F.col("label_p").alias("p"),
        F.col("label_prediction").alias("prediction"),
        F.abs(y - F.col("label_p")).alias("error"),
        (F.col("label_prediction") != y).alias("is_error"),
        "actual_label", "created_at")


JOIN_COLUMNS = ["label_id", "prediction_row_id", "model_version_id", "received_at", "y",
                "p", "prediction", "error", "is_error"]


def orphan_labels(live: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels whose prediction id matches neither id of any live prediction."""
    keys = _prediction_keys(live).select("_key").distinct()
    lab = distinct_labels(labels)
    return (lab.join(keys, lab["prediction_id"] == keys["_key"], "left_anti")
            .select("id", "prediction_id", "actual_label", "feedback_source", "received_at"))


def latest_labels(live: DataFrame, joined: DataFrame) -> DataFrame:
    """Each live prediction with its most recent label (greatest
    ``received_at``, then greatest label id), the number of labels it got
    and the resulting error.  Unlabelled predictions keep NULL label
    columns and ``n_labels`` 0."""
    last = (joined.groupBy("prediction_row_id")
            .agg(F.max_by(F.struct("actual_label", "received_at", "error", "is_error"),
                          F.struct("received_at", "label_id")).alias("_last"),
                 F.count("*").alias("n_labels")))
    base = live.select(F.col("id").alias("prediction_row_id"), "model_version_id", "created_at",
                       F.col("label_p").alias("p"), F.col("label_prediction").alias("prediction"))
    return (base.join(last, "prediction_row_id", "left")
            .select("prediction_row_id", "model_version_id", "created_at", "p", "prediction",
                    F.col("_last.actual_label").alias("actual_label"),
                    F.col("_last.received_at").alias("received_at"),
                    F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"),
                    F.col("_last.error").alias("error"),
                    F.col("_last.is_error").alias("is_error")))


def labelled_predictions(latest: DataFrame) -> DataFrame:
    """Predictions with a label and a decision, with y = (label >= 0.5)."""
    return (latest.filter(F.col("actual_label").isNotNull() & F.col("prediction").isNotNull())
            .withColumn("y", (F.col("actual_label") >= 0.5).cast("int")))


def label_maturity(live: DataFrame, joined: DataFrame, last_received: int | None, waits: list[int]) -> DataFrame:
    """Quality of each version's weekly cohorts as known ``waits`` days after
    each prediction, by its latest label received until then.

    A cohort and wait is left out until the last prediction of its week has
    waited that long at ``last_received``, in microseconds since 1970; without labels nothing is ripe."""
    day = F.expr("INTERVAL 1 DAY")
    week = F.date_sub(utc_day("created_at"), F.weekday(utc_day("created_at"))).alias("week_start")
    cohort = ["model_version_id", "week_start"]
    sizes = (live.groupBy("model_version_id", week).agg(F.count("*").alias("predictions"))
             .withColumn("wait_days", F.explode(F.array(*[F.lit(w) for w in waits]))))

    def known(wait: int) -> Column:
        in_time = F.col("received_at") <= F.col("created_at") + day * wait
        return F.struct(F.lit(wait).alias("wait_days"), F.max_by(F.when(in_time, F.col("y")), F.when(in_time, F.struct("received_at", "label_id"))).alias("y"))

    verdicts = (joined.groupBy("prediction_row_id", "model_version_id", "created_at", "prediction").agg(F.array(*[known(w) for w in waits]).alias("known"))
                .select("model_version_id", week, "prediction", F.inline("known")).where("y is not null"))
    hits = F.col("prediction") * F.col("y")
    found = verdicts.groupBy(*cohort, "wait_days").agg(F.count("*").alias("labelled"), F.sum("y").alias("positives"), F.sum("prediction").alias("flagged"), F.sum(hits).alias("hits"))
    ripe = (F.unix_date("week_start") + 7 + F.col("wait_days")).cast("long") * 86_400_000_000 <= F.lit(last_received).cast("long")
    n = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("labelled", "positives", "flagged", "hits")}
    return (sizes.where(ripe).join(found, [*cohort, "wait_days"], "left")
            .select(*cohort, "wait_days", "predictions", n["labelled"].alias("labelled"), F.round(safe_div(n["labelled"], F.col("predictions")), 4).alias("label_share"),
                    n["positives"].alias("positives"), F.round(safe_div(n["hits"], n["positives"]), 4).alias("recall"),
                    F.round(safe_div(n["hits"], n["flagged"]), 4).alias("precision")))
