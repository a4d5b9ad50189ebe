"""Rollout jobs: routing, shadow comparison, arm summaries, the quality
gate and the staged rollout verdict of every candidate version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bounded_broadcast, safe_div
from tidewatch.operators import evaluation as E
from tidewatch.operators import rollout as RO
from tidewatch.plans import catalog as C
from tidewatch.plans import predictions as P
from tidewatch.session import freeze
from tidewatch.sources.tables import read_table


V = ["model_version_id"]


def traffic_split(spark: SparkSession, root: str, mode: str = "canary", percent: int = 10) -> DataFrame:
    """Arm of every live request for a canary percentage."""
    live = P.live_log(spark, root)
    return RO.traffic_split(live, "prediction_id", mode, percent)


def shadow_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Shadow-scored requests with their production twins."""
    return RO.shadow_pairs(P.clean_log(spark, root))


def arm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Volume, p95 latency and mean probability per version and route."""
    return RO.arm_summary(P.clean_log(spark, root))


def shadow_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Decision agreement of each candidate with production on shadow pairs."""
    return RO.shadow_agreement(RO.shadow_pairs(P.clean_log(spark, root)))


def version_metrics(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """Gate metrics of every version: precision, recall, F1 and average
    precision on labelled predictions (4 places) and p95 latency over all
    its routes."""
    lab = P.labelled(spark, root)
    m = E.classification_metrics(lab, V).select(*V, "precision", "recall", "f1")
    ap = E.average_precision(lab, V, places=4).select(*V, "average_precision")
    log = log if log is not None else P.served_log(spark, root)
    lat = RO.p95(log, V, "latency_ms").select(*V, F.round("p95", 2).alias("p95_latency_ms"))
    allv = log.select(*V).distinct()
    return allv.join(m, V, "left").join(ap, V, "left").join(lat, V, "left")


def candidate_pairs(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """Each version with canary or shadow traffic and the version of the
    same model with the most production rows (ties to the smaller id)."""
    log = log if log is not None else P.served_log(spark, root)
    cand = log.filter(F.col("route").isin(C.CANDIDATE_ROUTES)).select(
        F.col("model_version_id").alias("candidate_version_id"), "model_name").distinct()
    prod = (log.filter(F.col("route") == "production").groupBy("model_name", "model_version_id")
            .agg(F.count("*").alias("_n")))
    # one row per (model, version): a registry-sized window
    w = Window.partitionBy("model_name").orderBy(F.desc("_n"), F.asc("model_version_id"))
    top = (prod.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
           .select("model_name", F.col("model_version_id").alias("production_version_id")))
    return cand.join(top, "model_name", "left").select("candidate_version_id", "production_version_id")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate verdict of every candidate version against production."""
    return gate_of(spark, root, P.served_log(spark, root))


def gate_of(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    return RO.quality_gate(version_metrics(spark, root, log), candidate_pairs(spark, root, log))


def stage_metrics(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """Per candidate and rollout stage: rows, shadow pairs and disagreement,
    p95 latency, live average precision and error rate.  Every canary and
    shadow row counts in the one stage that its rollout was in."""
    log = log if log is not None else P.served_log(spark, root)
    stages = RO.stage_periods(read_table(spark, root, "rollout_stages"), read_table(spark, root, "deployments"))
    staged = freeze(RO.assign_stages(log.filter(F.col("route").isin(C.CANDIDATE_ROUTES)), stages))
    g = ["model_version_id", "stage"]
    lab = staged.select("id", *g).join(
        P.labelled(spark, root).select(F.col("prediction_row_id").alias("id"), "y", "p", "prediction"), "id")
    pairs = RO.shadow_pairs(log.filter(F.col("route") == "production").unionByName(staged.select(*log.columns)))
    agree = RO.shadow_agreement(pairs).select(
        F.col("candidate_version_id").alias("model_version_id"), F.lit(RO.STAGES[0]).alias("stage"), "pairs",
        F.col("disagreement_rate").alias("disagreement"))
    return (staged.groupBy(*g).agg(F.count("*").alias("rows"), F.bool_or("running").alias("running"))
            .join(RO.p95(staged, g, "latency_ms").withColumnRenamed("p95", "p95_latency_ms"), g, "left")
            .join(E.average_precision(lab, g).select(*g, "average_precision"), g, "left")
            .join(lab.groupBy(*g).agg(F.avg((F.col("prediction") != F.col("y")).cast("double")).alias("error_rate")),
                  g, "left")
            .join(agree, g, "left").withColumn("pairs", F.coalesce("pairs", F.lit(0)))
            .withColumnRenamed("model_version_id", "candidate_version_id"))


def rollout_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Last stage reached, status and first breach of every candidate."""
    log = P.served_log(spark, root)
    gate = gate_of(spark, root, log)
    checked = RO.stage_checks(stage_metrics(spark, root, log))
    return RO.rollout_verdict(gate, checked)


def staged_traffic(log: DataFrame, stages: DataFrame) -> DataFrame:
    """Canary and shadow rows of ``log`` with the ``stage_id`` they belong to: the
    latest one of their version and route that had started, or the first."""
    order = F.array_sort(F.collect_list(F.struct("started_at", F.col("id").alias("stage_id"))))
    periods = stages.groupBy("model_version_id", "route").agg(order.alias("_stages"))
    rows = log.join(bounded_broadcast(periods, RO.MAX_ROLLOUTS), ["model_version_id", "route"])
    begun = F.filter("_stages", lambda s: s["started_at"] <= F.col("created_at"))
    return rows.withColumn("stage_id", F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get("_stages", 0))["stage_id"]).drop("_stages")


def rollout_stage_report(spark: SparkSession, root: str) -> DataFrame:
    """What the candidate did in every stage of its rollouts: traffic and latency,
    agreement with production while in shadow, quality on true labels while live,
    and the first threshold that it broke."""
    deployed = read_table(spark, root, "deployments").select(F.col("id").alias("deployment_id"), "model_version_id")
    stages = freeze(read_table(spark, root, "rollout_stages").join(deployed, "deployment_id", "left")
                    .withColumn("route", F.when(F.col("stage") == "SHADOW", "shadow").otherwise("canary")))
    log = P.served_log(spark, root)
    rows = freeze(staged_traffic(log, stages))
    k = ["stage_id"]
    # pairs are grouped by the stage in place of the version
    pairs = RO.shadow_pairs(log.where("route = 'production'").unionByName(rows.where("route = 'shadow'").withColumn("model_version_id", F.col("stage_id")).select(*log.columns)))
    agreement = RO.shadow_agreement(pairs).select(F.col("candidate_version_id").alias("stage_id"), "pairs", "disagreement_rate")
    known = P.latest(spark, root).where("actual_label IS NOT NULL").select(F.col("prediction_row_id").alias("id"), (F.col("actual_label") >= 0.5).cast("int").alias("y"), F.col("p").alias("label_p"), "is_error")
    labelled = freeze(rows.where("route = 'canary'").select("id", "stage_id").join(known, "id"))
    precision = E.average_precision(labelled, k, score="label_p", places=4).where("positives > 0").select(*k, "average_precision")
    errors = labelled.groupBy(*k).agg(F.count("*").alias("labelled"), F.round(F.avg(F.col("is_error").cast("double")), 4).alias("error_rate"))
    found = stages.select(F.col("id").alias("stage_id"), "deployment_id", "stage", F.col("model_version_id").alias("candidate_version_id"))
    for part in (rows.groupBy(*k).agg(F.count("*").alias("requests")), RO.p95(rows, k, "latency_ms").select(*k, F.round("p95", 2).alias("p95_latency_ms")), agreement, precision, errors):
        found = found.join(part, k, "left")
    shadow, limit = F.col("stage") == "SHADOW", RO.ROLLBACK
    found = (found.withColumn("requests", F.coalesce("requests", F.lit(0))).withColumn("labelled", F.when(~shadow, F.coalesce("labelled", F.lit(0))))
             .withColumn("pairs", F.when(shadow, F.coalesce("pairs", F.lit(0)))).withColumn("disagreement_rate", F.when(shadow, F.coalesce("disagreement_rate", F.lit(0.0)))))
    breach = (F.when((F.col("pairs") >= limit["min_shadow_rows"]) & (F.col("disagreement_rate") > limit["max_disagreement"]), "disagreement")
              .when(F.col("p95_latency_ms") > limit["max_p95_ms"], "latency")
              .when(F.col("average_precision") < limit["min_average_precision"], "average_precision")
              .when(F.col("error_rate") > limit["max_error_rate"], "error_rate"))
    return found.select("stage_id", "deployment_id", "stage", "candidate_version_id", "requests", "p95_latency_ms", "pairs", "disagreement_rate",
                        "labelled", "average_precision", "error_rate", breach.alias("breach"))


def shadow_quality(spark: SparkSession, root: str) -> DataFrame:
    """Candidate and production on requests that both scored and whose outcome is
    known: how well each did, and whose mistakes the candidate mends or makes."""
    log = P.served_log(spark, root)
    twins = log.where("route = 'production'").groupBy("prediction_id").agg(F.min("id").alias("prediction_row_id"))
    outcome = (P.latest(spark, root).where("actual_label IS NOT NULL").join(twins, "prediction_row_id")
               .select("prediction_id", (F.col("actual_label") >= 0.5).cast("int").alias("y")))
    k = ["candidate_version_id", "production_version_id"]
    sides = ["candidate", "production"]
    pairs = RO.shadow_pairs(log).dropna(subset=[f"{s}_{c}" for s in sides for c in ("p", "prediction")])
    pairs = freeze(pairs.select("prediction_id", *k, *[f"{s}_{c}" for s in sides for c in ("p", "prediction")]).join(outcome, "prediction_id"))
    right = {s: F.col(f"{s}_prediction") == F.col("y") for s in sides}
    hits = {s: F.count_if((F.col("y") == 1) & right[s]) for s in sides}
    out = pairs.groupBy(*k).agg(
        F.count("*").alias("pairs"), F.count_if(F.col("y") == 1).alias("positives"),
        *[F.round(safe_div(hits[s], F.count_if(F.col("y") == 1)), 4).alias(f"{s}_recall") for s in sides],
        *[F.round(safe_div(hits[s], F.count_if(F.col(f"{s}_prediction") == 1)), 4).alias(f"{s}_precision") for s in sides],
        F.count_if(right["candidate"] & ~right["production"]).alias("fixed"), F.count_if(right["production"] & ~right["candidate"]).alias("broken"))
    for s in sides:
        ap = E.average_precision(pairs, k, score=f"{s}_p", places=4)
        out = out.join(ap.select(*k, F.col("average_precision").alias(f"{s}_average_precision")), k)
    return out.select(*k, "pairs", "positives", *[f"{s}_{m}" for m in ("average_precision", "recall", "precision") for s in sides], "fixed", "broken")
