"""Candidate rollout: traffic routing, shadow comparison, arm summaries,
the offline quality gate and the staged rollout verdict.

Routing is a pure function of the request id (a stable hash bucket), so
the same request lands in the same arm on every run, engine and
partitioning, and raising the canary percentage only moves requests from
production to the candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import bounded_broadcast, hash_bucket
from tidewatch.operators.drift import exact_quantiles

ROUTE_SALT = "route"


def traffic_split(df: DataFrame, key: str, mode: str = "canary", percent: int = 10,
                  salt: str = ROUTE_SALT) -> DataFrame:
    """``(key, bucket, arm)`` per distinct key: bucket 0..99 from a stable
    hash; 'candidate' when the mode is 'canary' and bucket < percent."""
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie in 0..100")
    b = hash_bucket(key, 100, salt)
    arm = F.when((F.lit(mode) == "canary") & (F.col("bucket") < percent), "candidate").otherwise("production")
    return (df.select(key).filter(F.col(key).isNotNull()).distinct()
            .withColumn("bucket", b).withColumn("arm", arm))


def shadow_pairs(log: DataFrame) -> DataFrame:
    """Each shadow row with the production row of the same request."""
    prod = (log.filter(F.col("route") == "production")
            .groupBy("prediction_id")
            .agg(F.min_by(F.struct("model_version_id", "p", "prediction", "latency_ms"), "id").alias("_p")))
    sh = log.filter(F.col("route") == "shadow")
    return sh.join(prod, "prediction_id").select(
        "prediction_id", F.col("_p.model_version_id").alias("production_version_id"),
        F.col("model_version_id").alias("candidate_version_id"),
        F.col("_p.p").alias("production_p"), F.col("p").alias("candidate_p"),
        F.col("_p.prediction").alias("production_prediction"), F.col("prediction").alias("candidate_prediction"),
        F.col("_p.latency_ms").alias("production_latency_ms"), F.col("latency_ms").alias("candidate_latency_ms"))


def p95(df: DataFrame, by: list[str], value: str, q: float = 0.95) -> DataFrame:
    """Exact linearly interpolated quantile of the non-null values per group."""
    x = df.select(*by, F.col(value).cast("double").alias("value")).filter(
        F.col("value").isNotNull() & ~F.isnan("value"))
    return exact_quantiles(x, by, [q]).select(*by, F.col("q").alias("p95"))


def arm_summary(log: DataFrame, by=("model_version_id", "route")) -> DataFrame:
    """Requests, p95 latency (2 places) and mean probability (4 places) per arm."""
    by = list(by)
    agg = log.groupBy(*by).agg(F.count("*").cast("long").alias("requests"),
                               F.round(F.avg("p"), 4).alias("mean_p"))
    lat = p95(log, by, "latency_ms")
    return agg.join(lat, by, "left").select(*by, "requests", F.round("p95", 2).alias("p95_latency_ms"), "mean_p")


def shadow_agreement(pairs: DataFrame) -> DataFrame:
    """Agreement of candidate and production decisions per candidate."""
    ok = pairs.filter(F.col("production_prediction").isNotNull() & F.col("candidate_prediction").isNotNull())
    both_p = F.col("candidate_p").isNotNull() & F.col("production_p").isNotNull()
    agg = ok.groupBy("candidate_version_id").agg(
        F.count("*").cast("long").alias("pairs"),
        F.count_if(F.col("production_prediction") == F.col("candidate_prediction")).cast("long").alias("agree"),
        F.avg(F.when(both_p, F.abs(F.col("candidate_p") - F.col("production_p")))).alias("_gap"))
    rate = F.when(F.col("pairs") == 0, 1.0).otherwise(F.col("agree") / F.col("pairs"))
    return agg.select("candidate_version_id", "pairs", "agree", (F.col("pairs") - F.col("agree")).alias("disagree"),
                      F.round(rate, 4).alias("agreement_rate"), F.round(1.0 - rate, 4).alias("disagreement_rate"),
                      F.round("_gap", 4).alias("mean_abs_gap"))

# ------------------------------------------------------------- quality gate


GATE_TOLERANCE = {"average_precision": 0.0, "recall": 0.02, "f1": 0.02, "precision": 0.02}
GATE_FLOOR = {"average_precision": 0.50, "recall": 0.50}
MAX_P95_MS = 50.0


def quality_gate(metrics: DataFrame, pairs_of: DataFrame, tolerance=None, floor=None,
                 max_p95_ms: float = MAX_P95_MS) -> DataFrame:
    """Judge candidates against their production version.

    ``metrics`` has one row per version with the gate metrics and
    ``p95_latency_ms``; ``pairs_of`` maps ``candidate_version_id`` to
    ``production_version_id`` (NULL without one).  A metric passes when
    candidate >= production - tolerance; without production metrics the
    floors apply and the other metrics are skipped; a missing candidate
    metric counts 0; latency is checked only when positive."""
    tolerance = tolerance or GATE_TOLERANCE
    floor = floor or GATE_FLOOR
    names = list(tolerance)
    c = metrics.select(F.col("model_version_id").alias("candidate_version_id"),
                       *[F.col(n).alias(f"c_{n}") for n in names], F.col("p95_latency_ms").alias("c_lat"))
    p = metrics.select(F.col("model_version_id").alias("production_version_id"),
                       *[F.col(n).alias(f"p_{n}") for n in names], F.lit(True).alias("_has_prod"))
    j = pairs_of.join(c, "candidate_version_id", "left").join(p, "production_version_id", "left")
    has_prod = F.coalesce(F.col("_has_prod"), F.lit(False))
    failed = []
    for n in names:
        cand = F.coalesce(F.col(f"c_{n}"), F.lit(0.0))
        vs_prod = cand >= F.col(f"p_{n}") - F.lit(tolerance[n])
        alone = (cand >= F.lit(floor[n])) if n in floor else F.lit(True)
        ok = F.when(has_prod & F.col(f"p_{n}").isNotNull(), vs_prod).otherwise(alone)
        failed.append(F.when(~ok, F.lit(n)))
    lat_ok = F.when(F.col("c_lat") > 0, F.col("c_lat") <= max_p95_ms).otherwise(True)
    failed.append(F.when(~lat_ok, F.lit("latency_p95_ms")))
    arr = F.array_sort(F.filter(F.array(*failed), lambda x: x.isNotNull()))
    return j.select("candidate_version_id", "production_version_id",
                    F.when(F.size(arr) == 0, "CANDIDATE APPROVED").otherwise("MODEL PROMOTION REJECTED")
                    .alias("verdict"), arr.alias("failed"))

# ------------------------------------------------------------- rollout verdict


STAGES = ["shadow", "canary_10", "canary_25", "canary_50"]
ROLLBACK = {"max_disagreement": 0.25, "min_shadow_rows": 3, "max_p95_ms": 50.0,
            "min_average_precision": 0.50, "max_error_rate": 0.05}


MAX_ROLLOUTS = 100_000


def stage_periods(stages: DataFrame, deployments: DataFrame) -> DataFrame:
    """One row per version with its rollout stages in order of their start."""
    named = stages.join(deployments.select(F.col("id").alias("deployment_id"), "model_version_id"), "deployment_id")
    return named.groupBy("model_version_id").agg(F.array_sort(F.collect_list(F.struct(
        "started_at", F.lower("stage").alias("stage"), F.col("ended_at").isNull().alias("running")))).alias("stages"))


def assign_stages(log: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``stage`` and ``running`` (the stage has not ended) to canary and
    shadow rows: the last stage of the row's own kind that had started when
    the row was scored.  A row scored before any takes the first; a version
    without recorded stages has its rows in ``shadow`` or ``canary_10``."""
    shadow = F.col("route") == "shadow"
    own = F.filter("stages", lambda s: (s["stage"] == STAGES[0]) == shadow)
    begun = F.filter(own, lambda s: s["started_at"] <= F.col("created_at"))
    entry = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(own, F.lit(1)))
    return (log.join(bounded_broadcast(periods, MAX_ROLLOUTS), "model_version_id", "left")
            .withColumn("_s", entry)
            .withColumn("stage", F.coalesce("_s.stage", F.when(shadow, STAGES[0]).otherwise(STAGES[1])))
            .withColumn("running", F.coalesce("_s.running", F.lit(True))).drop("_s", "stages"))


def stage_checks(stage_metrics: DataFrame, thresholds=None) -> DataFrame:
    """The first failing threshold of each (candidate, stage) row, NULL
    when it passes.  ``stage_metrics`` holds ``rows``, ``disagreement``,
    ``p95_latency_ms``, ``average_precision`` and ``error_rate``."""
    t = thresholds or ROLLBACK
    breach = (F.when((F.col("stage") == "shadow") & (F.col("pairs") >= t["min_shadow_rows"]) &
                     (F.col("disagreement") > t["max_disagreement"]), F.lit("disagreement"))
              .when(F.col("p95_latency_ms") > t["max_p95_ms"], F.lit("p95_latency_ms"))
              .when(F.col("average_precision") < t["min_average_precision"], F.lit("average_precision"))
              .when(F.col("error_rate") > t["max_error_rate"], F.lit("error_rate")))
    return stage_metrics.withColumn("breach", breach)


def rollout_verdict(gate: DataFrame, checked: DataFrame) -> DataFrame:
    """Per candidate: REJECTED at the gate; else the first breached stage
    gives ROLLED_BACK; a passed and ended canary_50 gives COMPLETED; otherwise
    IN_PROGRESS at the last stage that had traffic."""
    names = F.array(*[F.lit(s) for s in STAGES])
    idx = F.array_position(names, F.col("stage")).cast("int") - 1
    c = checked.filter(F.col("rows") > 0).withColumn("_i", idx)
    agg = c.groupBy("candidate_version_id").agg(
        F.min(F.when(F.col("breach").isNotNull(), F.col("_i"))).alias("_bi"),
        F.max("_i").alias("_last"), F.max_by("running", "_i").alias("_running"),
        F.min_by("breach", F.when(F.col("breach").isNotNull(), F.col("_i"))).alias("_breach"))
    j = gate.select("candidate_version_id", "verdict").join(agg, "candidate_version_id", "left")
    completed = (F.col("_last") == len(STAGES) - 1) & ~F.col("_running")
    rejected = F.col("verdict") != "CANDIDATE APPROVED"
    status = (F.when(rejected, "REJECTED").when(F.col("_bi").isNotNull(), "ROLLED_BACK")
              .when(completed, "COMPLETED").otherwise("IN_PROGRESS"))
    stage = (F.when(rejected, F.lit("gate"))
             .when(F.col("_bi").isNotNull(), F.element_at(names, F.col("_bi") + 1))
             .when(completed, F.lit("promoted_100"))
             .when(F.col("_last").isNotNull(), F.element_at(names, F.col("_last") + 1))
             .otherwise(F.lit("gate")))
    breach = F.when(rejected, F.lit("quality_gate")).otherwise(F.col("_breach"))
    return j.select("candidate_version_id", stage.alias("last_stage"), status.alias("status"),
                    breach.alias("first_breach"))
