"""Staged rollouts on hand-made cases, the quality gate's limits, and every
candidate row counted in one stage."""

import datetime as dt
import os

from tidewatch.operators import rollout as RO
from tidewatch.plans import rollout

DAY = dt.datetime(2026, 3, 1)


def at(days):
    return DAY + dt.timedelta(days=days)


def test_rows_count_in_the_stage_their_rollout_was_in(spark):
    deployments = spark.createDataFrame([("d", "v")], "id string, model_version_id string")
    stages = spark.createDataFrame(
        [("d", "SHADOW", at(0), at(1)), ("d", "CANARY_10", at(1), at(2)), ("d", "CANARY_25", at(2), None)],
        "deployment_id string, stage string, started_at timestamp, ended_at timestamp")
    log = spark.createDataFrame(
        [("early", "v", "shadow", at(-1)), ("late", "v", "shadow", at(1.1)), ("first", "v", "canary", at(1)),
         ("second", "v", "canary", at(5)), ("unknown", "w", "canary", at(5))],
        "id string, model_version_id string, route string, created_at timestamp")
    got = RO.assign_stages(log, RO.stage_periods(stages, deployments)).collect()
    assert {r["id"]: (r["stage"], r["running"]) for r in got} == {
        "early": ("shadow", False), "late": ("shadow", False), "first": ("canary_10", False),
        "second": ("canary_25", True), "unknown": ("canary_10", True)}


def test_each_status_of_a_rollout(spark):
    ok, bad = "CANDIDATE APPROVED", "MODEL PROMOTION REJECTED"
    gate = spark.createDataFrame([("done", ok), ("open", ok), ("slow", ok), ("poor", bad), ("new", ok), ("differs", ok)],
                                 "candidate_version_id string, verdict string")
    good = (10, 0.0, 20.0, 0.9, 0.01)
    rows = [("done", s, False, 9, *good) for s in RO.STAGES] + [("open", s, s == "canary_50", 9, *good) for s in RO.STAGES]
    rows += [("slow", "shadow", False, 9, *good), ("slow", "canary_10", False, 9, 0, None, 50.1, 0.9, 0.01),
             ("slow", "canary_25", False, 9, 0, None, 20.0, 0.9, 0.9), ("poor", "shadow", False, 9, *good),
             ("differs", "shadow", False, 9, 3, 0.26, 20.0, None, None)]
    metrics = spark.createDataFrame(rows, "candidate_version_id string, stage string, running boolean, rows long, "
                                    "pairs long, disagreement double, p95_latency_ms double, "
                                    "average_precision double, error_rate double")
    got = RO.rollout_verdict(gate, RO.stage_checks(metrics)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        "done": ("promoted_100", "COMPLETED", None), "open": ("canary_50", "IN_PROGRESS", None),
        "slow": ("canary_10", "ROLLED_BACK", "p95_latency_ms"), "poor": ("gate", "REJECTED", "quality_gate"),
        "new": ("gate", "IN_PROGRESS", None), "differs": ("shadow", "ROLLED_BACK", "disagreement")}


def test_the_gate_allows_its_tolerance_and_no_more(spark):
    """Recall may fall by 0.02, average precision not at all; a version
    without a production twin must reach 0.5 in both."""
    metrics = spark.createDataFrame(
        [("prod", 0.6, 0.8, 0.7, 0.7, 10.0), ("equal", 0.6, 0.79, 0.7, 0.7, 50.0), ("worse", 0.59, 0.77, 0.7, 0.7, 51.0),
         ("alone", 0.5, 0.5, 0.0, 0.0, 10.0), ("weak", None, 0.5, 0.0, 0.0, 10.0)],
        "model_version_id string, average_precision double, recall double, f1 double, precision double, "
        "p95_latency_ms double")
    pairs = spark.createDataFrame([("equal", "prod"), ("worse", "prod"), ("alone", None), ("weak", None)],
                                  "candidate_version_id string, production_version_id string")
    got = {r["candidate_version_id"]: r["failed"] for r in RO.quality_gate(metrics, pairs).collect()}
    assert got == {"equal": [], "worse": ["average_precision", "latency_p95_ms", "recall"], "alone": [],
                   "weak": ["average_precision"]}


def test_every_candidate_row_counts_in_one_stage(spark, data_dir):
    for sample in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sample)
        log = rollout.P.clean_log(spark, root)
        metrics = rollout.stage_metrics(spark, root)
        assert metrics.agg({"rows": "sum"}).first()[0] == log.filter("route IN ('canary', 'shadow')").count()
    assert rollout.rollout_verdict(spark, root).count() == metrics.select("candidate_version_id").distinct().count()


def precision_by_hand(rows, score):
    """Average precision with equal scores as one step."""
    positives = sum(r["y"] for r in rows)
    steps = [[r["y"] for r in rows if r[score] >= s] for s in sorted({r[score] for r in rows}, reverse=True)]
    new = [sum(a) - sum(b) for a, b in zip(steps, [[], *steps[:-1]])]
    return round(sum(n / positives * sum(s) / len(s) for n, s in zip(new, steps)), 4) if positives else None


def test_stage_report_and_shadow_quality_equal_a_count_by_hand(spark, data_dir):
    for sample in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sample)
        log = [r.asDict() for r in rollout.P.clean_log(spark, root).select(*rollout.P.SERVED_COLUMNS).collect()]
        labels = {r["prediction_row_id"]: r for r in rollout.P.latest(spark, root).collect() if r["actual_label"] is not None}
        stages = spark.read.parquet(f"{root}/rollout_stages.parquet").collect()
        version = {r["id"]: r["model_version_id"] for r in spark.read.parquet(f"{root}/deployments.parquet").collect()}
        production = {r["prediction_id"]: r for r in log if r["route"] == "production"}
        traffic = {s["id"]: [] for s in stages}
        for r in log:
            own = sorted((s["started_at"], s["id"]) for s in stages if version[s["deployment_id"]] == r["model_version_id"]
                         and r["route"] == ("shadow" if s["stage"] == "SHADOW" else "canary"))
            if own:
                traffic[max([s for s in own if s[0] <= r["created_at"]] or own[:1])[1]].append(r)
        report = {r["stage_id"]: r for r in rollout.rollout_stage_report(spark, root).collect()}
        assert report.keys() == traffic.keys()
        for stage, rows in traffic.items():
            got = report[stage]
            assert got["requests"] == len(rows)
            if got["stage"] == "SHADOW":
                pairs = [(r, production[r["prediction_id"]]) for r in rows if r["prediction_id"] in production]
                pairs = [p for p in pairs if None not in (p[0]["prediction"], p[1]["prediction"])]
                differ = sum(a["prediction"] != b["prediction"] for a, b in pairs)
                assert (got["pairs"], got["disagreement_rate"], got["labelled"]) == (len(pairs), round(differ / max(len(pairs), 1), 4), None)
            else:
                known = [{"y": int(labels[r["id"]]["actual_label"] >= 0.5), "p": labels[r["id"]]["p"], "e": labels[r["id"]]["is_error"]} for r in rows if r["id"] in labels]
                assert (got["labelled"], got["pairs"]) == (len(known), None)
                assert got["average_precision"] == precision_by_hand(known, "p")
                assert got["error_rate"] == (round(sum(k["e"] for k in known) / len(known), 4) if known else None)

        compared = {}
        for r in log:
            twin = production.get(r["prediction_id"]) if r["route"] == "shadow" else None
            if twin and twin["id"] in labels and None not in (r["p"], r["prediction"], twin["p"], twin["prediction"]):
                compared.setdefault((r["model_version_id"], twin["model_version_id"]), []).append(
                    {"y": int(labels[twin["id"]]["actual_label"] >= 0.5), "candidate": r["p"], "production": twin["p"], "c": r["prediction"], "q": twin["prediction"]})
        quality = {(r["candidate_version_id"], r["production_version_id"]): r for r in rollout.shadow_quality(spark, root).collect()}
        assert quality.keys() == compared.keys() and quality
        for k, rows in compared.items():
            got = quality[k]
            assert (got["pairs"], got["positives"]) == (len(rows), sum(r["y"] for r in rows))
            for side, said in (("candidate", "c"), ("production", "q")):
                hits = sum(r["y"] and r[said] for r in rows)
                assert got[f"{side}_average_precision"] == (precision_by_hand(rows, side) or 0)
                assert got[f"{side}_recall"] == round(hits / max(sum(r["y"] for r in rows), 1), 4)
                assert got[f"{side}_precision"] == round(hits / max(sum(r[said] for r in rows), 1), 4)
            wrong = {s: sum(r[s] != r["y"] for r in rows) for s in "cq"}
            assert wrong["q"] - wrong["c"] == got["fixed"] - got["broken"]
