"""Laws of the split and the fitted preprocessing: exact class shares per
split, a split that ignores row order and partitioning, statistics fitted
on train rows only, the sorted training vocabulary and exact class weights."""

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import features as FE
from tidewatch.plans import catalog as C
from tidewatch.plans import features

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_split_counts_follow_the_inequalities_exactly(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    valid = features.valid_feed(spark, root)
    split = features.stratified_split(spark, root)
    assert split.count() == valid.count() == split.select("txn_id").distinct().count()
    sizes = {r["is_fraud"]: r["count"] for r in valid.groupBy("is_fraud").count().collect()}
    got = {(r["is_fraud"], r["split"]): r["count"] for r in split.groupBy("is_fraud", "split").count().collect()}
    for cls, n in sizes.items():
        train = sum(1 for r in range(1, n + 1) if 100 * r <= 70 * n)
        val = sum(1 for r in range(1, n + 1) if 70 * n < 100 * r <= 85 * n)
        assert got.get((cls, "train"), 0) == train
        assert got.get((cls, "validation"), 0) == val
        assert got.get((cls, "test"), 0) == n - train - val


def test_split_ignores_row_order_and_partitioning(spark, data_dir):
    valid = features.valid_feed(spark, f"{data_dir}/sf0.01")
    a = FE.stratified_split(valid, C.LABEL, "txn_id", seed=42)
    shuffled = valid.repartition(7, F.rand(3)).orderBy(F.rand(5))
    b = FE.stratified_split(shuffled, C.LABEL, "txn_id", seed=42)
    assert sorted(map(tuple, a.select("txn_id", "split").collect())) == \
        sorted(map(tuple, b.select("txn_id", "split").collect()))
    c = FE.stratified_split(valid, C.LABEL, "txn_id", seed=7)
    assert sorted(map(tuple, a.select("txn_id", "split").collect())) != \
        sorted(map(tuple, c.select("txn_id", "split").collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_scaled_train_rows_have_mean_zero_and_unit_deviation(spark, data_dir, scale):
    s = features.standard_scale(spark, f"{data_dir}/{scale}")
    stats = (s.filter(F.col("split") == "train").groupBy("feature")
             .agg(F.avg("scaled").alias("m"), F.stddev_pop("scaled").alias("sd")).collect())
    assert len(stats) == len(C.NUMERIC)
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert abs(r["sd"] - 1.0) < 1e-9 or abs(r["sd"]) < 1e-12


@pytest.mark.parametrize("scale", SCALES)
def test_one_hot_vocabulary_is_the_sorted_train_values(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    enc = features.one_hot_encode(spark, root)
    split = features.split_rows(features.valid_feed(spark, root))
    for col in C.CATEGORICAL:
        train_vals = sorted(r[0] for r in split.filter(F.col("split") == "train").select(col).distinct().collect())
        slots = enc.filter(F.col("column") == col).select("category", "slot").distinct().collect()
        assert sorted((r["slot"], r["category"]) for r in slots) == list(enumerate(train_vals))
    per_row = enc.groupBy("txn_id", "column").agg(F.sum("indicator").alias("s"))
    assert per_row.filter(~F.col("s").isin(0.0, 1.0)).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_class_weights_are_exact(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    split = features.split_rows(features.valid_feed(spark, root))
    train = split.filter(F.col("split") == "train")
    n = {r["is_fraud"]: r["count"] for r in train.groupBy("is_fraud").count().collect()}
    total = sum(n.values())
    for r in features.class_weights(spark, root).collect():
        assert r["n"] == n[r["is_fraud"]]
        assert abs(r["balanced_weight"] - total / (2 * n[r["is_fraud"]])) < 1e-12
        assert r["pos_weight"] == round(n[0] / n[1], 2)


def test_traffic_split_is_stable_and_monotone_in_percent(spark, data_dir):
    from tidewatch.plans import rollout
    root = f"{data_dir}/sf0.01"
    arms = {}
    for pct in (0, 10, 50, 100):
        rows = rollout.traffic_split(spark, root, percent=pct).collect()
        assert len(rows) == len({r["prediction_id"] for r in rows})
        assert all(0 <= r["bucket"] <= 99 for r in rows)
        arms[pct] = {r["prediction_id"]: r["arm"] for r in rows}
    assert set(arms[0].values()) == {"production"}
    assert set(arms[100].values()) == {"candidate"}
    cand = {p: {k for k, a in arms[p].items() if a == "candidate"} for p in arms}
    assert cand[0] <= cand[10] <= cand[50] <= cand[100]
    again = {r["prediction_id"]: r["bucket"] for r in rollout.traffic_split(spark, root, percent=10).collect()}
    first = {r["prediction_id"]: r["bucket"] for r in rollout.traffic_split(spark, root, percent=10).collect()}
    assert again == first
    off = rollout.traffic_split(spark, root, mode="disabled", percent=50).collect()
    assert {r["arm"] for r in off} == {"production"}


def test_injected_drift_keeps_its_shares_and_its_rows(spark, data_dir):
    from tidewatch.plans import features
    before = spark.read.parquet(f"{data_dir}/sf0.1/txn_records.parquet").where("event_time < '2026-03-30'")
    after = features.inject_drift(spark, f"{data_dir}/sf0.1")
    assert after.exceptAll(features.inject_drift(spark, f"{data_dir}/sf0.1")).count() == 0
    assert after.select("txn_id", "is_fraud").exceptAll(before.select("txn_id", "is_fraud")).count() == 0 == before.count() - after.count()
    r = after.selectExpr("avg(int(device_type like 'mobile%')) AS mobile", "avg(int(region in ('offshore_island', 'metaverse_virtual', 'unknown_proxy_region'))) AS region",
                         "avg(ln(transaction_amount - 120)) AS mean", "stddev(ln(transaction_amount - 120)) AS deviation",
                         "max(abs(average_transaction_amount - 0.8 * transaction_amount)) AS gap").first()
    assert abs(r.mobile - 0.88) < 0.01 and abs(r.region - 0.32) < 0.02 and abs(r["mean"] - 6.0) < 0.03 and abs(r.deviation - 0.6) < 0.02 and r.gap < 0.0051


def test_aligned_features_keep_columns_of_the_request(spark):
    """So that no job has to join them back by id."""
    requests = spark.createDataFrame([("r1", "p1", '{"amount": 5.0}'), ("r2", "p2", None)], "id string, prediction_id string, payload string")
    got = FE.align_features(requests, "payload", ["transaction_amount"], [], {"transaction_amount": "amount"}, keep=("prediction_id",))
    assert sorted(tuple(r) for r in got.collect()) == [("r1", "p1", 5.0), ("r2", "p2", 0.0)]
