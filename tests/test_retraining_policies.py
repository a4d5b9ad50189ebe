"""Retraining on later knowledge: nothing may learn from what came after it."""

import datetime

from pyspark.sql import functions as F

from tidewatch.plans import backtest, feedback
from tidewatch.plans import catalog as C
from tidewatch.plans import features as PF

FIRST = datetime.date(2026, 3, 2)
SMALL = {"trees": 3, "depth": 3}
ROUNDS = {"rounds": 3, "depth": 2, "rate": 0.3, "subsample": 1.0, "colsample": 1.0}


def test_backtested_models_know_nothing_of_later_weeks(spark, sf):
    feed = PF.valid_feed(spark, sf)
    rows = {(r.policy, r.week_start): r for r in backtest.replay(feed, FIRST, SMALL).collect()}
    assert len(rows) == 21 and all(r.trained_until <= r.week_start for r in rows.values())
    assert {r.trained_until for (p, _), r in rows.items() if p == "never"} == {datetime.date(2026, 3, 9)}
    assert all(r.trained_until == week for (p, week), r in rows.items() if p == "weekly")
    same: dict = {}
    for r in rows.values():
        assert same.setdefault((r.week_start, r.trained_until), tuple(r)[3:]) == tuple(r)[3:]

    turn = datetime.date(2026, 3, 23)
    flipped = feed.withColumn(C.LABEL, F.when(F.col("event_time") >= F.lit(turn), 1 - F.col(C.LABEL)).otherwise(F.col(C.LABEL)))
    again = {(r.policy, r.week_start): r for r in backtest.replay(flipped, FIRST, SMALL).collect()}
    assert all(again[k] == r for k, r in rows.items() if k[1] < turn)


def test_late_labels_teach_nothing(spark):
    cut = datetime.datetime(2026, 4, 13, tzinfo=datetime.timezone.utc)
    day = datetime.timedelta(days=1)
    joined = spark.createDataFrame(
        [("a", "old", cut - 9 * day, cut - 2 * day, 0, 0.1), ("b", "old", cut - 9 * day, cut - 2 * day, 1, 0.1), ("c", "old", cut - 9 * day, cut, 0, 0.1),
         ("d", "unknown", cut - day, cut + day, 1, 0.2), ("e", "new", cut, cut + day, 1, 0.3), ("f", "new", cut, cut + 2 * day, 0, 0.3)],
        "label_id string, prediction_row_id string, created_at timestamp, received_at timestamp, y int, p double").withColumn("model_version_id", F.lit("v"))
    got = {(r.prediction_row_id, r.side, r[C.LABEL], r.logged) for r in feedback.known_outcomes(joined, "2026-04-13").collect()}
    assert got == {("old", "train", 1, 0.1), ("new", "test", 0, 0.3)}


def test_retrained_models_are_compared_on_the_same_rows(spark, scratch):
    """The amount alone decides; the logged scores say the opposite."""
    amount = F.col("id") % 10
    rows = spark.range(400).select(
        F.when(F.col("id") < 300, "learns").when(F.col("id") < 350, "one class").otherwise("untested").alias("model_name"),
        F.when((F.col("id") % 3 == 0) & (F.col("id") < 350), "test").otherwise("train").alias("side"),
        F.when(F.col("id").between(300, 349), 0).otherwise((amount > 7).cast("long")).cast("long").alias(C.LABEL), (1 - amount / 10).alias("logged"),
        *[F.lit("x").alias(c) if c in C.CATEGORICAL else (amount.cast("double") if c == "transaction_amount" else F.lit(1.0)).alias(c) for c in C.FEATURES])
    got = {r.model_name: r for r in feedback.retrain_and_compare(rows, f"{scratch}/feedback-models", ROUNDS).collect()}
    assert set(got) == {"learns", "one class"}
    assert got["learns"].new_average_precision == got["learns"].new_roc_auc == 1.0 and got["learns"].logged_roc_auc == 0.0
    assert got["one class"].new_roc_auc is None and got["one class"].logged_roc_auc == 0.5
