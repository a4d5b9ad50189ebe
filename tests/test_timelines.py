"""Totals over earlier rows against a plain sum, and what follows from them."""

import datetime
import random

from tests.compare import rows
from tidewatch.functions.timelines import totals_before
from tidewatch.operators.account_history import account_history
from tidewatch.operators.incident_impact import incident_impact

START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def at(hours: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=hours)


def test_totals_take_strictly_earlier_rows_across_spans(spark):
    rng = random.Random(3)
    own = [(i, "hot" if i % 3 else "cold", at(rng.randrange(40) / 4), rng.randrange(9) if i % 7 else None) for i in range(300)]
    own += [(900, None, at(1), 5), (901, "hot", None, 5)]
    df = spark.createDataFrame(own, "id int, g string, t timestamp, w int")
    got = {r.id: r.before_w for r in totals_before(df, ["g"], "t", ["w"], span_seconds=1800).collect()}
    assert got == {i: sum(w or 0 for _, h, s, w in own[:300] if h == g and s < t) for i, g, t, _ in own[:300]}


def test_account_history_never_looks_ahead(spark):
    own = [(1, 7, at(0), 10.0), (2, 7, at(0), 30.0), (3, 7, at(24), float("nan")), (4, 7, at(24.5), 5.0), (5, 8, at(1), None), (6, 8, at(2), 1.0)]
    schema = "txn_id bigint, account_id bigint, event_time timestamp, transaction_amount double"
    early = account_history(spark.createDataFrame(own, schema))
    assert [(r[0], r[3], r[4]) for r in sorted(early.collect())] == [(1, 0, None), (2, 0, None), (3, 2, 20.0), (4, 1, 20.0), (5, 0, None), (6, 1, None)]
    later = account_history(spark.createDataFrame([(9, 7, at(30), 99.0), *reversed(own), own[0]], schema)).where("txn_id < 9")
    assert rows(later.toPandas(), later.columns) == rows(early.toPandas(), early.columns)
    assert account_history(spark.createDataFrame([], schema)).count() == 0


def test_incidents_count_the_traffic_they_cover(spark):
    incidents = spark.createDataFrame([("a", "v", at(1), at(3)), ("b", "v", at(2), None), ("c", "idle", at(0), None)],
                                      "id string, model_version_id string, opened_at timestamp, resolved_at timestamp")
    served = spark.createDataFrame(
        [("v", at(1), 1.0, True, 50.25, "east"), ("v", at(2), 0.0, True, 9.0, "west"), ("v", at(3), 1.0, False, 7.0, "east"), ("v", at(0.9), 1.0, True, 1.0, "east"),
         ("other", at(2), 1.0, True, 1.0, "east")],
        "model_version_id string, created_at timestamp, actual_label double, is_error boolean, transaction_amount double, region string")
    got = {tuple(r) for r in incident_impact(incidents, served, ["region"]).collect()}
    assert got == {("a", "ALL", "ALL", 2, 1.0, 2, 1, 1, 50.25), ("a", "region", "east", 1, 0.5, 1, 1, 0, 50.25), ("a", "region", "west", 1, 0.5, 1, 0, 1, 0.0),
                   ("b", "ALL", "ALL", 2, 1.0, 2, 0, 1, 0.0), ("b", "region", "west", 1, 0.5, 1, 0, 1, 0.0), ("b", "region", "east", 1, 0.5, 1, 0, 0, 0.0),
                   ("c", "ALL", "ALL", 0, None, 0, 0, 0, 0.0)}
