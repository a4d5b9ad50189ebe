"""Daily drift against fixed and trailing references."""

import datetime

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.columns import utc_day
from tidewatch.plans import catalog as C
from tidewatch.plans import drift
from tidewatch.sources.tables import read_table

SCORE = ["feature", "method", "score", "p_value", "severity", "is_drifted"]


def as_dict(df):
    return {r.feature: tuple(None if v is None else round(v, 5) if isinstance(v, float) else v for v in r) for r in df.select(*SCORE).collect()}


def test_trailing_scores_equal_those_of_the_week_before_alone(spark, sf):
    t = read_table(spark, sf, "txn_records").cache()
    rows = drift.trailing_drift(spark, sf).cache()
    days = [r[0] for r in t.select(utc_day("event_time")).distinct().collect()]
    assert rows.count() == 12 * len(days) == rows.select("day", "feature").distinct().count()
    first = rows.where(F.col("day") == min(days)).collect()
    assert {(r.score, r.severity, r.is_drifted, r.ref_rows) for r in first} == {(0.0, "NONE", False, 0)}
    assert {(r.method, r.p_value) for r in first} == {("PSI", None), ("Chi-Square", 1.0)}
    for day in (min(days) + datetime.timedelta(3), max(days) - datetime.timedelta(9)):
        d = utc_day("event_time")
        cur, ref = t.where(d == day), t.where((d < day) & (d >= day - datetime.timedelta(7)))
        assert as_dict(rows.where(F.col("day") == day)) == as_dict(drift.feature_drift_of(ref, cur, C.NON_FEATURES))
        counted = {r.feature: (r.ref_rows, r.rows, r.enough_rows) for r in rows.where(F.col("day") == day).collect()}
        amount = F.col("transaction_amount").isNotNull() & ~F.isnan("transaction_amount")
        n = cur.where(amount).count()
        assert counted["transaction_amount"] == (ref.where(amount).count(), n, n >= 500)


@pytest.mark.parametrize("column", ["transaction_amount", "region"])
def test_a_feature_without_values_stays_in_that_days_report(spark, sf, column):
    t = read_table(spark, sf, "txn_records")
    ref, days = t.where(F.col("event_time") < C.DRIFT_START), drift.report_days(t)
    lost = F.when(F.col("day") != F.lit("2026-04-10").cast("date"), F.col(column))
    results, report = drift.drift_report_of(ref, days.withColumn(column, lost), cur_by=["day"])
    assert {r.features for r in report.collect()} == {12}
    gone = results.where((F.col("day") == "2026-04-10") & (F.col("feature") == column)).first()
    assert (gone.score, gone.severity, gone.is_drifted) == (0.0, "NONE", False)
