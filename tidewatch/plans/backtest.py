"""What would have happened under another retraining policy.

The feed is replayed week by week.  Every model learns from what was known when
it was trained and is judged on the week that followed."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import ts_lit, utc_day
from tidewatch.operators import training as TR
from tidewatch.plans import catalog as C
from tidewatch.plans import drift as PD
from tidewatch.plans import features as PF
from tidewatch.plans.retraining import fit_rows
from tidewatch.session import freeze

FOREST = {"trees": 100, "depth": 12}
WEEKS = 8
METRICS = ["average_precision", "recall", "precision"]
SCHEMA = "policy string, week_start date, trained_until date, test_rows bigint, positives bigint, average_precision double, recall double, precision double"


def before(rows: DataFrame, day: date) -> DataFrame:
    return rows.where(F.col("event_time") < ts_lit(day.isoformat()))


def week_of(rows: DataFrame, start: date) -> DataFrame:
    return before(rows, start + timedelta(days=7)).where(F.col("event_time") >= ts_lit(start.isoformat()))


def drift_retrainings(rows: DataFrame, weeks: list[date]) -> dict[date, date]:
    """Per week, when its model was trained if only actionable drift of the week
    before, against the rows that the current model knows, leads to a new one."""
    trained = {weeks[0]: weeks[0]}
    for last, week in zip(weeks, weeks[1:]):
        _, report = PD.drift_report_of(before(rows, trained[last]), week_of(rows, last))
        trained[week] = week if report.first()["actionable"] else trained[last]
    return trained


def replay(rows: DataFrame, first: date, params: dict = FOREST) -> DataFrame:
    """Compare the policies ``never``, ``weekly`` and ``on_drift`` on valid
    transactions, from the second week after ``first`` on.

    One row per policy and week that has rows.  Policies that trained at the same
    time share the model, so their figures agree; these are null if the training
    rows held one class only."""
    weeks = [first + timedelta(days=7 * w) for w in range(1, WEEKS)]
    spark, rows = rows.sparkSession, freeze(rows)
    number = F.floor(F.datediff(utc_day("event_time"), F.lit(first)) / 7)
    sizes = {weeks[r["w"] - 1]: (r["n"], r["positives"]) for r in rows.groupBy(number.alias("w")).agg(
        F.count("*").alias("n"), F.count_if(F.col(C.LABEL) == 1).alias("positives")).where(F.col("w").between(1, WEEKS - 1)).collect()}
    policies = {"never": dict.fromkeys(weeks, weeks[0]), "weekly": {w: w for w in weeks}, "on_drift": drift_retrainings(rows, weeks)}
    tests: dict[date, set[date]] = {}
    for trained in policies.values():
        for week in sizes:
            tests.setdefault(trained[week], set()).add(week)

    def judge(until: date) -> DataFrame | None:
        """The weeks that the model trained at ``until`` has to predict, scored."""
        known = before(rows, until)
        if known.select(C.LABEL).distinct().count() < 2:
            return None
        model = fit_rows(known, "random_forest", params, "balanced")
        ahead = reduce(DataFrame.unionByName, [week_of(rows, w).withColumn("test", F.lit(f"{until} {w}")) for w in sorted(tests[until])])
        return freeze(TR.score(model, ahead.withColumn("label", F.col(C.LABEL)), ["test", "label"]))

    scored = [s for s in TR.at_once(spark, judge, sorted(tests)) if s is not None]
    found = {r["test"]: r for r in TR.test_metrics(reduce(DataFrame.unionByName, scored), by="test").collect()} if scored else {}
    out = []
    for policy, trained in policies.items():
        for week, (n, positives) in sorted(sizes.items()):
            r = found.get(f"{trained[week]} {week}")
            out.append((policy, week, trained[week], n, positives, *[float(r[m]) if r else None for m in METRICS]))
    return spark.createDataFrame(out, SCHEMA)


def retraining_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Fraud detection week by week under three retraining policies: never again,
    every week, and only after actionable drift."""
    return replay(PF.valid_feed(spark, root), date.fromisoformat(C.SPAN_START))
