"""Concept drift over an error log that grows run by run.

Labels arrive late and out of order, while the detectors need each model
version's errors in (received_at, label_id) order.  ``advance`` therefore
appends the new errors to a stored log and continues each version from the
last stored detector state before its first new error, replaying the errors
behind it.  The alarms are those of one pass over the whole log, however it
was cut into runs.

Three append-only tables lie below one folder: ``errors``, ``alarms`` and
``runs``.  ``runs`` holds the detector states and is written last, as one
file: alarms count only once their run stands there, and errors without a
finished run are taken up by the next one.  A job stopped between any two
writes loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bounded_broadcast, utc_day
from tidewatch.operators import concept as CD
from tidewatch.session import freeze, run_id
from tidewatch.sources.sinks import append_new_rows, table_exists

ERROR_COLUMNS = ["label_id", "prediction_row_id", "model_version_id", "received_at", "error", "is_error"]
ALARM_COLUMNS = ["model_version_id", "detector", "n", "received_at", "label_id", "level"]
KEY = ["label_id", "prediction_row_id"]
ORDER = ["received_at", *KEY]
VERSION = "model_version_id"
NO_VERSION = ""  # stored for errors without a version, so that joins find them
MAX_VERSIONS = 100_000


def _with_limits(runs: DataFrame) -> DataFrame:
    """Add ``valid_to``: a later run that replayed a version from position
    ``base_n`` replaces all that stood behind it (NULL: nothing replaced)."""
    later = Window.partitionBy(VERSION).orderBy(F.desc("step")).rangeBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("valid_to", F.min("base_n").over(later))


def _stands() -> F.Column:
    return F.col("valid_to").isNull() | (F.col("n") <= F.col("valid_to"))


def _starting_points(pending: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Per version with new errors: the last standing detector state before
    the first of them (``base_n`` 0 and no state when there is none)."""
    first = pending.groupBy(VERSION).agg(F.min(F.struct(*ORDER)).alias("_first"))
    if runs is None:
        return first.select(VERSION, F.lit(0).cast("long").alias("base_n"), F.lit(None).cast("string").alias("state"),
                            F.lit(None).cast(pending.select(F.struct(*ORDER).alias("s")).schema["s"].dataType)
                            .alias("_after"))
    states = _with_limits(runs).filter(_stands()).select(VERSION, "n", "state", F.struct(*ORDER).alias("_after"))
    best = (first.join(states, VERSION).filter(F.col("_after") < F.col("_first"))
            .groupBy(VERSION).agg(F.max_by(F.struct("n", "state", "_after"), "n").alias("_b")))
    return (first.join(best, VERSION, "left")
            .select(VERSION, F.coalesce("_b.n", F.lit(0)).cast("long").alias("base_n"), "_b.state", "_b._after"))


def advance(spark: SparkSession, folder: str, errors: DataFrame, detectors=("PageHinkley", "DDM")) -> None:
    """Add ``errors`` (already stored ones are skipped) and bring the
    detectors up to date."""
    runs = spark.read.parquet(f"{folder}/runs") if table_exists(spark, f"{folder}/runs") else None
    step = 1 if runs is None else runs.agg(F.max("step")).first()[0] + 1
    new = (errors.select(*ERROR_COLUMNS).withColumn(VERSION, F.coalesce(VERSION, F.lit(NO_VERSION)))
           .withColumn("step", F.lit(step).cast("long")).withColumn("day", utc_day("received_at")))
    log = append_new_rows(new, f"{folder}/errors", key=KEY, partition_by=["day"])
    start = freeze(_starting_points(log.filter(F.col("step") == step), runs))
    reach = start.agg(F.count("*").alias("versions"), F.count("_after.received_at").alias("continued"),
                      F.min("_after.received_at").alias("oldest")).first()
    if not reach["versions"]:
        return
    if reach["oldest"] is not None and reach["continued"] == reach["versions"]:
        log = log.filter(F.col("day") >= F.lit(reach["oldest"].date()) - F.expr("INTERVAL 1 DAY"))
    behind = (log.join(bounded_broadcast(start.select(VERSION, "_after"), MAX_VERSIONS), VERSION)
              .filter(F.col("_after").isNull() | (F.struct(*ORDER) > F.col("_after"))).select(*ERROR_COLUMNS))
    rows = freeze(CD.positions(behind, offset=start.select(VERSION, F.col("base_n").alias("n"))))
    known = start.filter(F.col("state").isNotNull()).select(VERSION, F.col("base_n").alias("n"), "state")
    alarms, states = CD.detect(rows, known, detectors)
    run = run_id()
    alarms.select(*ALARM_COLUMNS, F.lit(run).alias("run")).write.mode("append").parquet(f"{folder}/alarms")
    (states.dropDuplicates([VERSION, "n"]).join(rows.select(VERSION, "n", *ORDER), [VERSION, "n"])
     .join(start.select(VERSION, "base_n"), VERSION)
     .select(F.lit(step).cast("long").alias("step"), F.lit(run).alias("run"), VERSION, "base_n", "n", "state", *ORDER)
     .coalesce(1).write.mode("append").parquet(f"{folder}/runs"))


def standing_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The alarms that no later run has replaced."""
    if not table_exists(spark, f"{folder}/runs"):
        return spark.createDataFrame([], "model_version_id string, detector string, n bigint, "
                                         "received_at timestamp, label_id string, level string")
    limits = _with_limits(spark.read.parquet(f"{folder}/runs")).select("run", VERSION, "valid_to").distinct()
    return (spark.read.parquet(f"{folder}/alarms").join(limits, ["run", VERSION]).filter(_stands())
            .withColumn(VERSION, F.nullif(F.col(VERSION), F.lit(NO_VERSION))).select(*ALARM_COLUMNS))
