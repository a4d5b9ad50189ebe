"""Concept drift: sequential detectors over each model version's stream of
label errors.

A detector restarts at every drift, and between two drifts its state at any row
follows from sums and minima over the rows before.  The work is laid out as
follows:

1. every error row gets its exact position ``n`` in its version's stream
   (ordered by arrival time, then label id) from the distributed prefix
   sums -- no version is sorted inside one task;
2. positions are cut into chunks of at most ``chunk_rows`` rows, each packed into
   one row of arrays;
3. a version's next chunks are searched at once: they first settle the states
   they begin with from small summaries of one another (a block scan), then
   each runs the detectors from there;
4. results count up to the first chunk with a drift.  The version goes on behind
   it, one chunk first, then two, four and so on while all stays quiet.

So each task holds one chunk of one version, a quiet stream takes a number of
steps that grows with the logarithm of its length, and no row is read more than a
few times.  ADWIN's window can't be put together from blocks; its chunks follow one
another.  The state behind a chunk is also what a daily job stores between runs.
"""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import detectors as DT
from tidewatch.functions.columns import bounded_broadcast
from tidewatch.functions.ranks import running_sums
from tidewatch.session import freeze

DETECTORS = ("ADWIN", "PageHinkley", "DDM")
MOST_CHUNKS = 4096  # of one version at once
MAX_BROADCAST_ALARMS = 100_000
STATE_ROW = "__state__"
OUT_SCHEMA = "_chunk long, model_version_id string, detector string, level string, alarms array<long>, n long, state string"
BEGIN_SCHEMA = "_chunk long, model_version_id string, state string"


def positions(errors: DataFrame, key: str = "model_version_id", offset: DataFrame | None = None) -> DataFrame:
    """Add ``n``, the 1-based position of each row in its version's stream
    ordered by (received_at, label_id, prediction_row_id), plus the stored
    count per version in ``offset`` (key, n) when continuing a stream."""
    base = errors.withColumn("_t", F.unix_micros("received_at")).withColumn("_one", F.lit(1))
    r = running_sums(base, [key], "_t", ["_one"], tiebreak=["label_id", "prediction_row_id"])
    r = r.withColumnRenamed("cum__one", "n").drop("_t", "_one")
    if offset is not None:
        r = (r.join(offset.select(key, F.col("n").alias("_off")), key, "left")
             .withColumn("n", F.col("n") + F.coalesce("_off", F.lit(0))).drop("_off"))
    return r.withColumn("n", F.col("n").cast("long"))


def _values(packed: pa.Table, column: str) -> np.ndarray:
    return packed[column][0].values.to_numpy(zero_copy_only=False)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as an Arrow table with the columns of a Spark schema."""
    types = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(list(c), types[kind]) for (name, kind), c in zip(fields, columns)})


def _detect_group(detectors):
    """One row per detector and level with the positions of its alarms, and one
    with the state behind the chunk."""
    def fn(block: pa.Table, st: pa.Table) -> pa.Table:
        either = block if len(block) else st
        chunk, key = either["_chunk"][0].as_py(), either["model_version_id"][0].as_py()
        state = json.loads(st["state"][0].as_py()) if len(st) else {}
        found = []
        if len(block):
            n, err = _values(block, "n"), _values(block, "error")
            if "PageHinkley" in detectors:
                al, state["ph"] = DT.page_hinkley(err, state.get("ph"))
                found.append(("PageHinkley", "DRIFT", al))
            if "DDM" in detectors:
                warnings, drifts, state["ddm"] = DT.ddm_positions(_values(block, "is_error"), state.get("ddm"))
                found += [("DDM", "WARNING", warnings), ("DDM", "DRIFT", drifts)]
            if "ADWIN" in detectors:
                al, state["adwin"] = DT.adwin(err, state.get("adwin"))
                found.append(("ADWIN", "DRIFT", al))
            state["n"] = int(n[-1])
        out = [(chunk, key, detector, level, n[at], None, None) for detector, level, at in found if len(at)]
        return _table([*out, (chunk, key, STATE_ROW, None, None, int(state.get("n", 0)), json.dumps(state))], OUT_SCHEMA)
    return fn


def _summaries(stage: int):
    def fn(block: pa.Table, begins: pa.Table) -> pa.Table:
        first = begins.slice(0, 1).to_pylist()[0]
        state, values = json.loads(first["state"]), {"ph": _values(block, "error"), "ddm": _values(block, "is_error")}
        summary = {d: DT.summarise(d, x, state.get(d) or DT.SCANNED[d](), stage) for d, x in values.items()}
        return _table([(first["_chunk"], first["model_version_id"], first["state"], json.dumps(summary))], f"{BEGIN_SCHEMA}, summary string")
    return fn


def _settled(stage: int):
    def fn(blocks: pa.Table) -> pa.Table:
        out, now = [], None
        for b in blocks.sort_by("_chunk").to_pylist():
            state, summary = json.loads(b["state"]), json.loads(b["summary"])
            now = now or {d: state.get(d) or new() for d, new in DT.SCANNED.items()}
            for d, new in DT.SCANNED.items():
                state[d] = {**(state.get(d) or new()), **{k: now[d][k] for k in DT.SETTLED[d][stage]}}
                now[d] = DT.carry(d, now[d], summary[d], stage)
            out.append((b["_chunk"], b["model_version_id"], json.dumps(state)))
        return _table(out, BEGIN_SCHEMA)
    return fn


def packed(errors: DataFrame) -> DataFrame:
    """One row per chunk, with its values as arrays in stream order.  Every search
    shuffles and holds these numbers only; alarms find their labels afterwards."""
    values = F.sort_array(F.collect_list(F.struct("n", F.col("error").cast("double").alias("error"), F.col("is_error").cast("double").alias("is_error"))))
    return errors.groupBy("model_version_id", "_chunk").agg(values.alias("_rows")).select("model_version_id", "_chunk", "_rows.n", "_rows.error", "_rows.is_error")


def block_states(blocks: DataFrame, begins: DataFrame) -> DataFrame:
    """The states in which chunks begin when nothing drifts before them.
    ``begins (_chunk, model_version_id, state)`` has each version's state at its
    first chunk, for all of them."""
    k = ["model_version_id", "_chunk"]
    for stage in range(3):
        summaries = blocks.groupBy(*k).cogroup(begins.groupBy(*k)).applyInArrow(_summaries(stage), f"{BEGIN_SCHEMA}, summary string")
        begins = freeze(summaries.groupBy("model_version_id").applyInArrow(_settled(stage), BEGIN_SCHEMA))
    return begins


def empty_state(spark) -> DataFrame:
    """No state.  As a range, since a list would start Python workers to read it."""
    return spark.range(0).selectExpr("string(id) AS model_version_id", "id AS n", "string(id) AS state")


def detect(errors: DataFrame, state: DataFrame | None = None, detectors=DETECTORS,
           chunk_rows: int = 500_000) -> tuple[DataFrame, DataFrame]:
    """Alarms over streams with positions ``n`` (see ``positions``), continued
    from ``state`` (model_version_id, n, state json).  Returns the alarms and each
    version's state after every chunk (the greatest ``n`` is the last)."""
    v = "model_version_id"
    # chunks count from each version's own stored position, so that a
    # version seen for the first time starts in chunk 0 like the others
    chunk = F.floor((F.col("n") - 1 - F.coalesce("_start", F.lit(0))) / chunk_rows).cast("long")
    if state is None:
        state, started = empty_state(errors.sparkSession), errors.withColumn("_start", F.lit(0))
    else:
        started = errors.join(state.select(v, F.col("n").alias("_start")), v, "left")
    errors = freeze(started.select(v, "n", "received_at", "label_id", "error", F.col("is_error").cast("int").alias("is_error"), chunk.alias("_chunk")))
    blocks = freeze(packed(errors))
    front = freeze(blocks.groupBy(v).agg(F.max("_chunk").alias("last")).join(state.select(v, "state"), v, "left")
                   .select(v, "last", F.lit(0).cast("long").alias("next"), F.lit(1).cast("long").alias("width"), F.coalesce("state", F.lit("{}")).alias("state")))
    results = []
    while True:
        widest = front.agg(F.max(F.least("width", F.col("last") - F.col("next") + 1))).first()[0]
        if widest is None and results:
            break
        begins = front.select(F.explode(F.sequence("next", F.least(F.col("next") + F.col("width") - 1, "last"))).alias("_chunk"), v, "state").toDF("_chunk", v, "state")  # columns apart from those of blocks
        rows = blocks.join(begins.select(v, "_chunk"), [v, "_chunk"], "left_semi")
        if (widest or 1) > 1:
            begins = block_states(rows, begins)
        k = [v, "_chunk"]
        found = freeze(rows.groupBy(*k).cogroup(begins.groupBy(*k)).applyInArrow(_detect_group(tuple(detectors)), OUT_SCHEMA))
        stop = found.where("level = 'DRIFT'").groupBy(v).agg(F.min("_chunk").alias("drifted"))
        sure = freeze(found.join(stop, v, "left").where("drifted IS NULL OR _chunk <= drifted"))
        results.append(sure)
        wider = F.when(F.col("drifted").isNotNull() | F.lit("ADWIN" in detectors), 1).otherwise(F.least(F.col("width") * 2, F.lit(MOST_CHUNKS))).cast("long")
        reached = sure.where(F.col("detector") == STATE_ROW).groupBy(v).agg(F.max_by(F.struct("_chunk", "state", "drifted"), "_chunk").alias("_at")).select(v, "_at.*")
        front = freeze(front.drop("state").join(reached, v).select(v, "last", (F.col("_chunk") + 1).alias("next"), wider.alias("width"), "state").where("next <= last"))
    every = reduce(DataFrame.unionByName, results)
    alarms = every.where(F.col("detector") != STATE_ROW).select(v, "detector", F.explode("alarms").alias("n"), "level")
    return (bounded_broadcast(alarms, MAX_BROADCAST_ALARMS).join(errors.select(v, "n", "received_at", "label_id"), [v, "n"]).select(v, "detector", "n", "received_at", "label_id", "level"),
            every.where(F.col("detector") == STATE_ROW).select(v, "n", "state"))


EVENT_FEATURE = "concept_drift_error_stream"


def combine(alarms: DataFrame) -> DataFrame:
    """One row per flagged stream row with each detector's level and a
    combined severity: CRITICAL when ADWIN and DDM both signal drift,
    HIGH for any other drift, MEDIUM for a warning alone."""
    g = alarms.groupBy("model_version_id", "n", "received_at", "label_id").agg(
        *[F.max(F.when(F.col("detector") == d, F.col("level"))).alias(d) for d in DETECTORS])
    drift = {d: F.coalesce(F.col(d) == "DRIFT", F.lit(False)) for d in DETECTORS}
    sev = (F.when(drift["ADWIN"] & drift["DDM"], "CRITICAL")
           .when(drift["ADWIN"] | drift["PageHinkley"] | drift["DDM"], "HIGH").otherwise("MEDIUM"))
    return g.select("model_version_id", "n", "received_at", "label_id",
                    F.col("ADWIN").alias("adwin"), F.col("PageHinkley").alias("page_hinkley"),
                    F.col("DDM").alias("ddm"), sev.alias("severity"))


def events(alarms: DataFrame, silent=("ADWIN",)) -> DataFrame:
    """Drift events with one scored row per detector: 1.0 / CRITICAL for a
    drift, 0.5 / MEDIUM for a warning, else 0.0 / NONE; threshold 0.5.
    The event is HIGH when any detector drifted, else MEDIUM.  Detectors
    in ``silent`` count as quiet."""
    a = alarms.filter(~F.col("detector").isin(list(silent)))
    g = a.groupBy("model_version_id", "label_id").agg(
        *[F.max(F.when(F.col("detector") == d, F.col("level"))).alias(d) for d in DETECTORS])
    ev = g.withColumn("event_severity", F.when(
        F.array_contains(F.array(*[F.col(d) for d in DETECTORS]), "DRIFT"), "HIGH").otherwise("MEDIUM"))
    rows = ev.select("model_version_id", "label_id", "event_severity", F.explode(F.array(*[
        F.struct(F.lit(d).alias("detector"), F.col(d).alias("level")) for d in DETECTORS])).alias("_d"))
    lv = F.col("_d.level")
    return rows.select(
        "model_version_id", "label_id", "event_severity", F.col("_d.detector").alias("detector"),
        F.lit(EVENT_FEATURE).alias("feature"),
        F.when(lv == "DRIFT", 1.0).when(lv == "WARNING", 0.5).otherwise(0.0).alias("score"),
        F.lit(0.5).alias("threshold"),
        F.when(lv == "DRIFT", "CRITICAL").when(lv == "WARNING", "MEDIUM").otherwise("NONE").alias("severity"))

