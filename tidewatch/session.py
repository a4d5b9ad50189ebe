"""Session construction and shared storage locations.

Jobs that persist results (drift logs, incidents, snapshots, models, stream
checkpoints) write below one root folder.  That root comes from the session:
``tidewatch.output.dir`` when set, otherwise a ``tidewatch`` folder inside the
cluster's checkpoint directory (``spark.checkpoint.dir``).  Both must name
shared storage on a cluster; nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "tidewatch.output.dir"


def build_session(master: str | None = None, app: str = "tidewatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC session time
    zone, adaptive execution with skew-join splitting, Arrow transfer for
    pandas functions, and no web UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, read from the session.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  A
    session running in local mode has one machine, so there a fresh folder
    below the system temporary folder is used when the setting is unset."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and spark.sparkContext.master.startswith("local"):
            import tempfile
            d = tempfile.mkdtemp(prefix="tidewatch-")
            spark.conf.set("spark.checkpoint.dir", d)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return d


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables that jobs append to."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    # the checkpoint dir gets a random sub-folder per SparkContext; keep
    # outputs beside it so that reruns in a new context find earlier results
    parent = os.path.dirname(base.rstrip("/")) if "/" in base else base
    return f"{parent.rstrip('/')}/tidewatch"


def dataset_scope(root: str) -> str:
    """A folder name for the source dataset at ``root``: its last path
    part and a short hash of the whole path, so that outputs derived from
    different sources never mix."""
    import hashlib
    clean = root.rstrip("/")
    base = clean.rsplit("/", 1)[-1] or "root"
    return f"{base}-{hashlib.md5(clean.encode()).hexdigest()[:8]}"


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """Location of an output table derived from the dataset at ``root``."""
    return "/".join([output_root(spark), dataset_scope(root), *parts])


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate result in the checkpoint folder so
    that every later use sees the same rows, even after a recomputation.
    Used for quantile boundaries and fitted statistics."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_id() -> str:
    return uuid.uuid4().hex[:12]
