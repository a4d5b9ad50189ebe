"""Jobs that validate, profile, ingest and snapshot the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import ts_lit
from tidewatch.operators import validation as V
from tidewatch.plans import catalog as C
from tidewatch.session import output_path, run_id
from tidewatch.sources import schemas
from tidewatch.sources.csv_files import read_csv, write_csv
from tidewatch.sources.sinks import append_new_rows, replace_table
from tidewatch.sources.tables import read_table, table_path


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_records")


def validate_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every contract failure of the feed, one row per (txn, column, check)."""
    return V.validate_schema(feed(spark, root), C.CONTRACT, "txn_id")


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the feed."""
    return V.missing_counts(feed(spark, root))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row repeats in the feed and in the prediction log."""
    return (V.duplicate_count(feed(spark, root), "txn_records")
            .unionByName(V.duplicate_count(read_table(spark, root, "predictions"), "predictions")))


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Range, mean and sample deviation of each numeric column."""
    return V.numeric_profile(feed(spark, root), C.NUMERIC + [C.LABEL])


def category_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored values of each categorical column."""
    return V.category_domains(feed(spark, root), C.CONTRACT["allowed"])


def dataset_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Size, positives and schema fingerprint of the feed."""
    return V.dataset_metadata(feed(spark, root), C.LABEL, C.NON_FEATURES)


def dataset_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Order-free fingerprint and version tag of the feed."""
    return V.dataset_checksum(feed(spark, root))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """One verdict for the feed."""
    t = feed(spark, root)
    return V.validation_summary(V.validate_schema(t, C.CONTRACT, "txn_id"), V.missing_counts(t),
                                V.duplicate_count(t, "txn_records"))


def valid_rows(t: DataFrame) -> DataFrame:
    """Rows that pass the feature contract, each distinct row once."""
    ok, _ = V.split_valid(t, C.CONTRACT)
    return ok.dropDuplicates(["txn_id"])


def ingest_feed(spark: SparkSession, path: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Read the raw feed with its declared schema, append rows that pass the
    contract to the clean table and the others, with their failed checks,
    to the quarantine table.  Both appends skip rows already stored, so a
    rerun adds nothing.  Returns the clean table."""
    raw = spark.read.schema(schemas.TXN_RECORDS).parquet(path)
    ok, bad = V.split_valid(raw, C.CONTRACT)
    ok = ok.dropDuplicates(["txn_id"])
    bad = bad.dropDuplicates(["txn_id"])
    append_new_rows(bad, quarantine_path, key=["txn_id"])
    return append_new_rows(ok, clean_path, key=["txn_id"])


def ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed into a clean table and a quarantine table."""
    return ingest_feed(spark, table_path(root, "txn_records"),
                       output_path(spark, root, "tables", "txn_clean"),
                       output_path(spark, root, "tables", "txn_quarantine"))


def snapshot_rows(t: DataFrame) -> DataFrame:
    """Baseline rows (before the drift date) and recent rows (up to the end
    of the span), concatenated with repeats kept and tagged by part."""
    cut, end = ts_lit(C.DRIFT_START), ts_lit(C.SPAN_END)
    base = t.filter(F.col("event_time") < cut).withColumn("part", F.lit("baseline"))
    recent = t.filter((F.col("event_time") >= cut) & (F.col("event_time") < end)).withColumn(
        "part", F.lit("recent"))
    return base.unionByName(recent, allowMissingColumns=True)


def write_snapshot_of(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Store ``rows`` as a dataset version below ``folder``: the rows under
    ``<version_tag>/rows`` and a metadata row under ``<version_tag>/meta``.
    Rewriting a version replaces it."""
    data = rows.drop("part")
    tag = V.dataset_checksum(data)
    meta = (rows.agg(F.count("*").alias("rows"),
                     F.count_if(F.col("part") == "baseline").alias("baseline_rows"),
                     F.count_if(F.col("part") == "recent").alias("recent_rows"),
                     F.count_if(F.col(C.LABEL) == 1).alias("positives"))
            .withColumn("_k", F.lit(1))
            .join(tag.select(F.lit(1).alias("_k"), "version_tag"), "_k").drop("_k"))
    meta = meta.select("version_tag", *[F.col(c).cast("long") for c in
                                        ("rows", "baseline_rows", "recent_rows", "positives")])
    version = meta.select("version_tag").first()["version_tag"]
    replace_table(data, f"{folder}/{version}/rows")
    return replace_table(meta, f"{folder}/{version}/meta")


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot baseline and recent feed rows as one dataset version."""
    return write_snapshot_of(spark, snapshot_rows(feed(spark, root)),
                             output_path(spark, root, "datasets"))


def csv_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The feed exported as CSV files, and read back from them."""
    path = output_path(spark, root, "exports", f"txn_records-{run_id()}")
    write_csv(feed(spark, root), path)
    return read_csv(spark, path, schemas.TXN_RECORDS)
