"""Validation and profiling of feature tables.

A contract is a plain dict:

``required``      columns that must be present and non-missing
``non_negative``  columns that must be >= 0
``ranges``        column -> (low, high), closed
``binary``        columns restricted to {0, 1}
``allowed``       column -> allowed values, compared exactly

Each check is one Column predicate, so validating every row is a single
projection; failures are exploded into one row per (row, column, check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAILURE = T.StructType([T.StructField("column", T.StringType()),
                        T.StructField("check", T.StringType()),
                        T.StructField("value", T.StringType())])


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, c: str) -> F.Column:
    """NULL, or NaN for floating columns."""
    m = F.col(c).isNull()
    return (m | F.isnan(c)) if _is_float(df, c) else m


def failure_checks(df: DataFrame, contract: dict) -> list[F.Column]:
    """One nullable failure struct per (column, check) of the contract; a
    missing value fails only the null check."""
    out = []
    present = set(df.columns)

    def fail(c, check, cond, value):
        out.append(F.when(cond, F.struct(F.lit(c).alias("column"), F.lit(check).alias("check"),
                                         value.cast("string").alias("value"))))
    for c in contract.get("required", []):
        if c not in present:
            out.append(F.struct(F.lit(c).alias("column"), F.lit("missing_column").alias("check"),
                                F.lit(None).cast("string").alias("value")))
            continue
        fail(c, "null", missing(df, c), F.lit(None))
    for c in contract.get("non_negative", []):
        if c in present:
            fail(c, "lower_bound", ~missing(df, c) & (F.col(c) < 0), F.col(c))
    for c, (lo, hi) in contract.get("ranges", {}).items():
        if c in present:
            fail(c, "range", ~missing(df, c) & ~F.col(c).between(lo, hi), F.col(c))
    for c in contract.get("binary", []):
        if c in present:
            fail(c, "binary", ~missing(df, c) & ~F.col(c).isin(0, 1), F.col(c))
    for c, allowed in contract.get("allowed", {}).items():
        if c in present:
            fail(c, "allowed_set", ~missing(df, c) & ~F.col(c).isin(list(allowed)), F.col(c))
    return out


def with_failures(df: DataFrame, contract: dict) -> DataFrame:
    """Add ``failures``: the array of failed checks of each row."""
    checks = failure_checks(df, contract)
    arr = F.filter(F.array(*checks), lambda s: s.isNotNull()) if checks else F.array().cast(
        T.ArrayType(FAILURE))
    return df.withColumn("failures", arr)


def validate_schema(df: DataFrame, contract: dict, key: str) -> DataFrame:
    """Every contract failure as one row per (key, column, check); ``n``
    counts the input rows with that key showing the failure."""
    f = with_failures(df, contract).select(key, F.explode("failures").alias("f"))
    return (f.groupBy(key, F.col("f.column").alias("column"), F.col("f.check").alias("check"))
            .agg(F.first("f.value").alias("value"), F.count("*").alias("n")))


def split_valid(df: DataFrame, contract: dict) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and invalid rows with their failed checks."""
    f = with_failures(df, contract)
    return (f.filter(F.size("failures") == 0).drop("failures"),
            f.filter(F.size("failures") > 0))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) values per column, with their share of all rows."""
    cols = df.columns
    agg = df.select(*[F.count_if(missing(df, c)).alias(c) for c in cols], F.count("*").alias("_n"))
    return (agg.unpivot(["_n"], cols, "column", "missing")
            .select("column", F.col("missing").cast("long"),
                    F.round(F.try_divide(F.col("missing").cast("double"), F.col("_n")), 6).alias("share")))


def duplicate_count(df: DataFrame, name: str) -> DataFrame:
    """Rows that repeat an earlier whole row (NULL equals NULL, NaN equals
    NaN, as in grouping)."""
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("_c"))
    return distinct.agg(F.sum("_c").alias("rows"), F.count("*").alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicates"))


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, min, max, mean and sample standard deviation per column,
    ignoring NULL and NaN; the deviation is NULL below two values."""
    from tidewatch.operators.drift import numeric_long
    long = numeric_long(df, cols)
    prof = long.groupBy(F.col("feature").alias("column")).agg(
        F.count("*").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    spine = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return spine.join(prof, "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "min", "max", "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"))


def category_domains(df: DataFrame, allowed: dict[str, list[str]]) -> DataFrame:
    """Distinct values with counts of each categorical column, NULL
    included, flagged when the value is in the column's allowed set."""
    cols = list(allowed)
    long = df.select(*[F.col(c).cast("string") for c in cols]).unpivot([], cols, "column", "value")
    counts = long.groupBy("column", "value").agg(F.count("*").alias("n"))
    ok = F.lit(False)
    for c, vals in allowed.items():
        ok = F.when(F.col("column") == c, F.coalesce(F.col("value").isin(list(vals)), F.lit(False))).otherwise(ok)
    return counts.select("column", "value", "n", ok.alias("allowed"))


def schema_hash(df: DataFrame, columns: list[str] | None = None) -> str:
    """MD5 of the sorted ``name:type`` strings (Spark simple type names)."""
    import hashlib
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    text = ",".join(sorted(f"{f.name}:{f.dataType.simpleString()}" for f in fields))
    return hashlib.md5(text.encode()).hexdigest()


def dataset_metadata(df: DataFrame, label: str, non_features: list[str]) -> DataFrame:
    """Rows, feature count, positives, positive percentage (4 places) and
    schema fingerprint of a labelled table."""
    features = len([c for c in df.columns if c not in non_features])
    h = schema_hash(df)
    agg = df.agg(F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    return agg.select(
        F.col("rows").cast("long"), F.lit(features).cast("long").alias("features"),
        F.col("positives").cast("long"),
        F.round(F.try_divide(100.0 * F.col("positives"), F.col("rows")), 4).alias("positive_pct"),
        F.lit(h).alias("schema_hash"))


def dataset_checksum(df: DataFrame) -> DataFrame:
    """Order-free content fingerprint of a table.

    Each row is hashed (MD5 of its JSON form); four 32-bit slices of the
    row hashes are summed exactly as ``decimal(38,0)`` and hashed again with
    the row count.  The sums do not depend on order or partitioning, and
    adding, removing, repeating or changing a row changes them."""
    row = F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    parts = [F.conv(F.substring(row, 1 + 8 * i, 8), 16, 10).cast("decimal(38,0)") for i in range(4)]
    agg = df.select(*[p.alias(f"_s{i}") for i, p in enumerate(parts)]).agg(
        F.count("*").alias("rows"), *[F.sum(f"_s{i}").alias(f"_s{i}") for i in range(4)])
    digest = F.md5(F.concat_ws(":", F.col("rows").cast("string"),
                               *[F.coalesce(F.col(f"_s{i}").cast("string"), F.lit("0")) for i in range(4)]))
    return agg.select(F.col("rows").cast("long"), digest.alias("digest")).withColumn(
        "version_tag", F.concat(F.lit("ds_"), F.substring("digest", 1, 8)))


def validation_summary(failures: DataFrame, missing: DataFrame, duplicates: DataFrame) -> DataFrame:
    """PASSED only with no contract failures, no missing cells and no
    duplicate rows."""
    parts = (failures.select(F.lit("failures").alias("k"), F.lit(1).cast("long").alias("v"))
             .unionByName(missing.select(F.lit("missing").alias("k"), F.col("missing").cast("long").alias("v")))
             .unionByName(duplicates.select(F.lit("duplicates").alias("k"),
                                            F.col("duplicates").cast("long").alias("v"))))
    one = parts.agg(*[F.coalesce(F.sum(F.when(F.col("k") == k, F.col("v"))), F.lit(0)).cast("long").alias(k)
                      for k in ("failures", "missing", "duplicates")])
    ok = (F.col("failures") == 0) & (F.col("missing") == 0) & (F.col("duplicates") == 0)
    return one.select("failures", "missing", "duplicates",
                      F.when(ok, "PASSED").otherwise("WARNINGS/FAILED").alias("status"))
