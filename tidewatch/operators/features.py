"""Feature preparation: splitting, scaling, encoding, payload alignment,
class weights, value bands and drift injection.

Fitted state (means, deviations, vocabularies) is computed with Spark
aggregates over the training split only and kept as a small table of
statistics.  ``preprocessing_stage`` turns it into an MLlib
``SQLTransformer`` so that a model and its preprocessing save and load as
one ``PipelineModel``.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import as_double, hash_uniform
from tidewatch.functions.ranks import running_sums

# ------------------------------------------------------------------ splitting


def stratified_split(df: DataFrame, label: str, key: str, sizes=(0.7, 0.15, 0.15),
                     seed: int = 42) -> DataFrame:
    """Three-way split keeping class shares exactly.

    Within each class of n rows, rows are ranked r = 1..n by a seeded hash
    of the key (ties broken by the key); train holds 100 r <= 100 a n,
    validation 100 r <= 100 (a + b) n, test the rest.  The assignment does
    not depend on row order or partitioning.  Ranks come from distributed
    running counts, so a large class is never held by one task."""
    a, b, c = sizes
    if abs(a + b + c - 1.0) > 1e-9:
        raise ValueError("split sizes must sum to 1")
    pa, pb = round(a * 100), round((a + b) * 100)
    base = df.select(key, label).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))).withColumn("_one", F.lit(1))
    ranked = running_sums(base, [label], "_h", ["_one"], tiebreak=[key])
    n = df.groupBy(label).agg(F.count("*").alias("_n"))
    r = ranked.join(n, label)
    split = (F.when(100 * F.col("cum__one") <= pa * F.col("_n"), "train")
             .when(100 * F.col("cum__one") <= pb * F.col("_n"), "validation").otherwise("test"))
    return r.select(key, label, split.alias("split"))

# --------------------------------------------------------------------- fitting


def fit_scaler(train: DataFrame, cols: list[str]) -> DataFrame:
    """Mean and population deviation per column on training rows; a
    deviation of 0 becomes 1.  One row per column."""
    from tidewatch.operators.drift import numeric_long
    long = numeric_long(train, cols)
    return (long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
            .withColumn("std", F.when((F.col("std") == 0) | F.col("std").isNull(), 1.0).otherwise(F.col("std"))))


def fit_vocabulary(train: DataFrame, cols: list[str]) -> DataFrame:
    """Sorted distinct training values of each categorical column, as
    ``(column, vocab array<string>)``."""
    long = train.select(*[F.col(c).cast("string") for c in cols]).unpivot([], cols, "column", "value")
    return (long.filter(F.col("value").isNotNull()).distinct()
            .groupBy("column").agg(F.array_sort(F.collect_list("value")).alias("vocab")))


def standard_scale(df: DataFrame, scaler: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Long table ``(key..., feature, value, scaled)`` with
    scaled = (value - mean) / std from the fitted scaler."""
    from tidewatch.operators.drift import numeric_long
    long = (df.select(*key, *[as_double(c).alias(c) for c in cols])
            .unpivot(key, cols, "feature", "value"))
    return (long.join(F.broadcast(scaler), "feature", "left")
            .withColumn("scaled", (F.col("value") - F.col("mean")) / F.col("std"))
            .select(*key, "feature", "value", "scaled"))


def one_hot(df: DataFrame, vocab: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Long table ``(key..., column, category, slot, indicator)``: one row per
    row, column and training value; a value unseen in training is 0.0 in
    every slot."""
    long = (df.select(*key, *[F.col(c).cast("string") for c in cols])
            .unpivot(key, cols, "column", "value"))
    j = long.join(F.broadcast(vocab), "column", "inner")
    return (j.select(*key, "column", "value", F.posexplode("vocab").alias("slot", "category"))
            .select(*key, "column", "category", F.col("slot").cast("int"),
                    F.when(F.col("value") == F.col("category"), 1.0).otherwise(0.0).alias("indicator")))


def fitted_state(scaler: DataFrame, vocab: DataFrame) -> dict:
    """The fitted preprocessing as plain values.  Its size depends only on
    the number of features and the vocabulary sizes, never on the rows."""
    return {"scale": {r["feature"]: (r["mean"], r["std"]) for r in scaler.collect()},
            "vocab": {r["column"]: list(r["vocab"]) for r in vocab.collect()}}


def _sql_lit(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "CAST(NULL AS DOUBLE)"
    return f"CAST({float(v)!r} AS DOUBLE)"


def feature_names(state: dict, numeric: list[str], categorical: list[str]) -> list[str]:
    names = list(numeric)
    for c in categorical:
        names += [f"{c}_{v}" for v in state["vocab"].get(c, [])]
    return names


def feature_exprs(state: dict, numeric: list[str], categorical: list[str]) -> list[str]:
    """SQL expressions of the encoded features: scaled numerics, then the
    indicators of each categorical column in vocabulary order."""
    out = []
    for c in numeric:
        mean, std = state["scale"][c]
        out.append(f"(CAST(`{c}` AS DOUBLE) - {_sql_lit(mean)}) / {_sql_lit(std)}")
    for c in categorical:
        for v in state["vocab"].get(c, []):
            out.append(f"IF(CAST(`{c}` AS STRING) = {_sql_lit(v)}, 1.0D, 0.0D)")
    return out


def feature_array(state: dict, numeric: list[str], categorical: list[str]) -> F.Column:
    return F.array(*[F.expr(e) for e in feature_exprs(state, numeric, categorical)])


def preprocessing_stage(state: dict, numeric: list[str], categorical: list[str]):
    """MLlib stages applying the fitted preprocessing: a ``SQLTransformer``
    writing one column per encoded feature and a ``VectorAssembler``
    gathering them into ``features``."""
    from pyspark.ml.feature import SQLTransformer, VectorAssembler
    names = [f"_f{i}" for i in range(len(feature_exprs(state, numeric, categorical)))]
    sel = ", ".join(f"{e} AS {n}" for e, n in zip(feature_exprs(state, numeric, categorical), names))
    sql = SQLTransformer(statement=f"SELECT *, {sel} FROM __THIS__")
    asm = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
    return [sql, asm]


def state_json(state: dict) -> str:
    return json.dumps(state, sort_keys=True)

# ------------------------------------------------------------------ payloads


def align_features(df: DataFrame, payload: str, features: list[str], categorical: list[str],
                   aliases: dict[str, str] | None = None, key: str = "id", keep: tuple[str, ...] = ()) -> DataFrame:
    """The model features of each JSON request payload.

    Each feature is taken from the field of its name; a field listed in
    ``aliases`` (target -> alias) is used only when the target is absent.
    Absent or NULL values become 0.0 for numerics and ``'unknown'`` for
    categoricals, row by row; extra fields are ignored.  Columns in ``keep``
    stay as they are."""
    from pyspark.sql import types as T
    aliases = aliases or {}
    fields = [T.StructField(c, T.StringType() if c in categorical else T.DoubleType()) for c in features]
    fields += [T.StructField(a, T.DoubleType()) for a in aliases.values() if a not in features]
    parsed = F.from_json(payload, T.StructType(fields))
    keys = F.json_object_keys(payload)
    base = df.select(key, *keep, parsed.alias("_j"), keys.alias("_k"))
    cols = []
    for c in features:
        v = F.col(f"_j.{c}")
        if c in aliases:
            has = F.coalesce(F.array_contains("_k", c), F.lit(False))
            v = F.when(has, v).otherwise(F.col(f"_j.{aliases[c]}"))
        default = F.lit("unknown") if c in categorical else F.lit(0.0)
        cols.append(F.coalesce(v, default).alias(c))
    return base.select(key, *keep, *cols)


def numeric_fields(df: DataFrame, payload: str, key: str) -> DataFrame:
    """Long table ``(key, feature_name, feature_value)`` of every top-level
    field of a JSON payload whose value is a number (booleans, strings,
    NULLs and nested values skipped), under its own name."""
    v = df.select(key, F.try_parse_json(payload).alias("_v")).filter(F.col("_v").isNotNull())
    v.createOrReplaceTempView("_payloads")
    exploded = df.sparkSession.sql(
        f"SELECT p.`{key}` AS `{key}`, e.key AS feature_name, e.value AS _val "
        "FROM _payloads p, LATERAL variant_explode(p._v) AS e")
    t = F.schema_of_variant("_val")
    numeric = (t.startswith("BIGINT") | t.startswith("INT") | t.startswith("SMALLINT") | t.startswith("TINYINT")
               | t.startswith("DOUBLE") | t.startswith("FLOAT") | t.startswith("DECIMAL"))
    return (exploded.filter(numeric)
            .select(key, "feature_name", F.expr("try_variant_get(_val, '$', 'double')").alias("feature_value")))

# -------------------------------------------------------------- class weights


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Per class: rows, balanced weight N / (2 n), and the positive weight
    round(negatives / positives, 2) (NULL without positives)."""
    n = train.groupBy(label).agg(F.count("*").alias("n"))
    tot = n.agg(F.sum("n").alias("_N"), F.sum(F.when(F.col(label) == 0, F.col("n"))).alias("_neg"),
                F.sum(F.when(F.col(label) == 1, F.col("n"))).alias("_pos"))
    return (n.withColumn("_k", F.lit(1)).join(tot.withColumn("_k", F.lit(1)), "_k")
            .select(F.col(label).cast("long"), F.col("n").cast("long"),
                    (F.col("_N") / (2.0 * F.col("n"))).alias("balanced_weight"),
                    F.round(F.try_divide(F.col("_neg").cast("double"), F.col("_pos")), 2).alias("pos_weight")))

# ---------------------------------------------------------------- value bands


def value_bands(c: str, edges=(100.0, 500.0), names=("low", "medium", "high")) -> F.Column:
    """Bands closed on the right: x <= e0 is the first, x <= e1 the second,
    the rest the last; NULL or NaN gives NULL."""
    v = as_double(c)
    out = F.when(v.isNull(), F.lit(None).cast("string"))
    for e, n in zip(edges, names):
        out = out.when(v <= e, n)
    return out.otherwise(names[len(edges)])

# ---------------------------------------------------------------- injection


def _normal(key: str, salt: str) -> F.Column:
    """A standard normal draw per key (Box-Muller on two hash uniforms)."""
    u1 = 1.0 - hash_uniform(key, f"{salt}:u1")
    u2 = hash_uniform(key, f"{salt}:u2")
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def _pick(key: str, salt: str, options: list[str]) -> F.Column:
    idx = F.floor(hash_uniform(key, salt) * len(options)).cast("int")
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx + 1)


def inject_drift(df: DataFrame, key: str, new_regions: list[str], new_merchants: list[str], intensity: float = 0.8,
                 seed: int = 42) -> DataFrame:
    """A copy of a transaction table that has drifted, to back-test monitors:
    higher amounts, more mobile devices, and new regions and merchants on one
    share of the rows.

    Every draw is a hash of the row key and the seed, so the same seed gives the
    same rows, repeated rows change alike and nothing is shuffled.  Shares hold
    in expectation."""
    salt = f"{seed}:combined"
    amount = F.round(F.exp((4.8 + 1.5 * intensity) + 0.6 * _normal(key, salt)) + 150.0 * intensity, 2)
    mobile = hash_uniform(key, f"{salt}:dev") < 0.6 + 0.35 * intensity
    moved = hash_uniform(key, f"{salt}:sel") < 0.4 * intensity
    return df.withColumns({
        "transaction_amount": amount,
        "average_transaction_amount": F.round(amount * 0.8, 2),
        "device_type": F.when(mobile, _pick(key, f"{salt}:mob", ["mobile_ios", "mobile_android"])).otherwise(_pick(key, f"{salt}:oth", ["desktop_mac", "desktop_windows"])),
        "region": F.when(moved, _pick(key, f"{salt}:reg", new_regions)).otherwise(F.col("region")),
        "merchant_category": F.when(moved, _pick(key, f"{salt}:mer", new_merchants)).otherwise(F.col("merchant_category"))})
