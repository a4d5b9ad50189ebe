"""Drift jobs over the transaction feed and the prediction log.

Reference rows are those before the drift date, current rows the rest; all
rows count, repeats included, and missing values are dropped per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import as_double, severity_by_score, ts_lit, utc_day
from tidewatch.operators import drift as D
from tidewatch.plans import catalog as C
from tidewatch.plans import predictions as P
from tidewatch.session import freeze
from tidewatch.sources.tables import read_table


def sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = read_table(spark, root, "txn_records")
    cut = ts_lit(C.DRIFT_START)
    return t.filter(F.col("event_time") < cut), t.filter(F.col("event_time") >= cut)


def numeric_sides(spark, root, cols=None):
    ref, cur = sides(spark, root)
    cols = cols or C.NUMERIC
    return D.numeric_long(ref, cols), D.numeric_long(cur, cols)


def categorical_sides(spark, root, cols=None):
    ref, cur = sides(spark, root)
    cols = cols or C.CATEGORICAL
    return D.categorical_long(ref, cols), D.categorical_long(cur, cols)


def drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """PSI of each numeric feature, current against reference."""
    ref, cur = numeric_sides(spark, root)
    raw = D.psi(ref, cur, ["feature"], spine=D.feature_spine(spark, C.NUMERIC))
    return D.drift_rows(raw, "PSI", ["feature"], threshold=0.1).drop("p_value")


def drift_ks(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample KS statistic and p-value of each numeric feature."""
    ref, cur = numeric_sides(spark, root)
    raw = D.ks(ref, cur, ["feature"], spine=D.feature_spine(spark, C.NUMERIC))
    return D.drift_rows(raw, "KS", ["feature"], alpha=0.05).drop("threshold")


def drift_js(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon divergence of each numeric feature over 20 bins."""
    ref, cur = numeric_sides(spark, root)
    raw = D.jensen_shannon(ref, cur, ["feature"], spine=D.feature_spine(spark, C.NUMERIC))
    return D.drift_rows(raw, "Jensen-Shannon", ["feature"], threshold=0.1).drop("p_value")


def drift_wasserstein(spark: SparkSession, root: str) -> DataFrame:
    """Scaled earth mover's distance of each numeric feature."""
    ref, cur = numeric_sides(spark, root)
    raw = D.wasserstein(ref, cur, ["feature"], spine=D.feature_spine(spark, C.NUMERIC))
    return D.drift_rows(raw, "Wasserstein", ["feature"], threshold=0.1).drop("p_value")


def drift_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of each categorical feature's value counts."""
    ref, cur = categorical_sides(spark, root)
    raw = D.chi_square(ref, cur, ["feature"], spine=D.feature_spine(spark, C.CATEGORICAL))
    return D.drift_rows(raw, "Chi-Square", ["feature"], alpha=0.05).drop("threshold")


def drift_tvd(spark: SparkSession, root: str) -> DataFrame:
    """Total variation distance of each categorical feature's shares."""
    ref, cur = categorical_sides(spark, root)
    raw = D.total_variation(ref, cur, ["feature"], spine=D.feature_spine(spark, C.CATEGORICAL))
    return D.drift_rows(raw, "DistributionDifference", ["feature"], threshold=0.1).drop("p_value")


def feature_types(df: DataFrame, exclude: list[str]) -> tuple[list[str], list[str]]:
    """Split columns into numeric and categorical by their type in the
    reference table; booleans count as categorical."""
    num, cat = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        t = f.dataType.simpleString()
        if t in ("double", "float", "bigint", "int", "smallint", "tinyint") or t.startswith("decimal"):
            num.append(f.name)
        elif t in ("string", "boolean"):
            cat.append(f.name)
    return num, cat


def feature_drift_of(ref: DataFrame, cur: DataFrame, exclude: list[str],
                     cur_by: list[str] | None = None, numeric: str = "psi",
                     categorical: str = "chi_square", keep_raw: bool = False) -> DataFrame:
    """Drift result for every column present on both sides: PSI (or KS,
    JS, Wasserstein) for numeric columns, chi-square (or TVD) for
    categorical ones, chosen by the reference table's column types.  An
    unknown numeric method falls back to PSI.  With ``cur_by`` every group of
    ``cur`` is scored on every column, also those it has no values of."""
    cur_by = list(cur_by or [])
    shared = [c for c in ref.columns if c in cur.columns]
    num, cat = feature_types(ref.select(*shared), exclude + cur_by)
    spark = ref.sparkSession
    g = cur_by + ["feature"]
    groups = freeze(cur.select(*cur_by).distinct()) if cur_by else None

    def features(names: list[str]) -> DataFrame:
        every = D.feature_spine(spark, names)
        return groups.join(F.broadcast(every)) if cur_by else every  # a row per group and column

    parts = []
    if num:
        rl, cl = D.numeric_long(ref, num), D.numeric_long(cur, num, cur_by)
        spine = features(num)
        if numeric == "ks" and not cur_by:
            parts.append(D.drift_rows(D.ks(rl, cl, ["feature"], spine), "KS", g, alpha=0.05, keep_raw=keep_raw))
        elif numeric == "js" and not cur_by:
            parts.append(D.drift_rows(D.jensen_shannon(rl, cl, ["feature"], spine=spine),
                                      "Jensen-Shannon", g, threshold=0.1, keep_raw=keep_raw))
        elif numeric == "wasserstein" and not cur_by:
            parts.append(D.drift_rows(D.wasserstein(rl, cl, ["feature"], spine), "Wasserstein", g,
                                      threshold=0.1, keep_raw=keep_raw))
        else:
            parts.append(D.drift_rows(D.psi(rl, cl, ["feature"], cur_by, spine=spine), "PSI", g,
                                      threshold=0.1, keep_raw=keep_raw))
    if cat:
        rl, cl = D.categorical_long(ref, cat), D.categorical_long(cur, cat, cur_by)
        spine = features(cat)
        if categorical == "tvd":
            parts.append(D.drift_rows(D.total_variation(rl, cl, ["feature"], cur_by, spine),
                                      "DistributionDifference", g, threshold=0.1, keep_raw=keep_raw))
        else:
            parts.append(D.drift_rows(D.chi_square(rl, cl, ["feature"], cur_by, spine),
                                      "Chi-Square", g, alpha=0.05, keep_raw=keep_raw))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of all twelve features: PSI for numeric, chi-square for
    categorical columns."""
    ref, cur = sides(spark, root)
    return feature_drift_of(ref, cur, C.NON_FEATURES).select(
        "feature", "method", "score", "threshold", "p_value", "severity", "is_drifted")


def drift_report_of(ref: DataFrame, cur: DataFrame, cur_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Feature results and the rolled-up report; label columns are dropped
    when both sides carry them."""
    drop = [c for c in C.LABEL_COLUMNS if c in ref.columns and c in cur.columns]
    exclude = drop + [c for c in C.NON_FEATURES if c not in drop]
    results = feature_drift_of(ref, cur, exclude, cur_by, keep_raw=True)
    return results, D.report_rollup(results, cur_by)


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """One drift report for the feed, logged as one event row and one
    unrounded score row per feature sharing the event id."""
    from tidewatch.plans.incidents import log_drift_report
    ref, cur = sides(spark, root)
    results, report = drift_report_of(ref, cur)
    log_drift_report(spark, root, results, report, by=[], as_of=C.SPAN_END)
    return report


def drift_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """All numeric scores, both means and the missing count per feature."""
    rows_ref, rows_cur = numeric_sides(spark, root)
    spine = D.feature_spine(spark, C.NUMERIC)
    k = ["feature"]
    # one pass over the feed: rows per (side, feature, value), stored once and
    # read by all four tests and the means
    counted = freeze(rows_ref.withColumn("side", F.lit("ref"))
                     .unionByName(rows_cur.withColumn("side", F.lit("cur")))
                     .groupBy("side", "feature", "value").agg(F.count("*").alias("cnt")))
    ref = counted.filter(F.col("side") == "ref").drop("side")
    cur = counted.filter(F.col("side") == "cur").drop("side")
    psi = D.psi(ref, cur, k, spine=spine).select("feature", F.round("score", 6).alias("psi"))
    ks = D.ks(ref, cur, k, spine=spine).select("feature", F.round("score", 6).alias("ks"),
                                               F.round("p_value", 6).alias("ks_p"))
    js = D.jensen_shannon(ref, cur, k, spine=spine).select("feature", F.round("score", 6).alias("js"))
    ws = D.wasserstein(ref, cur, k, spine=spine).select("feature", F.round("score", 6).alias("wasserstein"))
    mean = F.sum(F.col("cnt") * F.col("value")) / F.sum("cnt")
    means = (ref.groupBy("feature").agg(mean.alias("ref_mean"))
             .join(cur.groupBy("feature").agg(mean.alias("cur_mean")), "feature", "full"))
    t = read_table(spark, root, "txn_records")
    missing = (t.select(*[as_double(c).alias(c) for c in C.NUMERIC])
               .select(*[F.count_if(F.col(c).isNull()).alias(c) for c in C.NUMERIC])
               .unpivot([], C.NUMERIC, "feature", "missing"))
    return (spine.join(psi, "feature", "left").join(ks, "feature", "left").join(js, "feature", "left")
            .join(ws, "feature", "left").join(means, "feature", "left").join(missing, "feature", "left")
            .select("feature", "psi", "ks", "ks_p", "js", "wasserstein", "ref_mean", "cur_mean",
                    F.col("missing").cast("long")))


# Fixed edges of the transaction-amount histogram.
AMOUNT_EDGES = [0.0, 50.0, 100.0, 200.0, 500.0, 1000.0, 5000.0]


def drift_histogram_of(ref: DataFrame, cur: DataFrame, col: str, edges: list[float]) -> DataFrame:
    """Reference and current counts over fixed bins [e_i, e_i+1); values
    below the first edge go to bin 0, values from the last edge on to the
    last bin; empty bins included."""
    spark = ref.sparkSession
    n_bins = len(edges) - 1
    inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]])
    v = as_double(col)

    def binned(df, name):
        x = df.select(v.alias("v")).filter(F.col("v").isNotNull())
        return (x.select(F.size(F.filter(inner, lambda e: e <= F.col("v"))).alias("bin"))
                .groupBy("bin").agg(F.count("*").alias(name)))
    spine = spark.createDataFrame([(i, float(edges[i])) for i in range(n_bins)], "bin int, lower double")
    return (spine.join(binned(ref, "ref_count"), "bin", "left").join(binned(cur, "cur_count"), "bin", "left")
            .select("bin", "lower", F.coalesce("ref_count", F.lit(0)).cast("long").alias("ref_count"),
                    F.coalesce("cur_count", F.lit(0)).cast("long").alias("cur_count")))


def drift_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Transaction amounts of both sides over fixed bins."""
    ref, cur = sides(spark, root)
    return drift_histogram_of(ref, cur, "transaction_amount", AMOUNT_EDGES)


def report_days(df: DataFrame, ts: str = "event_time", first: str = C.DRIFT_START,
                last: str = C.LAST_REPORT_DAY) -> DataFrame:
    """Rows of the daily reporting span with their UTC ``day``."""
    return (df.withColumn("day", utc_day(ts))
            .filter((F.col("day") >= F.lit(first).cast("date")) & (F.col("day") <= F.lit(last).cast("date"))))


def drift_over_time(spark: SparkSession, root: str, min_rows: int = 500) -> DataFrame:
    """Daily PSI of each numeric feature against the fixed reference, with
    a trend flag against the previous scored day."""
    ref, _ = sides(spark, root)
    t = read_table(spark, root, "txn_records")
    days = report_days(t)
    rl = D.numeric_long(ref, C.NUMERIC)
    cl = D.numeric_long(days, C.NUMERIC, ["day"])
    scored = D.psi(rl, cl, ["feature"], ["day"]).filter(F.col("n_cur") >= min_rows)
    with_trend = D.trend(scored, ["feature"], "day")
    return with_trend.select("day", "feature", F.col("n_cur").cast("long").alias("rows"),
                             F.round("score", 6).alias("score"),
                             severity_by_score("score").alias("severity"), "trend")


def trailing_drift_of(t: DataFrame, days: int = 7, min_rows: int = 500) -> DataFrame:
    """Drift of every feature of each UTC day with rows against the ``days`` days
    before it, whose own values set the PSI bins.

    The feed is counted once per day, feature and value; a count then stands in
    the reference of each of the ``days`` days after it.  A day without values on
    one side scores 0; ``enough_rows`` tells whether it has ``min_rows`` values."""
    rows = t.withColumn("day", utc_day("event_time"))
    present = freeze(rows.select("day").distinct())
    k, parts = ["day", "feature"], []
    for cols, unpivot, test, method, bound in (
            (C.NUMERIC, D.numeric_long, D.psi, "PSI", {"threshold": 0.1}),
            (C.CATEGORICAL, D.categorical_long, D.chi_square, "Chi-Square", {"alpha": 0.05})):
        counts = freeze(unpivot(rows, cols, ["day"]).groupBy(*k, "value").agg(F.count("*").alias("cnt")))
        later = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
        before = (counts.select(later.alias("day"), "feature", "value", "cnt").join(F.broadcast(present), "day")
                  .groupBy(*k, "value").agg(F.sum("cnt").alias("cnt")))
        raw = test(before, counts, k, spine=present.join(F.broadcast(D.feature_spine(t.sparkSession, cols))))
        parts.append(D.drift_rows(raw, method, [*k, "n_ref", "n_cur"], **bound))
    n = F.col("n_cur").cast("long")
    return parts[0].unionByName(parts[1]).select(
        *k, "method", F.col("n_ref").cast("long").alias("ref_rows"), n.alias("rows"), "score", "p_value", "severity", "is_drifted",
        (n >= min_rows).alias("enough_rows"))


def trailing_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily drift against the week before: sudden change, not slow change."""
    return trailing_drift_of(read_table(spark, root, "txn_records"))


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """PSI and KS of logged fraud probabilities per model version, last week
    against the first week."""
    live = P.live_log(spark, root).filter(F.col("p").isNotNull())
    a0, a1 = C.FIRST_WEEK
    b0, b1 = C.LAST_WEEK
    t = F.col("created_at")
    side = (F.when((t >= ts_lit(a0)) & (t < ts_lit(a1)), "ref")
            .when((t >= ts_lit(b0)) & (t < ts_lit(b1)), "cur"))
    # one pass over the de-duplicated log: rows per (version, week, probability),
    # stored once and read by both tests
    counted = freeze(live.select("model_version_id", side.alias("side"), F.col("p").alias("value"))
                     .filter(F.col("side").isNotNull())
                     .groupBy("model_version_id", "side", "value").agg(F.count("*").alias("cnt")))
    k = ["model_version_id", "feature"]
    rl = counted.filter(F.col("side") == "ref").select("model_version_id", F.lit("p").alias("feature"), "value", "cnt")
    cl = counted.filter(F.col("side") == "cur").select("model_version_id", F.lit("p").alias("feature"), "value", "cnt")
    both = rl.select(*k).distinct().join(cl.select(*k).distinct(), k)
    psi = D.drift_rows(D.psi(rl, cl, k, spine=both), "PSI", ["model_version_id"], threshold=0.1)
    ks = D.drift_rows(D.ks(rl, cl, k, spine=both), "KS", ["model_version_id"], alpha=0.05)
    return psi.unionByName(ks).select("model_version_id", "method", "score", "p_value", "severity",
                                      "is_drifted")


def moment_shift_of(ref: DataFrame, cur: DataFrame, keys: list[str]) -> DataFrame:
    """Absolute change in sample standard deviation and in mean per group;
    NULL when a side has under two values."""
    def stats(df, s):
        return df.groupBy(*keys).agg(F.stddev_samp("value").alias(f"sd_{s}"), F.avg("value").alias(f"mu_{s}"),
                                     F.count("*").alias(f"n_{s}"))
    j = stats(ref, "r").join(stats(cur, "c"), keys, "full")
    ok = (F.coalesce("n_r", F.lit(0)) >= 2) & (F.coalesce("n_c", F.lit(0)) >= 2)
    return j.select(*keys, F.when(ok, F.abs(F.col("sd_c") - F.col("sd_r"))).alias("std_change"),
                    F.when(ok, F.abs(F.col("mu_c") - F.col("mu_r"))).alias("mean_change"))


def moment_shift(spark: SparkSession, root: str) -> DataFrame:
    """Model-free impact per numeric feature."""
    ref, cur = numeric_sides(spark, root)
    spine = D.feature_spine(spark, C.NUMERIC)
    return spine.join(moment_shift_of(ref, cur, ["feature"]), "feature", "left")
