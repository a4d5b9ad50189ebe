"""Model evaluation on labelled predictions.

Every metric is grouped by caller-chosen columns (model version, day,
segment), so one pass scores every model.  Rank metrics (ROC-AUC, average
precision) first reduce the rows to one row per distinct score and group
-- ties then count once -- and take their running counts with the
distributed prefix sums of ``tidewatch.functions.ranks``; no group is ever
sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.columns import safe_div
from tidewatch.functions.ranks import running_sums


def confusion(df: DataFrame, by: list[str], label: str = "y", pred: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn and the row count per group."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count("*").cast("long").alias("rows"))


def rates(places: int = 4) -> dict[str, F.Column]:
    """accuracy, precision, recall and F1 from confusion counts; a zero
    denominator gives 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    f1 = safe_div(2 * tp, 2 * tp + fp + fn)
    accuracy = safe_div(tp + tn, tp + fp + tn + fn)
    return {"accuracy": F.round(accuracy, places), "precision": F.round(precision, places),
            "recall": F.round(recall, places), "f1": F.round(f1, places)}


def classification_metrics(df: DataFrame, by: list[str], label: str = "y",
                           pred: str = "prediction", places: int = 4) -> DataFrame:
    c = confusion(df, by, label, pred)
    return c.select(*by, "tp", "fp", "tn", "fn", *[v.alias(k) for k, v in rates(places).items()])


def score_counts(df: DataFrame, by: list[str], label: str = "y", score: str = "p") -> DataFrame:
    """One row per (group, distinct score): positives and negatives."""
    return (df.filter(F.col(score).isNotNull())
            .groupBy(*by, F.col(score).alias("_s"))
            .agg(F.count_if(F.col(label) == 1).cast("long").alias("pos"),
                 F.count_if(F.col(label) != 1).cast("long").alias("neg")))


def _ranked(df, by, label, score):
    counts = score_counts(df, by, label, score)
    ranked = running_sums(counts, by, "_s", ["pos", "neg"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if by:
        return ranked.join(totals, by)
    return ranked.withColumn("_k", F.lit(1)).join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k").drop("_k")


def roc_auc(df: DataFrame, by: list[str], label: str = "y", score: str = "p",
            places: int = 6) -> DataFrame:
    """Exact ROC-AUC per group with ties counted half:
    sum pos * (negatives below + neg / 2) / (P N); 0.5 with one class."""
    r = _ranked(df, by, label, score)
    term = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") / 2.0)
    agg = r.groupBy(*by).agg(F.sum(term).alias("_a"), F.first("P").alias("positives"),
                             F.first("N").alias("negatives"))
    one_class = (F.col("positives") == 0) | (F.col("negatives") == 0)
    auc = F.when(one_class, 0.5).otherwise(F.col("_a") / (F.col("positives") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      F.round(auc, places).alias("roc_auc"))


def average_precision(df: DataFrame, by: list[str], label: str = "y", score: str = "p",
                      places: int = 6) -> DataFrame:
    """Average precision per group, scores descending, ties as one step,
    no interpolation: sum (pos / P) * precision(score >= s); 0 without
    positives."""
    r = _ranked(df, by, label, score)
    pos_ge = F.col("P") - (F.col("cum_pos") - F.col("pos"))
    rows_ge = (F.col("P") + F.col("N")) - (F.col("cum_pos") + F.col("cum_neg") - F.col("pos") - F.col("neg"))
    term = F.when(F.col("pos") > 0, (F.col("pos") / F.col("P")) * (pos_ge / rows_ge)).otherwise(0.0)
    agg = r.groupBy(*by).agg(F.sum(term).alias("_ap"), F.first("P").alias("positives"))
    ap = F.when(F.col("positives") == 0, 0.0).otherwise(F.col("_ap"))
    return agg.select(*by, F.col("positives").cast("long"), F.round(ap, places).alias("average_precision"))


def leaderboard(ap: DataFrame, auc: DataFrame, metrics: DataFrame, versions: DataFrame,
                key: str = "model_version_id") -> DataFrame:
    """Rank versions by average precision, then ROC-AUC, then id.  Inputs
    carry the values at the precision that is ranked on (4 places)."""
    from pyspark.sql import Window
    j = (ap.select(key, "average_precision")
         .join(auc.select(key, "roc_auc"), key, "left")
         .join(metrics.select(key, F.round("f1", 4).alias("f1")), key, "left")
         .join(versions.select(F.col("id").alias(key), "model_name", "version"), key, "left"))
    # one row per model version: the window covers the registry, not the rows
    w = Window.orderBy(F.desc("average_precision"), F.desc("roc_auc"), F.asc(key))
    return j.select(key, "model_name", "version", "average_precision", "roc_auc", "f1",
                    F.row_number().over(w).cast("int").alias("rank"))


def compare_runs(metrics: DataFrame, auc: DataFrame, ap: DataFrame,
                 key: str = "model_version_id") -> DataFrame:
    """Long table (version, metric, value) with the best versions marked."""
    from pyspark.sql import Window
    names = ["accuracy", "precision", "recall", "f1", "roc_auc", "average_precision"]
    wide = (metrics.select(key, "accuracy", "precision", "recall", "f1")
            .join(auc.select(key, "roc_auc"), key, "full")
            .join(ap.select(key, "average_precision"), key, "full"))
    long = (wide.select(key, *[F.round(F.col(n).cast("double"), 4).alias(n) for n in names])
            .unpivot([key], names, "metric", "value"))
    best = F.max("value").over(Window.partitionBy("metric"))
    return long.select(key, "metric", "value", (F.col("value") == best).alias("is_best"))


def score_histogram(df: DataFrame, by: list[str], score: str = "p", bands: int = 5) -> DataFrame:
    """Rows per equal-width score band of [0, 1], band b holding
    b/bands <= p < (b+1)/bands and p = 1 in the last band; zero bands
    included for groups with rows."""
    s = F.col(score)
    band = F.least(F.greatest(F.floor(s * bands), F.lit(0)), F.lit(bands - 1)).cast("int")
    counts = (df.filter(s.isNotNull()).groupBy(*by, band.alias("band"))
              .agg(F.count("*").cast("long").alias("n")))
    spine = (counts.select(*by).distinct()
             .select(*by, F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")))
    return (spine.join(counts, [*by, "band"], "left")
            .select(*by, "band", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
