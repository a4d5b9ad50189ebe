"""Training, scoring and explanation of fraud classifiers with MLlib.

A fitted model is one ``PipelineModel``: the fitted preprocessing (scaling
and one-hot encoding as SQL expressions), a vector assembler and the
classifier.  Saved and reloaded as one unit, it scores raw feature rows
the same way in batch and streaming jobs.  Test metrics come from the
distributed rank metrics of ``tidewatch.operators.evaluation``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from tidewatch.operators import evaluation as E
from tidewatch.operators import features as FE

# Boosted-tree presets: name -> (max depth); shared settings below.
BOOSTED_PRESETS = {"xgboost": 6, "lightgbm": 5}
TASK_ROWS = (10_000, 250_000)  # of training rows: the fewest worth a task, the most for one
MANY_TASKS = 12  # more only make each of a fit's many short jobs longer, unless they are full
BOOSTED = {"rounds": 150, "rate": 0.05, "subsample": 0.8, "colsample": 0.8}


def classifier(family: str, params: dict, label: str = "label", weight: str = "weight", seed: int = 42):
    """An MLlib classifier for a model family and its parameters."""
    common = {"featuresCol": "features", "labelCol": label, "weightCol": weight}
    if family == "logistic_regression":
        return LogisticRegression(maxIter=params.get("max_iter", 1000), regParam=params["reg"],
                                  elasticNetParam=0.0, standardization=False, **common)
    if family == "random_forest":
        return RandomForestClassifier(numTrees=params.get("trees", 100), maxDepth=params.get("depth", 12),
                                      minInstancesPerNode=params.get("leaf_rows", 1),
                                      featureSubsetStrategy=params.get("split_features", "auto"), seed=seed,
                                      cacheNodeIds=True,  # else every level walks each row down all trees again
                                      **common)
    if family in ("boosted", "xgboost", "lightgbm"):
        return GBTClassifier(maxIter=int(params["rounds"]), maxDepth=int(params["depth"]),
                             stepSize=float(params["rate"]), subsamplingRate=float(params["subsample"]),
                             featureSubsetStrategy=str(float(params["colsample"])),
                             minInstancesPerNode=params.get("leaf_rows", 1), seed=seed, **common)
    raise ValueError(f"unknown model family {family!r}")


def with_weights(train: DataFrame, label: str, mode: str, weights: DataFrame) -> DataFrame:
    """Per-row weights from a class-weights table: 'balanced' uses
    N / (2 n_class); 'positive' gives positives ``pos_weight`` and
    negatives 1."""
    w = F.broadcast(weights.select(F.col(label).alias("_y"), "balanced_weight", "pos_weight"))  # two rows
    j = train.join(w, train[label] == F.col("_y"), "left")
    if mode == "balanced":
        wt = F.col("balanced_weight")
    else:
        wt = F.when(F.col(label) == 1, F.coalesce("pos_weight", F.lit(1.0))).otherwise(1.0)
    return j.withColumn("weight", wt.cast("double")).drop("_y", "balanced_weight", "pos_weight")


def spread(train: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` training rows dealt evenly to tasks.

    Every round of a fit reads them all again.  As files, or behind a shuffle that
    packs by bytes, millions of them are a few partitions, and most cores idle.
    Rows are dealt and ordered by their values, since the samples that trees draw
    depend on both.  A set that one task can do stays as it is."""
    tasks = max(min(math.ceil(rows / TASK_ROWS[0]), MANY_TASKS), math.ceil(rows / TASK_ROWS[1]))
    if tasks <= 1:
        return train
    values = [f.name for f in train.schema if not isinstance(f.dataType, T.UserDefinedType)]
    return train.repartition(tasks, *values).sortWithinPartitions(F.xxhash64(*values))


def fit(train: DataFrame, state: dict, numeric: list[str], categorical: list[str], family: str,
        params: dict, seed: int = 42) -> PipelineModel:
    """Fit preprocessing stages plus classifier on weighted training rows
    (columns: raw features, ``label``, ``weight``)."""
    stages = FE.preprocessing_stage(state, numeric, categorical) + [classifier(family, params, seed=seed)]
    return Pipeline(stages=stages).fit(spread(train, train.count()))


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array("probability").getItem(1)


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``p`` (positive-class probability) and the
    0/1 ``prediction`` at p >= 0.5, decided before any rounding."""
    s = model.transform(df)
    p = positive_probability(s)
    return s.select(*keep, p.alias("p")).withColumn("prediction", (F.col("p") >= 0.5).cast("int"))


def test_metrics(scored: DataFrame, label: str = "label", places: int = 4, by: str | None = None) -> DataFrame:
    """One row, or one per value of ``by``: rows, average precision, ROC-AUC,
    precision, recall and F1 at the 0.5 cut."""
    s = scored.select(F.col(label).cast("int").alias("y"), "p", "prediction", (F.col(by) if by else F.lit(1)).alias("_g"))
    ap = E.average_precision(s, ["_g"], places=places).select("_g", "average_precision")
    auc = E.roc_auc(s, ["_g"], places=places).select("_g", "roc_auc")
    m = E.classification_metrics(s, ["_g"], places=places)
    rows = E.confusion(s, ["_g"]).select("_g", F.col("rows").alias("test_rows"))
    return (rows.join(ap, "_g").join(auc, "_g").join(m, "_g")
            .select(*([F.col("_g").alias(by)] if by else []), "test_rows", "average_precision", "roc_auc", "precision", "recall", "f1"))


def logistic_params(c: float, n: float) -> dict:
    """L2 logistic regression with inverse strength ``c`` on a loss summed
    over ``n`` weighted rows: MLlib averages the loss, hence reg = 1/(c n)."""
    return {"reg": 1.0 / (c * max(n, 1.0)), "max_iter": 1000}

# -------------------------------------------------------------------- tuning


FIT_AT_ONCE = 4
SEARCH_SPACE = {"rounds": (50, 300, 25), "depth": (3, 10), "rate": (0.01, 0.3),
                "subsample": (0.5, 1.0), "colsample": (0.5, 1.0)}


def sample_trials(trials: int, seed: int, space=SEARCH_SPACE) -> list[dict]:
    """Seeded random draws from the boosted-tree search space: rounds on a
    grid, depth uniform, rate log-uniform, sampling rates uniform."""
    rng = np.random.default_rng(seed)
    out = []
    lo, hi, step = space["rounds"]
    for _ in range(trials):
        out.append({
            "rounds": int(rng.choice(np.arange(lo, hi + 1, step))),
            "depth": int(rng.integers(space["depth"][0], space["depth"][1] + 1)),
            "rate": round(float(math.exp(rng.uniform(math.log(space["rate"][0]), math.log(space["rate"][1])))), 6),
            "subsample": round(float(rng.uniform(*space["subsample"])), 4),
            "colsample": round(float(rng.uniform(*space["colsample"])), 4),
        })
    return out


def log_uniform(rng: np.random.Generator, low: float, high: float) -> float:
    return round(float(math.exp(rng.uniform(math.log(low), math.log(high)))), 6)


def family_trials(family: str, trials: int, seed: int) -> list[dict]:
    """Seeded random draws from a family's search space."""
    if family == "xgboost":
        return sample_trials(trials, seed)
    rng = np.random.default_rng(seed)
    if family == "lightgbm":
        drawn = sample_trials(trials, seed, {**SEARCH_SPACE, "depth": (3, 12)})
        return [{**p, "leaf_rows": int(rng.integers(5, 101))} for p in drawn]
    if family == "random_forest":
        return [{"trees": int(rng.choice(np.arange(50, 301, 25))), "depth": int(rng.integers(5, 31)), "leaf_rows": int(rng.integers(1, 11)),
                 "split_features": str(rng.choice(["sqrt", "log2", "all"]))} for _ in range(trials)]
    if family == "logistic_regression":
        return [{"c": log_uniform(rng, 0.01, 10.0)} for _ in range(trials)]
    raise ValueError(f"unknown model family {family!r}")


def at_once(spark: SparkSession, work: Callable, items: list) -> list:
    """``work`` done for each of ``items``, several at a time; results in order."""
    with ThreadPoolExecutor(FIT_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


def fit_side_by_side(train: DataFrame, trials: list[tuple[str, dict]], seed: int = 42) -> list:
    """Fitted classifiers of all ``(family, params)`` on ``train (features, label,
    weight)``, which is read once and kept; several fit at a time."""
    train = spread(train, train.count()).persist()
    try:
        train.count()
        return at_once(train.sparkSession, lambda trial: classifier(*trial, seed=seed).fit(train), trials)
    finally:
        train.unpersist()


def params_json(p: dict) -> str:
    return json.dumps(p, sort_keys=True)

# --------------------------------------------------------------- attribution


def linear_shapley(rows: DataFrame, background: DataFrame, weights: list[float], groups: dict[str, list[int]],
                   features: str = "features") -> DataFrame:
    """Mean absolute Shapley value per source feature of a linear model.

    For slot j, phi_j = w_j (x_j - mean_j), means over the ``background``
    rows; slots of one source column (its one-hot indicators) are summed.
    Returns (feature, impact) with impact the mean over ``rows`` of the
    absolute per-row sum."""
    k = len(weights)
    means = background.select(F.posexplode(features).alias("j", "x")).groupBy("j").agg(F.avg("x").alias("m"))
    mvals = {r["j"]: r["m"] for r in means.collect()}  # one number per slot
    mu = [float(mvals.get(j, 0.0) or 0.0) for j in range(k)]
    x = F.col(features)
    per_feature = []
    for name, idx in groups.items():
        s = F.lit(0.0)
        for j in idx:
            s = s + F.lit(float(weights[j])) * (x.getItem(j) - F.lit(mu[j]))
        per_feature.append(F.abs(s).alias(name))
    agg = rows.select(*per_feature).agg(*[F.avg(n).alias(n) for n in groups])
    return agg.unpivot([], list(groups), "feature", "impact")
