"""Model jobs: feature preparation, training, tuning, batch scoring,
attribution and candidate retraining on the transaction feed."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import ts_lit
from tidewatch.operators import features as FE
from tidewatch.operators import training as TR
from tidewatch.plans import catalog as C
from tidewatch.plans import data as PDATA
from tidewatch.plans import features as PF
from tidewatch.session import freeze, output_path, run_id
from tidewatch.sources.sinks import append_new_rows, replace_table, table_exists

SEED = 42
KEEP = ["txn_id", "split", "label"]


class ContractError(RuntimeError):
    """The input violates the feature contract."""


def valid_splits(rows: DataFrame) -> DataFrame:
    """The valid ones of ``rows`` with their split, stored once.  Stops when a
    column is missing, or when so many rows fail the contract that a split is
    empty or nothing of one class is left to train on."""
    absent = [c for c in C.CONTRACT["required"] if c not in rows.columns]
    if absent:
        raise ContractError(f"missing columns: {', '.join(absent)}")
    split = freeze(PF.split_rows(PDATA.valid_rows(rows), SEED))
    held = {(r["split"], r[C.LABEL]) for r in split.select("split", C.LABEL).distinct().collect()}
    if len({s for s, _ in held}) < 3 or not {("train", 0), ("train", 1)} <= held:
        raise ContractError("too few rows pass the feature contract to train and test on")
    return split


def prepare(spark: SparkSession, rows: DataFrame, folder: str) -> tuple[DataFrame, dict]:
    """Validate, split, fit preprocessing on train rows only, write the
    encoded splits partitioned by split and the fitted state beside them.
    Returns the stored prepared table and the fitted state."""
    split = valid_splits(rows)
    train = split.filter(F.col("split") == "train")
    state = FE.fitted_state(FE.fit_scaler(train, C.NUMERIC), FE.fit_vocabulary(train, C.CATEGORICAL))
    enc = split.select("*", F.col(C.LABEL).alias("label"),
                       FE.feature_array(state, C.NUMERIC, C.CATEGORICAL).alias("features"))
    stored = replace_table(enc, f"{folder}/splits", partition_by=["split"])
    replace_table(spark.createDataFrame([(FE.state_json(state),)], "state string"), f"{folder}/preprocessing")
    return stored, state


def load_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """One stored split, read with partition pruning."""
    return spark.read.parquet(f"{folder}/splits").filter(F.col("split") == split).drop("features")


def prepared(spark: SparkSession, root: str) -> tuple[str, dict]:
    folder = output_path(spark, root, "prepared")
    _, state = prepare(spark, PDATA.feed(spark, root), folder)
    return folder, state


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """Encoded train, validation and test rows of the valid feed."""
    folder, _ = prepared(spark, root)
    return spark.read.parquet(f"{folder}/splits").select("txn_id", "split", "label", "features")


def weighted_train(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    train = load_split(spark, folder, "train")
    weights = FE.class_weights(train, C.LABEL)
    t = TR.with_weights(train, C.LABEL, mode, weights)
    return t.withColumn("label", F.col(C.LABEL).cast("double"))


def train_and_evaluate(spark: SparkSession, root: str, folder: str, state: dict, name: str, family: str,
                       params: dict, weight_mode: str) -> DataFrame:
    """Fit on train, save the model with its preprocessing, reload it and
    report test metrics."""
    train = weighted_train(spark, folder, weight_mode)
    model = TR.fit(train, state, C.NUMERIC, C.CATEGORICAL, family, params, SEED)
    path = output_path(spark, root, "models", name)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test = load_split(spark, folder, "test").withColumn("label", F.col(C.LABEL).cast("double"))
    return TR.test_metrics(TR.score(loaded, test, ["txn_id", "label"])).select(F.lit(name).alias("model"), "*")


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced logistic regression (C = 1) and its test metrics."""
    folder, state = prepared(spark, root)
    n = load_split(spark, folder, "train").count()
    return train_and_evaluate(spark, root, folder, state, "logistic_regression", "logistic_regression",
                              TR.logistic_params(1.0, n), "balanced")


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Class-balanced random forest (100 trees, depth 12) and its test metrics."""
    folder, state = prepared(spark, root)
    return train_and_evaluate(spark, root, folder, state, "random_forest", "random_forest",
                              {"trees": 100, "depth": 12}, "balanced")


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Positive-weighted boosted trees under two presets."""
    folder, state = prepared(spark, root)

    def trained(preset: tuple[str, int]) -> DataFrame:
        name, depth = preset
        r = train_and_evaluate(spark, root, folder, state, name, "boosted", {**TR.BOOSTED, "depth": depth},
                               "positive")
        return spark.createDataFrame(r.collect(), r.schema)  # one row per preset

    return reduce(DataFrame.unionByName, TR.at_once(spark, trained, list(TR.BOOSTED_PRESETS.items())))


def encoded(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """One stored split as ``(txn_id, label, features)`` for the classifiers."""
    rows = spark.read.parquet(f"{folder}/splits").filter(F.col("split") == split)
    return rows.select("txn_id", F.col(C.LABEL).cast("double").alias("label"), array_to_vector("features").alias("features"))


WEIGHTS = {"xgboost": "positive", "lightgbm": "positive", "random_forest": "balanced", "logistic_regression": "balanced"}


def fit_trials(spark: SparkSession, folder: str, trials: list[tuple[str, dict]], seed: int = SEED) -> tuple[list, list[float]]:
    """Fit all trials on the stored train rows; return the fitted classifiers and
    each one's average precision on the validation rows, rounded to 4 places."""
    train, models = encoded(spark, folder, "train"), [None] * len(trials)
    weights, rows = FE.class_weights(train, "label"), train.count()
    for mode in sorted({WEIGHTS[family] for family, _ in trials}):
        at = [i for i, (family, _) in enumerate(trials) if WEIGHTS[family] == mode]
        ready = [(f, TR.logistic_params(p["c"], rows) if f == "logistic_regression" else p) for f, p in (trials[i] for i in at)]
        for i, model in zip(at, TR.fit_side_by_side(TR.with_weights(train, "label", mode, weights), ready, seed)):
            models[i] = model
    scored = score_each(dict(enumerate(models)), encoded(spark, folder, "validation"))
    found = TR.test_metrics(scored, by="model").select("model", "average_precision").collect()
    return models, [v for _, v in sorted((int(r["model"]), float(r["average_precision"])) for r in found)]


def score_each(models: dict, rows: DataFrame) -> DataFrame:
    """The rows scored by every model, told apart by ``model``."""
    return reduce(DataFrame.unionByName, [TR.score(m, rows, ["txn_id", "label"]).withColumn("model", F.lit(str(name))) for name, m in models.items()])


def best_trial(scores: list[float]) -> int:
    """The highest score, the earliest on ties."""
    return max(range(len(scores)), key=lambda i: (scores[i], -i))


def with_preprocessing(state: dict, model) -> PipelineModel:
    """A classifier fitted on encoded rows as a model of raw rows."""
    return PipelineModel([*FE.preprocessing_stage(state, C.NUMERIC, C.CATEGORICAL), model])


def tune_model(spark: SparkSession, root: str, trials: int = 3) -> DataFrame:
    """Trial history of a boosted-tree search; the best trial also carries
    its test average precision."""
    folder, _ = prepared(spark, root)
    space = TR.family_trials("xgboost", trials, SEED)
    models, scores = fit_trials(spark, folder, [("xgboost", p) for p in space])
    best = best_trial(scores)
    test = TR.test_metrics(TR.score(models[best], encoded(spark, folder, "test"), ["txn_id", "label"])).first()
    rows = [(i, TR.params_json(p), s, i == best, float(test["average_precision"]) if i == best else None)
            for i, (p, s) in enumerate(zip(space, scores))]
    return spark.createDataFrame(rows, "trial int, params string, val_average_precision double, best boolean, "
                                       "test_average_precision double")


FAMILIES = ["xgboost", "lightgbm", "random_forest", "logistic_regression"]


def select_best_model(spark: SparkSession, root: str, trials: int = 3) -> DataFrame:
    """The best model of each family, found on validation rows and ranked on test
    rows.  A new folder below ``selections`` gets the winner with its
    preprocessing, every trial, and last the ranking, which marks it complete."""
    folder, state = prepared(spark, root)
    drawn = [(f, p) for f in FAMILIES for p in TR.family_trials(f, trials, SEED)]
    models, scores = fit_trials(spark, folder, drawn)
    best = {f: first + best_trial(scores[first:first + trials]) for f, first in zip(FAMILIES, range(0, len(drawn), trials))}
    tested = {r["model"]: r for r in TR.test_metrics(score_each({f: models[i] for f, i in best.items()}, encoded(spark, folder, "test")), by="model").collect()}
    order = sorted(FAMILIES, key=lambda f: (-tested[f]["average_precision"], FAMILIES.index(f)))
    names = ["average_precision", "roc_auc", "precision", "recall", "f1"]
    rows = [(f, TR.params_json(drawn[best[f]][1]), scores[best[f]], *[float(tested[f][n]) for n in names], order.index(f) + 1, f == order[0]) for f in FAMILIES]
    ranking = spark.createDataFrame(rows, "family string, params string, val_average_precision double, " + ", ".join(f"{n} double" for n in names) + ", rank int, selected boolean")
    history = [(f, i % trials, TR.params_json(p), s) for i, ((f, p), s) in enumerate(zip(drawn, scores))]
    path = output_path(spark, root, "selections", run_id())
    with_preprocessing(state, models[best[order[0]]]).save(f"{path}/model")
    spark.createDataFrame(history, "family string, trial int, params string, val_average_precision double").write.parquet(f"{path}/trials")
    return replace_table(ranking, f"{path}/ranking")


def logistic_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved logistic model, trained first when absent."""
    return saved_model(spark, root, "logistic_regression")


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Fraud probability and decision for every logged request."""
    model = logistic_model(spark, root)
    rows = PF.align_features(spark, root)
    s = TR.score(model, rows, ["id"])
    return s.select("id", F.round("p", 4).alias("probability"), "prediction")


def payload_value(name: str) -> F.Column:
    """A feature as received; NaN and infinite numbers are no JSON and become null."""
    c = F.col(name)
    return c if name in C.CATEGORICAL else F.when(F.abs(c) < float("inf"), c)


def batch_score_feed(spark: SparkSession, root: str) -> DataFrame:
    """Score every transaction once, valid or not, and log each with the features
    as received.  Ids follow from model and transaction, so that scoring again
    with the same model logs nothing new."""
    model = logistic_model(spark, root)
    version = f"logistic_regression:{model.uid}"
    rows = PDATA.feed(spark, root).dropDuplicates(["txn_id"])
    payload = F.struct(*[payload_value(c).alias(c) for c in C.FEATURES])
    known = [F.coalesce(payload_value(c), F.lit("unknown" if c in C.CATEGORICAL else 0.0)).alias(c) for c in C.FEATURES]
    ready = rows.select("txn_id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("input_features"), *known)
    p = F.round("p", 4)
    log = TR.score(model, ready, ["txn_id", "input_features"]).select(
        "txn_id", F.sha2(F.concat_ws("|", F.lit(version), "txn_id"), 256).alias("prediction_id"), F.lit(version).alias("model_version_id"), "input_features",
        F.to_json(F.struct("prediction", p.alias("fraud_probability"))).alias("output_prediction"), p.alias("confidence_score"))
    stored = append_new_rows(log, output_path(spark, root, "tables", "batch_predictions"), key=["prediction_id"], partition_by=["model_version_id"])
    return stored.where(F.col("model_version_id") == version)


def shap_impact(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute Shapley value per feature of the logistic model over
    current valid rows, against the reference rows' mean encoding."""
    model = logistic_model(spark, root)
    lr = model.stages[-1]
    folder = output_path(spark, root, "prepared")
    state = json.loads(spark.read.parquet(f"{folder}/preprocessing").first()["state"])
    names = FE.feature_names(state, C.NUMERIC, C.CATEGORICAL)
    groups = {f: [] for f in C.FEATURES}
    for j, n in enumerate(names):
        src = n if n in C.NUMERIC else next(c for c in C.CATEGORICAL if n.startswith(c + "_"))
        groups[src].append(j)
    valid = PF.valid_feed(spark, root)
    enc = valid.select("event_time", FE.feature_array(state, C.NUMERIC, C.CATEGORICAL).alias("features"))
    cut = ts_lit(C.DRIFT_START)
    return TR.linear_shapley(enc.filter(F.col("event_time") >= cut), enc.filter(F.col("event_time") < cut),
                             [float(w) for w in lr.coefficients.toArray()], groups)


def retrain_candidate(spark: SparkSession, root: str, trials: int = 3) -> DataFrame:
    """Snapshot baseline plus recent rows, validate and prepare them, tune
    boosted trees, train the best on train, evaluate on test, save the
    model and append a metrics row for the candidate."""
    snap_folder = output_path(spark, root, "datasets")
    meta = PDATA.write_snapshot_of(spark, PDATA.snapshot_rows(PDATA.feed(spark, root)), snap_folder).first()
    tag = meta["version_tag"]
    rows = spark.read.parquet(f"{snap_folder}/{tag}/rows")
    if PDATA.valid_rows(rows).limit(1).count() == 0:
        return spark.createDataFrame([], "version_tag string, rows bigint, params string, average_precision double, "
                                         "roc_auc double, precision double, recall double, f1 double")
    folder = output_path(spark, root, "candidates", tag)
    _, state = prepare(spark, rows, folder)
    space = TR.family_trials("xgboost", trials, SEED)
    models, scores = fit_trials(spark, folder, [("xgboost", p) for p in space])
    best = best_trial(scores)
    with_preprocessing(state, models[best]).write().overwrite().save(f"{folder}/model")
    test = load_split(spark, folder, "test").withColumn("label", F.col(C.LABEL).cast("double"))
    m = TR.test_metrics(TR.score(PipelineModel.load(f"{folder}/model"), test, ["txn_id", "label"])).first()
    row = spark.createDataFrame(
        [(tag, int(meta["rows"]), TR.params_json(space[best]), m["average_precision"], m["roc_auc"],
          m["precision"], m["recall"], m["f1"], run_id())],
        "version_tag string, rows bigint, params string, average_precision double, roc_auc double, "
        "precision double, recall double, f1 double, run string")
    append_new_rows(row, output_path(spark, root, "tables", "candidate_metrics"), key=["version_tag"])
    return row.drop("run")


def saved_model(spark: SparkSession, root: str, name: str) -> PipelineModel:
    """A saved model by name, trained first when absent."""
    path = output_path(spark, root, "models", name)
    if not table_exists(spark, f"{path}/metadata", "text"):
        {"logistic_regression": train_logistic, "random_forest": train_forest}[name](spark, root)
    return PipelineModel.load(path)


PRODUCTION_MODEL = "logistic_regression"
CANDIDATE_MODEL = "random_forest"


def score_side_by_side(production: PipelineModel, candidate: PipelineModel, rows: DataFrame,
                       keep: list[str]) -> DataFrame:
    """Both models' probabilities and decisions for the same rows."""
    raw = list(rows.columns)
    a = (TR.score(production, rows, raw).withColumnRenamed("p", "production_p")
         .withColumnRenamed("prediction", "production_prediction"))
    b = TR.score(candidate, a, raw + ["production_p", "production_prediction"])
    return b.select(*keep, "production_p", F.col("p").alias("candidate_p"), "production_prediction",
                    F.col("prediction").alias("candidate_prediction"),
                    F.abs(F.col("p") - F.col("production_p")).alias("abs_gap"))


def shadow_score(spark: SparkSession, root: str) -> DataFrame:
    """Every logged request scored by the production and the candidate
    model side by side."""
    rows = PF.align_features(spark, root)
    out = score_side_by_side(saved_model(spark, root, PRODUCTION_MODEL), saved_model(spark, root, CANDIDATE_MODEL),
                             rows, ["id"])
    return out.select("id", F.round("production_p", 4).alias("production_p"),
                      F.round("candidate_p", 4).alias("candidate_p"), "production_prediction",
                      "candidate_prediction", F.round("abs_gap", 4).alias("abs_gap"))
