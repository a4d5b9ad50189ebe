"""Learning from what the models saw in production."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import bounded_broadcast, ts_lit
from tidewatch.operators import evaluation as E
from tidewatch.operators import training as TR
from tidewatch.plans import catalog as C
from tidewatch.plans import data as PDATA
from tidewatch.plans import features as PF
from tidewatch.plans import predictions as P
from tidewatch.plans.retraining import PARAMS, fit_rows
from tidewatch.session import freeze, output_path, run_id
from tidewatch.sources.tables import read_table

CUTOFF = "2026-04-13"


def known_outcomes(joined: DataFrame, cutoff: str) -> DataFrame:
    """Labelled predictions as ``train`` and ``test`` rows (``side``).

    Before the cutoff only labels that had arrived by then count; later
    predictions take any.  The latest label decides, then the greatest id."""
    cut = ts_lit(cutoff)
    side = F.when(F.col("created_at") >= cut, "test").when(F.col("received_at") < cut, "train")
    last = F.max_by(F.struct(F.col("y").cast("long").alias(C.LABEL), F.col("p").alias("logged")), F.struct("received_at", "label_id"))
    return (joined.withColumn("side", side).where("side is not null")
            .groupBy("prediction_row_id", "model_version_id", "side").agg(last.alias("last")).select("prediction_row_id", "model_version_id", "side", "last.*"))


def retrain_and_compare(rows: DataFrame, folder: str, params: dict = PARAMS) -> DataFrame:
    """Fit a model per ``model_name`` on its train rows, save it below ``folder``
    and compare it with the logged scores on the same test rows.  Models without
    test rows are left out; without both classes to learn from, the new model's
    figures are null."""
    spark, train, test = rows.sparkSession, F.col("side") == "train", F.col("side") == "test"
    positive = F.col(C.LABEL) == 1
    sizes = rows.groupBy("model_name").agg(
        F.count_if(train).alias("train_rows"), F.count_if(train & positive).alias("train_positives"),
        F.count_if(test).alias("test_rows"), F.count_if(test & positive).alias("test_positives")).where("test_rows > 0")
    sizes = freeze(sizes)
    names = [r["model_name"] for r in sizes.where("train_positives between 1 and train_rows - 1").orderBy("model_name").collect()]

    def judge(name: str) -> DataFrame:
        own = rows.where(F.col("model_name") == name)
        path = f"{folder}/{name}"
        fit_rows(own.where(train), "boosted", params, "positive").save(path)
        return freeze(TR.score(PipelineModel.load(path), own.where(test), ["model_name", C.LABEL]))

    def metrics(scored: DataFrame, score: str, prefix: str) -> DataFrame:
        ap, auc = (f(scored, ["model_name"], C.LABEL, score, places=4) for f in (E.average_precision, E.roc_auc))
        return ap.join(auc, "model_name").select("model_name", F.col("average_precision").alias(f"{prefix}_average_precision"), F.col("roc_auc").alias(f"{prefix}_roc_auc"))

    none = spark.createDataFrame([], f"model_name string, {C.LABEL} bigint, p double, prediction int")
    scored = reduce(DataFrame.unionByName, TR.at_once(spark, judge, names), none)
    return sizes.join(metrics(scored, "p", "new"), "model_name", "left").join(metrics(rows.where(test), "logged", "logged"), "model_name", "left")


def retrain_on_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Retrain every fraud model on its own labelled traffic and compare it with
    the scores logged for later traffic.  The training rows are kept as a dataset
    version, each model with its preprocessing."""
    versions = read_table(spark, root, "model_versions").select(F.col("id").alias("model_version_id"), "model_name")
    features = PF.align_features(spark, root).withColumnRenamed("id", "prediction_row_id")
    rows = freeze(known_outcomes(P.joined_labels(spark, root).drop("prediction"), CUTOFF)
                  .join(bounded_broadcast(versions, 100_000), "model_version_id").join(features, "prediction_row_id"))
    learnt = rows.where("side = 'train'").select("prediction_row_id", "model_name", *C.FEATURES, C.LABEL, F.lit("recent").alias("part"))
    PDATA.write_snapshot_of(spark, learnt, output_path(spark, root, "feedback_datasets"))
    return retrain_and_compare(rows, output_path(spark, root, "feedback_models", run_id()))
