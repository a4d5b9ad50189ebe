"""Training, selection and batch scoring on the transaction feed."""

import json
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidewatch.operators import training as TR
from tidewatch.plans import catalog as C
from tidewatch.plans import data, models
from tidewatch.session import output_path
from tidewatch.sources.tables import read_table


def test_trained_models_reach_their_quality_and_score_the_same_after_reload(spark, sf):
    for job, name in ((models.train_logistic, "logistic_regression"), (models.train_forest, "random_forest")):
        r = job(spark, sf).first()
        assert r.model == name and r.roc_auc >= 0.85 and r.average_precision >= 0.3
        model = PipelineModel.load(output_path(spark, sf, "models", name))
        test = models.load_split(spark, output_path(spark, sf, "prepared"), "test").withColumn("label", F.col(C.LABEL).cast("double"))
        again = TR.test_metrics(TR.score(model, test, ["txn_id", "label"])).first()
        assert tuple(again) == tuple(r)[1:]


def test_a_feed_that_cannot_be_trained_on_stops_the_job(spark, sf, scratch):
    feed = data.feed(spark, sf)
    for broken in (feed.drop("region"), feed.withColumn("region", F.lit(None).cast("string")), feed.withColumn("is_fraud", F.lit(0).cast("long"))):
        with pytest.raises(models.ContractError):
            models.prepare(spark, broken, f"{scratch}/never-written")


@pytest.fixture(scope="module")
def selection(spark, sf):
    before = set(stored_selections(spark, sf))
    ranking = models.select_best_model(spark, sf).collect()
    (folder,) = set(stored_selections(spark, sf)) - before
    return ranking, folder


def stored_selections(spark, sf) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(output_path(spark, sf, "selections"))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [str(x.getPath()) for x in fs.listStatus(path)] if fs.exists(path) else []


def test_the_best_of_four_families_is_saved_with_the_ranking(spark, sf, selection):
    ranking, folder = selection
    assert {r.family for r in ranking} == set(models.FAMILIES)
    order = sorted(ranking, key=lambda r: r["rank"])
    assert [r["rank"] for r in order] == [1, 2, 3, 4] and [r.selected for r in order] == [True, False, False, False]
    assert [r.average_precision for r in order] == sorted((r.average_precision for r in ranking), reverse=True)
    assert order[0].roc_auc >= 0.85 and order[0].average_precision >= 0.3
    trials = spark.read.parquet(f"{folder}/trials").collect()
    for r in ranking:
        own = sorted((t for t in trials if t.family == r.family), key=lambda t: t.trial)
        best = max(own, key=lambda t: (t.val_average_precision, -t.trial))
        assert len(own) == 3 and (r.params, r.val_average_precision) == (best.params, best.val_average_precision)
    test = models.load_split(spark, output_path(spark, sf, "prepared"), "test").withColumn("label", F.col(C.LABEL).cast("double"))
    again = TR.test_metrics(TR.score(PipelineModel.load(f"{folder}/model"), test, ["txn_id", "label"])).first()
    assert (again.average_precision, again.roc_auc, again.f1) == (order[0].average_precision, order[0].roc_auc, order[0].f1)


def test_drawn_parameters_lie_in_their_spaces():
    for family in models.FAMILIES:
        drawn = TR.family_trials(family, 60, 1)
        assert drawn == TR.family_trials(family, 60, 1) != TR.family_trials(family, 60, 2)
        bounds = {"rounds": (50, 300), "depth": {"xgboost": (3, 10), "lightgbm": (3, 12)}.get(family, (5, 30)), "rate": (0.01, 0.3), "subsample": (0.5, 1), "colsample": (0.5, 1),
                  "leaf_rows": (5, 100) if family == "lightgbm" else (1, 10), "trees": (50, 300), "c": (0.01, 10)}
        for p in drawn:
            assert all(bounds[k][0] <= v <= bounds[k][1] for k, v in p.items() if k != "split_features")
            assert p.get("rounds", 50) % 25 == 0 == p.get("trees", 50) % 25


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_scored_feed_is_logged_once_with_its_exact_features(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    log = models.batch_score_feed(spark, root).collect()
    assert sorted(log) == sorted(models.batch_score_feed(spark, root).collect())
    feed = {r.txn_id: r for r in read_table(spark, root, "txn_records").collect()}
    assert len(log) == len(feed) == len({r.prediction_id for r in log}) and len({r.model_version_id for r in log}) == 1
    by_features = {}
    for r in log:
        given, sent, out = feed[r.txn_id], json.loads(r.input_features, parse_constant=lambda c: pytest.fail(c)), json.loads(r.output_prediction)
        assert list(sent) == C.FEATURES
        assert sent == {c: None if isinstance(given[c], float) and not math.isfinite(given[c]) else given[c] for c in C.FEATURES}
        assert out["fraud_probability"] == r.confidence_score
        assert out["prediction"] == int(r.confidence_score >= 0.5) or r.confidence_score == 0.5
        assert by_features.setdefault(r.input_features, r.output_prediction) == r.output_prediction
