"""Vectors against brute force; classifiers by their accuracy on unseen rows."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import DOCUMENTS
from tidewatch.llm import language, neighbours, quality, vector_join

VECTORS = "vec_id bigint, embedding array<float>, label int"


def vectors() -> dict[int, np.ndarray]:
    """Clusters around a few directions; one of them holds a third of all."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 16))
    return {i: (centres[0 if i % 3 == 0 else i % 30] + 0.12 * rng.standard_normal(16)).astype(np.float32) for i in range(900)}


ODD = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] + [1.0] * 15, 1), (1003, [float("inf")] + [1.0] * 15, None), (1004, [None] + [1.0] * 15, 1)]


def frame(spark, own):
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in own.items()] + ODD + [(5, own[5].tolist(), 0)], VECTORS).repartition(4)


def test_vector_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "CELL_ROWS", 150)
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 100)
    own = vectors()
    v = np.stack([x.astype(float) for x in own.values()])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = (v @ v.T >= 0.95) & ~np.eye(len(v), dtype=bool)
    root = np.arange(len(v))
    while True:
        after = np.minimum(root, np.where(linked, root[None], len(v)).min(axis=1))
        if (after == root).all():
            break
        root = after
    expected = {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(v))} | {i: (0, i, True) for i, *_ in ODD}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.near_duplicate_vectors(frame(spark, own)).collect()}
    assert got == expected
    assert vector_join.near_duplicate_vectors(frame(spark, own).limit(0)).count() == 0


def test_neighbours_are_found_with_high_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    own = vectors()
    rows = frame(spark, own)
    got = neighbours.nearest(rows, rows.where("vec_id % 20 = 0")).collect()
    v, hits, wanted = np.stack([x.astype(float) for x in own.values()]), 0, 0
    for q in range(0, 900, 20):
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        far = np.sqrt(((v - v[q]) ** 2).sum(axis=1))
        assert [r.rank for r in found] == list(range(1, 11))
        assert np.allclose([r.score for r in found], far[[r.vec_id for r in found]], rtol=1e-12)
        far[q] = np.inf
        hits, wanted = hits + len({r.vec_id for r in found} & set(np.argsort(far)[:10].tolist())), wanted + 10
    assert hits >= 0.9 * wanted
    assert neighbours.nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_a_search_verifies_few_vectors_at_high_recall():
    """Spread evenly over all directions, the hardest case for any index."""
    v = np.random.default_rng(1).standard_normal((6000, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    axes, limit = neighbours.directions(64, 7), neighbours.chi_square_quantile(neighbours.CERTAINTY)
    tree, hits, verified = neighbours.KdTree(v @ axes), 0, 0
    for q in range(0, 6000, 200):
        found, n = neighbours.search(tree, v, np.arange(6000), v[q], v[q] @ axes, q, 10, limit)
        far = ((v - v[q]) ** 2).sum(axis=1)
        far[q] = np.inf
        hits, verified = hits + len({i for _, i in found} & set(np.argsort(far)[:10].tolist())), verified + n
    assert hits >= 0.9 * 300
    assert verified <= 0.5 * 30 * 6000


def test_equally_near_vectors_rank_by_id(spark):
    apart = np.random.default_rng(2).standard_normal((2, 48)).tolist()
    rows = spark.createDataFrame([(i, apart[i % 2], 0) for i in range(200)], VECTORS)
    got = neighbours.nearest(rows, rows.where("vec_id = 0"), k=25).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [*range(2, 52, 2)]


def test_unseen_documents_get_their_language(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, "en", "s", 0), (-2, "12 !?", None, None, 5)], DOCUMENTS)
    got = language.identify_languages(docs.union(odd), F.col("doc_id") % 4 == 1)
    unseen = got.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert unseen.where("lang = lang_pred").count() >= 0.95 * unseen.count() > 0
    assert {r.lang_pred for r in got.where("doc_id < 0").collect()} == {"und"}
    assert got.where("score < 0 or score > 1 or score is null").count() == 0
    assert language.identify_languages(docs.limit(0), F.lit(False)).count() == 0


def test_quality_agrees_with_labels_it_never_saw(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    judged = quality.score_documents(docs).join(spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", F.col("quality").alias("label")), "doc_id")
    good, bad = judged.where("label = 1"), judged.where("label = 0")
    assert good.where("keep").count() >= 0.97 * good.count() > 0
    assert bad.where("not keep").count() >= 0.9 * bad.count() > 0
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.keep_good(docs.limit(0)).count() == 0
