"""Approximate nearest neighbours through a few stable random projections.

A projection on Gaussian directions keeps distances in this sense: the squared
projected distance over the squared true distance follows a chi-square law with
as many degrees of freedom as there are directions.  Making the directions
orthogonal narrows that spread, so the test below errs on the safe side.

Vectors are projected and each block of them is indexed by a kd-tree.  A search
takes points strictly in order of projected distance and verifies each on the
original vectors.  It stops when a vector as near as the worst result so far
would, with high probability, have shown up already."""

from __future__ import annotations

import heapq
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.storage import embeddings, stored
from tidewatch.llm.vectors import usable

DIRECTIONS = 32  # even, for the closed form of the chi-square distribution
LEAF_ROWS = 256
BLOCK_ROWS = 32_768
CERTAINTY = 0.9
STEP = 128  # points verified between two tests


def chi_square_cdf(x: float, degrees: int = DIRECTIONS) -> float:
    term = total = 1.0
    for i in range(1, degrees // 2):
        term *= x / 2 / i
        total += term
    return 1 - np.exp(-x / 2) * total


def chi_square_quantile(p: float, degrees: int = DIRECTIONS) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle, degrees) < p else (low, middle)
    return high


class KdTree:
    """Boxes around halves of the points, down to leaves of ``LEAF_ROWS``."""

    def __init__(self, points: np.ndarray):
        self.points, self.nodes = points, []
        self.build(np.arange(len(points)))

    def build(self, rows: np.ndarray) -> int:
        p, at = self.points[rows], len(self.nodes)
        low, high = p.min(axis=0), p.max(axis=0)
        self.nodes.append(None)
        axis = (high - low).argmax()
        if len(rows) <= LEAF_ROWS or high[axis] == low[axis]:
            self.nodes[at] = low, high, rows, None
        else:
            order = np.argpartition(p[:, axis], len(rows) // 2)
            halves = self.build(rows[order[:len(rows) // 2]]), self.build(rows[order[len(rows) // 2:]])
            self.nodes[at] = low, high, None, halves
        return at

    def gap(self, node: int, q: np.ndarray) -> float:
        """Squared distance from ``q`` to the node's box."""
        low, high = self.nodes[node][:2]
        d = np.maximum(low - q, 0) + np.maximum(q - high, 0)
        return float(d @ d)

    def leaves(self, q: np.ndarray):
        """``(squared distance, rows)`` of the leaves, nearest box first."""
        heap = [(self.gap(0, q), 0)]
        while heap:
            gap, node = heapq.heappop(heap)
            _, _, rows, halves = self.nodes[node]
            if halves is None:
                yield gap, rows
            else:
                for child in halves:
                    heapq.heappush(heap, (self.gap(child, q), child))


def directions(dims: int, seed: int) -> np.ndarray:
    """Random orthogonal directions, scaled as Gaussian ones are on average."""
    drawn = np.random.default_rng(seed).standard_normal((dims, min(dims, DIRECTIONS)))
    return np.linalg.qr(drawn)[0] * np.sqrt(dims)


def in_order(tree: KdTree, q: np.ndarray):
    """``(squared distances, rows)`` of all points of the tree, nearest first.  A
    point waits until no unopened leaf can hold a nearer one."""
    far, rows, least = [], [], np.inf
    for gap, leaf in itertools.chain(tree.leaves(q), [(np.inf, None)]):
        if gap > least or leaf is None:
            d, r = np.concatenate(far), np.concatenate(rows)
            ready = d <= gap
            order = np.argsort(d[ready], kind="stable")
            yield d[ready][order], r[ready][order]
            far, rows = [d[~ready]], [r[~ready]]
            least = far[0].min(initial=np.inf)
        if leaf is not None:
            d = ((tree.points[leaf] - q) ** 2).sum(axis=1)
            far.append(d)
            rows.append(leaf)
            least = min(least, d.min())


def search(tree: KdTree, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, projected: np.ndarray, own: int, k: int, limit: float) -> tuple[list[tuple[float, int]], int]:
    """The ``k`` nearest found, as ``(squared distance, id)``, and how many
    vectors were verified for them."""
    best: list[tuple[float, int]] = []
    verified, rounding = 0, 1e-12 * (projected @ projected)  # copies of the query must not seem apart
    for far, rows in in_order(tree, projected):
        for at in range(0, len(rows), STEP):
            if len(best) == k and far[at] > limit * best[-1][0] + rounding:
                return best, verified
            some = rows[at:at + STEP]
            d = vectors[some] - query
            best = heapq.nsmallest(k, best + [x for x in zip((d * d).sum(axis=1).tolist(), ids[some].tolist(), strict=True) if x[1] != own])
            verified += len(some)
    return best, verified


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for
    each of ``queries``, by Euclidean distance, ties to the smaller id.

    Both inputs are ``(vec_id, embedding)``; null, zero and non-finite vectors
    take no part, and a query never finds itself.  Blocks of queries meet blocks
    of vectors, so memory is bounded whatever the number of either."""
    spark = vectors.sparkSession
    all_rows = stored(usable(vectors), "vectors")
    asked = stored(usable(queries), "queries")
    n, m = all_rows.count(), asked.count()
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-m // BLOCK_ROWS))
    limit = chi_square_quantile(CERTAINTY)

    def deal(df: DataFrame, own: int, other: int, query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        return df.select(mine.alias("query_block" if query else "block"), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("block" if query else "query_block"),
                         F.lit(query).alias("query"), "vec_id", "embedding").select("block", "query_block", "query", "vec_id", "embedding")

    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        q, v = group[group["query"]], group[~group["query"]]
        found = []
        if len(q) and len(v):
            a, b = np.stack(q["embedding"]), np.stack(v["embedding"])
            axes = directions(a.shape[1], seed)
            ids, tree = v["vec_id"].to_numpy(), KdTree(b @ axes)
            for own, x, p in zip(q["vec_id"].tolist(), a, a @ axes, strict=True):
                found += [(own, i, d) for d, i in search(tree, b, ids, x, p, own, k, limit)[0]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "squared"])

    dealt = deal(all_rows, blocks, query_blocks, False).union(deal(asked, query_blocks, blocks, True))
    found = dealt.groupBy("block", "query_block").applyInPandas(find, "query_id bigint, vec_id bigint, squared double")
    score = F.sqrt("squared")
    ranked = found.select("query_id", "vec_id", score.alias("score")).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    rows = embeddings(spark, root).select("vec_id", "embedding")
    return nearest(rows, rows.where("vec_id % 100 = 0"))
