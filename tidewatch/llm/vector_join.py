"""Near-duplicate vectors by an exact metric range join.

Unit vectors with a cosine of at least ``c`` lie within ``r = sqrt(2 - 2c)`` of
each other.  Every vector belongs to the cell of its nearest pivot.  By the
triangle inequality, a vector with a partner in another cell is at most ``2r``
further from that cell's pivot than from its own, so it is copied there and
nowhere else; the cells are then joined independently.  A cell is joined in
blocks of bounded size, each of which emits counts and a spanning forest of its
links instead of the pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.storage import embeddings, stored
from tidewatch.llm.unions import Forest
from tidewatch.llm.vectors import matrix, unit, usable

CELL_ROWS = 4096
BLOCK_ROWS = 8192
MAX_PIVOTS = 1024


def cells(vectors: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """``(cell, home, vec_id, embedding)``: each unit vector in its own cell, and
    as a visitor in every lower-numbered cell that may hold a partner."""
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                v = unit(matrix(part.column("embedding")))
                far = np.sqrt(np.maximum(2 - 2 * v @ pivots.T, 0))
                own = far.argmin(axis=1)
                near = far[np.arange(len(v)), own][:, None]
                # the plane between two pivots is the sharper form of the same bound
                plane = (far ** 2 - near ** 2) / np.maximum(2 * gaps[own], 1e-12)
                visits = (far - near <= 2 * radius + 1e-9) & (plane <= radius + 1e-9) & (np.arange(len(pivots)) < own[:, None])
                visits[np.arange(len(v)), own] = True
                rows, cell = np.nonzero(visits)
                yield pa.RecordBatch.from_pydict({
                    "cell": pa.array(cell, pa.int32()), "home": pa.array(cell == own[rows]), "vec_id": part.column("vec_id").take(pa.array(rows)),
                    "embedding": pa.array([x.tobytes() for x in v[rows]], pa.binary())})

    return vectors.mapInArrow(assign, "cell int, home boolean, vec_id bigint, embedding binary")


def join_block(a: np.ndarray, b: np.ndarray, same: bool, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two blocks of unit vectors with at least that cosine.

    Single precision finds the candidates with room to spare; double precision
    decides."""
    rows, cols = [], []
    b32 = b.astype(np.float32).T.copy()
    for i in range(0, len(a), 512):
        r, c = np.nonzero(a[i:i + 512].astype(np.float32) @ b32 >= np.float32(cosine - 1e-5))
        r += i
        if same:
            r, c = r[c > r], c[c > r]
        for k in range(0, len(r), 100_000):
            s = slice(k, k + 100_000)
            sure = np.einsum("ij,ij->i", a[r[s]], b[c[s]]) >= cosine
            rows.append(r[s][sure])
            cols.append(c[s][sure])
    return (np.concatenate(rows), np.concatenate(cols)) if rows else (np.zeros(0, int), np.zeros(0, int))


def vector_links(vectors: DataFrame, cosine: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """``(vec_id, n_links)`` and the forest edges ``(a, b)`` of ``vectors``."""
    spark = vectors.sparkSession
    n = vectors.count()
    schema = "vec_id bigint, n_links bigint, linked_to bigint"
    if not n:
        empty = spark.createDataFrame([], schema)
        return empty.select("vec_id", "n_links"), empty.selectExpr("vec_id a", "linked_to b")
    wanted = min(MAX_PIVOTS, -(-n // CELL_ROWS))
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()
    pivots = unit(np.array([r["embedding"] for r in picked], float))
    dealt = stored(cells(vectors, pivots, float(np.sqrt(2 - 2 * cosine))), "cells")
    # blocks: residents of a cell in rows of blocks, residents and visitors in columns of blocks
    counts = {r["cell"]: (r["h"], r["n"]) for r in dealt.groupBy("cell").agg(F.sum(F.col("home").cast("int")).alias("h"), F.count(F.lit(1)).alias("n")).collect()}
    grid = spark.createDataFrame([(c, -(-h // BLOCK_ROWS), -(-(m - h) // BLOCK_ROWS)) for c, (h, m) in counts.items()], "cell int, residents int, visitors int")
    placed = dealt.join(F.broadcast(grid), "cell").withColumn("blocks", F.when(F.col("home"), F.col("residents")).otherwise(F.col("visitors")))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # a resident block meets itself, every later resident block and every visitor block
    as_left = F.transform(F.sequence(F.lit(0), F.col("residents") + F.col("visitors") - 1), lambda j: F.struct(F.col("block").alias("i"), j.cast("int").alias("j"), F.lit(True).alias("left")))
    as_left = F.filter(as_left, lambda x: x["j"] >= x["i"])
    column = F.when(F.col("home"), F.col("block")).otherwise(F.col("residents") + F.col("block"))
    as_right = F.transform(F.sequence(F.lit(0), F.col("residents") - 1), lambda i: F.struct(i.cast("int").alias("i"), column.cast("int").alias("j"), F.lit(False).alias("left")))
    as_right = F.filter(as_right, lambda x: x["i"] < x["j"])
    seats = F.explode(F.when(F.col("home"), F.concat(as_left, as_right)).otherwise(as_right))
    seated = placed.select("cell", "vec_id", "embedding", seats.alias("at")).select("cell", "at.*", "vec_id", "embedding")

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", ignore_index=True)
        v = np.frombuffer(b"".join(group["embedding"]), "<f8").reshape(len(group), -1)
        left, ids = group["left"].to_numpy(), group["vec_id"].to_numpy()
        a, b = np.flatnonzero(left), np.flatnonzero(~left)
        same = group["i"][0] == group["j"][0]
        r, c = join_block(v[a], v[a] if same else v[b], same, cosine)
        r, c = a[r], (a if same else b)[c]
        linked, forest = np.bincount(r, minlength=len(v)) + np.bincount(c, minlength=len(v)), Forest(len(v))
        forest.link_all(r, c)
        some = linked > 0
        return pd.DataFrame({"vec_id": ids[some], "n_links": linked[some], "linked_to": ids[forest.roots()[some]]})

    found = stored(seated.groupBy("cell", "i", "j").applyInPandas(join, schema), "vector-links")
    return found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), found.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every id of ``vectors``.

    Null, zero and non-finite vectors link with nothing and stay; so do rows
    without an id.  Rows that share an id count as one vector."""
    own = stored(usable(vectors), "vectors")
    links, edges = vector_links(own, cosine)
    parts = connected_components(edges)
    ids = vectors.select("vec_id").distinct()
    return (ids.join(links, "vec_id", "left").join(parts, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
                    (F.coalesce("root", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept")))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings, at a cosine of 0.95 or more."""
    return near_duplicate_vectors(embeddings(spark, root).select("vec_id", "embedding"))
