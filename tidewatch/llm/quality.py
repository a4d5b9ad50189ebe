"""A quality classifier learnt without labels.

Simple heuristics vote on each document: good, bad or no opinion.  Expectation-
maximisation over the counts of all vote patterns estimates how reliable each
heuristic is and how likely each pattern is to mean a good document.  Those
probabilities label a sample on which a hashed linear scorer is trained, and the
scorer judges every document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import hash_uniform
from tidewatch.llm.linear import SLOTS, follow_the_leader, grams, softmax, weighted
from tidewatch.llm.storage import documents
from tidewatch.llm.text_hashes import BLANK, Rolling, utf8_chunks, words

ABSTAIN, GOOD, BAD = 0, 1, 2
LEVELS = 8
#: Of each measure: from where on its heuristic calls a text bad, and up to where it looks like prose.
MEASURES = {"repeats the word before": (0.2, 0.08), "symbols": (0.04, 0.02), "capitals": (0.5, 0.25), "exclamation marks": (0.04, 0.02), "digits": (0.6, 0.4), "neither letters nor digits": (0.15, 0.12)}
VOTERS = len(MEASURES) + 1


def byte_set(text: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text.encode())] = True
    return table


SYMBOLS, DIGITS, MARKS = byte_set("#$%&*+/<=>@[\\]^_`{|}~"), byte_set("0123456789"), byte_set("!")
CAPITALS, SMALL = byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_set("abcdefghijklmnopqrstuvwxyz")
LETTERS = CAPITALS | SMALL | (np.arange(256) >= 128)


def measures(column: pa.Array) -> np.ndarray:
    """A row of ``MEASURES`` for every text, each a share between 0 and 1; NaN
    for texts without words."""
    out = []
    for _, data, offsets in utf8_chunks(column):
        starts, ends, first = words(data, offsets)
        word = Rolling(data).span(starts, ends)
        again = np.concatenate([[False], word[1:] == word[:-1]]) if len(word) else np.zeros(0, bool)
        again[first[:-1][first[:-1] < len(again)]] = False
        total = lambda hit, at: np.diff(np.concatenate([[0], np.cumsum(hit)])[at])
        of = lambda table: total(table[data], offsets)
        beyond = lambda n: np.maximum(n - 1, 0)  # a single one proves nothing
        with np.errstate(divide="ignore", invalid="ignore"):
            ink = np.where(of(~BLANK) > 0, of(~BLANK), np.nan)
            out.append(np.stack([beyond(total(again, first)) / np.diff(first), beyond(of(SYMBOLS)) / ink, beyond(of(CAPITALS)) / np.maximum(of(CAPITALS | SMALL), 1) + 0 * ink, beyond(of(MARKS)) / ink, of(DIGITS) / ink, beyond(of(~BLANK & ~LETTERS & ~DIGITS)) / ink], axis=1))
    return np.concatenate(out) if out else np.zeros((0, len(MEASURES)))


def votes(m: np.ndarray) -> np.ndarray:
    """One heuristic for each measure, which says bad or nothing, and one for
    prose, which says good where every measure is low."""
    bad, prose = np.array(list(MEASURES.values())).T
    return np.concatenate([np.where(m >= bad, BAD, ABSTAIN), np.where((m <= prose).all(axis=1), GOOD, ABSTAIN)[:, None]], axis=1)


def pattern(v: np.ndarray) -> np.ndarray:
    return v @ 3 ** np.arange(VOTERS)


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that each vote pattern means a good document."""
    v = patterns[:, None] // 3 ** np.arange(VOTERS) % 3
    good = np.where((v == BAD).any(axis=1), 0.1, np.where((v == GOOD).any(axis=1), 0.95, 0.6))
    for _ in range(rounds):
        likely = []
        for p in (good, 1 - good):
            weight = p * counts
            says = np.array([[weight[v[:, j] == k].sum() + 0.5 for k in (ABSTAIN, GOOD, BAD)] for j in range(VOTERS)])
            says /= says.sum(axis=1, keepdims=True)
            likely.append(np.log(weight.sum() + 1) + np.log(says[np.arange(VOTERS), v]).sum(axis=1))
        after = softmax(np.array(likely).T)[:, 0]
        if np.abs(after - good).max() < 1e-6:
            break
        good = after
    return good


def features(column: pa.Array, m: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of unit length, and a slot for the level of each measure."""
    level = np.minimum(np.floor(np.nan_to_num(m) * 4 * LEVELS), LEVELS - 1).astype(int) + SLOTS + LEVELS * np.arange(m.shape[1])
    for example, own in zip(grams(column.to_pylist(), fold=False), level, strict=True):
        slots, x = weighted(example, np.ones(SLOTS))
        yield np.concatenate([slots, own]), np.concatenate([x, np.full(len(own), 0.5)])


class QualityModel:
    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def score(self, column: pa.Array) -> np.ndarray:
        """How likely each text is good; 0 for texts without words."""
        m = measures(column)
        p = np.array([softmax(x @ self.weights[slots])[0] for slots, x in features(column, m)])
        return np.where(np.isnan(m[:, 0]), 0.0, p) if len(p) else p


def fit_quality(docs: DataFrame, sample: int = 8_000) -> QualityModel:
    """Learn from ``docs (doc_id, text)``: reliabilities from every row, the
    scorer's weights from about ``sample`` rows at most, chosen by a hash of the id."""

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = measures(batch.column("text"))
            codes, n = np.unique(pattern(votes(m[~np.isnan(m[:, 0])])), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pattern": pa.array(codes, pa.int64()), "n": pa.array(n, pa.int64())})

    # at most 3 to the number of voters
    seen = docs.select("text").mapInArrow(cast, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").toPandas()
    if not len(seen):
        return QualityModel(np.zeros((SLOTS + LEVELS * len(MEASURES), 2)))
    good = dict(zip(seen["pattern"], reliabilities(seen["pattern"].to_numpy(), seen["n"].to_numpy(float)), strict=True))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = measures(batch.column("text"))
            slots, x = zip(*features(batch.column("text"), m), strict=True) if len(m) else ((), ())
            full = ~np.isnan(m[:, 0])
            out = pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "good": pa.array([good.get(int(p), 0.5) for p in pattern(votes(m))], pa.float64()),
                                              "slots": pa.array([s.astype("<i4").tobytes() for s in slots], pa.binary()), "x": pa.array([v.astype("<f4").tobytes() for v in x], pa.binary())})
            yield out.filter(pa.array(full))

    share = sample / float(seen["n"].sum())
    rows = (docs.select("doc_id", "text").where(hash_uniform(F.coalesce(F.col("doc_id"), F.lit(0)), "quality") < share)
            .mapInArrow(examples, "doc_id bigint, good double, slots binary, x binary").toPandas().sort_values(["doc_id", "slots"], ignore_index=True))
    x = [(np.frombuffer(s, "<i4"), np.frombuffer(v, "<f4").astype(float)) for s, v in zip(rows["slots"], rows["x"], strict=True)]
    return QualityModel(follow_the_leader(x, np.stack([rows["good"], 1 - rows["good"]], axis=1), size=SLOTS + LEVELS * len(MEASURES), l1=0.01))


def score_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, quality, keep)`` for every row.  Null and blank texts score 0 and go."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.value.score(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "quality": pa.array(p, pa.float64()), "keep": pa.array(p >= 0.5, pa.bool_())})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, quality double, keep boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier takes for good, with all columns."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.score(batch.column("text")) >= 0.5, pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document and whether it stays in the corpus."""
    return score_documents(documents(spark, root))
