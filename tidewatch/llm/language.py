"""Language identification: sparse multinomial logistic regression on TF-IDF
character n-grams, with calibrated probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.columns import hash_uniform
from tidewatch.llm.linear import SLOTS, follow_the_leader, grams, letters, softmax, temperature, weighted
from tidewatch.llm.storage import documents

UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for text, example in zip(texts, grams(texts, fold=True), strict=True):
            if not self.languages or not text or not letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].any():
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            slots, x = weighted(example, self.idf)
            p = softmax(x @ self.weights[slots] / self.temperature)
            names.append(self.languages[int(p.argmax())])
            scores.append(float(p.max()))
        return names, scores


def fit_languages(labelled: DataFrame, sample: int = 12_000) -> LanguageModel:
    """Learn from ``labelled (doc_id, text, lang)``.

    Document frequencies come from every row.  The weights are fitted to about
    ``sample`` rows at most, as many of each language where there are enough,
    chosen by a hash of the id; a fifth of them sets the temperature."""
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.ones(SLOTS), np.zeros((SLOTS, 0)), 1.0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for slots, _ in grams(batch.column("text").to_pylist(), fold=True):
                n[slots] += 1
        yield pa.RecordBatch.from_pydict({"slot": pa.array(np.flatnonzero(n), pa.int32()), "n": pa.array(n[n > 0], pa.int64())})

    seen = np.zeros(SLOTS)
    for r in labelled.select("text").mapInArrow(frequencies, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        seen[r["slot"]] = r["n"]
    idf = np.log((1 + sum(counts.values())) / (1 + seen)) + 1
    each = sample / len(languages)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, each / n))]), F.col("lang"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, n = zip(*grams(batch.column("text").to_pylist(), fold=True), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "lang": batch.column("lang").cast(pa.string()),
                                              "slots": pa.array([x.tobytes() for x in slots], pa.binary()), "counts": pa.array([x.tobytes() for x in n], pa.binary())})

    rows = (labelled.where(hash_uniform("doc_id", "language") < share).select("doc_id", "text", "lang")
            .mapInArrow(examples, "doc_id bigint, lang string, slots binary, counts binary").toPandas().sort_values(["doc_id", "slots"], ignore_index=True))
    x = [weighted((np.frombuffer(s, np.int32), np.frombuffer(n, np.int32)), idf) for s, n in zip(rows["slots"], rows["counts"], strict=True)]
    y = np.searchsorted(languages, rows["lang"].to_numpy(str)) if len(rows) else np.zeros(0, int)
    back = np.arange(len(x)) % 5 == 4
    weights = follow_the_leader([e for e, b in zip(x, back, strict=True) if not b], np.eye(len(languages))[y[~back]])
    logits = np.array([e[1] @ weights[e[0]] for e, b in zip(x, back, strict=True) if b])
    return LanguageModel(languages, idf, weights, temperature(logits, y[back]))


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``, learnt
    from the rows that are not held out.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no row has a language to learn from."""
    own = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(own.where("not held_out")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "held_out": batch.column("held_out"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())})

    return own.select("doc_id", "text", "held_out").mapInArrow(predict, "doc_id bigint, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids is never learnt from."""
    return identify_languages(documents(spark, root), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
