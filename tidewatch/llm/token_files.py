"""Token files with access to any single token.

Ids are stored as directly addressable codes.  An id is cut into chunks of
eight bits, lowest first; level ``j`` holds the ``j``-th chunk of every id that
has one, with a bitmap telling which ids go on to the next level.  A rank
directory, the number of set bits before each block of 512, leads from a
position on one level to its position on the next, so one token is read with a
few lookups and without decoding its neighbours.

A file set is a Parquet folder.  Each row is a segment: consecutive documents
in ascending id order with their lengths and the levels of their ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bounded_broadcast
from tidewatch.llm.encoding import BARE_WORDS, encode, tokenizer_path
from tidewatch.llm.storage import documents, scratch_path

BLOCK = 512
SEGMENT_TOKENS = 1 << 20
SEGMENT = ("part int, seq int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, "
           "chunks array<binary>, more array<binary>, ranks array<binary>")


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of ``ids``, level by level."""
    chunks, more, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append((rest & 255).astype(np.uint8).tobytes())
        rest = rest >> 8
        goes_on = rest > 0
        more.append(np.packbits(goes_on, bitorder="little").tobytes())
        blocks = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK), dtype=np.uint32) if len(rest) else np.zeros(0, np.uint32)
        ranks.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
        rest = rest[goes_on]
        if not len(rest):
            return chunks, more, ranks


def token_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], i: int) -> int:
    """The token at position ``i`` of a segment."""
    value = 0
    for level, chunk in enumerate(chunks):
        value |= chunk[i] << 8 * level
        bits = more[level]
        if not bits[i >> 3] >> (i & 7) & 1:
            break
        block = i // BLOCK
        inside = int.from_bytes(bits[block * BLOCK // 8:(i >> 3) + 1], "little") & ((1 << i % BLOCK) - 1)
        i = int.from_bytes(ranks[level][4 * block:4 * block + 4], "little") + inside.bit_count()
    return value


def unpack(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a segment."""
    values = np.zeros(0, np.uint32)
    for chunk, bits in zip(reversed(chunks), reversed(more), strict=True):
        low = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        goes_on = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(low), bitorder="little").astype(bool)
        low[goes_on] |= values << 8
        values = low
    return values


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs (doc_id, text)``, add ``end_id`` to each
    document and write the segments to ``path`` in ascending ``doc_id`` order.

    A null text is empty and yields the end id alone; null ids come first;
    repeated rows are written one by one."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq = TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def segment() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(ids), "<u4")
            chunks, more, ranks = pack(tokens)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "seq": pa.array([seq], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "lengths": pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                "n_tokens": pa.array([len(tokens)], pa.int64()),
                **{k: pa.array([v], pa.list_(pa.binary())) for k, v in (("chunks", chunks), ("more", more), ("ranks", ranks))}})

        for batch in batches:
            rows = batch.to_pydict()
            for doc_id, tokens in zip(rows["doc_id"], encode(rows["text"], tokenizer, BARE_WORDS), strict=True):
                doc_ids.append(doc_id)
                ids.append(tokens + end)
                size += len(tokens) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, ids, size, seq = [], [], 0, seq + 1
        if doc_ids:
            yield segment()

    ordered.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of a file set: each document's ids as
    little-endian unsigned 32-bit integers, and the number of ids before it."""
    files = spark.read.schema(SEGMENT).parquet(path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                s = batch.slice(row, 1).to_pylist()[0]
                data, ends = unpack(s["chunks"], s["more"]).astype("<u4").tobytes(), np.cumsum(s["lengths"])
                starts = ends - s["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([s["part"]] * len(ends), pa.int32()), "seq": pa.array([s["seq"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(s["doc_ids"], pa.int64()), "inside": pa.array(starts, pa.int64()), "n_tokens": pa.array(s["lengths"], pa.int64()),
                    "ids": pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())})

    docs = files.select("part", "seq", "doc_ids", "lengths", "chunks", "more").mapInArrow(
        decoded, "part int, seq int, doc_id bigint, inside bigint, n_tokens bigint, ids binary")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0))).select("part", "before")
    begins = (files.select("part", "seq", F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("seq")), F.lit(0)).alias("at"))
              .join(parts, "part").select("part", "seq", (F.col("at") + F.col("before")).alias("at")))
    begins = bounded_broadcast(begins, 1_000_000)  # a row for each segment; the ids then stay where they are
    return docs.join(begins, ["part", "seq"]).select("doc_id", (F.col("at") + F.col("inside")).alias("start"), "n_tokens", "ids")


def token_digest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all documents as token files and state, from the files, where each
    document starts, how many ids it has and their checksum."""
    path = scratch_path(spark, "tokens")
    write_tokens(documents(spark, root), path, tokenizer_path("word_bpe_49k.json", folder), end_id=1)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
