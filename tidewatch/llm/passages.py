"""Removal of passages that occur more than once in a corpus, by suffix sorting.

Every window of ``length`` bytes chooses an anchor: the position in it whose
next bytes hash lowest.  Equal windows choose the same anchor, so only anchors
whose hash occurs again can belong to a repeated window, and only their
surroundings are sorted: the bytes after each anchor, and the bytes before it in
reverse.  Two windows are equal if and only if their anchors share enough bytes
in both orders.

An anchor with more distinct surroundings than one task may hold is not sorted
whole: its windows are dealt out by their own bytes and compared there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.storage import documents, stored
from tidewatch.llm.suffix_sort import sort_strings
from tidewatch.llm.text_hashes import U, Rolling, utf8_chunks

GRAM = 32
SORTED_ROWS = 40_000
CUT_ROWS = 10_000
ANCHOR = "row bigint, gram bigint, pos bigint, low int, high int, span bigint"


def anchors(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Rolling]]:
    """For each chunk: text numbers, anchor hashes and positions, the nearest and
    farthest window start before each anchor, the hash of all their bytes, and the
    farthest start's place in the chunk with the chunk's rolling hash."""
    for first, data, offsets in utf8_chunks(column):
        if len(data) < length:
            continue
        rolling = Rolling(data)
        at = np.arange(len(data) - GRAM + 1)
        gram = rolling.span(at, at + GRAM)
        key = (gram & U(0xFFFFFFFF00000000)) | at.astype(U)
        reach, wanted = 1, length - GRAM + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            key, reach = np.minimum(key[:-step], key[step:]), reach + step
        text = np.searchsorted(offsets, np.arange(len(key)), side="right") - 1
        starts = np.flatnonzero(np.arange(len(key)) + length <= offsets[text + 1])
        if not len(starts):
            continue
        chosen = (key[starts] & U(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        a, far, near = chosen[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]
        t = text[far]
        yield first + t, gram[a], a - offsets[t], a - near, a - far, rolling.span(far, near + length), far, rolling


def repeated_starts(gram: np.ndarray, before: np.ndarray, after: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which windows occur again: a row per anchor, a column per distance of the
    window's start before it."""
    n, width = before.shape
    right, common_right = sort_strings(gram, after)
    left, common_left = sort_strings(gram, before)
    again = np.zeros((n, width + 1), bool)
    one, two = np.empty(n, np.int64), np.empty(n, np.int64)
    for d in range(width + 1):
        rows = np.flatnonzero((low <= d) & (d <= high))
        if len(rows) < 2:
            continue
        one[right], two[left] = np.cumsum(common_right < width - d), np.cumsum(common_left < d)
        both = one[rows] * (n + 1) + two[rows]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        again[rows[order[1:][same]], d] = again[rows[order[:-1][same]], d] = True
    return again


def repeated_windows(docs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """``(row, from, to)``: the repeated windows whose anchor hash is in ``crowded``.

    A window whose hash is unique is unique; the bytes of the others are compared.
    Both steps hold no group in memory, however many windows are equal."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for text, gram, pos, low, high, _, far, rolling in anchors(batch.column("text"), length):
                at = np.flatnonzero(np.isin(gram, crowded))
                n = (high - low + 1)[at]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = np.repeat(far[at], n) + step
                yield pa.RecordBatch.from_pydict({"row": pa.array(np.repeat(rows[text[at]], n), pa.int64()), "from": pa.array(np.repeat((pos - high)[at], n) + step, pa.int64()),
                                                  "hash": pa.array(rolling.span(start, start + length).view(np.int64), pa.int64())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, starts in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "wanted")), strict=True):
                data = text.encode()
                for k in range(0, len(starts), CUT_ROWS):
                    some = starts[k:k + CUT_ROWS]
                    yield pa.RecordBatch.from_pydict({"row": pa.array([row] * len(some), pa.int64()), "from": pa.array(some, pa.int64()), "window": pa.array([data[i:i + length] for i in some], pa.binary())})

    def repeated(windows: DataFrame, by: str) -> DataFrame:
        return windows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(by))).where("n > 1")

    wanted = repeated(docs.mapInArrow(find, "row bigint, from bigint, hash bigint"), "hash").groupBy("row").agg(F.collect_list("from").alias("wanted"))
    texts = docs.join(wanted, "row").select("row", "text", "wanted").dropDuplicates(["row"])
    return repeated(texts.mapInArrow(cut, "row bigint, from bigint, window binary"), "window").select("row", "from", (F.col("from") + length).alias("to"))


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``(row, from, to)``: the bytes of each text that repeated windows cover."""
    width = length - GRAM

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for text, gram, pos, low, high, span, _, _ in anchors(batch.column("text"), length):
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in ((rows[text], pa.int64()), (gram.view(np.int64), pa.int64()), (pos, pa.int64()), (low, pa.int32()), (high, pa.int32()), (span.view(np.int64), pa.int64()))], ["row", "gram", "pos", "low", "high", "span"])

    found = docs.mapInArrow(find, ANCHOR)
    alike = Window.partitionBy("gram")
    again = stored(found.withColumn("n", F.count(F.lit(1)).over(alike)).where("n > 1").drop("n"), "anchors")
    surroundings = again.groupBy("gram", "low", "high", "span").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "pos")).alias("one"))
    surroundings = stored(surroundings.select("*", F.count(F.lit(1)).over(alike).alias("kinds")), "surroundings")
    begin, end = F.col("pos") - F.col("high"), F.col("pos") - F.col("low") + length
    # surroundings that occur again as they are: all of their windows do
    whole = again.join(surroundings.where("copies > 1").select("gram", "low", "high", "span"), ["gram", "low", "high", "span"], "left_semi").select("row", begin.alias("from"), end.alias("to"))
    # one of each of the others is compared with the rest of its group
    torn = surroundings.where(F.col("kinds").between(2, SORTED_ROWS)).select(F.col("one.row").alias("row"), F.struct("gram", F.col("one.pos").alias("pos"), "low", "high", (F.col("copies") == 1).alias("single")).alias("a"))
    wanted = torn.groupBy("row").agg(F.collect_list("a").alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, places in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "wanted")), strict=True):
                data = b"\0" * width + text.encode() + b"\0" * length
                at = [p["pos"] + width for p in places]
                out = {k: pa.array([p[k] for p in places]) for k in ("gram", "pos", "low", "high", "single")}
                yield pa.RecordBatch.from_pydict({"row": pa.array([row] * len(at), pa.int64()), "gram": out["gram"], "pos": out["pos"], "low": out["low"].cast(pa.int32()), "high": out["high"].cast(pa.int32()), "single": out["single"],
                                                  "before": pa.array([data[i - width:i][::-1] for i in at], pa.binary()), "after": pa.array([data[i + GRAM:i + length] for i in at], pa.binary())})

    def judge(table: pa.Table) -> pa.RecordBatch:
        col = lambda c: table.column(c).to_numpy()
        matrix = lambda c: np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint8).reshape(-1, width)
        single = col("single")
        windows = repeated_starts(col("gram"), matrix("before"), matrix("after"), col("low"), col("high")) & single[:, None]
        edge = np.diff(np.pad(windows.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (r, nearest), (_, beyond) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        pos = col("pos")[r]
        return pa.RecordBatch.from_pydict({"row": pa.array(col("row")[r], pa.int64()), "from": pa.array(pos - beyond + 1, pa.int64()), "to": pa.array(pos - nearest + length, pa.int64())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by gram; a group may go on in the next batch
            held.append(batch)
            if sum(b.num_rows for b in held) >= SORTED_ROWS:
                table = pa.Table.from_batches(held)
                gram = table.column("gram").to_numpy()
                whole_groups = int(np.searchsorted(gram, gram[-1]))
                if whole_groups:
                    yield judge(table.slice(0, whole_groups))
                held = table.slice(whole_groups).combine_chunks().to_batches()
        if held:
            yield judge(pa.Table.from_batches(held))

    texts = docs.join(wanted, "row").select("row", "text", "wanted").dropDuplicates(["row"])
    placed = texts.mapInArrow(cut, "row bigint, gram bigint, pos bigint, low int, high int, single boolean, before binary, after binary")
    partly = placed.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "row bigint, from bigint, to bigint")
    ranges = whole.union(partly)
    crowded = surroundings.where(F.col("kinds") > SORTED_ROWS).select("gram").distinct().collect()  # at most one in SORTED_ROWS surroundings
    if crowded:
        ranges = ranges.union(repeated_windows(docs, length, np.array([r["gram"] for r in crowded], np.int64).view(U)))
    return ranges


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    Removes each byte covered by a string of ``length`` bytes that also starts
    elsewhere in the corpus, in the same text or another; matches never cross
    texts.  ``kept`` holds the remaining UTF-8 bytes, which may begin or end
    inside a character.  A null text is empty; repeated rows are copies of each
    other."""
    own = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_ranges(own.select("row", "text"), length)
    spans = ranges.groupBy("row").agg(F.collect_set(F.struct("from", "to")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, kept, end, removed, n = text.encode(), [], 0, 0, 0
                for a, b in sorted((p["from"], p["to"]) for p in places or []):
                    if a > end or not n:
                        kept.append(data[end:a])
                        n += 1
                        removed += b - a
                        end = b
                    elif b > end:
                        removed += b - end
                        end = b
                out.append((len(data), removed, n, b"".join(kept) + data[end:]))
            sizes, removed, n, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(n, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return own.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps without the 200-byte strings that occur again."""
    kept = remove_repeated_passages(documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
