"""Packing documents into training sequences by column generation.

Documents are cut into full sequences and one shorter rest.  The rests'
lengths form a histogram of bounded size: short ones are exact, others rounded
up to a multiple of a few tokens.  A linear program chooses how often
each pattern, a set of lengths that fit one sequence, is used; a knapsack over
the program's prices finds the pattern that improves it most, until none does.
The patterns' whole parts are assigned to the ranked rests of each length, and
the few pieces left by rounding are packed first-fit."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.encoding import SPACED_WORDS, encode, tokenizer_path
from tidewatch.llm.ranking import numbered
from tidewatch.llm.storage import documents, stored

EXACT = 64
PIECE = "doc_id bigint, start bigint, length int, ids_crc32 bigint, doc_tokens bigint"


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids, with ``end_id`` last, cut every ``capacity`` ids."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = batch.to_pydict(), []
            for doc_id, ids in zip(rows["doc_id"], encode(rows["text"], tokenizer, SPACED_WORDS), strict=True):
                ids += end
                out += [(doc_id, i // 4, min(capacity, (len(ids) - i) // 4), zlib.crc32(ids[i:i + 4 * capacity]), len(ids) // 4)
                        for i in range(0, len(ids), 4 * capacity)]
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def bundles(sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which size, how many pieces of it, and how many units of ``width`` they take.

    Several pieces of one size are rounded up together, so a bundle that ends on
    a whole unit wastes nothing."""
    most = width // np.gcd(sizes, width)
    kind = np.repeat(np.arange(len(sizes)), most)
    count = np.concatenate([np.arange(1, m + 1) for m in most])
    units = -(-count * sizes[kind] // width)
    order = np.argsort(units, kind="stable")
    return kind[order], count[order], units[order]


def best_pattern(prices: np.ndarray, items: tuple[np.ndarray, np.ndarray, np.ndarray], room: int) -> np.ndarray:
    """How many of each size the dearest pattern within ``room`` units holds."""
    kind, count, units = items
    worth, last, price = np.zeros(room + 1), np.full(room + 1, -1), prices[kind] * count
    fits = np.searchsorted(units, np.arange(room + 1), side="right")
    for r in range(1, room + 1):
        if n := fits[r]:
            value = worth[r - units[:n]] + price[:n]
            k = value.argmax()
            if value[k] > worth[r - 1]:
                worth[r], last[r] = value[k], k
                continue
        worth[r] = worth[r - 1]
    taken, r = np.zeros(len(prices)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            taken[kind[last[r]]] += count[last[r]]
            r -= units[last[r]]
    return taken


def cutting_stock(sizes: np.ndarray, demand: np.ndarray, capacity: int, width: int, gap: float = 3e-3) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, by the revised simplex method.

    Demands may be exceeded, so a length whose price falls below 0 gets a column
    of its own that takes the surplus.  Stops once no pattern's price exceeds 1,
    or once the number of sequences is within ``gap`` of the best bound that the
    prices have proved."""
    n, items = len(sizes), bundles(sizes, width)
    patterns = np.diag((capacity // sizes).astype(float))
    inverse, used, cost, bound = np.diag(1 / patterns.diagonal()), demand / patterns.diagonal(), np.ones(n), 0.0
    for _ in range(100 * n + 100):
        prices = cost @ inverse
        least = int(prices.argmin())
        if prices[least] < -1e-9:
            new, price = np.zeros(n), 0.0
            new[least] = -1
        else:
            new, price = best_pattern(prices, items, capacity // width), 1.0
            worth = prices @ new
            bound = max(bound, cost @ used / max(worth, 1))
            if worth <= 1 + 1e-9 or cost @ used <= bound * (1 + gap):
                break
        step = inverse @ new
        ratio = np.divide(used, step, out=np.full(n, np.inf), where=step > 1e-9)
        leaves = int(ratio.argmin())
        times = ratio[leaves]
        used = np.maximum(used - times * step, 0)
        used[leaves] = times
        row = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, row)
        inverse[leaves] = row
        patterns[:, leaves], cost[leaves] = new, price
    return [(patterns[:, j], used[j]) for j in range(n) if cost[j]]


def plan(histogram: dict[int, int], capacity: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for ranked pieces: ``(bin, low, high, per, first)``.

    Pieces ``low <= rank < high`` of a bin fill the sequences from ``first`` on,
    ``per`` to a sequence.  A bin holds lengths up to ``bin``."""
    left, used, slots, sequence = Counter(histogram), Counter(), [], 0

    def use(pattern: dict[int, int], times: int) -> None:
        nonlocal sequence
        for k, per in pattern.items():
            slots.append((k, used[k], used[k] + times * per, per, sequence))
            used[k] += times * per
            left[k] -= times * per
        sequence += times

    if left[capacity]:
        use({capacity: 1}, left[capacity])
    sizes = np.array(sorted(k for k, v in left.items() if v > 0), int)
    if len(sizes):
        for pattern, times in cutting_stock(sizes, np.array([left[k] for k in sizes], float), capacity, width):
            held = {int(sizes[i]): int(pattern[i]) for i in np.flatnonzero(pattern)}
            times = min(int(times + 1e-6), *(left[k] // per for k, per in held.items()))
            if times > 0:
                use(held, times)
    while +left:  # at most one sequence's worth for each pattern
        free, held = capacity, {}
        for k in sorted(+left, reverse=True):
            if per := min(left[k], free // k):
                held[k] = per
                free -= per * k
        use(held, min(left[k] // per for k, per in held.items()))
    return slots


def pack(cut: DataFrame, capacity: int, width: int = 8) -> DataFrame:
    """``cut`` (from ``pieces``, stored) with each piece's ``sequence_id`` and ``offset``."""
    rounded = F.least(F.lit(capacity), F.ceil(F.col("length") / width) * width)
    binned = cut.withColumn("bin", F.when(F.col("length") <= EXACT, F.col("length")).otherwise(rounded).cast("int"))
    histogram = {r[0]: r[1] for r in binned.groupBy("bin").count().collect()}  # at most EXACT + capacity / width rows
    slots = cut.sparkSession.createDataFrame(plan(histogram, capacity, width), "slot_bin int, low bigint, high bigint, per bigint, first bigint")
    order = [F.col(c) for c in ("doc_id", "start", "ids_crc32", "doc_tokens")]
    ranked = numbered(binned, ["bin"], order, F.struct("doc_id", "start"), sum(histogram.values()), "rank")
    placed = ranked.join(F.broadcast(slots), (F.col("bin") == F.col("slot_bin")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    placed = placed.withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("per")))
    before = Window.partitionBy("sequence_id").orderBy("bin", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*cut.columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Every document's ids in pieces, each with its sequence and place there.

    A null text is empty and yields one piece with the end id; repeated rows
    are packed one by one; an empty table packs to nothing."""
    return pack(stored(pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def packed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    packed = pack_documents(documents(spark, root), tokenizer_path("byte_bpe_50k.json", folder))
    return packed.withColumn("length", F.col("length").cast("long"))
