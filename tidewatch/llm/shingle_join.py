"""Near-duplicate documents by a Jaccard join of word shingles.

If two sets overlap enough, their first shingles under *any* fixed order of all
shingles have one in common.  The join uses several orders at once: rarest
first, which brings together few documents, then two unrelated hash orders.  A
pair that fails one of them is dropped before its texts are brought together.

Documents with equal sets are joined as one.  Shingles that lead many documents
are not joined by pairs: their documents are compared in blocks, each of which
emits a spanning forest of its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.storage import documents, stored
from tidewatch.llm.text_hashes import U, mix, shingle_sets
from tidewatch.llm.unions import Forest

COUNTERS = 1 << 20
SLICE = 1 << 14
BLOCK_DOCS = 1024
PAIRED_DOCS = 32
ORDERS = {"lead_2": U(0x5851F42D4C957F2D), "lead_3": U(0x14057B7EF767814F)}


def lead(n: int, percent: int) -> int:
    """How many leading shingles of a set of ``n`` must hold a common one."""
    return n + (percent * n) // -100 + 1


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur: a table of
    fixed size over all documents, added up slice by slice on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column("text"), width):
                total[(s % U(COUNTERS)).astype(np.int64)] += 1
        used = [i for i in range(0, COUNTERS, SLICE) if total[i:i + SLICE].any()]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(used, pa.int32()), "counts": pa.array([total[i:i + SLICE].astype("<u4").tobytes() for i in used], pa.binary())})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLICE, np.int64)
        for counts in group["counts"]:
            total += np.frombuffer(counts, "<u4")
        return pd.DataFrame({"slice": group["slice"][:1], "counts": [np.minimum(total, (1 << 32) - 1).astype("<u4").tobytes()]})

    table = np.zeros(COUNTERS, np.uint32)
    schema = "slice int, counts binary"
    for row in docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInPandas(add, schema).collect():
        table[row["slice"]:row["slice"] + SLICE] = np.frombuffer(row["counts"], "<u4")
    return table


def described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_1, set_2, lead, lead_2, lead_3)``: each set's size,
    128-bit fingerprint and leading shingles, rarest first and under both hash
    orders.  Of the latter, 32 bits are kept: enough to rule a pair out."""
    table = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = table.value
        for batch in batches:
            out = []
            for s in shingle_sets(batch.column("text"), width):
                front = s[:0]
                if len(s):
                    front = s[np.lexsort((s, counts[(s % U(COUNTERS)).astype(np.int64)]))[:lead(len(s), percent)]]
                others = [np.partition(mix(s ^ salt), len(front) - 1)[:len(front)].astype(np.uint32).view(np.int32) if len(s) else np.zeros(0, np.int32) for salt in ORDERS.values()]
                out.append((len(s), int(mix(s).sum(dtype=U).view(np.int64)), int(np.bitwise_xor.reduce(mix(s + U(5))).view(np.int64)) if len(s) else 0, front.view(np.int64), *others))
            sizes, one, two, fronts, second, third = zip(*out, strict=True) if out else ((),) * 6
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": pa.array(sizes, pa.int64()), "set_1": pa.array(one, pa.int64()),
                                              "set_2": pa.array(two, pa.int64()), "lead": pa.array(fronts, pa.list_(pa.int64())), "lead_2": pa.array(second, pa.list_(pa.int32())), "lead_3": pa.array(third, pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, lead array<bigint>, lead_2 array<int>, lead_3 array<int>")


def with_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(doc_id, shingles)`` for the documents named in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "shingles": pa.array([s.astype("<u8").tobytes() for s in shingle_sets(batch.column("text"), width)], pa.binary())})

    return docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(sets, "doc_id bigint, shingles binary")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets overlap enough."""
    if not len(a) or not len(b):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def sharing_all_leads(pairs: DataFrame, leads: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that also have a leading shingle in common under both hash orders."""
    one = leads.select(F.col("doc_id").alias("a"), *(F.col(c).alias(f"{c}_a") for c in ORDERS))
    two = leads.select(F.col("doc_id").alias("b"), *(F.col(c).alias(f"{c}_b") for c in ORDERS))
    both = pairs.join(one, "a").join(two, "b")
    for c in ORDERS:
        both = both.where(F.arrays_overlap(f"{c}_a", f"{c}_b"))
    return both.select("a", "b").distinct()


def link_pairs(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar.

    Texts are brought together, not sets: hashes take several times their room."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(shingle_sets(batch.column("x"), width), shingle_sets(batch.column("y"), width), strict=True)
            yield batch.filter(pa.array([similar(x, y, percent) for x, y in both], pa.bool_())).select(["a", "b"])

    one = docs.select(F.col("doc_id").cast("bigint").alias("a"), F.col("text").alias("x"))
    two = docs.select(F.col("doc_id").cast("bigint").alias("b"), F.col("text").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint")


def block_links(left: list[np.ndarray], right: list[np.ndarray], same: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs between two blocks of sets, from products of membership matrices."""
    everything = np.concatenate(left if same else left + right)
    vocabulary, counts = np.unique(everything, return_counts=True)
    vocabulary = vocabulary[counts > 1]

    def members(sets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
        m = np.zeros((len(sets), len(words)), np.float32)
        for i, s in enumerate(sets):
            at = np.searchsorted(words, s)
            at[at == len(words)] = 0
            m[i, at[words[at] == s]] = 1
        return m

    common = np.zeros((len(left), len(left if same else right)), np.float32)
    for k in range(0, len(vocabulary), 8192):
        words = vocabulary[k:k + 8192]
        a = members(left, words)
        common += a @ (a if same else members(right, words)).T
    n, m = np.array([len(s) for s in left]), np.array([len(s) for s in (left if same else right)])
    rows, cols = np.nonzero(100 * common >= percent * (n[:, None] + m[None] - common))
    return (rows[rows < cols], cols[rows < cols]) if same else (rows, cols)


def link_blocks(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the documents that share a crowded shingle.

    ``crowded`` is ``(token, doc_id, n)`` with ``n`` documents to a token."""
    blocks = F.ceil(F.col("n") / BLOCK_DOCS).cast("int")
    placed = crowded.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    seats = placed.select("token", "doc_id", "block", F.explode(other).alias("with")).select("token", "doc_id", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        ids, block, i, j = group["doc_id"].to_numpy(), group["block"].to_numpy(), group["i"][0], group["j"][0]
        sets = [np.frombuffer(s, "<u8") for s in group["shingles"]]
        a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
        if not len(a) or not len(b):
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        rows, cols = block_links([sets[k] for k in a], [sets[k] for k in b], i == j, percent)
        forest = Forest(len(ids))
        forest.link_all(a[rows], b[cols])
        roots = forest.roots()
        moved = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[moved], "b": ids[roots[moved]]})

    return seats.join(sets, "doc_id").groupBy("token", "i", "j").applyInPandas(join, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents link when their sets of distinct ``width``-word shingles overlap
    in at least ``percent`` per cent of their union; ``component_id`` is the
    smallest id that links reach.  Null, empty and blank texts link with
    nothing.  Rows that share an id count as one document; rows without an id
    link with nothing and get no component."""
    rows = stored(described(docs, width, percent), "shingle-leads")
    full = rows.where("n_shingles > 0 and doc_id is not null")
    first = full.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("class_id"))
    classes = full.join(first, (full.doc_id == first.class_id) & (full.set_1 == first.set_1) & (full.set_2 == first.set_2), "left_semi")
    together = Window.partitionBy("token")
    shared = (classes.select(F.explode("lead").alias("token"), "doc_id", "n_shingles").withColumn("n", F.count(F.lit(1)).over(together)).where("n > 1"))
    shared = stored(shared, "shared-leads")
    few, many = shared.where(F.col("n") <= PAIRED_DOCS), shared.where(F.col("n") > PAIRED_DOCS)
    other = few.select("token", F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"))
    pairs = (few.join(other, "token").where((F.col("doc_id") < F.col("b")) & (100 * F.least("n_shingles", "m") >= percent * F.greatest("n_shingles", "m")))
             .select(F.col("doc_id").alias("a"), "b").distinct())
    pairs = stored(sharing_all_leads(pairs, classes), "candidates")
    sets = stored(with_sets(docs, many.select("doc_id").distinct(), width), "shingle-sets")
    links = link_pairs(pairs, docs, width, percent).union(link_blocks(many.select("token", "doc_id", "n"), sets, percent))
    parts = connected_components(links)
    named = first.join(parts, F.col("class_id") == F.col("node"), "left").select(F.col("set_1").alias("s1"), F.col("set_2").alias("s2"), F.coalesce("root", "class_id").alias("component"))
    return (rows.join(named, (rows.set_1 == named.s1) & (rows.set_2 == named.s2) & (rows.n_shingles > 0) & rows.doc_id.isNotNull(), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each group of near-duplicates, the smallest id.

    Rows that share an id are told apart by all their columns: those with other
    texts stay, and of near-duplicates the one whose columns hash lowest stays.
    Equal rows count as one.  Rows without an id stay."""
    named = docs.where("doc_id is not null")
    unique = named.groupBy("doc_id").count().where("count > 1").isEmpty()
    # a hash skips nulls, so it also takes where they are
    key = F.col("doc_id").cast("bigint") if unique else F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns))
    keyed = named.select(key.alias("row_key"), "doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))
    parts = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), width, percent).select(F.col("doc_id").alias("row_key"), "component_id")
    kept = keyed.select("row_key", "doc_id").join(parts, "row_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns)).union(docs.where("doc_id is null"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate documents: three-word shingles, 90 per cent in common."""
    return near_duplicates(documents(spark, root), width=3, percent=90)
