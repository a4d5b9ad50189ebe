"""Removal of lines that earlier documents already hold.

Documents arrive in batches of ascending id.  The line hashes seen so far lie
in sorted runs on several levels, as in a log-structured merge tree: a batch
anti-joins the runs, adds its own new hashes as a run of the lowest level, and
when a level has ``fanout`` runs they are merged into one run of the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.storage import documents, stored

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST = (1 << 63) - 1


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def line_hashes(line: Column) -> Column:
    """128 bits of the line's key."""
    key = line_key(line)
    return F.struct(F.xxhash64(key).alias("h"), F.xxhash64(F.lit(7), key).alias("g"))


class Runs:
    """Sorted runs of line hashes, level by level."""

    def __init__(self, fanout: int):
        self.fanout, self.levels = fanout, []

    def all(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, run: DataFrame, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.repartition("h").sortWithinPartitions("h", "g"), f"lines-l{level}"))
        if len(self.levels[level]) == self.fanout:
            merged, *rest = self.levels[level]
            for other in rest:
                merged = merged.union(other)
            self.levels[level] = []
            self.add(merged, level + 1)


def batch_edges(docs: DataFrame, batches: int) -> list[int]:
    """Ids that cut the documents into about equal batches."""
    if batches < 2:
        return []
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0]
    return sorted(set(cuts or []))


def repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """``(doc_id, dropped)``: for each document that loses lines, the hashes of
    their keys.  Rows without an id count as one document after all others."""
    keys = (docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.explode(F.split("text", "\n")).alias("line"))
            .where(F.char_length(line_key(F.col("line"))) >= min_chars)
            .select("doc", line_hashes(F.col("line")).alias("k")).select("doc", "k.h", "k.g"))
    keys = stored(keys, "line-keys")
    edges = [None, *batch_edges(docs, batches), None]
    runs, dropped = Runs(fanout), None
    for low, high in zip(edges, edges[1:], strict=False):
        batch = keys
        if low is not None:
            batch = batch.where(F.col("doc") > low)
        if high is not None:
            batch = batch.where(F.col("doc") <= high)
        owner = batch.groupBy("h", "g").agg(F.min("doc").alias("owner"), F.max("doc").alias("last"))
        new = owner
        for run in runs.all():
            new = new.join(run.hint("merge"), ["h", "g"], "left_anti")
        new = stored(new, "new-lines")
        # a line goes unless its document is the first of all to hold it
        first = new.select("h", "g", "owner")
        lost = batch.join(first.hint("merge"), (batch.h == first.h) & (batch.g == first.g) & (batch.doc == first.owner), "left_anti")
        dropped = lost if dropped is None else dropped.union(lost)
        if high is not None:
            runs.add(new.select("h", "g"))
    return (dropped.groupBy("doc").agg(F.collect_set("h").alias("dropped"))
            .select(F.col("doc").alias("lost_doc"), "dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3) -> DataFrame:
    """``docs`` without lines that a document of smaller id already holds.

    Lines are compared without blanks at both ends and without ASCII case;
    keys under ``min_chars`` code points always stay.  Adds ``n_lines`` and
    ``n_dropped`` to the input's columns.  A null text stays null and counts
    as one empty line; a document may lose all of its lines and keep an empty
    text; repeated rows of one id keep the same lines."""
    lost = repeated_lines(docs.select("doc_id", "text"), min_chars, batches, fanout)
    rest = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text", F.struct(*rest).alias("rest")).join(lost, F.col("doc") == F.col("lost_doc"), "left")
    stay = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("dropped", F.xxhash64(line_key(x))) | (F.char_length(line_key(x)) < min_chars))
    rows = rows.select("rest", "text", F.when(F.col("dropped").isNotNull(), stay).alias("stay"),
                       F.when(F.col("text").isNull(), 1).otherwise(F.size(F.split("text", "\n"))).cast("long").alias("n_lines"))
    return rows.select("rest.*", F.when(F.col("stay").isNull(), F.col("text")).otherwise(F.array_join("stay", "\n")).alias("text"), "n_lines",
                       F.when(F.col("stay").isNull(), 0).otherwise(F.col("n_lines") - F.size("stay")).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each document keeps once lines held by earlier documents are gone."""
    kept = drop_repeated_lines(documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
