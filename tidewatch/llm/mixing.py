"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import hash_uniform
from tidewatch.llm.ranking import numbered
from tidewatch.llm.storage import documents, stored


def word_count(text: str):
    """Runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: int) -> DataFrame:
    """Targets of ``sizes (source, source_size)``, one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size.  None gets more than ``cap`` times its own size: sources
    sorted by the share at which they fill up are filled one by one until the
    level that spends the rest leaves every further source below its cap."""
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    s = sizes.withColumn("weight", w).withColumn("most", F.col("source_size") * float(cap)).withColumn("full_at", F.col("most") / F.col("weight"))
    up = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everyone = up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("most").over(up.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everyone) - filled) / F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("level", level)
    level = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everyone)
    return s.withColumn("level", level).select("source", "source_size", F.least("most", F.col("weight") * F.coalesce("level", F.lit(float("inf")))).alias("target"))


def draw_copies(rows: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3, seed: str = "mix") -> DataFrame:
    """``rows`` (``doc_id``, ``source``, ``size``, ``text_hash`` and any others)
    with ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    Within a source, documents stand in order of size class and id hash.  Each
    is expected ``target / source_size`` times; the running sum of that, plus
    one random offset per source, crosses an integer once per copy.  The size
    classes keep each source's words near its target.  Empty documents have
    size 0 and are sampled like others; a null source is a source of its own;
    repeated rows are sampled one by one."""
    rows = rows.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
    classes = stored(rows.groupBy("source", "size_class").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "size-classes")
    count = classes.agg(F.sum("n")).first()[0] or 0
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, cap)
    before = Window.partitionBy("source").orderBy("size_class").rowsBetween(Window.unboundedPreceding, -1)
    first = classes.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).select(F.col("source").alias("s"), F.col("size_class").alias("c"), "first")
    first = first.join(targets, first.s.eqNullSafe(targets.source)).select("s", "c", "first", "source_size", "target")
    at = F.col("row") + F.col("first")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # a multiple of 1/1024 stays exact beside any row number, so a whole rate gives whole copies
    offset = F.floor(hash_uniform(F.coalesce("source", F.lit("")), seed) * 1024) / 1024
    crossed = F.floor((at + 1) * rate + offset) - F.floor(at * rate + offset)
    ranked = numbered(rows, ["source", "size_class"], [F.col("size"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_hash")],
                      F.struct("doc_id", "text_hash"), count)
    return (ranked.join(first, F.col("source").eqNullSafe(F.col("s")) & (F.col("size_class") == F.col("c")))
            .withColumn("copies", F.least(crossed, F.lit(cap)).cast("long")).drop("s", "c", "first", "row", "size_class"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3, seed: str = "mix") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it,
    with the columns of ``docs``.  See ``draw_copies``."""
    whole = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("document"))
    drawn = draw_copies(whole, weights, cap, seed).where("copies > 0")
    return drawn.select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("document.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from every document."""
    rows = documents(spark, root).select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash"))
    return draw_copies(stored(rows, "sizes")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
