"""How far the sources of a language differ in their vocabulary.

Texts are tokenized with one translate table: it lowers letters and turns every
other ASCII byte into a blank, so that splitting at blanks yields the terms.
Counts are summed over each worker's texts before they are shuffled, and only
terms that a source holds are ever stored; what the missing ones add follows
from their number."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import bounded_broadcast
from tidewatch.llm.storage import documents, stored

TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
HELD_TERMS = 500_000
SCALE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: how often a term occurs in the texts of a
    language and source, and in how many of them.

    Null text, lang and source count as empty.  A row with a null term stands
    for each language and source, so that those without terms are there too.
    Repeated rows count one by one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, held = {}, {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), occurs in n.items():
                terms = [None, *occurs]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                    "term": pa.array(terms, pa.binary()).cast(pa.string()), "n": pa.array([0, *occurs.values()], pa.int64()),
                    "docs": pa.array([0, *map(held[lang, source].__getitem__, occurs)], pa.int64())})
            n.clear()
            held.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                words = Counter(text.as_py().translate(TERMS).split())
                n.setdefault((lang, source), Counter()).update(words)
                held.setdefault((lang, source), Counter()).update(words.keys())
            if sum(map(len, n.values())) > HELD_TERMS:
                yield from flush()
        yield from flush()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # dealt by term and language, the counts need no other shuffle to be seen by source or as a whole
    return (rows.mapInArrow(counted, "lang string, source string, term string, n bigint, docs bigint").repartition("lang", "term")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, from 1 up, in whole numbers; of no terms it's the whole."""
    whole = F.greatest(total + terms, F.lit(1))
    exact = F.call_function("div", (count.cast("decimal(18,0)") + 1) * F.lit(SCALE).cast("decimal(10,0)"), whole.cast("decimal(18,0)"))
    # up to eight thousand million occurrences the product fits 64 bits
    return F.lit(1) + F.when(count < 8 * SCALE, F.call_function("div", (count + 1) * F.lit(SCALE), whole)).otherwise(exact)


def gap(p: Column, q: Column) -> Column:
    """The squared distance of two shares in units of the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def ranked(rows: DataFrame, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    rows = rows.withColumn("rank", F.row_number().over(order))
    return rows.where(F.col("rank") <= most) if most else rows


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)``.

    Part ``pair`` compares a source with every other source of its language over
    the terms that at least ``least_docs`` texts of the language hold; part
    ``term`` lists the up to ``top`` terms that set a source most apart from its
    language.  An empty table gives no rows; a language without such terms has
    distances of 0."""
    counts = term_counts(docs)
    # a row per term of a language with the sources that hold it; the null term has them all
    terms = stored(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held"))
                   .where(F.col("term").isNull() | (F.col("docs") >= least_docs)).select("lang", "term", "held"), "terms")
    sizes = terms.groupBy("lang").agg(F.count("term").alias("terms"), F.sum(F.aggregate("held", F.lit(0).cast("long"), lambda s, h: s + h["n"])).alias("lang_total"))
    groups = (terms.select("lang", "term", F.inline("held")).groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("term").alias("own"))
              .join(sizes, "lang"))
    groups = stored(groups.withColumn("none", share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))), "term-groups")
    known = bounded_broadcast(groups, 200_000)
    held = terms.where("term IS NOT NULL").select("lang", "term", "held", F.inline("held")).join(known, ["lang", "source"])
    held = held.withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    in_lang = share(F.aggregate("held", F.lit(0).cast("long"), lambda s, h: s + h["n"]), F.col("lang_total"), F.col("terms"))
    apart = held.withColumn("q", in_lang).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))

    other = known.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"), F.col("none").alias("other_none"))
    p, q, p0, q0 = F.col("p"), F.col("q"), F.col("none"), F.col("other_none")
    # all terms as if neither source held them, then what those change that one or both hold
    pairs = groups.join(other, "lang").where("source <> item")
    levels = stored(held.groupBy("lang", "source", "p", "none").agg(F.count(F.lit(1)).alias("times")), "term-levels")
    one = levels.join(other, "lang").where("source <> item")
    mine = one.select("lang", "source", "item", (F.col("times") * (gap(p, q0) - gap(p0, q0))).alias("value"))
    theirs = one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("times") * (gap(q0, p) - gap(q0, p0))).alias("value"))
    both = (held.select("lang", "source", "terms", "none", "p", F.inline(F.transform("held", lambda h: F.struct(h["source"].alias("item"), h["n"].alias("m")))))
            .where("source <> item").join(other, ["lang", "item"]).withColumn("q", share(F.col("m"), F.col("other_total"), F.col("terms")))
            .select("lang", "source", "item", (gap(p, q) - gap(p, q0) - gap(p0, q) + gap(p0, q0)).alias("value")))
    far = (pairs.select("lang", "source", "item", (F.col("terms") * gap(p0, q0)).alias("value")).union(mine).union(theirs).union(both)
           .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return ranked(far).union(ranked(apart, top))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which sources of a language differ most, and by which terms."""
    return source_divergence(documents(spark, root))
