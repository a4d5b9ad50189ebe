"""How training rows are dealt to tasks."""

from pyspark.sql import functions as F

from tidewatch.operators import training as TR


def test_many_rows_in_one_partition_are_dealt_to_several_tasks(spark):
    rows = spark.range(0, 25_000, 1, 1).select("id", (F.col("id") % 7).cast("double").alias("label"))
    dealt = TR.spread(rows, 25_000)
    assert dealt.rdd.getNumPartitions() == 3
    assert dealt.collect() == TR.spread(rows.repartition(5), 25_000).collect()  # whatever the order they came in
    assert sorted(dealt.collect()) == sorted(rows.collect())
    assert TR.spread(rows, 10_000) is rows


def test_tasks_are_few_until_they_are_full(spark):
    """A fit runs hundreds of short jobs, each of which pays for every task."""
    rows = spark.range(100).select("id", F.lit(1.0).alias("label"))
    assert [TR.spread(rows, n).rdd.getNumPartitions() for n in (100_000, 1_400_000, 8_400_000)] == [10, 12, 34]


def test_forests_remember_where_rows_stand(spark):
    assert TR.classifier("random_forest", {}).getCacheNodeIds()
