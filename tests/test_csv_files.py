"""CSV files give back what was written, or the load fails."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import data
from tidewatch.session import run_id
from tidewatch.sources.csv_files import read_csv, write_csv
from tidewatch.sources.tables import read_dataset, read_table

SCHEMA = "id bigint, at timestamp, x double, text string, flag boolean"
# made up for the test: all that quoting could break
TEXTS = ["plain", " padded ", "a,b", 'say "no"', '"', '""', "back\\slash", "\\", '\\"', "two\nlines", "\r\n", "a\rb", "\n", "tab\t", "é​漢", "null", "NaN", "#x", "'", ",", "", None, "\x00", "  "]


def test_odd_values_survive(spark, scratch):
    numbers = [0.1, -0.0, 1e-320, 1.7976931348623157e308, math.inf, math.nan, None, 123456789.123456789]
    rows = [(i * 10 ** 15, None, numbers[i % len(numbers)], t, i % 2 == 0) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("at", F.timestamp_micros(F.col("id") + 7)).repartition(2)
    path = f"{scratch}/csv-{run_id()}"
    write_csv(df, path, rows_per_file=5)
    got = read_dataset(spark, path, "csv", df.schema)
    assert got.schema == df.schema
    plain = lambda r: (r.id, r.at, None if r.x is None or math.isnan(r.x) else r.x, r.text or None, r.flag)
    assert Counter(map(plain, df.collect())) == Counter(map(tuple, got.collect()))


def test_columns_are_found_by_name_and_bad_fields_stop_the_load(spark, scratch):
    path = f"{scratch}/csv-{run_id()}"
    write_csv(spark.createDataFrame([("1", "x", "2.5"), ("2", "y", "")], "n string, other string, x string"), path)
    schema = spark.createDataFrame([], "x double, n bigint").schema
    assert sorted(map(tuple, read_csv(spark, path, schema).collect()), key=str) == [(2.5, 1), (None, 2)]
    for wrong in ("x bigint", "other double", "other timestamp", "absent string"):
        with pytest.raises(Exception, match="is not|absent"):
            read_csv(spark, path, spark.createDataFrame([], wrong).schema).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_feed_comes_back_whole(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    feed = read_table(spark, root, "txn_records")
    for name, kind in feed.dtypes:
        if kind == "double":
            feed = feed.withColumn(name, F.when(~F.isnan(name), F.col(name)))
        elif kind == "string":
            feed = feed.withColumn(name, F.when(F.col(name) != "", F.col(name)))
    got = data.csv_dataset(spark, root)
    assert got.schema.simpleString() == feed.schema.simpleString()
    assert got.exceptAll(feed).count() == 0 == feed.exceptAll(got).count() and feed.count() > 0
