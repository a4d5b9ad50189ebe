"""Drift tests fed value counts give the same results as one row per value."""

import pytest
from pyspark.sql import functions as F

from tidewatch.operators import drift as D


def sides(spark):
    # ties, a repeated value, a constant group and a group missing on one side
    ref = [("a", v) for v in [0.1, 0.1, 0.2, 0.3, 0.3, 0.3, 0.5, 0.9, 0.9, 1.0]] + \
          [("b", 2.0)] * 6 + [("c", 1.0), ("c", 2.0)]
    cur = [("a", v) for v in [0.2, 0.2, 0.4, 0.6, 0.9, 0.95, 0.95, 1.0, 1.5]] + \
          [("b", 2.0)] * 3 + [("b", 3.0)]
    schema = "feature string, value double"
    return spark.createDataFrame(ref, schema), spark.createDataFrame(cur, schema)


def counted(df):
    return df.groupBy("feature", "value").agg(F.count("*").alias("cnt"))


@pytest.mark.parametrize("method", ["psi", "ks", "jensen_shannon", "wasserstein", "chi_square", "total_variation"])
def test_counted_sides_match_row_sides(spark, method):
    ref, cur = sides(spark)
    fn = getattr(D, method)
    plain = {r["feature"]: r for r in fn(ref, cur, ["feature"]).collect()}
    weighted = {r["feature"]: r for r in fn(counted(ref), counted(cur), ["feature"]).collect()}
    assert plain.keys() == weighted.keys()
    for k, r in plain.items():
        for col in r.asDict():
            a, b = r[col], weighted[k][col]
            assert (a == b) or (isinstance(a, float) and abs(a - b) < 1e-12), (k, col, a, b)


@pytest.mark.parametrize("method", ["psi", "ks", "jensen_shannon", "wasserstein"])
def test_a_group_empty_on_one_side_scores_zero(spark, method):
    ref, cur = sides(spark)
    spine = D.feature_spine(spark, ["a", "b", "c"])
    r = {x["feature"]: x for x in getattr(D, method)(ref, cur, ["feature"], spine=spine).collect()}
    assert r["c"]["score"] == 0.0
