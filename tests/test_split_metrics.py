"""Splits, folds, metrics and the closed-form line against brute force."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tablelearn.operators.linear import fit_elastic_net_line
from tablelearn.operators.split import content_split, keyed_split, with_fold


def test_keyed_split_ignores_partitioning_and_matches_known_buckets(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "Id")
    one = {r.Id for r in keyed_split(df.repartition(1), "Id")[1].collect()}
    three = {r.Id for r in keyed_split(df.repartition(3, "Id"), "Id")[1].collect()}
    assert one == three
    assert 0.08 <= len(one) / 2000 <= 0.12
    # Buckets of keys 0..4 under salt 1 are 7976, 9533, 2595, 9604, 5125.
    assert {0, 2, 4}.isdisjoint(one) and {1, 3} <= one


def test_keyed_split_keeps_a_key_on_its_side_when_others_come(spark):
    small = spark.range(0, 500).withColumnRenamed("id", "Id")
    large = spark.range(0, 5000).withColumnRenamed("id", "Id")
    held_small = {r.Id for r in keyed_split(small, "Id")[1].collect()}
    held_large = {r.Id for r in keyed_split(large, "Id")[1].collect() if r.Id < 500}
    assert held_small == held_large


def test_content_split_and_folds_are_repeatable(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(300)] * 2, "a int, b int")
    a = content_split(df.repartition(1), ["a", "b"])[1].collect()
    b = content_split(df.repartition(5), ["a", "b"])[1].collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    folds = with_fold(df, ["a", "b"], 3).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2]


@pytest.mark.parametrize("reg", [0.8, 5000.0])
def test_closed_form_line_matches_converged_mllib(spark, reg):
    rng = np.random.default_rng(7)
    x = rng.uniform(500, 3000, 400)
    y = 20000 + 60 * x + rng.normal(0, 8000, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    line = fit_elastic_net_line(df, "x", "y", reg, 0.2)
    data = VectorAssembler(inputCols=["x"], outputCol="f").transform(df)
    lr = LinearRegression(featuresCol="f", labelCol="y", regParam=reg, elasticNetParam=0.2,
                          maxIter=100, tol=1e-12, standardization=True).fit(data)
    assert line.coefficient == pytest.approx(lr.coefficients[0], rel=1e-6)
    assert line.intercept == pytest.approx(lr.intercept, rel=1e-6)
    assert line.n == 400


def test_line_prediction_fails_on_null_feature(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    from tablelearn.operators.linear import Line
    with pytest.raises(Exception):
        df.select(Line(1.0, 2.0, 2).predict("x")).collect()
