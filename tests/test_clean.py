"""Cleaning steps on small hand-built rows, including the awkward ones."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tablelearn.operators.clean import (
    FillNulls,
    ReplaceSentinel,
    SumColumns,
    filter_outliers,
)
from tablelearn.operators.impute import GroupMeanImputer, SentinelModeImputer, column_modes


def test_outlier_filter_drops_unknown_tests(spark):
    rows = [(1, 5000.0, None), (2, 100.0, None), (3, None, 100.0), (4, None, 400000.0),
            (5, 4000.0, 100.0), (6, 5000.0, 300000.0), (7, 5000.0, 100.0)]
    df = spark.createDataFrame(rows, "id int, GrLivArea double, SalePrice double")
    kept = sorted(r.id for r in filter_outliers(df).collect())
    assert kept == [2, 4, 5, 6]


def test_sentinel_replaces_exact_text_only(spark):
    df = spark.createDataFrame([("NA",), ("na",), ("NA ",), (None,), ("RM",), ("",)], "z string")
    out = [r.z for r in ReplaceSentinel(replacements={"z": "RL"}).transform(df).collect()]
    assert out == ["RL", "na", "NA ", None, "RM", ""]


def test_fill_keeps_float_and_int_types(spark):
    df = spark.createDataFrame([(None, None), (1.5, 2)], "a float, b int")
    out = FillNulls(inputCols=["a", "b"], value=0.0).transform(df)
    assert dict(out.dtypes) == {"a": "float", "b": "int"}
    assert [tuple(r) for r in out.collect()] == [(0.0, 0), (1.5, 2)]


def test_sum_resolves_digit_leading_names_and_propagates_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (None, 2.0, 3.0)],
                               "`TotalBsmtSF` float, `1stFlrSF` float, `2ndFlrSF` float")
    out = SumColumns(inputCols=["TotalBsmtSF", "1stFlrSF", "2ndFlrSF"],
                     outputCol="TotalSF").transform(df)
    assert dict(out.dtypes)["TotalSF"] == "float"
    assert [r.TotalSF for r in out.collect()] == [6.0, None]


@pytest.fixture
def frontage(spark):
    train = spark.createDataFrame(
        [("A", 10.0), ("A", 20.0), ("A", 20.0), ("B", 40.0), ("C", None), (None, 70.0)],
        "n string, f float")
    score = spark.createDataFrame(
        [(1, "A", None), (2, "B", None), (3, "C", None), (4, "Z", None), (5, None, None),
         (6, "Z", 5.0)],
        "id int, n string, f float")
    return train, score


def test_group_mean_falls_back_to_overall_mean(spark, frontage):
    train, score = frontage
    model = GroupMeanImputer(inputCol="f", groupCol="n").fit(train)
    out = {r.id: r.f for r in model.transform(score).collect()}
    overall = (10 + 20 + 20 + 40 + 70) / 5
    assert out[1] == pytest.approx(50 / 3)
    assert out[2] == 40.0
    # All-null, unseen and null groups: overall mean; own value kept.
    assert out[3] == pytest.approx(overall)
    assert out[4] == pytest.approx(overall)
    assert out[5] == pytest.approx(overall)
    assert out[6] == 5.0
    assert dict(model.transform(score).dtypes)["f"] == "double"


def test_rows_do_not_move_to_meet_their_group_mean(spark, frontage):
    train, score = frontage
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As if the size of the means were guessed from a large table.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        filled = GroupMeanImputer(inputCol="f", groupCol="n").fit(train).transform(score)
        assert "hashpartitioning" not in filled._jdf.queryExecution().executedPlan().toString()
        assert filled.count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_group_mean_drop_mode_loses_unmatched_rows(spark, frontage):
    train, score = frontage
    model = GroupMeanImputer(inputCol="f", groupCol="n", unmatched="drop").fit(train)
    assert sorted(r.id for r in model.transform(score).collect()) == [1, 2]


def test_group_mean_model_round_trips_in_a_pipeline(spark, frontage, scratch):
    train, score = frontage
    pipe = Pipeline(stages=[
        GroupMeanImputer(inputCol="f", groupCol="n"),
        ReplaceSentinel(replacements={"n": "A"}),
        FillNulls(inputCols=["f"], value=0.0),
    ]).fit(train)
    path = f"{scratch}/pipe"
    pipe.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = sorted(tuple(r) for r in pipe.transform(score).collect())
    b = sorted(tuple(r) for r in again.transform(score).collect())
    assert a == b


def test_column_modes_ignore_sentinel_and_break_ties_by_text(spark):
    df = spark.createDataFrame(
        [("NA", "b", None), ("NA", "a", None), ("NA", "b", None), ("x", "a", None)],
        "p string, q string, r string")
    modes = {r.column_name: (r.mode_level, r.mode_count) for r in
             column_modes(df, ["p", "q", "r"]).collect()}
    assert modes == {"p": ("x", 1), "q": ("a", 2), "r": (None, 0)}
    stage = SentinelModeImputer(inputCols=["p"]).fit(df)
    assert [r.p for r in stage.transform(df).collect()] == ["x", "x", "x", "x"]


def test_fill_then_total_counts_null_basement_as_zero(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0)], "TotalBsmtSF float, FirstFlrSF float, SecondFlrSF float")
    out = SumColumns(inputCols=["TotalBsmtSF", "FirstFlrSF", "SecondFlrSF"], outputCol="t").transform(
        FillNulls(inputCols=["TotalBsmtSF"]).transform(df))
    assert out.first().t == 3.0
    assert not math.isnan(out.first().t)
    assert out.where(F.col("t").isNull()).count() == 0


def test_duplicate_keys_with_a_hot_key(spark):
    from tablelearn.operators.profile import duplicate_keys
    # Made-up rows: key 1 holds most rows (copies plus one other version with a
    # null), key 2 is a plain repeat, key 3 is unique.
    rows = [(1, "a", 1.0)] * 300 + [(1, None, 1.0)] * 5 + [(2, "b", 2.0)] * 2 + [(3, "c", 3.0)]
    df = spark.createDataFrame(rows, "Id long, s string, x double").repartition(7)
    got = sorted(tuple(r) for r in duplicate_keys(df, "Id").collect())
    assert got == [(1, 305, 2, "conflict"), (2, 2, 1, "exact")]


def test_learned_sentinel_levels_equal_the_preset(spark, data_root):
    from tablelearn.operators.clean import ReplaceSentinel
    from tablelearn.plans import house_presets as P
    from tablelearn.plans.house_price import drop_outliers, fit_cleaning
    from tablelearn.sources import tables
    sales = drop_outliers(tables.house_sales(spark, f"{data_root}/sf0.01"))
    stage = [s for s in fit_cleaning(sales, learned_sentinels=True).stages
             if isinstance(s, ReplaceSentinel)][0]
    assert stage.getOrDefault(stage.replacements) == P.SENTINEL_LEVELS


def test_a_table_without_rows_still_has_its_columns(spark):
    from tablelearn.operators.profile import column_profile, constant_columns
    empty = spark.createDataFrame([], "a string, b int")
    assert [tuple(r) for r in column_profile(empty).collect()] == [("a", "string", 0, 0, 0, 0), ("b", "int", 0, 0, None, 0)]
    assert [r.is_constant for r in constant_columns(empty).collect()] == [False, False]


def test_copies_that_differ_in_the_sign_of_zero_are_exact(spark):
    from tablelearn.operators.profile import duplicate_keys
    df = spark.createDataFrame([(1, 0.0, None), (1, -0.0, None), (2, 1.0, 3.0), (2, -1.0, 3.0)], "Id long, a double, b float")
    assert sorted(tuple(r) for r in duplicate_keys(df, "Id").collect()) == [(1, 2, 1, "exact"), (2, 2, 2, "conflict")]
