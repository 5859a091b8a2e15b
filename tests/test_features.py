"""Feature roles, vocabularies, encoding and assembly on hand-built rows."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tablelearn.functions.numbering import rank_within_groups, with_row_numbers
from tablelearn.operators.features import (
    category_vocabulary,
    encoding_stages,
    feature_roles,
    nonzero_entries,
)
from tablelearn.plans import house_presets as P
from tablelearn.sources.schemas import house_listings_schema, house_sales_schema


def test_unknown_and_null_levels_share_the_dropped_index(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "c string")
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "c string")
    model = Pipeline(stages=encoding_stages(["c"], [])).fit(train)
    out = model.transform(test).select(
        "c_indexed", vector_to_array("c_feature").alias("v")).collect()
    assert [r.c_indexed for r in out] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert all(len(r.v) == 3 for r in out)
    assert out[3].v == [0.0, 0.0, 0.0] and out[4].v == [0.0, 0.0, 0.0]


def test_vocabulary_matches_string_indexer_order(spark):
    rows = [("x", "b"), ("y", "b"), ("y", "a"), ("z", "a"), ("z", None), ("Z", "c"), ("z ", "c")]
    df = spark.createDataFrame(rows, "p string, q string").repartition(3)
    vocab = category_vocabulary(df, ["p", "q"])
    got = {}
    for r in vocab.collect():
        got.setdefault(r.column_name, {})[r.level_index] = r.level
    model = Pipeline(stages=encoding_stages(["p", "q"], [])).fit(df)
    labels = model.stages[0].labelsArray
    assert [got["p"][i] for i in range(len(got["p"]))] == list(labels[0])
    assert [got["q"][i] for i in range(len(got["q"]))] == list(labels[1])


def test_null_numeric_feature_fails_the_assembler(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "b")], "x float, c string")
    model = Pipeline(stages=encoding_stages(["c"], ["x"])).fit(df.where("x is not null"))
    with pytest.raises(Exception):
        model.transform(df).select("features").collect()


def test_preset_roles_on_the_cleaned_sales_schema(spark):
    df = spark.createDataFrame([], house_sales_schema())
    from tablelearn.plans.house_price import fit_cleaning
    cleaned = fit_cleaning(df).transform(df)
    roles = feature_roles(cleaned.schema, exclude=[P.ID, P.LABEL])
    assert len(roles.categories) == 43 and "Utilities" not in roles.categories
    assert len(roles.numerics) == 19 and roles.numerics[-1] == "TotalSF"
    assert "LotFrontage" in roles.unused
    assert roles.categories == P.sales_category_columns()
    assert roles.numerics == P.sales_numeric_columns()
    assert len(house_listings_schema().fields) == 80


def test_nonzero_entries_skip_zeros(spark):
    df = spark.createDataFrame([(1, 0, 5, 0), (2, 0, 0, 0)], "id long, a int, b int, c int")
    from tablelearn.operators.features import pixel_assembler
    packed = pixel_assembler(["a", "b", "c"]).transform(df)
    rows = [tuple(r) for r in nonzero_entries(packed, ["id"], "features").collect()]
    assert rows == [(1, 1, 5.0)]


def test_row_numbers_are_dense_across_partitions(spark):
    ids = [17, 3, 99, 42, 8, 1000, 5, 64, 21, 2]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(4)
    got = {r.id: r.row_id for r in with_row_numbers(df, [F.col("id")], "row_id").collect()}
    assert got == {v: k + 1 for k, v in enumerate(sorted(ids))}


def test_rank_within_groups_restarts_per_group(spark):
    rows = [("a", 5), ("a", 1), ("b", 7), ("a", 3), ("b", 2)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(3)
    got = sorted(tuple(r) for r in rank_within_groups(df, "g", [F.col("v")], "r").collect())
    assert got == [("a", 1, 0), ("a", 3, 1), ("a", 5, 2), ("b", 2, 0), ("b", 7, 1)]


def test_row_numbers_match_sorted_ranks_for_any_layout(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=12, deadline=None, database=None)
    @given(st.sets(st.integers(-10**12, 10**12), min_size=1, max_size=60),
           st.integers(1, 9))
    def check(ids, parts):
        df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
        got = {r.id: r.row_id for r in with_row_numbers(df, [F.col("id")], "row_id").collect()}
        assert got == {v: k + 1 for k, v in enumerate(sorted(ids))}

    check()


def test_row_numbers_keep_every_row_and_column(spark, data_root):
    listings = spark.read.parquet(f"{data_root}/sf0.01/house_listings.parquet").repartition(5)
    numbered = with_row_numbers(listings, [F.col("Id")], "row_id").cache()
    assert numbered.columns == [*listings.columns, "row_id"]
    assert sorted(r.row_id for r in numbered.select("row_id").collect()) == list(range(1, listings.count() + 1))
    assert numbered.drop("row_id").exceptAll(listings).count() == 0
