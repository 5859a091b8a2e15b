"""House-price and digit models: laws their outputs must obey, save/reload."""

import math
import os

import pytest
from pyspark.sql import functions as F
from tablelearn.plans import digits as D
from tablelearn.plans import house_price as H
from tablelearn.sources import tables


@pytest.fixture(scope="module")
def house_run(spark, data_root):
    import tempfile
    d = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="tablelearn-house-")
    run = H.run_house_price_job(spark, tables.house_sales(spark, d), tables.house_listings(spark, d),
                                output_dir=out)
    return d, out, run


def test_house_job_prices_every_listing_once(spark, house_run):
    d, out, run = house_run
    pred = run.predictions.collect()
    ids = [r.Id for r in tables.house_listings(spark, d).select("Id").collect()]
    assert sorted(r.Id for r in pred) == sorted(ids)
    assert all(r.SalePrice is not None and math.isfinite(r.SalePrice) for r in pred)
    files = [f for f in os.listdir(run.predictions_path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(run.predictions_path, files[0])) as fh:
        assert fh.readline().strip() == "Id,SalePrice"


def test_house_job_quality_and_metric_laws(spark, house_run):
    d, out, run = house_run
    m = run.metrics.first()
    held = run.held_out
    sd = held.agg(F.stddev_pop("SalePrice")).first()[0]
    assert m.rmse < 0.6 * sd
    assert 0.6 < m.train_r2 < 1
    assert m.log_excluded == held.where(F.col("prediction") <= 0).count()
    n = tables.house_sales(spark, d).count()
    assert 0.08 <= m.n_held_out / n <= 0.12
    brute = held.agg(F.sqrt(F.avg((F.col("prediction") - F.col("SalePrice")) ** 2))).first()[0]
    assert m.rmse == pytest.approx(brute)


def test_house_model_reloads_and_rescoring_matches(spark, house_run):
    d, out, run = house_run
    again = H.rescore_listings(spark, run.model_path, tables.house_listings(spark, d))
    a = {r.Id: r.SalePrice for r in run.predictions.collect()}
    b = {r.Id: r.SalePrice for r in again.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k])) for k in a)


def test_house_job_keeps_listings_with_unknown_levels(spark, scratch):
    # Made-up sales: two neighborhoods, some NA zoning; listings with an unseen
    # neighborhood and zoning, and one with nulls there.
    from tablelearn.sources.schemas import house_sales_schema
    schema = house_sales_schema()
    rows = []
    for i in range(40):
        row = {f.name: None for f in schema.fields}
        row.update(Id=i, Neighborhood="A" if i % 2 else "B", LotFrontage=float(50 + i % 7),
                   LotArea=8000.0 + 10 * i, FirstFlrSF=1000.0 + 7 * i, SecondFlrSF=300.0,
                   GrLivArea=1300.0 + 7 * i, MSZoning="RL" if i % 3 else "NA",
                   SalePrice=100000.0 + 90 * i)
        for f in schema.fields:
            if row[f.name] is None and f.dataType.simpleString() == "float":
                row[f.name] = 0.0
        rows.append(tuple(row[f.name] for f in schema.fields))
    sales = spark.createDataFrame(rows, schema)
    listing_schema = [f for f in schema.fields if f.name != "SalePrice"]
    unseen = dict(zip([f.name for f in schema.fields], rows[0]))
    unseen.update(Id=1000, Neighborhood="NEW", MSZoning="weird", LotFrontage=None)
    nulls = dict(unseen, Id=1001, Neighborhood=None, MSZoning=None)
    from pyspark.sql import types as T
    listings = spark.createDataFrame(
        [tuple(r[f.name] for f in listing_schema) for r in (unseen, nulls)],
        T.StructType(listing_schema))
    run = H.run_house_price_job(spark, sales, listings)
    got = {r.Id: r.SalePrice for r in run.predictions.collect()}
    assert set(got) == {1000, 1001} and all(math.isfinite(v) for v in got.values())


def test_default_forest_probabilities(spark, data_root):
    out = D.fit_digit_forest(spark, f"{data_root}/sf0.01").collect()
    assert out
    for r in out:
        assert len(r.probability) == 10
        assert abs(sum(r.probability) - 1.0) <= 1e-9 and min(r.probability) >= 0
        assert r.prediction == float(r.probability.index(max(r.probability)))
    hits = sum(r.prediction == r.label for r in out)
    assert hits / len(out) > 0.4


def test_class_votes_sum_to_tree_count(spark, data_root):
    out = D.digit_class_probabilities(spark, f"{data_root}/sf0.001").collect()
    n = tables.digit_queries(spark, f"{data_root}/sf0.001").count()
    assert len(out) == n
    for r in out:
        assert abs(sum(r.votes) - 20.0) <= 1e-9
        assert r.probability == pytest.approx([v / 20.0 for v in r.votes])


def test_null_numeric_feature_fails_training_with_names(spark, data_root):
    d = f"{data_root}/odd"
    with pytest.raises(H.NullFeatureError, match="LotArea"):
        H.run_house_price_job(spark, tables.house_sales(spark, d), tables.house_listings(spark, d))


def test_forest_partitions_stay_few_on_larger_tables(spark):
    """Each partition sends statistics for every tree node, so ten times the rows must not mean ten times the partitions."""
    counts = []
    for n in (15_000, 150_000):
        rows = spark.range(n).select((F.col("id") % 10).cast("double").alias("label"), F.col("id").cast("int").alias("x"))
        packed = D.pack_features(rows, ["x"], ["label"])
        assert packed.count() == n
        counts.append(packed.rdd.getNumPartitions())
        packed.unpersist()
    assert counts[0] == counts[1]


def test_forest_partitions_are_few_once_trees_have_many_nodes(spark):
    """Statistics for every tree node come from each partition: 16 of them made deep forests three times slower."""
    counts = []
    for n in (6_000, 12_000):
        rows = spark.range(n).select((F.col("id") % 10).cast("double").alias("label"), F.col("id").cast("int").alias("x"))
        packed = D.pack_features(rows, ["x"], ["label"])
        assert packed.count() == n
        counts.append(packed.rdd.getNumPartitions())
        packed.unpersist()
    assert counts == [16, 4]
