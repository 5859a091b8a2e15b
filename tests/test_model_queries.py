"""Model queries checked by the laws their results must satisfy."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import functions as F

from tablelearn.operators.features import feature_roles, fit_encoding, nonzero_entries
from tablelearn.plans import digits as D
from tablelearn.plans import house_price as H
from tablelearn.plans.house_features import assemble_listing_features
from tablelearn.sources import tables


def test_coefficients_reproduce_the_model_predictions(spark, data_root):
    d = f"{data_root}/sf0.001"
    coefs = {r.slot: r.coefficient for r in H.price_elastic_net_fit(spark, d).collect()}
    train, _ = H.split_sales(tables.house_sales(spark, d))
    model = H.fit_price_model(H.drop_outliers(train))
    assert len(coefs) == 1 + model.regression.numFeatures
    rows = model.predict(tables.house_listings(spark, d)).select(
        vector_to_array("features").alias("x"), "prediction").limit(50).collect()
    for r in rows:
        by_hand = coefs[-1] + sum(coefs[i] * v for i, v in enumerate(r.x))
        assert by_hand == pytest.approx(r.prediction, rel=1e-9, abs=1e-6)


def test_grid_search_flags_one_best(spark, data_root):
    out = D.digit_grid_search(spark, f"{data_root}/sf0.001").collect()
    assert sorted(r.max_depth for r in out) == [5, 10, 15, 20]
    assert all(0.0 <= r.mean_f1 <= 1.0 for r in out)
    best = [r for r in out if r.is_best]
    assert len(best) == 1
    top = max(r.mean_f1 for r in out)
    assert best[0].mean_f1 == top
    assert best[0].max_depth == min(r.max_depth for r in out if r.mean_f1 == top)


def test_holdout_metric_identities(spark, data_root):
    out = D.digit_holdout_metrics(spark, f"{data_root}/sf0.001").collect()
    assert out
    total = sum(r.support for r in out)
    for r in out:
        p = r.correct / r.predicted if r.predicted else 0.0
        rec = r.correct / r.support
        f1 = 2 * p * rec / (p + rec) if p + rec else 0.0
        assert r.precision == pytest.approx(p) and r.recall == pytest.approx(rec)
        assert r.f1 == pytest.approx(f1)
        assert r.accuracy == pytest.approx(sum(x.correct for x in out) / total)
        assert r.weighted_f1 == pytest.approx(sum(x.f1 * x.support for x in out) / total)


def test_forest_config_comparison_lists_every_config(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = D.compare_forest_configs(spark, d).collect()
    names = [r.config_name for r in tables.forest_configs(spark, d).collect()]
    assert sorted(r.config_name for r in out) == sorted(names)
    assert all(0.0 <= r.accuracy <= 1.0 and not math.isnan(r.accuracy) for r in out)


def test_digit_job_on_rows_with_repeats_and_conflicts(spark, data_root):
    d = f"{data_root}/odd"
    out = D.digit_classification_job(spark, d).collect()
    ids = [r.ImageId for r in tables.digit_queries(spark, d).select("ImageId").collect()]
    assert sorted(r.ImageId for r in out) == sorted(ids)
    assert all(0 <= r.Label <= 9 for r in out)


def test_classifiers_compete_and_the_best_is_saved(spark, data_root, scratch):
    images = tables.digit_images(spark, f"{data_root}/sf0.001")
    forest, logistic = D.default_candidates()
    small = D.Candidate(forest.name, forest.classifier, forest.settings[:1])
    out = D.choose_classifier(images, [small, logistic], f"{scratch}/model").collect()
    assert [(r.classifier, r.settings_tried) for r in out] == [("random_forest", 1), ("logistic_regression", 2)]
    assert all(0 <= r.mean_f1 <= 1 and 0 <= r.accuracy <= 1 for r in out)
    assert [r.chosen for r in out] == [r.mean_f1 == max(x.mean_f1 for x in out) for r in out]
    saved = CrossValidatorModel.load(f"{scratch}/model")
    chosen = next(r for r in out if r.chosen)
    assert max(saved.avgMetrics) == pytest.approx(chosen.mean_f1)
    assert len(saved.getEstimatorParamMaps()) == chosen.settings_tried


def test_contradicted_labels_include_a_planted_wrong_one(spark, data_root):
    images = tables.digit_images(spark, f"{data_root}/sf0.001")
    first = images.orderBy(*D.PIXELS[300:500]).limit(1)
    # A copy of an image under another class, made up for the test.
    wrong = first.withColumn("label", ((F.col("label") + 1) % 10).cast(images.schema["label"].dataType))
    both = images.unionByName(wrong).checkpoint()
    out = D.contradicted_labels(both, D.ForestConfig("small", 20, 8)).collect()
    known = {(tuple(r[p] for p in D.PIXELS), float(r.label)) for r in both.collect()}
    assert all((tuple(r.pixels), r.label) in known and r.prediction != r.label for r in out)
    assert all(0 <= r.label_probability <= 0.5 for r in out)
    copy = wrong.first()
    assert any(tuple(r.pixels) == tuple(copy[p] for p in D.PIXELS) for r in out)


def test_joined_entries_equal_the_models_own_vectors(spark, data_root):
    d = f"{data_root}/sf0.001"
    cleaning, cleaned = H.clean_sales(tables.house_sales(spark, d))
    roles = feature_roles(cleaned.schema, exclude=["Id", "SalePrice"])
    encoding = fit_encoding(cleaned, roles.categories, roles.numerics)
    encoded = encoding.transform(cleaning.transform(tables.house_listings(spark, d)))
    own = {tuple(r) for r in nonzero_entries(encoded, ["Id"], "features").collect()}
    joined = assemble_listing_features(spark, d).collect()
    assert len(joined) == len(own) and {tuple(r) for r in joined} == own
