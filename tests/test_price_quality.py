"""Price ranges, chance error of metrics and feature importance."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.plans import house_price as H
from tablelearn.plans import price_quality as Q
from tablelearn.sources import tables


def test_ranges_hold_nine_of_ten_unseen_prices(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    sales, listings = tables.house_sales(spark, d), tables.house_listings(spark, d)
    out = Q.price_ranges(sales, listings, f"{scratch}/ranges").collect()
    listed, tested = ([r for r in out if r.kind == kind] for kind in ("listing", "sale"))
    assert sorted(r.Id for r in listed) == sorted(r.Id for r in listings.select("Id").collect())
    assert all(math.isfinite(r.low) and r.low <= r.predicted <= r.high for r in out) and all(r.actual is None for r in listed)
    assert 0.08 <= len(tested) / sales.count() <= 0.12
    assert 0.82 <= np.mean([r.low <= r.actual <= r.high for r in tested]) <= 0.98
    assert np.mean([r.high - r.low for r in tested]) < 2 * np.std([r.actual for r in tested])
    written = spark.read.csv(f"{scratch}/ranges", header=True)
    assert written.columns == ["Id", "predicted", "low", "high"] and written.count() == len(listed)


def test_width_covers_new_prices_as_often_as_promised(spark):
    """Made-up errors: the share of new errors within the width is 80% or a little more."""
    errors = np.random.default_rng(1).normal(0, 5, 30_000)
    rows = spark.createDataFrame([(100.0, 100.0 + e) for e in errors[:2_000].tolist()], "SalePrice double, prediction double")
    width = Q.calibrated_width(rows, 0.8)
    assert width == pytest.approx(sorted(abs(errors[:2_000]))[1600], rel=1e-9)
    assert np.mean(abs(errors[2_000:]) <= width) == pytest.approx(0.8, abs=0.03)
    assert Q.calibrated_width(rows.limit(3), 0.99) == pytest.approx(max(abs(errors[:3])))
    with pytest.raises(ValueError):
        Q.calibrated_width(rows.limit(0))


def test_metric_intervals_agree_with_plain_resampling(spark):
    """Made-up predictions; one Id in ten has two rows, which are drawn together."""
    r = np.random.default_rng(2)
    ids = np.concatenate([np.arange(900), np.arange(90)])
    actual = r.uniform(100, 200, len(ids))
    predicted = actual + r.normal(2, 20, len(ids))
    predicted[5] = -1.0
    rows = spark.createDataFrame(list(zip(ids.tolist(), actual.tolist(), predicted.tolist())), "Id long, SalePrice double, prediction double")
    found = {x.metric: x for x in Q.metric_intervals(rows.repartition(3)).collect()}
    again = {x.metric: x for x in Q.metric_intervals(rows.orderBy("prediction").coalesce(1)).collect()}

    def metrics(times):
        e, good = predicted - actual, predicted > 0
        logs = np.log(np.where(good, predicted, 1) / actual) ** 2
        return {"rmse": np.sqrt((times * e**2).sum() / times.sum()), "mean_error": (times * e).sum() / times.sum(),
                "log_rmse": np.sqrt((times * good * logs).sum() / (times * good).sum())}

    plain = [metrics(np.bincount(r.integers(0, 900, 900), minlength=900)[ids]) for _ in range(3_000)]
    assert found.keys() == metrics(np.ones(len(ids))).keys()
    for name, value in metrics(np.ones(len(ids))).items():
        low, high = np.percentile([m[name] for m in plain], [2.5, 97.5])
        assert found[name].value == pytest.approx(value) and found[name].low < value < found[name].high
        assert found[name].low == pytest.approx(low, abs=0.15 * (high - low))
        assert found[name].high == pytest.approx(high, abs=0.15 * (high - low))
        assert (found[name].low, found[name].high) == pytest.approx((again[name].low, again[name].high), rel=1e-9)


def test_contributions_sum_to_the_price_and_a_useless_feature_costs_nothing(spark, data_root):
    d = f"{data_root}/sf0.01"
    train, held = H.split_sales(tables.house_sales(spark, d))
    model = H.fit_price_model(H.drop_outliers(train))
    parts = Q.contributions(model)
    total = sum(parts.values(), F.lit(float(model.regression.intercept)))
    gap = model.predict(held).agg(F.max(F.abs(total - F.col("prediction")))).first()[0]
    assert gap < 1e-5 and len(parts) == 62

    out = {r.column_name: r for r in Q.feature_importance(model, held).collect()}
    plain = model.predict(held).agg(F.sqrt(F.avg((F.col("prediction") - F.col("SalePrice")) ** 2))).first()[0]
    assert out.keys() == parts.keys() and sorted(r["rank"] for r in out.values()) == list(range(1, 63))
    assert all(r.rmse == pytest.approx(plain, abs=1e-6) for r in out.values())
    ordered = sorted(out.values(), key=lambda r: (-r.scrambled_rmse, r.column_name))
    assert [r["rank"] for r in ordered] == list(range(1, 63)) and ordered[0].scrambled_rmse > 1.1 * plain
    levels = model.predict(held).agg(*[F.count_distinct(F.coalesce(F.col(c).cast("string"), F.lit("null"))).alias(c) for c in parts]).first()
    constant = [c for c in parts if levels[c] == 1]
    assert all(out[c].scrambled_rmse == pytest.approx(plain, abs=1e-9) for c in constant)
