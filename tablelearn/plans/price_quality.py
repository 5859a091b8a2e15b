"""How far the house-price model can be trusted: price ranges with a known
hit rate, the chance error of its held-out figures, and the features it relies on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.hashing import BUCKETS, key_bucket
from tablelearn.functions.numbering import with_row_numbers
from tablelearn.operators.features import INDEX_SUFFIX
from tablelearn.operators.split import SPLIT_SEED
from tablelearn.plans import house_presets as P
from tablelearn.plans.house_price import PriceModel, drop_outliers, fit_price_model, run_house_price_job, split_sales
from tablelearn.session import fresh_path
from tablelearn.sources import tables
from tablelearn.sources.files import write_csv

COVERAGE = 0.9

#: Resamples that the chance error of a metric is taken from, and their seed.
RESAMPLES = 1_000
RESAMPLE_SEED = 20

SCRAMBLE_SEED = 7


def _error() -> Column:
    return F.col("prediction") - F.col(P.LABEL)


# ---------------------------------------------------------------- price ranges


def calibrated_width(predictions: DataFrame, coverage: float = COVERAGE) -> float:
    """Half the width that ranges around a prediction need to hold ``coverage`` of prices.

    ``predictions`` must be of sales that the model was not fitted on. With n of
    them, the width is their error of rank ceil((n + 1) * coverage), which holds a new
    price with at least that probability. The largest error is taken if n is too
    small for that rank. The rank is exact to 1 in 100,000 rows.
    """
    n = predictions.count()
    if n == 0:
        raise ValueError("no sales to calibrate price ranges on")
    rank = min(n, math.ceil((n + 1) * coverage))
    return predictions.agg(F.percentile_approx(F.abs(_error()), rank / n, 100_000)).first()[0]


def price_ranges(sales: DataFrame, listings: DataFrame, output_path: str | None = None,
                 coverage: float = COVERAGE) -> DataFrame:
    """A price range for every listed home, and for sales that nothing was learned from.

    Ids are dealt by a hash: about 80% train the model, 10% set the width of the
    ranges and 10% prove them. Returns kind (listing or sale), Id, actual, predicted,
    low and high. With ``output_path`` the listings' ranges are written there as one
    headed CSV file.
    """
    bucket = key_bucket(P.ID, SPLIT_SEED)
    train, calibration, test = (sales.where((bucket >= int(low * BUCKETS)) & (bucket < int(high * BUCKETS)))
                                for low, high in ((0, 0.8), (0.8, 0.9), (0.9, 1)))
    model = fit_price_model(drop_outliers(train))
    width = calibrated_width(model.predict(calibration), coverage)

    def ranges(kind: str, rows: DataFrame, actual: Column) -> DataFrame:
        p = F.col("prediction")
        return model.predict(rows).select(F.lit(kind).alias("kind"), P.ID, actual.cast("double").alias("actual"),
                                          p.alias("predicted"), (p - width).alias("low"), (p + width).alias("high"))

    listed = ranges("listing", listings, F.lit(None))
    if output_path is not None:
        write_csv(listed.drop("kind", "actual"), output_path, single_file=True)
    return listed.unionByName(ranges("sale", test, F.col(P.LABEL)))


# ---------------------------------------------------------------- chance error of metrics


def _metrics() -> dict[str, Column]:
    """The metrics from sums over rows of the squared error, the error, 1, the squared
    log error and 1 per row with a log."""
    return {
        "rmse": F.sqrt(F.col("squares") / F.col("rows")),
        "log_rmse": F.sqrt(F.when(F.col("logged") > 0, F.col("log_squares") / F.col("logged"))),
        "mean_error": F.col("errors") / F.col("rows"),
    }


def metric_intervals(predictions: DataFrame, resamples: int = RESAMPLES, seed: int = RESAMPLE_SEED) -> DataFrame:
    """Held-out metrics with the range that chance alone would move them in.

    ``predictions`` has Id, SalePrice and prediction. Each resample counts every Id
    as often as a Poisson draw of mean 1 says, with all its rows. The draws depend on
    the Id alone, so one pass over the rows serves all resamples, and neither order
    nor partitioning matters. Returns metric, value, low and high (the 2.5% and
    97.5% points).
    """
    sums = ["squares", "errors", "rows", "log_squares", "logged"]
    positive = (F.col("prediction") > 0) & (F.col(P.LABEL) > 0)
    log_error = F.log("prediction") - F.log(P.LABEL)
    per_row = predictions.select(
        F.col(P.ID).cast("long").alias("id"), (_error() * _error()).alias("squares"), _error().alias("errors"), F.lit(1.0).alias("rows"),
        F.when(positive, log_error * log_error).otherwise(0.0).alias("log_squares"), positive.cast("double").alias("logged"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((resamples + 1, len(sums)))
        for batch in batches:
            values = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in sums])
            for key, row in zip(batch["id"].to_numpy(zero_copy_only=False), values):
                times = np.random.default_rng([seed, int(key) % (1 << 64)]).poisson(1.0, resamples)
                total[1:] += times[:, None] * row
            total[0] += values.sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(resamples + 1), pa.int32()), *[pa.array(c) for c in total.T]], ["resample", *sums])

    schema = "resample int, " + ", ".join(f"{c} double" for c in sums)
    totals = per_row.mapInArrow(draw, schema).groupBy("resample").agg(*[F.sum(c).alias(c) for c in sums])
    long = totals.where("rows > 0").select("resample", F.inline(F.array(
        *[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in _metrics().items()])))
    drawn = F.when(F.col("resample") > 0, F.col("value"))
    return long.groupBy("metric").agg(
        F.max(F.when(F.col("resample") == 0, F.col("value"))).alias("value"),
        F.percentile(drawn, 0.025).alias("low"), F.percentile(drawn, 0.975).alias("high"))


# ---------------------------------------------------------------- feature importance


def contributions(model: PriceModel) -> dict[str, Column]:
    """What each feature column adds to a row's price, over the columns of ``model.predict``.

    The model is linear: a number adds its value times its weight, a category the
    weight of its level, and an unknown level nothing.
    """
    weights = model.regression.coefficients.toArray().tolist()
    found = {c: F.lit(w) * F.col(c).cast("double") for c, w in zip(model.roles.numerics, weights)}
    begin = len(found)
    for c, levels in zip(model.indexer.getInputCols(), model.indexer.labelsArray) if model.indexer else []:
        own = F.array(*[F.lit(w) for w in weights[begin : begin + len(levels)]], F.lit(0.0))
        found[c] = F.coalesce(F.get(own, F.col(c + INDEX_SUFFIX).cast("int")), F.lit(0.0))
        begin += len(levels)
    return found


def feature_importance(model: PriceModel, held_out: DataFrame, seed: int = SCRAMBLE_SEED) -> DataFrame:
    """How much the held-out error grows when one feature is dealt out anew across homes.

    The rows are numbered in a random order, and each takes the feature from the row
    half way round. Only that feature's part of the price changes, so one join of the
    numbered rows serves all features. Returns column_name, rmse, scrambled_rmse and
    rank (1 for the highest scrambled_rmse, ties to the smaller name).
    """
    parts = contributions(model)
    rows = model.predict(held_out).select(P.ID, _error().alias("error"), F.array(*parts.values()).alias("parts"))
    numbered = with_row_numbers(rows, [F.xxhash64(F.lit(seed), P.ID, "error"), P.ID, "error", "parts"], "place")
    n = numbered.count()
    donors = numbered.select((F.pmod(F.col("place") + n // 2, F.lit(max(n, 1))) + 1).alias("place"), F.col("parts").alias("other"))

    def rmse(error: Column) -> Column:
        return F.sqrt(F.avg(error * error))

    errors = numbered.join(donors, "place").agg(
        rmse(F.col("error")).alias("rmse"),
        *[rmse(F.col("error") + (F.get("other", F.lit(i)) - F.get("parts", F.lit(i)))).alias(f"scrambled{i}") for i in range(len(parts))])
    # One row per feature column from here on.
    long = errors.select("rmse", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"scrambled{i}").alias("scrambled_rmse"))
                                                    for i, c in enumerate(parts)])))
    order = Window.orderBy(F.col("scrambled_rmse").desc(), "column_name")
    return long.select("column_name", "rmse", "scrambled_rmse", F.row_number().over(order).alias("rank"))


# ---------------------------------------------------------------- queries


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges that hold 90% of prices, for every listed home and for test sales."""
    return price_ranges(tables.house_sales(spark, data_dir), tables.house_listings(spark, data_dir),
                        output_path=fresh_path(spark, "price_intervals"))


def holdout_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out figures of the house-price job and how far chance could move them."""
    run = run_house_price_job(spark, tables.house_sales(spark, data_dir), tables.house_listings(spark, data_dir))
    return metric_intervals(run.held_out)


def price_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of the house-price model by what scrambling them costs."""
    train, held_out = split_sales(tables.house_sales(spark, data_dir))
    return feature_importance(fit_price_model(drop_outliers(train)), held_out)
