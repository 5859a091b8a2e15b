"""House-price workflow: clean, encode, fit an elastic net, evaluate, save, score.

One saved ``PipelineModel`` takes raw sale rows to prices: the fitted cleaning
(group-mean frontage, sentinel levels, zero fills, total area, dropped
columns), the category indexer and one-hot encoder, the assembler and the
linear model. Scoring a listing therefore never refits anything, whether in
batch, after a reload or in a stream.

Design choices:

* The split comes first, by a hash of ``Id``, so means, vocabularies and the
  model learn from training rows only and all rows of an Id share one side.
* Rows whose neighborhood has no learned mean get the overall mean instead of
  vanishing in an inner join.
* Metrics come from one aggregation over predictions, with the in-sample
  error named MSE (not RMSE) and log errors computed only over positive pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.clean import (
    DropColumns,
    FillNulls,
    ReplaceSentinel,
    SumColumns,
    filter_outliers,
)
from tablelearn.operators.features import FeatureRoles, feature_roles, fit_encoding
from tablelearn.operators.impute import GroupMeanImputer, SentinelModeImputer
from tablelearn.operators.split import keyed_split
from tablelearn.plans import house_presets as P
from tablelearn.session import fresh_path
from tablelearn.sources import tables
from tablelearn.sources.files import read_csv, save_model, write_csv


def cleaning_stages(learned_sentinels: bool = False) -> list:
    """The preset cleaning as pipeline stages: frontage, dropped columns, zero
    fills, sentinel levels, then the total area (which needs the filled basement).

    With ``learned_sentinels`` the six sentinel columns get the most common
    real level of the training rows instead of the fixed preset levels.
    """
    sentinels = (
        SentinelModeImputer(inputCols=list(P.SENTINEL_LEVELS), sentinel=P.SENTINEL)
        if learned_sentinels
        else ReplaceSentinel(replacements=P.SENTINEL_LEVELS, sentinel=P.SENTINEL)
    )
    return [
        GroupMeanImputer(inputCol=P.FRONTAGE, groupCol=P.NEIGHBORHOOD),
        DropColumns(inputCols=P.DROPPED),
        FillNulls(inputCols=P.ZERO_FILL, value=0.0),
        sentinels,
        SumColumns(inputCols=P.TOTAL_AREA_TERMS, outputCol=P.TOTAL_AREA),
    ]


def drop_outliers(sales: DataFrame) -> DataFrame:
    return filter_outliers(sales, P.OUTLIER_AREA, P.LABEL, P.OUTLIER_MAX_AREA, P.OUTLIER_MIN_PRICE)


def fit_cleaning(sales: DataFrame, learned_sentinels: bool = False) -> PipelineModel:
    """Fit the preset cleaning on (already filtered) labeled rows."""
    return Pipeline(stages=cleaning_stages(learned_sentinels)).fit(sales)


def clean_sales(sales: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Labeled sales as the workflow trains on them: outliers removed, then
    cleaned with what those rows teach. Returns (fitted cleaning, rows)."""
    kept = drop_outliers(sales)
    cleaning = fit_cleaning(kept)
    return cleaning, cleaning.transform(kept)


@dataclass
class PriceModel:
    """A fitted house-price pipeline, the feature roles it was built with, and
    its in-sample figures (mse, r2, n over the rows it was fitted on)."""

    pipeline: PipelineModel
    roles: FeatureRoles
    training: dict

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.pipeline.transform(rows)

    @property
    def regression(self) -> LinearRegressionModel:
        return self.pipeline.stages[-1]

    @property
    def indexer(self) -> StringIndexerModel | None:
        found = [s for s in self.pipeline.stages if isinstance(s, StringIndexerModel)]
        return found[0] if found else None

    def feature_names(self) -> list[str]:
        """Name of each slot of the assembled vector: numerics, then
        ``column=level`` for each kept category level."""
        names = list(self.roles.numerics)
        indexer = self.indexer
        if indexer is not None:
            for col, labels in zip(indexer.getInputCols(), indexer.labelsArray):
                names += [f"{col}={lvl}" for lvl in labels]
        return names


class NullFeatureError(ValueError):
    """Training rows hold nulls in numeric features; rows are never skipped."""


def require_numeric_features(rows: DataFrame, numerics: list[str]) -> None:
    """Fail with the offending columns and counts when a numeric feature is
    null in any row (one aggregation), instead of skipping rows or failing
    later inside the assembler."""
    if not numerics:
        return
    counts = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in numerics]).first()
    bad = {c: counts[c] for c in numerics if counts[c]}
    if bad:
        raise NullFeatureError(f"null numeric features in training rows: {bad}")


def fit_price_model(train: DataFrame, elastic_net: dict | None = None) -> PriceModel:
    """Fit cleaning, encoding and the elastic net on labeled training rows.

    ``train`` should already be outlier-filtered. Roles come from the cleaned
    schema: text columns are categories, float columns numeric features. The
    assembled training vectors are computed once and kept (memory, then disk)
    for the solver's passes and the in-sample metrics, since encoding dozens
    of category columns costs more than the solver itself.
    """
    cleaning = fit_cleaning(train)
    cleaned = cleaning.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    features = None
    try:
        roles = feature_roles(cleaned.schema, exclude=[P.ID, P.LABEL])
        require_numeric_features(cleaned, roles.numerics)
        encoding = fit_encoding(cleaned, roles.categories, roles.numerics)
        features = encoding.transform(cleaned).select(
            "features", F.col(P.LABEL).cast("double").alias(P.LABEL)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        lr = LinearRegression(featuresCol="features", labelCol=P.LABEL,
                              predictionCol="prediction", **(elastic_net or P.ELASTIC_NET))
        regression = lr.fit(features)
        fitted = regression.transform(features)
        y, p = F.col(P.LABEL), F.col("prediction")
        row = fitted.agg(F.avg((p - y) * (p - y)).alias("mse"), F.var_pop(y).alias("var"),
                         F.count(F.lit(1)).alias("n")).first()
    finally:
        if features is not None:
            features.unpersist()
        cleaned.unpersist()
    r2 = 1.0 - row["mse"] / row["var"] if row["var"] else float("nan")
    training = {"mse": row["mse"], "r2": r2, "n": int(row["n"])}
    return PriceModel(PipelineModel(stages=cleaning.stages + encoding.stages + [regression]),
                      roles, training)


def load_price_model(path: str) -> PipelineModel:
    """Load a saved house-price pipeline (cleaning, encoding and model)."""
    return PipelineModel.load(path)


def price_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(Id, SalePrice) for raw rows; nothing is refitted and no row is dropped."""
    return model.transform(rows).select(F.col(P.ID), F.col("prediction").alias(P.LABEL))


def holdout_metrics(model: PriceModel, held_out: DataFrame) -> DataFrame:
    """The four figures of the workflow: rmse and log_rmse (with log_excluded)
    over held-out rows in one pass, and the model's in-sample train_mse and
    train_r2 over the rows it was fitted on, with n_train and n_held_out."""
    y, p = F.col(P.LABEL).cast("double"), F.col("prediction")
    err2 = (p - y) * (p - y)
    positive = (p > 0) & (y > 0)
    held = model.predict(held_out).agg(
        F.avg(err2).alias("mse"),
        F.avg(F.when(positive, (F.log(p) - F.log(y)) ** 2)).alias("msle"),
        F.count(F.when(~positive, 1)).alias("log_excluded"),
        F.count(F.lit(1)).alias("n"),
    )
    t = model.training
    return held.select(
        F.sqrt("mse").alias("rmse"),
        F.sqrt("msle").alias("log_rmse"),
        F.col("log_excluded").cast("bigint").alias("log_excluded"),
        F.lit(t["mse"]).cast("double").alias("train_mse"),
        F.lit(t["r2"]).cast("double").alias("train_r2"),
        F.lit(t["n"]).cast("bigint").alias("n_train"),
        F.col("n").cast("bigint").alias("n_held_out"),
    )


@dataclass
class HousePriceRun:
    """What one run of the house-price job produced."""

    model: PriceModel
    metrics: DataFrame
    held_out: DataFrame
    model_path: str | None
    predictions_path: str | None
    predictions: DataFrame


def split_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) by a hash of Id: about 90/10, all rows of an Id together."""
    return keyed_split(sales, P.ID)


def run_house_price_job(spark: SparkSession, sales: DataFrame, listings: DataFrame,
                        output_dir: str | None = None, single_file: bool = True) -> HousePriceRun:
    """Train on labeled sales, evaluate on held-out sales, save, price listings.

    Writes ``<output_dir>/model`` (the whole pipeline, replacing an earlier
    save), ``<output_dir>/metrics`` and ``<output_dir>/predictions`` (headed
    CSV of Id, SalePrice). Without ``output_dir`` nothing is written.
    """
    train, held_out = split_sales(sales)
    fitted_rows = drop_outliers(train)
    model = fit_price_model(fitted_rows)
    metrics = holdout_metrics(model, held_out)
    held = model.predict(held_out).select(P.ID, P.NEIGHBORHOOD, P.LABEL, "prediction")
    predictions = price_rows(model.pipeline, listings)
    model_path = predictions_path = None
    if output_dir is not None:
        out = output_dir.rstrip("/")
        model_path, predictions_path = f"{out}/model", f"{out}/predictions"
        save_model(model.pipeline, model_path)
        metrics.write.mode("overwrite").json(f"{out}/metrics")
        write_csv(predictions, predictions_path, single_file=single_file)
        predictions = read_csv(spark, predictions_path, f"{P.ID} BIGINT, {P.LABEL} DOUBLE")
    return HousePriceRun(model, metrics, held, model_path, predictions_path, predictions)


def rescore_listings(spark: SparkSession, model_path: str, listings: DataFrame,
                     output_path: str | None = None, single_file: bool = True) -> DataFrame:
    """Price raw listings with a saved pipeline, refitting nothing.

    Unseen and null levels get the reserved all-zero encoding; a neighborhood
    without a learned mean gets the saved overall mean.
    """
    predictions = price_rows(load_price_model(model_path), listings)
    if output_path is None:
        return predictions
    write_csv(predictions, output_path, single_file=single_file)
    return read_csv(spark, output_path, f"{P.ID} BIGINT, {P.LABEL} DOUBLE")


# ---------------------------------------------------------------- queries


def house_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and price every listing; returns the written (Id, SalePrice)."""
    run = run_house_price_job(spark, tables.house_sales(spark, data_dir),
                              tables.house_listings(spark, data_dir),
                              output_dir=fresh_path(spark, "house_price_job"))
    return run.predictions


def price_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rmse / log_rmse and in-sample mse / r2 of the house-price model."""
    run = run_house_price_job(spark, tables.house_sales(spark, data_dir),
                              tables.house_listings(spark, data_dir))
    return run.metrics


def price_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, actual SalePrice and prediction of every held-out sale row."""
    run = run_house_price_job(spark, tables.house_sales(spark, data_dir),
                              tables.house_listings(spark, data_dir))
    return run.held_out.select(P.ID, P.LABEL, "prediction")


def price_error_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the house-price model per neighborhood: rows, rmse,
    mean error (prediction minus price) and mean absolute percentage error,
    to see where the model is biased. A null neighborhood is its own group."""
    run = run_house_price_job(spark, tables.house_sales(spark, data_dir),
                              tables.house_listings(spark, data_dir))
    err = F.col("prediction") - F.col(P.LABEL)
    return run.held_out.groupBy(P.NEIGHBORHOOD).agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("mean_error"),
        F.avg(F.when(F.col(P.LABEL) != 0, F.abs(err) / F.abs(F.col(P.LABEL)))).alias("mape"),
    )


def price_elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the preset elastic net, one row per feature slot.

    ``slot`` -1 is the intercept; the others name the numeric feature or the
    ``column=level`` indicator they weigh.
    """
    sales = tables.house_sales(spark, data_dir)
    train, _ = split_sales(sales)
    model = fit_price_model(drop_outliers(train))
    lr = model.regression
    names = model.feature_names()
    coefs = lr.coefficients.toArray().tolist()
    rows = [(-1, "(intercept)", float(lr.intercept))]
    rows += [(i, names[i] if i < len(names) else f"slot{i}", float(c)) for i, c in enumerate(coefs)]
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def price_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload and price listings with both: Id, SalePrice, price_diff."""
    sales, listings = tables.house_sales(spark, data_dir), tables.house_listings(spark, data_dir)
    train, _ = split_sales(sales)
    model = fit_price_model(drop_outliers(train))
    path = fresh_path(spark, "price_model")
    save_model(model.pipeline, path)
    reloaded = load_price_model(path)
    fitted = price_rows(model.pipeline, listings).withColumnRenamed(P.LABEL, "fitted")
    again = price_rows(reloaded, listings)
    return again.join(fitted, P.ID).select(
        P.ID, P.LABEL, (F.col(P.LABEL) - F.col("fitted")).alias("price_diff"))


def house_price_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price listings from a saved model. The model is the one the house-price
    job saves for the same data; scoring refits nothing."""
    run = run_house_price_job(spark, tables.house_sales(spark, data_dir),
                              tables.house_listings(spark, data_dir),
                              output_dir=fresh_path(spark, "house_price_job"))
    return rescore_listings(spark, run.model_path, tables.house_listings(spark, data_dir),
                            output_path=fresh_path(spark, "house_price_rescore"))
