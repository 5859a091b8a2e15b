"""Digit-image workflow: split, tune a random forest by cross-validation,
evaluate, save, and label query images; plus profiles of the image table.

Images are 784 int pixel columns. They are packed into one vector in numeric
order (pixel10 follows pixel9), unscaled. The labeled table has no key, so
the 90/10 split and the three folds hash whole rows: identical rows stay
together and the answer does not depend on partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators.features import nonzero_entries, pixel_assembler
from tablelearn.operators.forest import (
    ForestConfig,
    class_scores,
    fit_each,
    pack_features,
    param_grid,
    random_forest,
    tune_packed,
    with_assembler,
)
from tablelearn.operators.metrics import accuracy, class_report
from tablelearn.operators.split import content_split, with_fold
from tablelearn.session import fresh_path
from tablelearn.sources import tables
from tablelearn.sources.files import read_csv, save_model, write_csv
from tablelearn.sources.schemas import DIGIT_KEY, DIGIT_LABEL, pixel_columns

PIXELS = pixel_columns()

# Fixed seeds, so forests, folds and the split repeat from run to run.
FOREST_SEED = 207336481
FOLD_SEED = -1191137437
SPLIT_SEED = 1

# Default forest: 20 trees of depth 5, Gini, 32 bins.
DEFAULT_FOREST = ForestConfig("baseline", num_trees=20, max_depth=5)

# Tuning grid: 50 trees at depth 5, 10, 15 and 20.
GRID = [ForestConfig(f"grid_d{d}", num_trees=50, max_depth=d) for d in (5, 10, 15, 20)]

NUM_FOLDS = 3
# Fits run at the same time within a fold: one per grid candidate. A fit on a
# few thousand rows leaves most of the cluster idle between its small jobs, so
# overlapping candidates shortens the search without changing any result.
PARALLELISM = len(GRID)


def split_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, held-out), about 90/10 by a hash of the pixels, so copies of an image stay together."""
    return content_split(images, PIXELS, seed=SPLIT_SEED)


def with_folds(train: DataFrame) -> DataFrame:
    return with_fold(train, PIXELS, NUM_FOLDS, seed=FOLD_SEED)


def configs_from_table(df: DataFrame, grid_only: bool = False) -> list[ForestConfig]:
    """Named forest settings from a config table (a handful of rows)."""
    if grid_only:
        df = df.where(F.col("in_grid"))
    rows = df.orderBy("max_depth", "num_trees", "config_name").collect()
    return [ForestConfig(r["config_name"], int(r["num_trees"]), int(r["max_depth"]),
                         int(r["max_bins"]), r["impurity"]) for r in rows]


def tune(train: DataFrame, grid: list[ForestConfig] | None = None) -> CrossValidatorModel:
    """Cross-validate the grid on the training rows and refit the best.

    Candidates are tried in (depth, trees) order, so a tie goes to the
    smaller depth.
    """
    grid = sorted(grid or GRID, key=lambda c: (c.max_depth, c.num_trees, c.name))
    packed = pack_features(with_folds(train), PIXELS, [DIGIT_LABEL, "fold"])
    try:
        forest = random_forest(grid[0], DIGIT_LABEL, FOREST_SEED)
        return tune_packed(packed, PIXELS, forest, param_grid(forest, grid), DIGIT_LABEL, "fold",
                           NUM_FOLDS, PARALLELISM, cv_seed=FOLD_SEED)
    finally:
        packed.unpersist()


@dataclass(frozen=True)
class Candidate:
    """A kind of classifier and the settings (parameter maps) to try on it."""

    name: str
    classifier: object
    settings: list[dict]


def default_candidates() -> list[Candidate]:
    """The forest grid, then multinomial logistic regression at two strengths."""
    forest = random_forest(GRID[0], DIGIT_LABEL, FOREST_SEED)
    logistic = LogisticRegression(labelCol=DIGIT_LABEL, family="multinomial", maxIter=50)
    return [
        Candidate("random_forest", forest, param_grid(forest, GRID)),
        Candidate("logistic_regression", logistic, [{logistic.regParam: r} for r in (0.01, 0.1)]),
    ]


def choose_classifier(images: DataFrame, candidates: list[Candidate], model_path: str) -> DataFrame:
    """Tune every candidate on the same training rows and folds, and save the best.

    One row per candidate: classifier, settings_tried, mean_f1 (of its best
    setting over the folds), accuracy on the held-out images, and chosen. The
    highest mean_f1 wins, a tie going to the candidate named first. The winner is
    saved with its grid and fold metrics, replacing an earlier save.
    """
    train, held = split_images(images)
    packed = pack_features(with_folds(train), PIXELS, [DIGIT_LABEL, "fold"])
    try:
        tuned = [tune_packed(packed, PIXELS, c.classifier, c.settings, DIGIT_LABEL, "fold",
                             NUM_FOLDS, PARALLELISM, cv_seed=FOLD_SEED) for c in candidates]
    finally:
        packed.unpersist()
    means = [float(max(model.avgMetrics)) for model in tuned]
    best = means.index(max(means))
    save_model(tuned[best], model_path)
    rows = [(c.name, len(c.settings), mean, accuracy(model.transform(held), DIGIT_LABEL), i == best)
            for i, (c, mean, model) in enumerate(zip(candidates, means, tuned))]
    return images.sparkSession.createDataFrame(
        rows, "classifier string, settings_tried int, mean_f1 double, accuracy double, chosen boolean")


def contradicted_labels(images: DataFrame, config: ForestConfig) -> DataFrame:
    """Labeled images whose label a forest fitted without them contradicts.

    Images are dealt into folds by their pixels, so copies of an image are
    judged by the same forest, which has seen none of them. Returns pixels,
    label, prediction and label_probability, one row per contradicted row.
    """
    folded = with_folds(images)
    packed = pack_features(folded, PIXELS, [DIGIT_LABEL, "fold"])
    forest = random_forest(config, DIGIT_LABEL, FOREST_SEED)
    try:
        with ThreadPoolExecutor(NUM_FOLDS) as pool:
            models = list(pool.map(lambda k: forest.fit(packed.where(F.col("fold") != k)),
                                   range(NUM_FOLDS)))
    finally:
        packed.unpersist()
    judged = None
    for k, model in enumerate(models):
        part = with_assembler(PIXELS, model).transform(folded.where(F.col("fold") == k)).select(
            F.array(*PIXELS).alias("pixels"), F.col(DIGIT_LABEL).cast("double").alias("label"),
            "prediction",
            # A class that the other folds lack has no slot: the forest gives it 0.
            F.coalesce(F.get(vector_to_array("probability"), F.col(DIGIT_LABEL).cast("int")),
                       F.lit(0.0)).alias("label_probability"))
        judged = part if judged is None else judged.unionByName(part)
    return judged.where(F.col("prediction") != F.col("label"))


def fit_forest(train: DataFrame, config: ForestConfig = DEFAULT_FOREST):
    """Fit one forest on packed training rows; returns a raw-row scoring pipeline."""
    packed = pack_features(train, PIXELS, [DIGIT_LABEL])
    try:
        return with_assembler(PIXELS, random_forest(config, DIGIT_LABEL, FOREST_SEED).fit(packed))
    finally:
        packed.unpersist()


def label_images(model, images: DataFrame) -> DataFrame:
    """(ImageId, Label): the predicted class as an int."""
    return model.transform(images).select(
        F.col(DIGIT_KEY), F.col("prediction").cast("int").alias("Label"))


@dataclass
class DigitRun:
    model: CrossValidatorModel
    held_out_accuracy: float
    model_path: str | None
    predictions: DataFrame


def run_digit_job(spark: SparkSession, images: DataFrame, queries: DataFrame,
                  output_dir: str | None = None, single_file: bool = True) -> DigitRun:
    """Tune on 90% of the labeled images, report held-out accuracy, save the
    tuned model (with grid, evaluator and mean fold metrics, replacing an
    earlier save) and write (ImageId, Label) for every query image."""
    train, held = split_images(images)
    model = tune(train)
    acc = accuracy(model.transform(held), DIGIT_LABEL)
    predictions = label_images(model, queries)
    model_path = None
    if output_dir is not None:
        out = output_dir.rstrip("/")
        model_path = f"{out}/model"
        save_model(model, model_path)
        spark.createDataFrame([(acc,)], "held_out_accuracy double").write.mode("overwrite").json(
            f"{out}/metrics")
        write_csv(predictions, f"{out}/predictions", single_file=single_file)
        predictions = read_csv(spark, f"{out}/predictions", f"{DIGIT_KEY} BIGINT, Label INT")
    return DigitRun(model, acc, model_path, predictions)


def rescore_images(spark: SparkSession, model_path: str, queries: DataFrame,
                   output_path: str | None = None, single_file: bool = True) -> DataFrame:
    """Label query images with a saved tuned model; nothing is refitted."""
    predictions = label_images(CrossValidatorModel.load(model_path), queries)
    if output_path is None:
        return predictions
    write_csv(predictions, output_path, single_file=single_file)
    return read_csv(spark, output_path, f"{DIGIT_KEY} BIGINT, Label INT")


# ---------------------------------------------------------------- reference SQL

# Non-zero pixels of each query image as (ImageId, slot, value).
QUERY_PIXEL_ENTRIES_SQL = """
WITH u AS (UNPIVOT digit_queries ON COLUMNS('^pixel[0-9]+$') INTO NAME px VALUE v)
SELECT ImageId, CAST(substr(px, 6) AS INTEGER) AS slot, CAST(v AS DOUBLE) AS value
FROM u WHERE v <> 0
"""

# Labeled images per class and their share.
DIGIT_LABEL_COUNTS_SQL = """
SELECT label, count(*) AS rows, count(*) / (SELECT count(*) FROM digit_images) AS share
FROM digit_images GROUP BY label
"""

# Per pixel column: min, max, non-zero rows, constancy.
PIXEL_RANGES_SQL = """
WITH u AS (UNPIVOT digit_images ON COLUMNS('^pixel[0-9]+$') INTO NAME pixel VALUE v)
SELECT pixel, CAST(substr(pixel, 6) AS INTEGER) AS slot, min(v) AS value_min, max(v) AS value_max,
       count(*) FILTER (WHERE v <> 0) AS nonzero_rows, min(v) = max(v) AS is_constant
FROM u GROUP BY pixel
"""

# Identical images held more than once, with their distinct labels.
REPEATED_IMAGES_SQL = (
    "SELECT [" + ", ".join(PIXELS) + "] AS pixels, count(*) AS rows, "
    "list_sort(list_distinct(list(label))) AS labels, count(DISTINCT label) > 1 AS conflicting "
    "FROM digit_images GROUP BY ALL HAVING count(*) >= 2"
)


# ---------------------------------------------------------------- queries


def assemble_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of each query image's 784-slot vector."""
    queries = tables.digit_queries(spark, data_dir)
    packed = pixel_assembler(PIXELS).transform(queries)
    return nonzero_entries(packed, [DIGIT_KEY], "features")


def digit_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled images per class and their share of all rows."""
    counts = tables.digit_images(spark, data_dir).groupBy(DIGIT_LABEL).agg(
        F.count(F.lit(1)).alias("rows"))
    # One row per class after the aggregation: a tiny window.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(DIGIT_LABEL, "rows", (F.col("rows") / total).alias("share"))


def constant_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pixel column: range, non-zero rows, and whether it never changes.

    The pixels are packed into one vector and summarized by MLlib's
    vectorized ``Summarizer`` in a single aggregation (partial per task, then
    merged), instead of unpivoting 784 columns into 784 rows per image.
    """
    images = tables.digit_images(spark, data_dir)
    packed = pixel_assembler(PIXELS).transform(images)
    summary = packed.select(
        Summarizer.metrics("min", "max", "numNonZeros").summary(F.col("features")).alias("s"))
    stats = summary.select(
        F.arrays_zip(vector_to_array("s.min").alias("lo"), vector_to_array("s.max").alias("hi"),
                     vector_to_array("s.numNonZeros").alias("nz")).alias("z"))
    per_slot = stats.select(F.posexplode("z").alias("slot", "v"))
    return per_slot.select(
        F.concat(F.lit("pixel"), F.col("slot").cast("string")).alias("pixel"),
        F.col("slot").cast("int").alias("slot"),
        F.col("v.lo").cast("int").alias("value_min"),
        F.col("v.hi").cast("int").alias("value_max"),
        F.col("v.nz").cast("bigint").alias("nonzero_rows"),
        (F.col("v.lo") == F.col("v.hi")).alias("is_constant"))


def conflicting_digit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical images held two or more times, with their distinct labels.

    A 64-bit hash of the pixels finds candidate groups first, shuffling only
    the hash; rows whose hash is unique cannot have a copy. Candidates are
    then grouped exactly on their pixel arrays, so a hash collision cannot
    merge different images.
    """
    images = tables.digit_images(spark, data_dir)
    hashed = images.withColumn("h", F.xxhash64(*[F.col(p) for p in PIXELS]))
    repeated = hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    candidates = hashed.join(repeated.select("h"), "h", "left_semi")
    groups = candidates.groupBy(F.array(*[F.col(p) for p in PIXELS]).alias("pixels")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set(F.col(DIGIT_LABEL))).alias("labels"))
    return groups.where(F.col("rows") >= 2).select(
        "pixels", "rows", "labels", (F.size("labels") > 1).alias("conflicting"))


def fit_digit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default forest on the training images; label, probability, prediction
    for every held-out image."""
    train, held = split_images(tables.digit_images(spark, data_dir))
    return class_scores(fit_forest(train), held, [DIGIT_LABEL]).drop("votes")


def digit_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, probabilities and class of every query image from a default
    forest fitted on all labeled images."""
    images, queries = tables.digit_images(spark, data_dir), tables.digit_queries(spark, data_dir)
    return class_scores(fit_forest(images), queries, [DIGIT_KEY])


def digit_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weighted F1 over 3 folds for each grid config; the best is flagged
    (highest mean, ties to the smaller depth)."""
    train, _ = split_images(tables.digit_images(spark, data_dir))
    grid = configs_from_table(tables.forest_configs(spark, data_dir), grid_only=True)
    model = tune(train, grid)
    ordered = sorted(grid, key=lambda c: (c.max_depth, c.num_trees, c.name))
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(c.name, c.num_trees, c.max_depth, float(m), i == best)
            for i, (c, m) in enumerate(zip(ordered, metrics))]
    return spark.createDataFrame(
        rows, "config_name string, num_trees int, max_depth int, mean_f1 double, is_best boolean")


def digit_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class support, precision, recall and F1 of the tuned model on the
    held-out images, with accuracy and weighted F1."""
    train, held = split_images(tables.digit_images(spark, data_dir))
    model = tune(train)
    return class_report(model.transform(held), DIGIT_LABEL)


def digit_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts of the tuned classifier: one row per (true
    label, predicted label) pair that occurs, with its row count."""
    train, held = split_images(tables.digit_images(spark, data_dir))
    model = tune(train)
    return model.transform(held).groupBy(
        F.col(DIGIT_LABEL).cast("int").alias("label"),
        F.col("prediction").cast("int").alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def choose_digit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest against logistic regression on the digit images; the best is saved."""
    return choose_classifier(tables.digit_images(spark, data_dir), default_candidates(),
                             fresh_path(spark, "chosen_digit_model"))


def suspect_digit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled images to review: a deep forest that never saw them disagrees."""
    return contradicted_labels(tables.digit_images(spark, data_dir), GRID[-1])


def compare_forest_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of every named forest setting.

    Training and held-out rows are packed once; the forests are fitted a few
    at a time on the same persisted rows and scored in one union and one
    aggregation.
    """
    train, held = split_images(tables.digit_images(spark, data_dir))
    configs = configs_from_table(tables.forest_configs(spark, data_dir))
    rf = random_forest(configs[0], DIGIT_LABEL, FOREST_SEED)
    packed_train = pack_features(train, PIXELS, [DIGIT_LABEL])
    packed_held = pack_features(held, PIXELS, [DIGIT_LABEL])
    try:
        models = fit_each(packed_train, rf, configs, PARALLELISM)
        scored = None
        for c, m in zip(configs, models):
            part = m.transform(packed_held).select(
                F.lit(c.name).alias("config_name"), F.lit(c.num_trees).alias("num_trees"),
                F.lit(c.max_depth).alias("max_depth"),
                (F.col("prediction") == F.col(DIGIT_LABEL)).cast("double").alias("hit"))
            scored = part if scored is None else scored.unionByName(part)
        # Seven configs: the result is tiny; materialise it before unpersisting.
        rows = scored.groupBy("config_name", "num_trees", "max_depth").agg(
            F.avg("hit").alias("accuracy")).collect()
    finally:
        packed_train.unpersist()
        packed_held.unpersist()
    return spark.createDataFrame(
        rows, "config_name string, num_trees int, max_depth int, accuracy double")


def digit_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, evaluate, save and label every query image; returns the written file."""
    run = run_digit_job(spark, tables.digit_images(spark, data_dir),
                        tables.digit_queries(spark, data_dir),
                        output_dir=fresh_path(spark, "digit_classification_job"))
    return run.predictions


def digit_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, save, reload; label queries with both: ImageId, Label, same_label."""
    images, queries = tables.digit_images(spark, data_dir), tables.digit_queries(spark, data_dir)
    train, _ = split_images(images)
    model = tune(train)
    path = fresh_path(spark, "digit_model")
    save_model(model, path)
    reloaded = CrossValidatorModel.load(path)
    fitted = label_images(model, queries).withColumnRenamed("Label", "fitted")
    again = label_images(reloaded, queries)
    return again.join(fitted, DIGIT_KEY).select(
        DIGIT_KEY, "Label", (F.col("Label") == F.col("fitted")).alias("same_label"))


def digit_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label query images from the model the digit job saves; nothing is refitted."""
    run = run_digit_job(spark, tables.digit_images(spark, data_dir),
                        tables.digit_queries(spark, data_dir),
                        output_dir=fresh_path(spark, "digit_classification_job"))
    return rescore_images(spark, run.model_path, tables.digit_queries(spark, data_dir),
                          output_path=fresh_path(spark, "digit_rescore"))
