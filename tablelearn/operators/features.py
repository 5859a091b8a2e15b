"""Feature roles, category vocabularies and vector assembly.

Roles follow column types after cleaning: text columns are categories and
float columns are numeric features. Categories are indexed by descending
frequency (ties by code-point order of the text), one-hot encoded with the
last, reserved "unknown" index dropped, and assembled after the numerics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.functions.numbering import rank_within_groups

CATEGORY = "category"
NUMERIC = "numeric"
UNUSED = "unused"

INDEX_SUFFIX = "_indexed"
VECTOR_SUFFIX = "_feature"


@dataclass(frozen=True)
class FeatureRoles:
    """Columns by role, each list in schema order."""

    categories: list[str]
    numerics: list[str]
    unused: list[str]

    def table(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """One row per column: column_name, role, position within its role."""
        role_of = {c: (CATEGORY, i) for i, c in enumerate(self.categories)}
        role_of.update({c: (NUMERIC, i) for i, c in enumerate(self.numerics)})
        rows = []
        for f in schema.fields:
            if f.name in role_of:
                rows.append((f.name, *role_of[f.name]))
            elif f.name in self.unused:
                rows.append((f.name, UNUSED, None))
        return spark.createDataFrame(rows, "column_name string, role string, position int")


def feature_roles(schema: T.StructType, exclude: list[str]) -> FeatureRoles:
    """Pick features by type: string -> category, float -> numeric, else unused.

    Only the 4-byte float type marks a numeric feature, so int counts and any
    column widened to double by imputation are unused.
    """
    cats, nums, unused = [], [], []
    for f in schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            cats.append(f.name)
        elif isinstance(f.dataType, T.FloatType):
            nums.append(f.name)
        else:
            unused.append(f.name)
    return FeatureRoles(cats, nums, unused)


def category_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Levels of each text column with their frequency rank.

    One row per (column_name, level) for non-null levels: ``level_count`` rows
    hold it and ``level_index`` ranks by descending count from 0, ties to the
    smaller text. This is the order ``StringIndexer`` uses. Counting is a
    partial aggregation over the unpivoted columns; ranking numbers the levels
    over range partitions, so a column with very many levels is not ranked in
    one task.
    """
    counts = (
        df.select(*columns)
        .unpivot([], columns, "column_name", "level")
        .where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("level_count"))
    )
    ranked = rank_within_groups(counts, "column_name",
                                [F.col("level_count").desc(), F.col("level").asc()],
                                "level_index")
    return ranked.select("column_name", "level", "level_index", "level_count")


def indicator_slots(vocabulary: DataFrame, columns: list[str], first: int = 0) -> DataFrame:
    """Where each category column's indicators lie in a vector.

    One row per column: num_slots (its learned levels) and first_slot, columns
    following each other from slot ``first``. One count per column reaches the driver.
    """
    sizes = {r.column_name: r["count"] for r in vocabulary.groupBy("column_name").count().collect()}
    rows = []
    for c in columns:
        rows.append((c, sizes.get(c, 0), first))
        first += sizes.get(c, 0)
    return vocabulary.sparkSession.createDataFrame(
        rows, "column_name string, num_slots int, first_slot int")


def level_indexes(df: DataFrame, keys: list[str], vocabulary: DataFrame, slots: DataFrame,
                  columns: list[str]) -> DataFrame:
    """(keys..., column_name, level_index, num_slots, first_slot) of every row and column.

    A join on the level itself, so a column may have any number of levels. A null
    or unseen value gets the index after the last level, num_slots.
    """
    long = df.select(*keys, *columns).unpivot(keys, columns, "column_name", "level")
    known = long.join(vocabulary.drop("level_count"), ["column_name", "level"], "left")
    # One row per column: a tiny table, broadcast.
    return known.join(F.broadcast(slots), "column_name").select(
        *keys, "column_name", F.coalesce("level_index", "num_slots").alias("level_index"),
        "num_slots", "first_slot")


def numeric_entries(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """(keys..., slot, value) of the non-zero numbers, slot being the column's position.

    A null or NaN number fails the job, as it does in the model's own assembler.
    """
    def checked(c: str):
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v), F.raise_error(F.lit(f"{c} has no value"))).otherwise(v)

    entries = F.array(*[F.struct(F.lit(i).alias("slot"), checked(c).alias("value"))
                        for i, c in enumerate(columns)])
    return df.select(*keys, F.inline(entries)).where(F.col("value") != 0.0)


def encoding_stages(categories: list[str], numerics: list[str],
                    features_col: str = "features") -> list:
    """Indexer, one-hot encoder and assembler for the given roles.

    Null and unseen levels share the extra index k, which the encoder drops,
    so they encode as all zeros and no row is lost. A null numeric feature
    fails the assembler rather than skipping the row.
    """
    indexed = [c + INDEX_SUFFIX for c in categories]
    vectors = [c + VECTOR_SUFFIX for c in categories]
    stages = []
    if categories:
        stages.append(StringIndexer(inputCols=categories, outputCols=indexed,
                                    handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=vectors, dropLast=True,
                                    handleInvalid="error"))
    stages.append(VectorAssembler(inputCols=numerics + vectors, outputCol=features_col,
                                  handleInvalid="error"))
    return stages


def fit_encoding(df: DataFrame, categories: list[str], numerics: list[str],
                 final_stages: list | None = None, features_col: str = "features") -> PipelineModel:
    """Fit indexer, encoder, assembler (and ``final_stages``, such as a model).

    The indexer is fitted first; a category column that learned no level (all
    null in training) adds nothing to the vector and is left out of the
    encoder, which cannot encode a column with no levels. Its values, like any
    unseen value, would encode as all zeros anyway.

    Every learned level becomes a vector slot and a driver-side label, so an
    id-like or free-text column widens the model; ``approx_distinct`` finds such
    columns cheaply beforehand.
    """
    if not categories:
        stages = encoding_stages([], numerics, features_col) + list(final_stages or [])
        return Pipeline(stages=stages).fit(df)
    indexer = encoding_stages(categories, numerics, features_col)[0].fit(df)
    kept = [c for c, labels in zip(categories, indexer.labelsArray) if len(labels) > 0]
    rest = encoding_stages(kept, numerics, features_col)[1:] if kept else \
        encoding_stages([], numerics, features_col)
    fitted = Pipeline(stages=rest + list(final_stages or [])).fit(indexer.transform(df))
    return PipelineModel(stages=[indexer] + fitted.stages)


def pixel_assembler(pixels: list[str], features_col: str = "features") -> VectorAssembler:
    """Pack pixel columns into one vector in the given (numeric) order, unscaled.

    Packing early keeps later stages narrow: whole-stage code generation stops
    at very wide rows.
    """
    return VectorAssembler(inputCols=pixels, outputCol=features_col, handleInvalid="error")


def nonzero_entries(df: DataFrame, keys: list[str], vector_col: str,
                    slot: str = "slot", value: str = "value") -> DataFrame:
    """Explode a vector column into (keys..., slot, value) rows for non-zero slots."""
    return (
        df.select(*keys, F.posexplode(vector_to_array(F.col(vector_col))).alias(slot, value))
        .where(F.col(value) != 0.0)
        .select(*keys, F.col(slot).cast("int").alias(slot), F.col(value).cast("double").alias(value))
    )
